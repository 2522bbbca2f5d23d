"""The archive of report runs, and the publication that shows one of them.

The archive is a catalog table with one partition per run date. A run is written to a folder
of its own, and only then the partition of its date is pointed there: writing a day again
replaces that day and leaves the others alone, and a run that fails half-way is never seen.
Publishing points a view at the folder of one archived run. Nothing is copied or deleted, and what is published
stays as it is when its day is archived again.

Both live in Spark's catalog. They outlast the session if the catalog does, as with a Hive metastore.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sinks.pull_store import counted

log = logging.getLogger(__name__)


class RunNotFound(LookupError):
    """The archive holds no completed run for the requested date."""


def _name(kind: str, path: str) -> str:
    """A catalog name for what belongs to ``path``."""
    return f"{kind}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


class RunArchive:
    """Report runs by run date, stored below ``path`` and read through a catalog table."""

    def __init__(self, spark: SparkSession, path: str, table: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = table or _name("report_runs", self.path)

    def _alter(self, change: str, **values) -> None:
        self.spark.sql(f"ALTER TABLE IDENTIFIER(:table) {change}", args={"table": self.table, **values})

    def _ensure_table(self, rows: DataFrame) -> None:
        """Create the table from the first run's columns, or add columns that it lacks."""
        if not self.spark.catalog.tableExists(self.table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self.spark.sql(f"CREATE TABLE IDENTIFIER(:table) ({columns}, run_date date) USING parquet "
                           "PARTITIONED BY (run_date) LOCATION :path",
                           args={"table": self.table, "path": f"{self.path}/table"})
        known = set(self.spark.table(self.table).columns)
        new = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in known)
        if new:
            self._alter(f"ADD COLUMNS ({new})")

    def write_run(self, rows: DataFrame, run_date: dt.date) -> str:
        """Store one run's rows under ``run_date``; returns the folder that holds them."""
        folder = f"{self.path}/runs/{run_date.isoformat()}-{uuid.uuid4().hex[:12]}"
        observed, observation = counted(rows.drop("run_date"))
        observed.write.mode("errorifexists").parquet(folder)
        self._ensure_table(rows.drop("run_date"))
        day = f"PARTITION (run_date = DATE'{run_date.isoformat()}')"
        self._alter(f"ADD IF NOT EXISTS {day} LOCATION :folder", folder=folder)
        self._alter(f"{day} SET LOCATION :folder", folder=folder)
        self.spark.catalog.refreshTable(self.table)
        log.info("archived run %s (%s rows) in %s", run_date, observation.get["rows"], folder)
        return folder

    def folder_of(self, run_date: dt.date) -> str:
        """Where the run of ``run_date`` is stored; raises when the day has none."""
        held = self.spark.catalog.tableExists(self.table) and self.spark.sql(
            f"SHOW PARTITIONS {self.table}").where(F.col("partition") == f"run_date={run_date.isoformat()}").count()
        if not held:
            raise RunNotFound(f"no completed run for {run_date} in {self.path}")
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table} PARTITION (run_date = '{run_date.isoformat()}')")
        return next(r["data_type"] for r in described.collect() if r["col_name"] == "Location")

    def read(self, run_date: dt.date | None = None) -> DataFrame:
        """Archived rows with their ``run_date``: of one day, or of all."""
        if run_date is not None:
            self.folder_of(run_date)
        elif not self.spark.catalog.tableExists(self.table):
            raise RunNotFound(f"archive {self.path} holds no completed run")
        df = self.spark.table(self.table)
        df = df if run_date is None else df.where(F.col("run_date") == F.lit(run_date))
        return df.select("run_date", *[c for c in df.columns if c != "run_date"])


class Publication:
    """The currently published run: a view of one run of an archive."""

    def __init__(self, spark: SparkSession, path: str, view: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.view = view or _name("published_reports", self.path)

    def run_date(self) -> dt.date | None:
        """The date of the published run, or None when nothing is published."""
        if not self.spark.catalog.tableExists(self.view):
            return None
        return dt.date.fromisoformat(self.spark.sql(f"SHOW TBLPROPERTIES {self.view} ('run_date')").first()["value"])

    def publish(self, archive: RunArchive, run_date: dt.date) -> None:
        """Publish a completed archived run; an absent run raises and changes nothing."""
        folder, previous = archive.folder_of(run_date), self.run_date()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} TBLPROPERTIES ('run_date' = '{run_date.isoformat()}') AS "
                       f"SELECT DATE'{run_date.isoformat()}' AS run_date, * FROM parquet.`{folder}`")
        log.info("published run %s (previous: %s)", run_date, previous)

    def read(self, with_run_date: bool = False) -> DataFrame:
        """The rows of the published run."""
        if self.run_date() is None:
            raise RunNotFound(f"nothing is published at {self.path}")
        rows = self.spark.table(self.view)
        return rows if with_run_date else rows.drop("run_date")
