"""An append-only target of full snapshots, each visible only once complete.

A target is a Parquet folder partitioned by pull number. Spark writes a new snapshot beside the
others and moves its ``pull_number=<n>`` folder into place when every row is written (dynamic partition
overwrite). A load stopped part-way is therefore invisible, and the rerun takes
the same pull number again: every number holds exactly one complete snapshot.
One writer per target is assumed, as with any counter read before an append.
"""

from __future__ import annotations

import logging
import uuid
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.operators.pulls import PULL_COLUMN, next_pull_value
from carelake.sources.tables import path_exists

log = logging.getLogger(__name__)


class PullTarget(Protocol):
    """Anything a pull can append a snapshot to (this store, a database table)."""

    def append(self, snapshot: DataFrame) -> tuple[int, int]:
        """Append one snapshot under the next pull number; returns (number, rows)."""
        ...


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count taken while it is written, read after the write with ``.get``.

    The count comes from the write's own tasks (successful attempts only), so
    no second pass over the written files is needed.
    """
    observation = Observation(f"rows-{uuid.uuid4().hex[:12]}")
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def next_pull_number_at(spark: SparkSession, path: str, column: str = PULL_COLUMN) -> int:
    """Next pull number of a plain Parquet target table at ``path``.

    A missing table gives 1. A table without the counter column, or any
    failure to read it, raises: a broken connection must never restart the
    numbering.
    """
    try:
        target = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 1
        raise
    return next_pull_value(target, column)


class PullStore:
    """The target of one source table's pulls."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- reading ---------------------------------------------------------
    def _files(self) -> DataFrame | None:
        """The target's files with their pull numbers (contents are not read), or None before the first load."""
        if not path_exists(self.spark, self.path):
            return None
        files = self.spark.read.format("binaryFile").load(self.path)
        return files if PULL_COLUMN in files.columns else None

    def exists(self) -> bool:
        """True once a load has been completed."""
        return self._files() is not None

    def read(self) -> DataFrame:
        """Every row, with its pull number last; a column that a load lacked is NULL in its rows."""
        if not self.exists():
            raise FileNotFoundError(f"no completed loads in {self.path}")
        df = self.spark.read.option("mergeSchema", "true").parquet(self.path)
        return df.withColumn(PULL_COLUMN, F.col(PULL_COLUMN).cast("int"))

    def next_pull_number(self) -> int:
        """Largest pull number plus one; 1 for a missing or empty target. Loads without rows count too."""
        files = self._files()
        top = files.agg(F.max(F.col(PULL_COLUMN).cast("int"))).first()[0] if files is not None else None
        return 1 if not top else top + 1

    # -- writing ---------------------------------------------------------
    def write(self, rows: DataFrame, top: int | None) -> int:
        """Add complete pulls, numbered in their rows up to ``top``; returns the number of rows."""
        observed, observation = counted(rows)
        (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PULL_COLUMN).parquet(self.path))
        if top is not None and self.next_pull_number() <= top:
            # The last pull has no rows. An empty file keeps its number used.
            rows.drop(PULL_COLUMN).limit(0).write.mode("append").parquet(f"{self.path}/{PULL_COLUMN}={top}")
        return int(observation.get["rows"])

    def append(self, snapshot: DataFrame) -> tuple[int, int]:
        """Append one full snapshot under the next pull number; returns (number, rows)."""
        number = self.next_pull_number()
        written = self.write(snapshot.withColumn(PULL_COLUMN, F.lit(number).cast("int")), number)
        log.info("appended pull %s to %s: %s rows", number, self.path, written)
        return number, written

    def replace(self, rows: DataFrame) -> int:
        """Put ``rows``, with their pull numbers, in place of all present ones; returns how many there are.

        They go to a new folder beside the old one, which stays, and ``path`` names it from then on:
        point whatever reads the old folder there. Used pull numbers stay used.
        """
        fresh = PullStore(self.spark, f"{self.path}-{uuid.uuid4().hex[:12]}")
        written = fresh.write(rows, self.next_pull_number() - 1 or None)
        log.info("the rows of %s are now in %s: %s rows", self.path, fresh.path, written)
        self.path = fresh.path
        return written

    @classmethod
    def create_from(cls, spark: SparkSession, path: str, existing: DataFrame) -> "PullStore":
        """Start a target from rows pulled earlier, keeping their numbers (NULL included)."""
        if PULL_COLUMN not in existing.columns:
            raise ValueError(f"existing target has no {PULL_COLUMN} column")
        store = cls(spark, path)
        store.write(existing.withColumn(PULL_COLUMN, F.col(PULL_COLUMN).cast("int")), None)
        return store
