"""Staging tables: emptied and refilled with one period of data for all listed sites.

Staging tables are catalog tables stored below a shared folder. A refresh
writes each table's new rows to a fresh folder and then points the table at
it (``ALTER TABLE ... SET LOCATION``): readers see the old contents or the new
ones, never a mix, running it twice leaves the same contents as running it
once, and no file is deleted (earlier folders are left to the storage's
retention). The period is checked before anything is touched, and an empty
site list writes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelake.functions.dates import parse_period
from carelake.operators.visits import restrict_to_sites
from carelake.session import checkpoint_root
from carelake.sources.tables import read_table

log = logging.getLogger(__name__)

STATUS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("sites", LongType(), False),
])


@dataclass(frozen=True)
class StagingSpec:
    """One staging table: its name, source rows and the date column that places a row in the period."""
    table_name: str
    source: DataFrame
    date_column: str


def staging_location(spark: SparkSession) -> str:
    """The shared folder holding the staging tables' data, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/carelake/staging"


def _fresh_folder(location: str, name: str, label: str) -> str:
    return f"{location}/{name}/{label}-{uuid.uuid4().hex[:12]}"


def _point_table_at(spark: SparkSession, name: str, path: str) -> None:
    spark.sql("ALTER TABLE IDENTIFIER(:t) SET LOCATION :p", args={"t": name, "p": path})
    spark.catalog.refreshTable(name)


def ensure_table(spark: SparkSession, name: str, like: DataFrame, location: str) -> None:
    """Register the staging table, empty and with the source's schema, if the catalog lacks it."""
    if not spark.catalog.tableExists(name):
        empty = _fresh_folder(location, name, "empty")
        like.limit(0).write.mode("errorifexists").parquet(empty)
        spark.catalog.createTable(name, path=empty, source="parquet", schema=like.schema)


def recreate_staging(spark: SparkSession, specs: list[StagingSpec], location: str | None = None) -> None:
    """Drop each staging table if present and create it again, empty, with its source's schema.

    The tables are external, so dropping one removes only its catalog entry.
    """
    location = location or staging_location(spark)
    for spec in specs:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": spec.table_name})
        ensure_table(spark, spec.table_name, spec.source, location)


def refresh_staging(spark: SparkSession, specs: list[StagingSpec], sites: DataFrame,
                    start: str | dt.date, end: str | dt.date, location: str | None = None,
                    site: str = "site_id") -> DataFrame:
    """Empty and refill every staging table for the listed sites and the period.

    A table whose columns differ from its source's is created anew. If a table's rows
    can't be written, all tables stay as they were.
    Returns one status row per table: rows held and distinct sites after the refresh.
    """
    first, last = parse_period(start, end)
    if not sites.limit(1).collect():
        log.warning("no listed sites: staging tables left unchanged")
        return spark.createDataFrame([], STATUS_SCHEMA)
    location = location or staging_location(spark)
    written = []
    for spec in specs:
        in_period = spec.source.where(F.col(spec.date_column).between(F.lit(first), F.lit(last)))
        rows = restrict_to_sites(in_period, sites, site)
        folder = _fresh_folder(location, spec.table_name, "refresh")
        rows.write.mode("errorifexists").parquet(folder)
        written.append((spec, folder))
    for spec, folder in written:  # only now that every table's rows are written
        columns = spark.table(spec.table_name).dtypes if spark.catalog.tableExists(spec.table_name) else None
        if columns != spec.source.dtypes:
            recreate_staging(spark, [spec], location)
        _point_table_at(spark, spec.table_name, folder)
        log.info("refreshed %s for %s..%s", spec.table_name, first, last)
    status = [
        spark.table(spec.table_name)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(site).alias("sites"))
        .select(F.lit(spec.table_name).alias("table_name"), "rows", "sites")
        for spec in specs
    ]
    out = status[0]
    for part in status[1:]:
        out = out.unionByName(part)
    return out


STAGING_REGISTRATIONS = "staging_registrations"
STAGING_ENCOUNTERS = "staging_encounters"
PERIOD = ("2024-01-01", "2024-12-31")


def register_staging_specs(spark: SparkSession, root: str) -> list[StagingSpec]:
    """The two staging tables the sample reports read: registrations by enrolment date, visits by visit date."""
    return [
        StagingSpec(STAGING_REGISTRATIONS, read_table(spark, root, "registrations"), "enrolled_on"),
        StagingSpec(STAGING_ENCOUNTERS, read_table(spark, root, "encounters"), "encounter_date"),
    ]


def staging_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh both staging tables for 2024 and all listed sites; report what they hold."""
    status = refresh_staging(spark, register_staging_specs(spark, root),
                             read_table(spark, root, "facilities").select("site_id").distinct(), *PERIOD)
    return spark.createDataFrame(status.collect(), STATUS_SCHEMA)


STAGING_REFRESH_SQL = """
SELECT 'staging_registrations' AS table_name, count(*) AS rows, count(DISTINCT site_id) AS sites
FROM registrations
WHERE enrolled_on BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND site_id IN (SELECT site_id FROM facilities)
UNION ALL
SELECT 'staging_encounters', count(*), count(DISTINCT site_id)
FROM encounters
WHERE encounter_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND site_id IN (SELECT site_id FROM facilities)"""
