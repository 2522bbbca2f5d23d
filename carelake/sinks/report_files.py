"""Writing reports as files: one CSV per site, and bundles of named reports.

CSV dialect, the same both ways: header line, '"' quotes with '""' escapes,
no trimming of outer blanks. NULL is written as an empty unquoted field and
empty text as ``""``; the reader keeps the two apart unless asked to read the
way a default CSV reader would (empty text back as NULL).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from carelake.sinks.pull_store import counted

CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST", "multiLine": "true",
}
# A NULL marker that never occurs in report text: with it, a quoted empty
# field reads back as empty text and only an unquoted empty field as NULL.
_NO_TEXT_IS_NULL = "\u0000"


def write_csv_by_site(rows: DataFrame, path: str, partition_by: Sequence[str] = ("site_id",),
                      mode: str = "errorifexists") -> None:
    """Write one CSV file with a header per partition value (a site, or report and site).

    Rows are first hash-partitioned on the same columns, so each value's rows
    sit in one task and leave as exactly one file; a value without rows gets
    no folder at all.
    """
    cols = list(partition_by)
    (rows.repartition(*cols).write.mode(mode).partitionBy(*cols)
     .options(**CSV_WRITE_OPTIONS).csv(path))


def read_csv_by_site(spark: SparkSession, path: str, schema: StructType,
                     empty_text_as_null: bool = False) -> DataFrame:
    """Read files written by :func:`write_csv_by_site`; partition columns come from the folders.

    ``schema`` lists the file columns followed by the partition columns.
    """
    options = dict(CSV_READ_OPTIONS)
    if not empty_text_as_null:
        options["nullValue"] = _NO_TEXT_IS_NULL
    return spark.read.schema(schema).options(**options).csv(path)


BUNDLE_MANIFEST = StructType([
    StructField("name", StringType(), False),
    StructField("path", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("written_at", TimestampType(), False),
])


def write_bundle(spark: SparkSession, reports: Mapping[str, DataFrame], root: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write each report under ``<root>/<name>`` with its own columns; returns the manifest.

    The manifest (one row per report) is written last and is what readers
    consult, so a bundle is complete once it exists.
    """
    entries = []
    for name, df in reports.items():
        target = f"{root.rstrip('/')}/{name}"
        observed, observation = counted(df)
        observed.write.mode("errorifexists").format(fmt).save(target)
        rows = int(observation.get["rows"])
        entries.append((name, target, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
    manifest = spark.createDataFrame(entries, BUNDLE_MANIFEST)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/_manifest")
    return manifest


def read_bundle(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All reports of a bundle, each row tagged with the name it was stored under."""
    entries = spark.read.schema(BUNDLE_MANIFEST).parquet(f"{root.rstrip('/')}/_manifest").collect()
    frames = [spark.read.format(fmt).load(e["path"]).select(F.lit(e["name"]).alias("report"), "*")
              for e in entries]
    if not frames:
        raise FileNotFoundError(f"bundle {root} lists no reports")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
