"""Reading the source tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list ``path``; any error other than 'not found' is raised."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(0).collect()
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives in the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "table") -> DataFrame:
    """Fail, naming every missing column, before any row is read.

    Only the schema is consulted (Parquet footers), so this costs no scan.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


# Columns a pull needs in every source table.
PULL_REQUIRED_COLUMNS = ("patient_id", "site_id", "gender")


def scan_source_table(spark: SparkSession, path: str,
                      required: Iterable[str] = PULL_REQUIRED_COLUMNS) -> DataFrame:
    """Read a whole source table with its own schema after checking its columns.

    Parquet splits by row group, so the scan runs in parallel; nothing is
    converted, so text, NULLs and microsecond timestamps arrive unchanged.
    """
    df = spark.read.parquet(path)
    return require_columns(df, required, what=path)
