"""Reading and writing database tables over JDBC.

A plain JDBC scan is one task; :func:`read_table_jdbc` splits it into
``num_partitions`` queries on a numeric column, with borders that the database puts so that
each part holds about as many rows. :func:`copy_table_jdbc` also checks that every row arrived. Filters written with
DataFrame expressions (``isNotNull``, equality) are pushed into the SQL the
database runs, as is the column pruning.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sinks.pull_store import counted

log = logging.getLogger(__name__)


def exists_query(table: str) -> str:
    """SQL that counts the tables of this name, in its schema where ``table`` names one."""
    *above, name = [part.strip('"`[]').replace("'", "''") for part in table.split(".")]
    in_schema = f" AND UPPER(table_schema) = UPPER('{above[-1]}')" if above else ""
    return f"SELECT COUNT(*) AS n FROM information_schema.tables WHERE UPPER(table_name) = UPPER('{name}'){in_schema}"


def bounds_query(table: str, column: str) -> str:
    """SQL for the smallest and largest value of a column."""
    return f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"


def borders_query(table: str, column: str, parts: int) -> str:
    """SQL for the smallest value of each of ``parts`` equally large parts of a column's rows."""
    return (f"SELECT DISTINCT MIN(v) AS border FROM (SELECT {column} AS v, NTILE({parts}) OVER (ORDER BY {column}) AS part "
            f"FROM {table} WHERE {column} IS NOT NULL) parts GROUP BY part")


def range_conditions(column: str, borders: Sequence) -> list[str]:
    """SQL conditions of which every row meets exactly one: NULL, or a range up to the next border.

    A value that repeats across several parts gives one border, so its rows stay together.
    """
    inner = sorted(set(borders))[1:]
    if not inner:
        return [f"{column} IS NULL", f"{column} IS NOT NULL"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(inner, inner[1:])]
    return [f"{column} IS NULL", f"{column} < {inner[0]}", *between, f"{column} >= {inner[-1]}"]


def count_query(table: str) -> str:
    """SQL that counts a table's rows."""
    return f"SELECT COUNT(*) AS n FROM {table}"


def add_pull_query(side_table: str, table: str, columns: Sequence[str], exists: bool) -> str:
    """One statement that adds all rows of a side table to the target, or makes the target from them."""
    names = ", ".join(columns)
    if exists:
        return f"INSERT INTO {table} ({names}) SELECT {names} FROM {side_table}"
    return f"CREATE TABLE {table} AS SELECT {names} FROM {side_table}"


def pull_size_query(table: str, column: str, number: int) -> str:
    """SQL that counts the rows of one pull."""
    return f"SELECT COUNT(*) AS n FROM {table} WHERE {column} = {number}"


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_query_jdbc(spark: SparkSession, url: str, query: str,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of a SELECT the database runs (for SQL that must stay in its dialect)."""
    return _reader(spark, url, properties).option("query", query).load()


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, num_partitions: int = 8,
                    borders: Sequence | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A whole table, read in parallel when ``partition_column`` (numeric) is given.

    Without ``borders`` the database is asked for values that part its rows evenly, so that a few far
    values or a crowded range leave no task with most of the table. NULLs are a part of their own.
    """
    if partition_column is None:
        return _reader(spark, url, properties).option("dbtable", table).option("fetchsize", fetch_size).load()
    if borders is None:
        found = read_query_jdbc(spark, url, borders_query(table, partition_column, num_partitions), properties)
        borders = [r[0] for r in found.collect()]  # one per part
    return spark.read.jdbc(url, table, predicates=range_conditions(partition_column, borders),
                           properties={**(properties or {}), "fetchsize": str(fetch_size)})


class IncompleteRead(RuntimeError):
    """Fewer or more rows arrived than the source holds."""


def copy_table_jdbc(spark: SparkSession, url: str, table: str, path: str, **reading) -> DataFrame:
    """Copy a table to ``path`` (Parquet, a folder that doesn't exist yet) and return the copy.

    Rows are counted while they are written and compared with the database's own count; if
    they differ, the copy is not returned. ``reading`` goes to :func:`read_table_jdbc`.
    """
    rows, observation = counted(read_table_jdbc(spark, url, table, **reading))
    rows.write.mode("errorifexists").parquet(path)
    held = int(read_query_jdbc(spark, url, count_query(table), reading.get("properties")).first()[0])
    if observation.get["rows"] != held:
        raise IncompleteRead(f"{observation.get['rows']} rows of {table} arrived, but it holds {held}")
    return spark.read.parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a table (created if missing).

    Each task commits its own rows, so a failed append can leave part of a
    load behind; the caller reports the pull it was writing.
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def truncate_jdbc(spark: SparkSession, url: str, table: str, schema: StructType,
                  properties: Mapping[str, str] | None = None) -> None:
    """Empty a table and keep its definition (TRUNCATE through an empty overwrite)."""
    writer = (spark.createDataFrame([], schema).write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", table).option("truncate", "true"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


class JdbcPullTarget:
    """A database table that receives appended pull snapshots.

    Existence is asked of the catalog query given (the information schema by
    default), so a missing table gives pull number 1 while a failed
    connection or a table without the counter column raises instead.

    With ``execute``, which runs one SQL statement in the database (through any Python
    driver) and commits it, a snapshot is loaded into a side table first and then added by a single
    statement: readers see the whole pull or none of it, and a stopped one uses up no number.
    Without it, tasks append to the target directly, and a failure can leave part of a pull there.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                 catalog_query: str | None = None, pull_column: str = "pull_number",
                 execute: Callable[[str], object] | None = None):
        self.spark, self.url, self.table = spark, url, table
        self.properties = dict(properties or {})
        self.pull_column = pull_column
        self.execute = execute
        self.catalog_query = catalog_query or exists_query(table)

    def exists(self) -> bool:
        """Whether the target table exists, asked of the catalog query."""
        return read_query_jdbc(self.spark, self.url, self.catalog_query, self.properties).first()[0] > 0

    def next_pull_number(self) -> int:
        """Largest pull number plus one; 1 for a missing table or one with no numbers."""
        if not self.exists():
            return 1
        current = read_table_jdbc(self.spark, self.url, self.table, self.properties)
        if self.pull_column not in current.columns:
            raise ValueError(f"target {self.table} has no {self.pull_column} column")
        top = read_query_jdbc(self.spark, self.url, bounds_query(self.table, self.pull_column), self.properties).first()[1]
        return 1 if not top else int(top) + 1

    def append(self, snapshot: DataFrame) -> tuple[int, int]:
        """Append one snapshot under the next pull number; returns (number, rows as the database counts them)."""
        number = self.next_pull_number()
        stamped = snapshot.drop(self.pull_column).withColumn(self.pull_column, F.lit(number).cast("int"))
        if self.execute:
            self._append_whole(stamped)
        else:
            try:
                append_jdbc(stamped, self.url, self.table, self.properties)
            except Exception as error:
                raise RuntimeError(f"pull {number} in {self.table} may be incomplete: {error}") from error
        query = pull_size_query(self.table, self.pull_column, number)
        rows = int(read_query_jdbc(self.spark, self.url, query, self.properties).first()[0])
        log.info("appended pull %s to %s: %s rows", number, self.table, rows)
        return number, rows

    def _append_whole(self, stamped: DataFrame) -> None:
        """Load a side table, add its rows in one statement, and drop it."""
        side_table = f"{self.table}_load_{uuid.uuid4().hex[:8]}"
        try:
            append_jdbc(stamped, self.url, side_table, self.properties)
            self.execute(add_pull_query(side_table, self.table, stamped.columns, self.exists()))
        finally:
            self.execute(f"DROP TABLE IF EXISTS {side_table}")
