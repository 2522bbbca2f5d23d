"""Reading the target table of appended pulls: counters, snapshots and audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.ids import valid_id_text

PULL_COLUMN = "pull_number"


def next_pull_number(target: DataFrame, column: str = PULL_COLUMN) -> DataFrame:
    """One row: the largest non-NULL pull number plus one; 1 when there is none or it is 0.

    A target without the column is an error, never 1.
    """
    if column not in target.columns:
        raise ValueError(f"target table has no {column} column")
    latest = F.max(F.col(column))
    return target.agg(
        F.when(latest.isNull() | (latest == 0), F.lit(1))
        .otherwise(latest + 1).cast("int").alias("next_pull_number"))


def next_pull_value(target: DataFrame, column: str = PULL_COLUMN) -> int:
    """The next pull number as a Python int (one aggregate, one scalar to the driver)."""
    return int(next_pull_number(target, column).first()[0])


def stamp_pull(df: DataFrame, pull_number: int, column: str = PULL_COLUMN) -> DataFrame:
    """Give every row of one load the same pull number (a literal, folded by Catalyst)."""
    return df.withColumn(column, F.lit(int(pull_number)).cast("int"))


def top_pull_numbers(target: DataFrame, n: int = 2, column: str = PULL_COLUMN) -> list[int]:
    """The ``n`` largest distinct non-NULL pull numbers, largest first.

    Grouping by the pull number has one group per load, so at most ``n``
    scalars come back to the driver.
    """
    rows = (target.where(F.col(column).isNotNull()).groupBy(column).count()
            .orderBy(F.col(column).desc()).limit(n).collect())
    return [int(r[0]) for r in rows]


def latest_snapshot(target: DataFrame, column: str = PULL_COLUMN) -> DataFrame:
    """The rows of the highest pull, repeats included; NULL pull numbers never belong.

    The top number is found first and then used as a literal filter, which
    reaches the scan (and prunes folders when the target is partitioned by pull).
    """
    top = top_pull_numbers(target, 1, column)
    if not top:
        return target.where(F.lit(False))
    return target.where(F.col(column) == F.lit(top[0]))


def pull_counts(target: DataFrame, site: str = "site_id", id_column: str = "patient_id",
                column: str = PULL_COLUMN) -> DataFrame:
    """Rows and distinct id texts per (pull, site); NULL is a group in either."""
    return (target.groupBy(column, site)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(id_column).alias("patients")))


def pull_delta(target: DataFrame, keys: tuple[str, ...] = ("patient_id", "site_id"),
               column: str = PULL_COLUMN) -> DataFrame:
    """Keys added or removed between the last two pulls.

    Rows of both pulls are tagged and grouped once by key, which matches a NULL
    site with a NULL site and needs a single shuffle. With one pull, every key
    of it is 'added'.
    """
    top = top_pull_numbers(target, 2, column)
    if not top:
        return target.select(*keys, F.lit(None).cast("string").alias("change")).where(F.lit(False))
    last = top[0]
    tagged = (target.where(F.col(column).isin(top))
              .select(*keys, (F.col(column) == F.lit(last)).alias("_in_last")))
    by_key = tagged.groupBy(*keys).agg(F.bool_or("_in_last").alias("in_last"),
                                       F.bool_or(~F.col("_in_last")).alias("in_prev"))
    return (by_key.where(F.col("in_last") != F.col("in_prev"))
            .select(*keys, F.when(F.col("in_last"), "added").otherwise("removed").alias("change")))


def unparseable_ids(target: DataFrame, id_column: str = "patient_id", column: str = PULL_COLUMN) -> DataFrame:
    """Id texts that are not valid numeric ids, with how many rows and pulls hold each."""
    return (target.where(F.col(id_column).isNotNull() & ~valid_id_text(id_column))
            .groupBy(id_column)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(column).alias("pulls")))


CHANGE_KEYS = ("patient_id", "site_id")
DETAILS = ("gender", "birth_date", "enrolled_on", "art_number")


def changed_rows(cleaned: DataFrame, snapshot: DataFrame, keys: Sequence[str] = CHANGE_KEYS,
                 details: Sequence[str] = DETAILS) -> DataFrame:
    """Rows of a cleaned table that an earlier snapshot lacks or holds with other details, and keys gone since.

    ``change`` is added, changed or removed; removed rows hold only their key. NULL equals NULL. Both
    tables are grouped once by key, so repeated snapshot rows cost no join.
    """
    kept, none = F.struct(*cleaned.columns), F.lit(None)
    values = F.struct(*details).alias("_values")
    both = (cleaned.select(*keys, values, kept.alias("_new"), F.lit(False).alias("_old"))
            .unionByName(snapshot.select(*keys, values, none.alias("_new"), F.lit(True).alias("_old"))))
    by_key = both.groupBy(*keys).agg(F.max("_new").alias("_new"), F.bool_or("_old").alias("_old"),
                                     (~F.min("_values").eqNullSafe(F.max("_values"))).alias("_differs"))
    change = (F.when(~F.col("_old"), "added").when(F.col("_new").isNull(), "removed")
              .when(F.col("_differs"), "changed"))
    rest = [F.col(c) if c in keys else F.col(f"_new.{c}").alias(c) for c in cleaned.columns]
    return by_key.select(change.alias("change"), *rest).where(F.col("change").isNotNull())


def apply_changes(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str] = CHANGE_KEYS,
                  column: str = PULL_COLUMN) -> DataFrame:
    """The snapshot as it stands after later ``changes``; of several changes to a key the latest counts."""
    fields = [c for c in snapshot.columns if c != column]
    latest = (changes.groupBy(*keys).agg(F.max_by(F.struct("change", *fields), column).alias("_last"))
              .select("_last.*"))
    touched = latest.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return (snapshot.select(*fields).join(touched, same, "left_anti")
            .unionByName(latest.where("change <> 'removed'").select(*fields)))
