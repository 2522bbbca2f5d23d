"""Changes over time: versions of registrations, repaired target rows, figures of two runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.pulls import PULL_COLUMN

VERSION_COLUMNS = ("patient_id", "site_id", "gender", "birth_date", "enrolled_on", "art_number")
FIGURE_KEYS = ("report", "site_id", "gender", "age_band")


def registration_versions(history: DataFrame, columns: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """Each combination of ``columns`` with the first and last of the successive pulls that hold it.

    A version that is missing from a pull and comes back has a row for each
    stretch. Rows without a pull number are left out; NULL equals NULL.
    """
    numbered = history.where(F.col(PULL_COLUMN).isNotNull())
    # One row per pull, however large the pulls are.
    pulls = (numbered.select(PULL_COLUMN).distinct()
             .withColumn("_place", F.row_number().over(Window.orderBy(PULL_COLUMN))))
    held = numbered.select(*columns, PULL_COLUMN).distinct().join(pulls, PULL_COLUMN)
    # Within unbroken stretches, place and row number rise together.
    stretch = F.col("_place") - F.row_number().over(Window.partitionBy(*columns).orderBy("_place"))
    return (held.withColumn("_stretch", stretch).groupBy(*columns, "_stretch")
            .agg(F.min(PULL_COLUMN).alias("first_pull"), F.max(PULL_COLUMN).alias("last_pull"))
            .drop("_stretch"))


def repair_ids(target: DataFrame) -> DataFrame:
    """Target rows with ``patient_id`` in plain digits, each different row once.

    Outer blanks, a final ``.0`` and leading zeros go. Rows whose id is still no
    64-bit number, NULL included, keep it as stored and have ``set_aside`` true.
    """
    digits = F.regexp_replace(F.trim("patient_id"), r"\.0+\z", "")
    number = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))
    return target.withColumns({"patient_id": F.coalesce(number.cast("string"), "patient_id"),
                               "set_aside": number.isNull()}).distinct()


def compare_runs(before: DataFrame, after: DataFrame, keys: Sequence[str] = FIGURE_KEYS) -> DataFrame:
    """The ``patients`` of two report runs side by side, with their difference.

    A figure that only one run has is NULL for the other and counts as 0 in the
    difference. One grouping over both runs, so NULL keys match each other.
    """
    none = F.lit(None).cast("bigint")
    both = (before.select(*keys, F.col("patients").alias("_before"), none.alias("_after"))
            .unionByName(after.select(*keys, none.alias("_before"), F.col("patients").alias("_after"))))
    figures = both.groupBy(*keys).agg(F.sum("_before").alias("patients_before"), F.sum("_after").alias("patients_after"))
    return figures.withColumn("difference", F.coalesce("patients_after", F.lit(0)) - F.coalesce("patients_before", F.lit(0)))
