"""Cleaning a source table before it is pulled.

The steps run in a fixed order: drop rows without an id, keep one row per
key, replace missing defaults, then turn the id into text. Because the
de-duplication comes first, a surviving NULL gender becomes 'Unknown' even
when another row of its key knew the gender.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from carelake.functions.ids import id_text

DEFAULT_KEYS = ("patient_id", "site_id")
DEFAULT_FILLS = {"gender": "Unknown"}


def drop_null_keys(df: DataFrame, column: str = "patient_id") -> DataFrame:
    """Drop rows whose ``column`` is NULL (or NaN for a float column).

    Written as ``isNotNull`` so the filter reaches the scan; rows with a NULL
    site or other column are kept.
    """
    cond = F.col(column).isNotNull()
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(column)
    return df.where(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = DEFAULT_FILLS) -> DataFrame:
    """Replace NULL in each named column with its default; '' and other values stay."""
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"cannot fill missing columns: {', '.join(missing)}")
    return df.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ])


def cast_key(df: DataFrame, column: str = "patient_id") -> DataFrame:
    """Store the integer id as its decimal text, as the target table holds it."""
    return df.withColumn(column, id_text(column))


def dedupe_by_key(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  order_by: str | None = None, method: str = "aggregate") -> DataFrame:
    """Keep one whole row per key; NULL is an ordinary key value.

    With ``order_by`` the row with the smallest value survives, which makes
    the result repeatable; without it Spark keeps an arbitrary row.

    ``aggregate`` (the default) is partial on the map side, so even a key
    holding a large share of the rows (NULL ids at a big site, a placeholder
    id) is cut down before the shuffle. ``window`` shuffles and sorts once,
    with no map-side pass: a little cheaper, but only for callers who know
    that no key can be large.
    """
    keys = list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    cols = df.columns
    if method == "window":
        first = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_last())
        return df.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).drop("_rank")
    if method != "aggregate":
        raise ValueError(f"unknown de-duplication method {method!r}")
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*cols), F.struct(F.col(order_by).isNull(), order_by)).alias("_kept"))
            .select(*[F.col(f"_kept.{c}").alias(c) for c in cols]))


def clean(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, id_column: str = "patient_id",
          defaults: Mapping[str, object] = DEFAULT_FILLS, order_by: str | None = "row_id") -> DataFrame:
    """The full cleaning of one source table, in the order described above."""
    order = order_by if order_by in df.columns else None
    fills = {c: v for c, v in defaults.items() if c in df.columns}
    out = drop_null_keys(df, id_column)
    # The partial aggregation stays safe even if one id (a placeholder, say)
    # holds a large share of the rows; a window would put that key in one task.
    out = dedupe_by_key(out, keys, order)
    out = fill_defaults(out, fills)
    return cast_key(out, id_column)


def cleaning_rejects(df: DataFrame, site: str = "site_id", id_column: str = "patient_id") -> DataFrame:
    """Per site: rows cleaning keeps, drops for a missing id, and drops as repeats."""
    return (df.groupBy(site)
            .agg(F.countDistinct(id_column).alias("kept_rows"),
                 F.count_if(F.col(id_column).isNull()).alias("null_patient_rows"),
                 F.count(id_column).alias("_with_id"))
            .select(site, "kept_rows", "null_patient_rows",
                    (F.col("_with_id") - F.col("kept_rows")).alias("duplicate_rows")))


def registration_conflicts(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                           field: str = "gender") -> DataFrame:
    """Keys held by more than one row, with how many distinct values ``field`` takes."""
    keys = list(keys)
    return (df.where(F.col(keys[0]).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(field).alias("genders"),
                 F.bool_or(F.col(field).isNull()).alias("null_gender"))
            .where(F.col("rows") > 1))


def multi_site_patients(df: DataFrame, id_column: str = "patient_id", site: str = "site_id") -> DataFrame:
    """Patients registered at two or more distinct sites, with those sites ascending."""
    # collect_set aggregates partially on the map side; a patient's site set is small.
    return (df.where(F.col(id_column).isNotNull() & F.col(site).isNotNull())
            .groupBy(id_column)
            .agg(F.array_sort(F.collect_set(site)).alias("site_ids"))
            .select(id_column, F.size("site_ids").cast("bigint").alias("sites"), "site_ids")
            .where(F.col("sites") >= 2))
