"""Visit (encounter) operators: de-duplication, site restriction and site-level counts.

Visits may be re-sent: rows sharing a ``row_id`` are identical copies. The
counts below keep only the columns they need before any shuffle, and every
per-site aggregation is partial on the map side, so a site holding a large
share of the rows does not funnel its raw rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import days_between, utc_date

SITE = "site_id"
PATIENT = "patient_id"


def encounter_dedupe(visits: DataFrame, key: str = "row_id", copies_identical: bool = True) -> DataFrame:
    """One row per visit id.

    Re-sent copies are identical rows, so a plain ``distinct`` removes them: a
    hash aggregation over the row, partial on the map side. Without that
    guarantee (``copies_identical=False``) an arbitrary row per id is kept,
    which needs a slower sort-based aggregation.
    """
    return visits.distinct() if copies_identical else visits.dropDuplicates([key])


def restrict_to_sites(df: DataFrame, sites: DataFrame, site: str = SITE) -> DataFrame:
    """Rows whose site is listed; a semi join never repeats rows, whatever ``sites`` holds.

    The site list is a small dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    listed = sites.select(F.col(site).alias("_listed_site"))
    return df.join(listed, F.col(site) == F.col("_listed_site"), "left_semi")


def site_monthly_visits(visits: DataFrame) -> DataFrame:
    """Distinct visits and patients per site and calendar month; NULL site is a group."""
    unique = encounter_dedupe(visits.select("row_id", SITE, PATIENT, "encounter_date"))
    return (unique.groupBy(SITE, F.trunc("encounter_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct(PATIENT).alias("patients")))


def site_daily_visits(visits: DataFrame) -> DataFrame:
    """Distinct visits and patients per site and visit date; NULL site is a group."""
    unique = encounter_dedupe(visits.select("row_id", SITE, PATIENT, "encounter_date"))
    return (unique.groupBy(SITE, "encounter_date")
            .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct(PATIENT).alias("patients")))


def approx_distinct_patients(visits: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per site (copies cannot inflate it).

    Each site keeps one fixed-size sketch per task, merged after the shuffle,
    so the cost does not grow with the number of patients.
    """
    return (visits.where(F.col(SITE).isNotNull())
            .groupBy(SITE)
            .agg(F.approx_count_distinct(PATIENT, rsd=relative_error).cast("bigint").alias("patients_estimate")))


def late_encounters(visits: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per site: visits, visits entered more than ``late_after_days`` after the visit, largest delay.

    The delay is the UTC date of ``recorded_at`` less ``encounter_date``.
    """
    unique = encounter_dedupe(visits.select("row_id", SITE, "encounter_date", "recorded_at"))
    delay = days_between(utc_date("recorded_at"), "encounter_date")
    return (unique.select(SITE, delay.alias("_delay"))
            .groupBy(SITE)
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("_delay") > late_after_days).alias("late_visits"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


def implausible_weights(visits: DataFrame, low_kg: float = 0.0, high_kg: float = 300.0) -> DataFrame:
    """Per site: distinct visits whose weight is at or below ``low_kg`` or above ``high_kg``.

    Such values (0.0, 999.9) are entry errors; the lowest and highest are kept
    to show what was typed.
    """
    bad = (visits.select("row_id", SITE, "weight_kg")
           .where((F.col("weight_kg") <= low_kg) | (F.col("weight_kg") > high_kg))
           .distinct())
    return (bad.groupBy(SITE)
            .agg(F.count(F.lit(1)).alias("visits"), F.min("weight_kg").alias("lowest_kg"),
                 F.max("weight_kg").alias("highest_kg")))


def unknown_site_rows(tables: dict[str, DataFrame], sites: DataFrame) -> DataFrame:
    """Rows per (table, site) whose non-NULL site is not in the site list."""
    listed = sites.select(SITE)
    parts = [df.where(F.col(SITE).isNotNull()).select(F.lit(name).alias("table_name"), SITE)
             for name, df in tables.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # Count first (partial on the map side), then compare only one row per
    # (table, site) with the site list.
    counts = rows.groupBy("table_name", SITE).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(listed, on=SITE, how="left_anti").select("table_name", SITE, "rows")


def site_activity_summary(sites: DataFrame, registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per listed site: registered and seen patients, visits and last visit.

    Each side is reduced to one row per site before the joins, so the joins
    only ever see site-sized inputs.
    """
    registered = (registrations.where(F.col(SITE).isNotNull())
                  .groupBy(SITE).agg(F.countDistinct(PATIENT).alias("registered")))
    unique = encounter_dedupe(visits.select("row_id", SITE, PATIENT, "encounter_date")
                              .where(F.col(SITE).isNotNull()))
    seen = (unique.groupBy(SITE)
            .agg(F.countDistinct(PATIENT).alias("seen"), F.count(F.lit(1)).alias("visits"),
                 F.max("encounter_date").alias("last_visit")))
    return (sites.select(SITE, "facility")
            .join(registered, SITE, "left")
            .join(seen, SITE, "left")
            .select(SITE, "facility",
                    F.coalesce("registered", F.lit(0)).cast("bigint").alias("registered"),
                    F.coalesce("seen", F.lit(0)).cast("bigint").alias("seen"),
                    F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                    "last_visit"))


# Packing two dates into one ordered bigint: visit day in the high 32 bits, booked
# day (offset to stay positive, 0 for none) in the low 32, which hold any date. The
# maximum of the packed value is the latest visit and, on that day, the latest
# booked date, NULL ranking lowest. A max over a bigint stays a hash aggregation;
# over a struct it would sort.
_OFFSET = 1 << 31


def _pack_dates(day: str, booked: str):
    low = F.when(F.col(booked).isNull(), F.lit(0)).otherwise(F.unix_date(booked).cast("bigint") + _OFFSET)
    return F.shiftleft(F.unix_date(day).cast("bigint"), 32).bitwiseOR(low)


def _unpack_dates(packed):
    low = packed.bitwiseAND((1 << 32) - 1)
    day = F.date_from_unix_date(F.shiftright(packed, 32).cast("int"))
    booked = F.when(low != 0, F.date_from_unix_date((low - _OFFSET).cast("int")))
    return day, booked


def overdue_appointments(visits: DataFrame, as_of: dt.date, grace_days: int = 28) -> DataFrame:
    """Patients whose last booked appointment at a site is overdue by more than ``grace_days``.

    One hash aggregation per (patient, site) finds the latest visit and,
    among that day's rows, the latest booked date.
    """
    last = (visits.where(F.col(PATIENT).isNotNull() & F.col(SITE).isNotNull()
                         & (F.col("encounter_date") <= F.lit(as_of)))
            .groupBy(PATIENT, SITE)
            .agg(F.max(_pack_dates("encounter_date", "next_visit_date")).alias("_last")))
    last_visit, booked = _unpack_dates(F.col("_last"))
    return (last.select(PATIENT, SITE, last_visit.alias("last_visit"), booked.alias("next_visit_date"))
            .withColumn("days_overdue", days_between(F.lit(as_of), "next_visit_date"))
            .where(F.col("next_visit_date").isNotNull() & (F.col("days_overdue") > grace_days)))
