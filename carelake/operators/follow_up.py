"""Following patients over time: line lists, episodes of care and retention of cohorts.

A patient is a ``(patient_id, site_id)``, both known. Visits are first reduced to one row per
patient and day. What a window then sees of one patient can't outgrow the calendar, even if a
placeholder id holds a large share of all visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.dates import days_between
from carelake.operators.visits import PATIENT, SITE, encounter_dedupe

PATIENT_KEYS = (PATIENT, SITE)
VISIT_DAY = "encounter_date"


def _known_patients(df: DataFrame) -> DataFrame:
    return df.where(F.col(PATIENT).isNotNull() & F.col(SITE).isNotNull())


def _quarter_number(day: str) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def patient_line_list(registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """Every patient with last visit, next appointment, current regimen and latest viral load.

    Visits of one day are ordered by ``recorded_at``, then ``row_id``. A visit without a regimen or
    viral load hides no earlier one. ``regimen_since`` is the day of the patient's last change to
    the current regimen.
    """
    columns = ("row_id", *PATIENT_KEYS, VISIT_DAY, "recorded_at", "next_visit_date", "regimen", "viral_load")
    order = F.struct("recorded_at", "row_id")
    days = (encounter_dedupe(_known_patients(visits).select(*columns))
            .groupBy(*PATIENT_KEYS, VISIT_DAY)
            .agg(F.count(F.lit(1)).alias("_visits"), F.max("next_visit_date").alias("_next"),
                 F.max_by("regimen", F.when(F.col("regimen").isNotNull(), order)).alias("_regimen"),
                 (F.min("regimen") != F.max("regimen")).alias("_switched"),
                 F.max_by("viral_load", F.when(F.col("viral_load").isNotNull(), order)).alias("_viral_load")))
    before = Window.partitionBy(*PATIENT_KEYS).orderBy(VISIT_DAY).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last("_regimen", ignorenulls=True).over(before)
    # A day's last regimen began that day if another one was also given then, or if the last one before differs.
    began = F.col("_regimen").isNotNull() & (F.col("_switched") | ~F.col("_regimen").eqNullSafe(earlier))

    def day_of(value: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.col(VISIT_DAY))

    seen = (days.withColumn("_began", began).groupBy(*PATIENT_KEYS)
            .agg(F.sum("_visits").alias("visits"), F.max(VISIT_DAY).alias("last_visit"),
                 F.max_by("_next", VISIT_DAY).alias("next_visit_date"),
                 F.max_by("_regimen", day_of("_regimen")).alias("regimen"),
                 F.max(F.when(F.col("_began"), F.col(VISIT_DAY))).alias("regimen_since"),
                 F.max_by("_viral_load", day_of("_viral_load")).alias("viral_load"),
                 F.max(day_of("_viral_load")).alias("viral_load_date")))
    enrolled = _known_patients(registrations).groupBy(*PATIENT_KEYS).agg(F.min("enrolled_on").alias("enrolled_on"))
    return (enrolled.join(seen, list(PATIENT_KEYS), "full")
            .select(*PATIENT_KEYS, "enrolled_on", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                    "last_visit", "next_visit_date", "regimen", "regimen_since", "viral_load", "viral_load_date"))


def treatment_episodes(visits: DataFrame, grace_days: int = 28) -> DataFrame:
    """Each patient's runs of visits without an interruption, numbered in order of time.

    Care is interrupted where the next visit comes more than ``grace_days`` after the latest
    appointment given on the visit day before. ``days_missed`` counts from that appointment to the
    return; it is NULL for the latest episode. A day without an appointment interrupts nothing.
    """
    days = (_known_patients(visits).groupBy(*PATIENT_KEYS, VISIT_DAY)
            .agg(F.max("next_visit_date").alias("next_visit_date")))
    in_time = Window.partitionBy(*PATIENT_KEYS).orderBy(VISIT_DAY)
    late = days_between(F.lead(VISIT_DAY).over(in_time), "next_visit_date")
    ended = (days.withColumn("_missed", late)
             .withColumn("_missed", F.when(F.col("_missed") > grace_days, F.col("_missed"))))
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    return (ended.withColumn("episode", (F.count("_missed").over(earlier) + 1).cast("int"))
            .groupBy(*PATIENT_KEYS, "episode")
            .agg(F.min(VISIT_DAY).alias("first_visit"), F.max(VISIT_DAY).alias("last_visit"),
                 F.count(F.lit(1)).alias("visit_days"),
                 F.max_by("next_visit_date", VISIT_DAY).alias("next_visit_date"),
                 F.max("_missed").cast("int").alias("days_missed")))


def cohort_retention(registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """Per site and quarter of enrolment: how many patients had a visit in each quarter since.

    A patient joins the cohort of the earliest enrolment at the site. Visits in earlier quarters
    don't count. Quarters in which nobody of a cohort came have no row.
    """
    patients = (_known_patients(registrations).groupBy(*PATIENT_KEYS).agg(F.min("enrolled_on").alias("_enrolled"))
                .select(*PATIENT_KEYS, F.trunc("_enrolled", "quarter").alias("cohort"),
                        _quarter_number("_enrolled").alias("_first")))
    sizes = patients.groupBy(SITE, "cohort").agg(F.count(F.lit(1)).alias("cohort_patients"))
    quarters = _known_patients(visits).select(*PATIENT_KEYS, _quarter_number(VISIT_DAY).alias("_quarter")).distinct()
    seen = (quarters.join(patients, list(PATIENT_KEYS)).where(F.col("_quarter") >= F.col("_first"))
            .groupBy(SITE, "cohort", (F.col("_quarter") - F.col("_first")).alias("quarters_since"))
            .agg(F.count(F.lit(1)).alias("seen")))
    return (seen.join(sizes, [SITE, "cohort"])
            .select(SITE, "cohort", "quarters_since", "cohort_patients", "seen",
                    (F.col("seen") / F.col("cohort_patients")).alias("share")))
