"""Site reports: six-column results computed for all sites in one plan.

A report returns ``facility, site_id, indicator, gender, age_band,
patients``. The site is a grouping column, so one plan covers every site;
per-site counting happens before the (small) site list is joined in for the
facility name.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import age_band, whole_years
from carelake.operators.visits import overdue_appointments

REPORT_COLUMNS = ("facility", "site_id", "indicator", "gender", "age_band", "patients")
SITE = "site_id"
PATIENT = "patient_id"


def _with_facility(counts: DataFrame, sites: DataFrame, indicator: str) -> DataFrame:
    """Attach the facility name; the inner join also drops sites missing from the list."""
    names = sites.select(SITE, "facility")
    return (counts.join(names, SITE, "inner")
            .select("facility", SITE, F.lit(indicator).alias("indicator"), "gender", "age_band", "patients"))


def new_registrations_report(registrations: DataFrame, sites: DataFrame, start: dt.date, end: dt.date,
                             indicator: str = "TX_NEW") -> DataFrame:
    """Patients registered in the period, per site, gender as stored, and age band at ``end``."""
    rows = registrations.where(F.col(PATIENT).isNotNull()
                               & F.col("enrolled_on").between(F.lit(start), F.lit(end)))
    band = age_band(whole_years("birth_date", F.lit(end)))
    counts = (rows.select(SITE, "gender", band.alias("age_band"), PATIENT)
              .groupBy(SITE, "gender", "age_band")
              .agg(F.countDistinct(PATIENT).alias("patients")))
    return _with_facility(counts, sites, indicator)


def patients_seen_report(visits: DataFrame, sites: DataFrame, start: dt.date, end: dt.date,
                         indicator: str = "TX_ACTIVE") -> DataFrame:
    """Patients with a visit in the period, per site and gender as stored on the visit."""
    rows = visits.where(F.col(PATIENT).isNotNull()
                        & F.col("encounter_date").between(F.lit(start), F.lit(end)))
    counts = (rows.groupBy(SITE, "gender")
              .agg(F.countDistinct(PATIENT).alias("patients"))
              .withColumn("age_band", F.lit("all")))
    return _with_facility(counts, sites, indicator)


def lost_to_follow_up_report(visits: DataFrame, sites: DataFrame, start: dt.date, end: dt.date,
                             grace_days: int = 28, indicator: str = "TX_LOST") -> DataFrame:
    """Patients per site whose last booked appointment (as of ``end``) lapsed during the period.

    A patient is lost when the booked date of their last visit up to ``end``
    is more than ``grace_days`` past on ``end`` but was not yet that far past
    on ``start``: they crossed the line within the period.
    """
    overdue = overdue_appointments(visits, end, grace_days)
    crossed = F.date_add(F.col("next_visit_date"), grace_days + 1) >= F.lit(start)
    counts = (overdue.where(crossed).groupBy(SITE).agg(F.count(F.lit(1)).alias("patients"))
              .withColumn("gender", F.lit("all")).withColumn("age_band", F.lit("all")))
    return _with_facility(counts, sites, indicator)


def returned_to_care_report(visits: DataFrame, sites: DataFrame, start: dt.date, end: dt.date,
                            grace_days: int = 28, indicator: str = "TX_RETURN") -> DataFrame:
    """Patients per site with a visit in the period that came more than ``grace_days``
    after the appointment booked at their previous visit day there.

    Visits are first reduced to one row per (patient, site, day) with that
    day's latest booked date; the previous day comes from a window per
    (patient, site), which holds one patient's history only.
    """
    days = (visits.where(F.col(PATIENT).isNotNull() & F.col(SITE).isNotNull()
                         & (F.col("encounter_date") <= F.lit(end)))
            .groupBy(PATIENT, SITE, "encounter_date")
            .agg(F.max("next_visit_date").alias("booked")))
    history = Window.partitionBy(PATIENT, SITE).orderBy("encounter_date")
    with_prev = days.withColumn("_prev_booked", F.lag("booked").over(history))
    returned = with_prev.where(F.col("encounter_date").between(F.lit(start), F.lit(end))
                               & F.col("_prev_booked").isNotNull()
                               & (F.datediff("encounter_date", "_prev_booked") > grace_days))
    counts = (returned.groupBy(SITE).agg(F.countDistinct(PATIENT).alias("patients"))
              .withColumn("gender", F.lit("all")).withColumn("age_band", F.lit("all")))
    return _with_facility(counts, sites, indicator)


SUPPRESSED_BELOW = 1000  # copies/ml: a viral load under this counts as suppressed


def viral_suppression_report(visits: DataFrame, sites: DataFrame, start: dt.date, end: dt.date,
                             indicator: str = "TX_PVLS") -> DataFrame:
    """Patients per site whose latest viral load result in the period is suppressed.

    The latest result is the one on the patient's last day with a result at
    that site; if that day holds several, the highest value counts. One hash
    aggregation per (patient, site) finds it: the day in the high bits of a
    packed number, and whether the value is too high in the lowest.
    """
    results = visits.where(F.col(PATIENT).isNotNull() & F.col(SITE).isNotNull()
                           & F.col("viral_load").isNotNull() & (F.col("viral_load") >= 0)
                           & F.col("encounter_date").between(F.lit(start), F.lit(end)))
    too_high = (F.col("viral_load") >= SUPPRESSED_BELOW).cast("bigint")
    packed = F.unix_date("encounter_date").cast("bigint") * 2 + too_high
    latest = (results.groupBy(PATIENT, SITE).agg(F.max(packed).alias("_latest"))
              .select(PATIENT, SITE, F.pmod("_latest", F.lit(2)).alias("_too_high")))
    counts = (latest.where(F.col("_too_high") == 0)
              .groupBy(SITE).agg(F.count(F.lit(1)).alias("patients"))
              .withColumn("gender", F.lit("all")).withColumn("age_band", F.lit("all")))
    return _with_facility(counts, sites, indicator)


def drop_incomplete_rows(rows: DataFrame) -> DataFrame:
    """Rows with no NULL cell; empty text is not NULL and stays."""
    cond = F.lit(True)
    for c in rows.columns:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def name_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the columns by position; the name list must match the column count."""
    names = list(names)
    if len(names) != len(rows.columns):
        raise ValueError(f"{len(names)} names given for {len(rows.columns)} columns")
    return rows.toDF(*names)


def run_labels(report_rows: DataFrame, run_date: dt.date) -> DataFrame:
    """One row per (report, site): run date, file label and row count."""
    return (report_rows.groupBy("report", SITE).agg(F.count(F.lit(1)).alias("rows"))
            .select("report", SITE, F.lit(run_date).alias("run_date"),
                    F.format_string("%s_%d.results.csv", F.col("report"), F.col(SITE)).alias("file_label"),
                    "rows"))


# The new-registrations report as parameterised Spark SQL. Values are bound
# with named markers (:site_id, :start, :end) and never pasted into the text;
# {registrations} and {facilities} are DataFrames passed as tables.
NEW_REGISTRATIONS_FOR_SITE_SQL = """
SELECT f.facility, c.site_id, 'TX_NEW' AS indicator, c.gender, c.age_band, c.patients
FROM (
  SELECT site_id, gender,
         CASE WHEN age IS NULL THEN NULL WHEN age < 15 THEN '<15' WHEN age < 25 THEN '15-24'
              WHEN age < 50 THEN '25-49' ELSE '50+' END AS age_band,
         count(DISTINCT patient_id) AS patients
  FROM (
    SELECT site_id, gender, patient_id,
           year(:end) - year(birth_date)
             - CASE WHEN month(:end) < month(birth_date)
                      OR (month(:end) = month(birth_date) AND day(:end) < day(birth_date))
                    THEN 1 ELSE 0 END AS age
    FROM {registrations}
    WHERE patient_id IS NOT NULL AND site_id = :site_id AND enrolled_on BETWEEN :start AND :end) r
  GROUP BY 1, 2, 3) c
JOIN {facilities} f ON f.site_id = c.site_id"""


def run_parameterised(spark: SparkSession, sql_text: str, params: dict, tables: dict[str, DataFrame]) -> DataFrame:
    """Run report SQL with typed parameters bound by name and DataFrames passed as tables."""
    return spark.sql(sql_text, args=params, **tables)


def for_every_site(text: str, site_list: str) -> str:
    """A query for one site, ``:site_id``, as one query over all sites of the table ``{site_list}``.

    Each site's id takes the parameter's place in a lateral subquery, which Spark turns into
    joins; no loop over sites is needed. A query without the parameter stays as it is.
    """
    one_site, places = re.subn(r":site_id\b", "_sites._site_id", text)
    if not places:
        return text
    return (f"SELECT _report.* FROM (SELECT DISTINCT site_id AS _site_id FROM {{{site_list}}}) _sites, "
            f"LATERAL ({one_site}) _report")


def area_totals(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Report rows of sites added up per district, per zone and for the whole country.

    Districts of the same name in different zones stay apart. Sites without a district or zone form an
    area of their own; ``level`` tells it from the totals, whose labels are NULL too.
    """
    figures = ["report", "indicator", "gender", "age_band"]
    labelled = rows.join(sites.select("site_id", "zone", "district"), "site_id", "left")
    levels = [[*figures, "zone", "district"], [*figures, "zone"], figures]
    # grouping_id has a bit for each column that a level leaves out, the district's lowest.
    level = F.when(F.grouping_id() == 0, "district").when(F.grouping_id() == 1, "zone").otherwise("country")
    totals = labelled.groupingSets([[F.col(c) for c in one] for one in levels], *figures, "zone", "district").agg(
        level.alias("level"), F.countDistinct("site_id").alias("sites"), F.sum("patients").alias("patients"))
    return totals.select("level", "zone", "district", *figures, "sites", "patients")
