"""Visit and site jobs over a data folder; each takes ``(spark, root)``.

The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables, for an independent check in DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import visits as V
from carelake.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)
GRACE_DAYS = 28
LATE_AFTER_DAYS = 7


def encounter_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Visits with re-sent copies removed."""
    return V.encounter_dedupe(read_table(spark, root, "encounters"))


ENCOUNTER_DEDUPE_SQL = "SELECT DISTINCT * FROM encounters"


def restrict_to_sites(spark: SparkSession, root: str) -> DataFrame:
    """Visits at listed sites, in one pass over all sites."""
    return V.restrict_to_sites(read_table(spark, root, "encounters"), read_table(spark, root, "facilities"))


RESTRICT_TO_SITES_SQL = """
SELECT * FROM encounters WHERE site_id IN (SELECT site_id FROM facilities)"""


def site_monthly_visits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits and patients per site and month."""
    return V.site_monthly_visits(read_table(spark, root, "encounters"))


SITE_MONTHLY_VISITS_SQL = """
SELECT site_id, CAST(date_trunc('month', encounter_date) AS DATE) AS month,
       count(DISTINCT row_id) AS visits, count(DISTINCT patient_id) AS patients
FROM encounters GROUP BY 1, 2"""


def site_daily_visits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits and patients per site and day, as a batch job over all visits."""
    return V.site_daily_visits(read_table(spark, root, "encounters"))


SITE_DAILY_VISITS_SQL = """
SELECT site_id, encounter_date, count(DISTINCT row_id) AS visits, count(DISTINCT patient_id) AS patients
FROM encounters GROUP BY 1, 2"""


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patients per site (within a 1% relative standard error)."""
    return V.approx_distinct_patients(read_table(spark, root, "encounters"))


def late_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Per site, visits entered more than seven days after they happened."""
    return V.late_encounters(read_table(spark, root, "encounters"), LATE_AFTER_DAYS)


LATE_ENCOUNTERS_SQL = """
WITH v AS (SELECT DISTINCT row_id, site_id, encounter_date,
                  CAST(timezone('UTC', recorded_at) AS DATE) - encounter_date AS delay
           FROM encounters)
SELECT site_id, count(*) AS visits, count(*) FILTER (WHERE delay > 7) AS late_visits,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM v GROUP BY site_id"""


def implausible_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per site, visits whose recorded weight is an entry error (0 kg or less, over 300 kg)."""
    return V.implausible_weights(read_table(spark, root, "encounters"))


IMPLAUSIBLE_WEIGHTS_SQL = """
SELECT site_id, count(*) AS visits, min(weight_kg) AS lowest_kg, max(weight_kg) AS highest_kg
FROM (SELECT DISTINCT row_id, site_id, weight_kg FROM encounters
      WHERE weight_kg <= 0 OR weight_kg > 300) b
GROUP BY site_id"""


def unknown_site_rows(spark: SparkSession, root: str) -> DataFrame:
    """Register and visit rows whose site is not in the site list."""
    return V.unknown_site_rows(
        {"registrations": read_table(spark, root, "registrations"),
         "encounters": read_table(spark, root, "encounters")},
        read_table(spark, root, "facilities"))


UNKNOWN_SITE_ROWS_SQL = """
SELECT table_name, site_id, count(*) AS rows FROM (
  SELECT 'registrations' AS table_name, site_id FROM registrations
  UNION ALL SELECT 'encounters', site_id FROM encounters) t
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM facilities)
GROUP BY 1, 2"""


def site_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per listed site with its patients, visits and last visit."""
    return V.site_activity_summary(read_table(spark, root, "facilities"),
                                   read_table(spark, root, "registrations"),
                                   read_table(spark, root, "encounters"))


SITE_ACTIVITY_SUMMARY_SQL = """
SELECT f.site_id, f.facility,
       (SELECT count(DISTINCT patient_id) FROM registrations r WHERE r.site_id = f.site_id) AS registered,
       (SELECT count(DISTINCT patient_id) FROM encounters e WHERE e.site_id = f.site_id) AS seen,
       (SELECT count(DISTINCT row_id) FROM encounters e WHERE e.site_id = f.site_id) AS visits,
       (SELECT max(encounter_date) FROM encounters e WHERE e.site_id = f.site_id) AS last_visit
FROM facilities f"""


def overdue_appointments(spark: SparkSession, root: str) -> DataFrame:
    """Patients more than 28 days past their last booked appointment on 2024-12-31."""
    return V.overdue_appointments(read_table(spark, root, "encounters"), AS_OF, GRACE_DAYS)


OVERDUE_APPOINTMENTS_SQL = """
WITH v AS (SELECT * FROM encounters
           WHERE patient_id IS NOT NULL AND site_id IS NOT NULL AND encounter_date <= DATE '2024-12-31'),
     last AS (SELECT patient_id, site_id, max(encounter_date) AS last_visit FROM v GROUP BY 1, 2),
     booked AS (SELECT l.patient_id, l.site_id, l.last_visit, max(v.next_visit_date) AS next_visit_date
                FROM last l JOIN v ON v.patient_id = l.patient_id AND v.site_id = l.site_id
                                  AND v.encounter_date = l.last_visit
                GROUP BY 1, 2, 3)
SELECT patient_id, site_id, last_visit, next_visit_date,
       CAST(DATE '2024-12-31' - next_visit_date AS INTEGER) AS days_overdue
FROM booked
WHERE next_visit_date IS NOT NULL AND DATE '2024-12-31' - next_visit_date > 28"""


def distinct_sites(spark: SparkSession, root: str) -> DataFrame:
    """The sites that staging and reports run for: every listed site, active or not."""
    return read_table(spark, root, "facilities").select("site_id").distinct()


DISTINCT_SITES_SQL = "SELECT DISTINCT site_id FROM facilities"


def distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """The register as a set of (site, patient) pairs; a NULL id counts once per site."""
    return (read_table(spark, root, "registrations").where(F.col("site_id").isNotNull())
            .select("site_id", "patient_id").distinct())


DISTINCT_IDS_SQL = """
SELECT DISTINCT site_id, patient_id FROM registrations WHERE site_id IS NOT NULL"""


def busiest_site(registrations: DataFrame) -> int:
    """The site with the most register rows (smallest id on a tie), as a scalar."""
    row = (registrations.where(F.col("site_id").isNotNull()).groupBy("site_id").count()
           .orderBy(F.col("count").desc(), F.col("site_id")).first())
    if row is None:
        raise ValueError("the register holds no site")
    return int(row["site_id"])


def lookup_site_ids(spark: SparkSession, registrations: DataFrame, site_id: int) -> DataFrame:
    """The patient ids the register holds for one site; the site is a bound parameter."""
    return spark.sql("SELECT patient_id FROM {reg} WHERE site_id = :site",
                     args={"site": int(site_id)}, reg=registrations)


def site_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids of the busiest site, repeats and NULLs kept."""
    reg = read_table(spark, root, "registrations")
    return lookup_site_ids(spark, reg, busiest_site(reg))


BUSIEST_SITE_SQL = """
(SELECT site_id FROM registrations WHERE site_id IS NOT NULL
 GROUP BY site_id ORDER BY count(*) DESC, site_id LIMIT 1)"""

SITE_ID_LOOKUP_SQL = f"""
SELECT patient_id FROM registrations WHERE site_id = {BUSIEST_SITE_SQL}"""
