"""Jobs that follow patients over time; each takes ``(spark, root)``.

The ``*_SQL`` constants state the same results in plain SQL over views named after the
tables. They look at single visits, where the jobs work on days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import follow_up as U
from carelake.sources.tables import read_table


def patient_line_list(spark: SparkSession, root: str) -> DataFrame:
    """Every patient of every site with visits, appointment, regimen and viral load, for follow-up."""
    return U.patient_line_list(read_table(spark, root, "registrations"), read_table(spark, root, "encounters"))


PATIENT_LINE_LIST_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY patient_id, site_id
                                        ORDER BY encounter_date, recorded_at, row_id) AS place
           FROM (SELECT DISTINCT * FROM encounters) WHERE patient_id IS NOT NULL AND site_id IS NOT NULL),
     r AS (SELECT patient_id, site_id, min(enrolled_on) AS enrolled_on FROM registrations
           WHERE patient_id IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2),
     people AS (SELECT patient_id, site_id FROM v UNION SELECT patient_id, site_id FROM r),
     latest AS (SELECT patient_id, site_id, count(*) AS visits, max(encounter_date) AS last_visit,
                       max(place) FILTER (WHERE regimen IS NOT NULL) AS regimen_place,
                       max(place) FILTER (WHERE viral_load IS NOT NULL) AS load_place
                FROM v GROUP BY 1, 2),
     booked AS (SELECT v.patient_id, v.site_id, max(v.next_visit_date) AS next_visit_date
                FROM v JOIN latest l ON l.patient_id = v.patient_id AND l.site_id = v.site_id
                                    AND l.last_visit = v.encounter_date GROUP BY 1, 2),
     current AS (SELECT v.patient_id, v.site_id, v.regimen FROM v JOIN latest l
                 ON l.patient_id = v.patient_id AND l.site_id = v.site_id AND l.regimen_place = v.place),
     other AS (SELECT v.patient_id, v.site_id, max(v.place) AS place FROM v JOIN current c
               ON c.patient_id = v.patient_id AND c.site_id = v.site_id AND c.regimen <> v.regimen GROUP BY 1, 2),
     since AS (SELECT v.patient_id, v.site_id, min(v.encounter_date) AS regimen_since
               FROM v JOIN current c ON c.patient_id = v.patient_id AND c.site_id = v.site_id AND c.regimen = v.regimen
               LEFT JOIN other o ON o.patient_id = v.patient_id AND o.site_id = v.site_id
               WHERE v.place > coalesce(o.place, 0) GROUP BY 1, 2),
     loads AS (SELECT v.patient_id, v.site_id, v.viral_load, v.encounter_date AS viral_load_date FROM v JOIN latest l
               ON l.patient_id = v.patient_id AND l.site_id = v.site_id AND l.load_place = v.place)
SELECT patient_id, site_id, enrolled_on, coalesce(visits, 0) AS visits, last_visit, next_visit_date, regimen,
       regimen_since, viral_load, viral_load_date
FROM people LEFT JOIN r USING (patient_id, site_id) LEFT JOIN latest USING (patient_id, site_id)
LEFT JOIN booked USING (patient_id, site_id) LEFT JOIN current USING (patient_id, site_id)
LEFT JOIN since USING (patient_id, site_id) LEFT JOIN loads USING (patient_id, site_id)"""


def treatment_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's episodes of unbroken care; more than 28 days past an appointment break it."""
    return U.treatment_episodes(read_table(spark, root, "encounters"))


TREATMENT_EPISODES_SQL = """
WITH days AS (SELECT patient_id, site_id, encounter_date AS day, max(next_visit_date) AS booked FROM encounters
              WHERE patient_id IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2, 3),
     paired AS (SELECT *, lag(day) OVER p AS day_before, lag(booked) OVER p AS booked_before FROM days
                WINDOW p AS (PARTITION BY patient_id, site_id ORDER BY day)),
     starts AS (SELECT patient_id, site_id, day AS first_visit,
                       row_number() OVER p AS episode, lead(day) OVER p AS following
                FROM paired WHERE day_before IS NULL OR day - booked_before > 28
                WINDOW p AS (PARTITION BY patient_id, site_id ORDER BY day)),
     whole AS (SELECT s.patient_id, s.site_id, s.episode, s.first_visit, s.following, max(d.day) AS last_visit,
                      count(*) AS visit_days
               FROM starts s JOIN days d ON d.patient_id = s.patient_id AND d.site_id = s.site_id
                 AND d.day >= s.first_visit AND (s.following IS NULL OR d.day < s.following)
               GROUP BY 1, 2, 3, 4, 5)
SELECT w.patient_id, w.site_id, CAST(w.episode AS INTEGER) AS episode, w.first_visit, w.last_visit, w.visit_days,
       d.booked AS next_visit_date, CAST(w.following - d.booked AS INTEGER) AS days_missed
FROM whole w JOIN days d ON d.patient_id = w.patient_id AND d.site_id = w.site_id AND d.day = w.last_visit"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many patients enrolled at a site in the same quarter still come in each later quarter."""
    return U.cohort_retention(read_table(spark, root, "registrations"), read_table(spark, root, "encounters"))


COHORT_RETENTION_SQL = """
WITH r AS (SELECT patient_id, site_id, CAST(date_trunc('quarter', min(enrolled_on)) AS DATE) AS cohort
           FROM registrations WHERE patient_id IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2)
SELECT r.site_id, r.cohort, CAST(date_diff('quarter', r.cohort, e.encounter_date) AS INTEGER) AS quarters_since,
       any_value(c.cohort_patients) AS cohort_patients, count(DISTINCT r.patient_id) AS seen,
       count(DISTINCT r.patient_id) / any_value(c.cohort_patients) AS share
FROM r JOIN encounters e ON e.patient_id = r.patient_id AND e.site_id = r.site_id AND e.encounter_date >= r.cohort
JOIN (SELECT site_id, cohort, count(*) AS cohort_patients FROM r GROUP BY 1, 2) c
  ON c.site_id = r.site_id AND c.cohort = r.cohort
GROUP BY 1, 2, 3"""
