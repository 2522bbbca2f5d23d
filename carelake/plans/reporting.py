"""Report jobs over a data folder: sample reports, per-site files, merging and publishing.

Each job takes ``(spark, root)``. Reports run for all sites in one plan; the
site is a column, and files are split per site only when they are written.
The ``*_SQL`` constants state the results in DuckDB SQL for an independent check.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from carelake.functions.dates import parse_period
from carelake.operators import reports as Rp
from carelake.operators.history import compare_runs
from carelake.plans.staging import (STAGING_ENCOUNTERS, STAGING_REGISTRATIONS, refresh_staging,
                                    register_staging_specs)
from carelake.session import scratch_path
from carelake.sinks.report_files import read_bundle, read_csv_by_site, write_bundle, write_csv_by_site
from carelake.sinks.pull_store import counted
from carelake.sinks.run_archive import Publication, RunArchive
from carelake.sources import report_lines as L
from carelake.sources.tables import read_table

log = logging.getLogger(__name__)

PERIOD_START, PERIOD_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
RUN_DATE = dt.date(2025, 1, 15)
EARLIER_RUN_DATE = dt.date(2025, 1, 14)
REPORT_NAMES = ("REPORT_1", "REPORT_2", "REPORT_3", "REPORT_4")
SAMPLE_REPORTS = ("REPORT_1", "REPORT_2")

REPORT_FILE_SCHEMA = StructType([
    StructField("facility", StringType()), StructField("indicator", StringType()),
    StructField("gender", StringType()), StructField("age_band", StringType()),
    StructField("patients", LongType()),
])


# -- sample reports ----------------------------------------------------------

def report_new_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Patients registered in 2024 per site, gender and age band."""
    return Rp.new_registrations_report(read_table(spark, root, "registrations"),
                                       read_table(spark, root, "facilities"), PERIOD_START, PERIOD_END)


NEW_REGISTRATIONS_SQL = """
SELECT f.facility, c.site_id, 'TX_NEW' AS indicator, c.gender, c.age_band, c.patients
FROM (
  SELECT site_id, gender,
         CASE WHEN age IS NULL THEN NULL WHEN age < 15 THEN '<15' WHEN age < 25 THEN '15-24'
              WHEN age < 50 THEN '25-49' ELSE '50+' END AS age_band,
         count(DISTINCT patient_id) AS patients
  FROM (
    SELECT site_id, gender, patient_id,
           2024 - year(birth_date)
             - CASE WHEN 12 < month(birth_date) OR (12 = month(birth_date) AND 31 < day(birth_date))
                    THEN 1 ELSE 0 END AS age
    FROM registrations
    WHERE patient_id IS NOT NULL AND enrolled_on BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') r
  GROUP BY 1, 2, 3) c
JOIN facilities f ON f.site_id = c.site_id"""
REPORT_NEW_REGISTRATIONS_SQL = NEW_REGISTRATIONS_SQL


def report_patients_seen(spark: SparkSession, root: str) -> DataFrame:
    """Patients with a visit in 2024 per site and gender."""
    return Rp.patients_seen_report(read_table(spark, root, "encounters"),
                                   read_table(spark, root, "facilities"), PERIOD_START, PERIOD_END)


PATIENTS_SEEN_SQL = """
SELECT f.facility, c.site_id, 'TX_ACTIVE' AS indicator, c.gender, 'all' AS age_band, c.patients
FROM (SELECT site_id, gender, count(DISTINCT patient_id) AS patients
      FROM encounters
      WHERE patient_id IS NOT NULL AND encounter_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      GROUP BY 1, 2) c
JOIN facilities f ON f.site_id = c.site_id"""
REPORT_PATIENTS_SEEN_SQL = PATIENTS_SEEN_SQL

def report_lost_to_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """Patients per site lost to follow-up during 2024 (booked appointment missed by over 28 days)."""
    return Rp.lost_to_follow_up_report(read_table(spark, root, "encounters"),
                                       read_table(spark, root, "facilities"), PERIOD_START, PERIOD_END)


REPORT_LOST_TO_FOLLOW_UP_SQL = """
WITH v AS (SELECT * FROM encounters
           WHERE patient_id IS NOT NULL AND site_id IS NOT NULL AND encounter_date <= DATE '2024-12-31'),
     last AS (SELECT patient_id, site_id, max(encounter_date) AS last_visit FROM v GROUP BY 1, 2),
     booked AS (SELECT l.patient_id, l.site_id, max(v.next_visit_date) AS booked
                FROM last l JOIN v ON v.patient_id = l.patient_id AND v.site_id = l.site_id
                                  AND v.encounter_date = l.last_visit
                GROUP BY 1, 2),
     lost AS (SELECT site_id, count(*) AS patients FROM booked
              WHERE booked IS NOT NULL AND DATE '2024-12-31' - booked > 28
                AND booked + INTERVAL 29 DAY >= DATE '2024-01-01'
              GROUP BY site_id)
SELECT f.facility, l.site_id, 'TX_LOST' AS indicator, 'all' AS gender, 'all' AS age_band, l.patients
FROM lost l JOIN facilities f ON f.site_id = l.site_id"""


def report_returned_to_care(spark: SparkSession, root: str) -> DataFrame:
    """Patients per site who came back in 2024 after missing a booked appointment by over 28 days."""
    return Rp.returned_to_care_report(read_table(spark, root, "encounters"),
                                      read_table(spark, root, "facilities"), PERIOD_START, PERIOD_END)


REPORT_RETURNED_TO_CARE_SQL = """
WITH days AS (SELECT patient_id, site_id, encounter_date, max(next_visit_date) AS booked
              FROM encounters
              WHERE patient_id IS NOT NULL AND site_id IS NOT NULL AND encounter_date <= DATE '2024-12-31'
              GROUP BY 1, 2, 3),
     prev AS (SELECT *, lag(booked) OVER (PARTITION BY patient_id, site_id ORDER BY encounter_date) AS prev_booked
              FROM days),
     back AS (SELECT site_id, count(DISTINCT patient_id) AS patients FROM prev
              WHERE encounter_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
                AND prev_booked IS NOT NULL AND encounter_date - prev_booked > 28
              GROUP BY site_id)
SELECT f.facility, b.site_id, 'TX_RETURN' AS indicator, 'all' AS gender, 'all' AS age_band, b.patients
FROM back b JOIN facilities f ON f.site_id = b.site_id"""

def report_viral_suppression(spark: SparkSession, root: str) -> DataFrame:
    """Patients per site whose latest 2024 viral load is under 1000 copies/ml."""
    return Rp.viral_suppression_report(read_table(spark, root, "encounters"),
                                       read_table(spark, root, "facilities"), PERIOD_START, PERIOD_END)


REPORT_VIRAL_SUPPRESSION_SQL = """
WITH r AS (SELECT * FROM encounters
           WHERE patient_id IS NOT NULL AND site_id IS NOT NULL AND viral_load IS NOT NULL AND viral_load >= 0
             AND encounter_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
     last_day AS (SELECT patient_id, site_id, max(encounter_date) AS d FROM r GROUP BY 1, 2),
     latest AS (SELECT l.patient_id, l.site_id, max(r.viral_load) AS v
                FROM last_day l JOIN r ON r.patient_id = l.patient_id AND r.site_id = l.site_id
                                      AND r.encounter_date = l.d
                GROUP BY 1, 2),
     s AS (SELECT site_id, count(*) AS patients FROM latest WHERE v < 1000 GROUP BY site_id)
SELECT f.facility, s.site_id, 'TX_PVLS' AS indicator, 'all' AS gender, 'all' AS age_band, s.patients
FROM s JOIN facilities f ON f.site_id = s.site_id"""

COMPLETE = ("facility IS NOT NULL AND site_id IS NOT NULL AND indicator IS NOT NULL "
            "AND gender IS NOT NULL AND age_band IS NOT NULL AND patients IS NOT NULL")


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """The new-registrations report without rows holding a NULL."""
    return Rp.drop_incomplete_rows(report_new_registrations(spark, root))


DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM ({NEW_REGISTRATIONS_SQL}) r WHERE {COMPLETE}"


def name_columns(spark: SparkSession, root: str) -> DataFrame:
    """The new-registrations report with its columns named c1..c6 by position."""
    return Rp.name_columns(report_new_registrations(spark, root), [f"c{i}" for i in range(1, 7)])


NAME_COLUMNS_SQL = f"""
SELECT facility AS c1, site_id AS c2, indicator AS c3, gender AS c4, age_band AS c5, patients AS c6
FROM ({NEW_REGISTRATIONS_SQL}) r"""


def parameterised_query(spark: SparkSession, root: str) -> DataFrame:
    """The new-registrations report for the busiest site, values bound as typed parameters."""
    from carelake.plans.visits import busiest_site

    registrations = read_table(spark, root, "registrations")
    params = {"site_id": busiest_site(registrations), "start": PERIOD_START, "end": PERIOD_END}
    return Rp.run_parameterised(spark, Rp.NEW_REGISTRATIONS_FOR_SITE_SQL, params,
                                {"registrations": registrations,
                                 "facilities": read_table(spark, root, "facilities")})


PARAMETERISED_QUERY_SQL = f"""
SELECT * FROM ({NEW_REGISTRATIONS_SQL}) r
WHERE site_id = (SELECT site_id FROM registrations WHERE site_id IS NOT NULL
                 GROUP BY site_id ORDER BY count(*) DESC, site_id LIMIT 1)"""


# -- per-site files, bundles and labels -----------------------------------------

def sample_reports(spark: SparkSession, registrations: DataFrame, visits: DataFrame, sites: DataFrame,
                   start: dt.date, end: dt.date) -> DataFrame:
    """Both sample reports as one frame tagged with the report name, incomplete rows dropped."""
    first = Rp.new_registrations_report(registrations, sites, start, end)
    second = Rp.patients_seen_report(visits, sites, start, end)
    tagged = (first.select(F.lit("REPORT_1").alias("report"), "*")
              .unionByName(second.select(F.lit("REPORT_2").alias("report"), "*")))
    return Rp.drop_incomplete_rows(tagged)


SITE_REPORTS_SQL = f"""
SELECT 'REPORT_1' AS report, * FROM ({NEW_REGISTRATIONS_SQL}) a WHERE {COMPLETE}
UNION ALL
SELECT 'REPORT_2' AS report, * FROM ({PATIENTS_SEEN_SQL}) b WHERE {COMPLETE}"""


def write_site_reports(spark: SparkSession, rows: DataFrame, path: str,
                       empty_text_as_null: bool = False, read_back: bool = True) -> DataFrame | None:
    """Write one CSV file per report and site under ``path``; read the files back unless told not to."""
    file_rows = rows.select("facility", "indicator", "gender", "age_band", "patients", "report", "site_id")
    write_csv_by_site(file_rows, path, ("report", "site_id"))
    if not read_back:
        return None
    schema = StructType(REPORT_FILE_SCHEMA.fields + [StructField("report", StringType()),
                                                     StructField("site_id", IntegerType())])
    back = read_csv_by_site(spark, path, schema, empty_text_as_null=empty_text_as_null)
    return back.select("report", "facility", "site_id", "indicator", "gender", "age_band", "patients")


def run_site_reports(spark: SparkSession, root: str, start: dt.date, end: dt.date, out: str,
                     read_back: bool = True) -> DataFrame | None:
    """Refresh staging, run every report over all listed sites, write per-site CSV files."""
    start, end = parse_period(start, end)
    sites = read_table(spark, root, "facilities").select("site_id", "facility")
    refresh_staging(spark, register_staging_specs(spark, root), sites.select("site_id").distinct(), start, end)
    rows = sample_reports(spark, spark.table(STAGING_REGISTRATIONS), spark.table(STAGING_ENCOUNTERS),
                          sites, start, end)
    return write_site_reports(spark, rows, out, read_back=read_back)


def site_reports(spark: SparkSession, root: str) -> DataFrame:
    """All sample reports for 2024, one CSV file per report and site, read back."""
    return run_site_reports(spark, root, PERIOD_START, PERIOD_END, scratch_path(spark, "site_reports"))


def area_reports(spark: SparkSession, root: str) -> DataFrame:
    """The figures of all sample reports for 2024 per district, zone and for the whole country."""
    sites = read_table(spark, root, "facilities")
    rows = sample_reports(spark, read_table(spark, root, "registrations"), read_table(spark, root, "encounters"),
                          sites, PERIOD_START, PERIOD_END)
    return Rp.area_totals(rows, sites)


AREA_REPORTS_SQL = f"""
WITH r AS (SELECT s.*, f.zone, f.district FROM ({SITE_REPORTS_SQL}) s JOIN facilities f ON f.site_id = s.site_id),
     areas AS (SELECT 'district' AS level, zone, district, * EXCLUDE (zone, district) FROM r
               UNION ALL SELECT 'zone', zone, NULL, * EXCLUDE (zone, district) FROM r
               UNION ALL SELECT 'country', NULL, NULL, * EXCLUDE (zone, district) FROM r)
SELECT level, zone, district, report, indicator, gender, age_band, count(DISTINCT site_id) AS sites,
       sum(patients) AS patients
FROM areas GROUP BY level, zone, district, report, indicator, gender, age_band"""


def csv_per_site(spark: SparkSession, root: str) -> DataFrame:
    """The complete new-registrations rows written as one CSV per site and read back."""
    rows = drop_incomplete_rows(spark, root)
    out = scratch_path(spark, "csv_per_site")
    write_csv_by_site(rows.select("facility", "indicator", "gender", "age_band", "patients", "site_id"), out)
    schema = StructType(REPORT_FILE_SCHEMA.fields + [StructField("site_id", IntegerType())])
    back = read_csv_by_site(spark, out, schema)
    return back.select("facility", "site_id", "indicator", "gender", "age_band", "patients")


CSV_PER_SITE_SQL = DROP_INCOMPLETE_ROWS_SQL


def report_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Both sample reports delivered under one root, each under its name, read back."""
    rows = sample_reports(spark, read_table(spark, root, "registrations"), read_table(spark, root, "encounters"),
                          read_table(spark, root, "facilities"), PERIOD_START, PERIOD_END)
    bundle = scratch_path(spark, "report_bundle")
    write_bundle(spark, {name: rows.where(F.col("report") == name).drop("report") for name in SAMPLE_REPORTS},
                 bundle)
    return read_bundle(spark, bundle)


REPORT_BUNDLE_SQL = SITE_REPORTS_SQL


def run_labels(spark: SparkSession, root: str) -> DataFrame:
    """Report name, site, run date, file label and row count for each report file of a run."""
    rows = sample_reports(spark, read_table(spark, root, "registrations"), read_table(spark, root, "encounters"),
                          read_table(spark, root, "facilities"), PERIOD_START, PERIOD_END)
    return Rp.run_labels(rows, RUN_DATE)


RUN_LABELS_SQL = f"""
SELECT report, site_id, DATE '2025-01-15' AS run_date,
       report || '_' || CAST(site_id AS VARCHAR) || '.results.csv' AS file_label, count(*) AS rows
FROM ({SITE_REPORTS_SQL}) s GROUP BY report, site_id"""


# -- stored report files ------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_files")


def report_prefix_select(spark: SparkSession, root: str) -> DataFrame:
    """The lines of REPORT_1's files, chosen by the 'REPORT_1_' file-name prefix."""
    selected = L.select_report_files(_lines(spark, root), "REPORT_1")
    if not selected.limit(1).collect():
        log.info("no files found for report REPORT_1")
    return selected


REPORT_PREFIX_SELECT_SQL = "SELECT * FROM report_files WHERE starts_with(file_name, 'REPORT_1_')"


def header_mismatch_files(spark: SparkSession, root: str) -> DataFrame:
    """Report files whose header differs from the expected one."""
    return L.header_mismatch_files(_lines(spark, root))


HEADER_MISMATCH_FILES_SQL = r"""
SELECT file_id, any_value(report) AS report, any_value(file_name) AS file_name,
       max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\r$', '') END) AS header,
       count(*) FILTER (WHERE line_no <> 1) AS data_lines
FROM report_files GROUP BY file_id
HAVING max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\r$', '') END)
       IS DISTINCT FROM 'facility,site_id,indicator,gender,age_band,patients'"""


def report_csv_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every report file as six text columns, by its file's header."""
    return L.parse_report_files(_lines(spark, root))


# Lines split into unquoted fields by DuckDB's own regular expressions.
PARSED_LINES_CTE = r"""
fields AS (
  SELECT file_id, line_no, report, line_id, file_name, regexp_replace(line, '\r$', '') AS text,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''),
                                           ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
           lambda f: CASE WHEN f = '' THEN NULL
                     WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                       THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                     ELSE f END) AS vals
  FROM report_files),
headers AS (SELECT file_id, vals AS names FROM fields WHERE line_no = 1),
parsed AS (
  SELECT d.file_id, d.line_no, d.report,
         list_extract(d.vals, list_position(h.names, 'facility')) AS facility,
         list_extract(d.vals, list_position(h.names, 'site_id')) AS site_id,
         list_extract(d.vals, list_position(h.names, 'indicator')) AS indicator,
         list_extract(d.vals, list_position(h.names, 'gender')) AS gender,
         list_extract(d.vals, list_position(h.names, 'age_band')) AS age_band,
         list_extract(d.vals, list_position(h.names, 'patients')) AS patients
  FROM fields d LEFT JOIN headers h USING (file_id) WHERE d.line_no <> 1)"""

REPORT_CSV_PARSE_SQL = f"WITH {PARSED_LINES_CTE}\nSELECT * FROM parsed"


def drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed report lines without header lines or rows lacking a facility name."""
    return L.drop_header_rows(L.parse_report_files(_lines(spark, root)))


DROP_HEADER_ROWS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT * FROM parsed WHERE facility IS NOT NULL AND NOT contains(facility, 'facility')"""


def amalgamate_reports(spark: SparkSession, root: str) -> DataFrame:
    """All lines of REPORT_1's files as one CSV table, as a plain concatenation reads."""
    return L.amalgamate(_lines(spark, root), "REPORT_1")


AMALGAMATE_REPORTS_SQL = f"""WITH {PARSED_LINES_CTE},
chosen AS (SELECT * FROM fields WHERE starts_with(file_name, 'REPORT_1_')),
header_line AS (SELECT min(line_id) AS id FROM chosen
                WHERE text = 'facility,site_id,indicator,gender,age_band,patients')
SELECT vals[1] AS facility, vals[2] AS site_id, vals[3] AS indicator, vals[4] AS gender,
       vals[5] AS age_band, vals[6] AS patients
FROM chosen WHERE line_id IS DISTINCT FROM (SELECT id FROM header_line)"""


def merged_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored report files of REPORT_1..4 merged per report (files with a bad header left out)."""
    rows, _ = L.merge_reports(_lines(spark, root), REPORT_NAMES)
    return rows


MERGED_REPORTS_CTE = f"""{PARSED_LINES_CTE},
named AS (
  SELECT f.*, r.name AS merged_report
  FROM fields f JOIN (VALUES ('REPORT_1'), ('REPORT_2'), ('REPORT_3'), ('REPORT_4')) r(name)
    ON starts_with(f.file_name, r.name || '_')),
good_files AS (SELECT file_id FROM named WHERE line_no = 1
               AND text = 'facility,site_id,indicator,gender,age_band,patients'),
merged AS (
  SELECT n.merged_report AS report, p.facility, p.site_id, p.indicator, p.gender, p.age_band, p.patients
  FROM named n JOIN parsed p ON p.file_id = n.file_id AND p.line_no = n.line_no
  WHERE n.file_id IN (SELECT file_id FROM good_files)
    AND p.facility IS NOT NULL AND NOT contains(p.facility, 'facility'))"""


def consolidate(spark: SparkSession, lines: DataFrame, archive: RunArchive, publication: Publication,
                run_date: dt.date, reports=REPORT_NAMES, rejects_path: str | None = None) -> DataFrame:
    """Merge each report's files, archive them under ``run_date`` and publish them.

    Files with an unexpected header are left out and listed in
    ``rejects_path`` (when given; a folder that does not exist yet). The
    previous publication stays in the archive under its own date and is
    replaced only once the merge is stored.
    """
    rows, bad = L.merge_reports(lines, reports)
    if rejects_path:
        observed, observation = counted(bad)
        observed.write.mode("errorifexists").parquet(rejects_path)
        log.info("left out %s report files with an unexpected header", observation.get["rows"])
    archive.write_run(rows, run_date)
    publication.publish(archive, run_date)
    return publication.read()


def consolidate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored report files per report and deliver them together, published."""
    base = scratch_path(spark, "consolidate_reports")
    out = consolidate(spark, _lines(spark, root), RunArchive(spark, f"{base}/archive"),
                      Publication(spark, f"{base}/published"), RUN_DATE, rejects_path=f"{base}/rejected_files")
    return out.select("report", *L.REPORT_COLUMNS)


CONSOLIDATE_REPORTS_SQL = f"WITH {MERGED_REPORTS_CTE}\nSELECT * FROM merged"


def merge_report_folder(spark: SparkSession, folder: str, reports=REPORT_NAMES) -> tuple[DataFrame, DataFrame, list[str]]:
    """Merge the report CSV files of a folder: (rows, rejected files with their header, reports without files)."""
    files = L.read_report_files(spark, folder, reports)
    present = {r["report"] for r in files.select("report").distinct().collect()}  # no more than ``reports``
    rows, rejected = L.merge_files(files)
    missing = [r for r in reports if r not in present]
    if missing:
        log.warning("no files in %s for: %s", folder, ", ".join(missing))
    return rows, rejected, missing


def run_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the merged reports under 2025-01-14, then twice under 2025-01-15; read the archive."""
    rows = merged_reports(spark, root)
    archive = RunArchive(spark, scratch_path(spark, "run_archive"))
    archive.write_run(rows, EARLIER_RUN_DATE)
    archive.write_run(rows, RUN_DATE)
    archive.write_run(rows.where(F.col("report") != "REPORT_4"), RUN_DATE)
    return archive.read().select("run_date", "report", *L.REPORT_COLUMNS)


RUN_ARCHIVE_SQL = f"""WITH {MERGED_REPORTS_CTE}
SELECT DATE '2025-01-14' AS run_date, * FROM merged
UNION ALL
SELECT DATE '2025-01-15' AS run_date, * FROM merged WHERE report <> 'REPORT_4'"""


def run_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the 2025-01-15 run over a publication holding 2025-01-14; read what is published."""
    rows = merged_reports(spark, root)
    base = scratch_path(spark, "run_publish")
    archive = RunArchive(spark, f"{base}/archive")
    publication = Publication(spark, f"{base}/published")
    archive.write_run(rows, EARLIER_RUN_DATE)
    publication.publish(archive, EARLIER_RUN_DATE)
    archive.write_run(rows, RUN_DATE)
    archive.write_run(rows.where(F.col("report") != "REPORT_4"), RUN_DATE)
    publication.publish(archive, RUN_DATE)
    return publication.read().select("report", *L.REPORT_COLUMNS)


RUN_PUBLISH_SQL = f"""WITH {MERGED_REPORTS_CTE}
SELECT * FROM merged WHERE report <> 'REPORT_4'"""


VIRAL_LOAD_TESTED_REPORT = """
SELECT f.facility, f.site_id, 'VL_TESTED', v.gender, 'all', v.patients
FROM {facilities} f
JOIN (SELECT site_id, gender, count(DISTINCT patient_id) AS patients FROM {encounters}
      WHERE patient_id IS NOT NULL AND viral_load IS NOT NULL AND encounter_date BETWEEN :start AND :end
      GROUP BY site_id, gender) v ON v.site_id = f.site_id"""

NOT_VISITED_REPORT = """
SELECT f.facility, f.site_id, 'NO_VISIT', r.gender, 'all', r.patients
FROM {facilities} f
JOIN (SELECT site_id, gender, count(DISTINCT patient_id) AS patients FROM {registrations} p
      WHERE patient_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM {encounters} e
        WHERE e.patient_id = p.patient_id AND e.site_id = p.site_id AND e.encounter_date BETWEEN :start AND :end)
      GROUP BY site_id, gender) r ON r.site_id = f.site_id"""


def run_sql_reports(spark: SparkSession, reports: dict[str, str], tables: dict[str, DataFrame], start: dt.date,
                    end: dt.date, out: str, site_list: str = "facilities") -> tuple[DataFrame, dict[str, str]]:
    """Run any named report queries over all sites, writing one CSV file per report and site below ``out``.

    A query reads tables as ``{name}`` and the period as ``:start`` and ``:end``, and
    returns the six report columns by position. A query for one site has ``:site_id`` in the site's
    place; it runs for every site of the table ``site_list`` at once. Rows holding a NULL are dropped. Returns the
    rows of all reports, and the error of each report that failed; the others still run.
    """
    start, end = parse_period(start, end)
    rows = spark.createDataFrame([], "report string, facility string, site_id int, indicator string, "
                                     "gender string, age_band string, patients bigint")
    errors = {}
    for name, text in reports.items():
        try:
            text = Rp.for_every_site(text, site_list)
            found = Rp.name_columns(Rp.run_parameterised(spark, text, {"start": start, "end": end}, tables), L.REPORT_COLUMNS)
            complete = Rp.drop_incomplete_rows(found).withColumn("report", F.lit(name))
            rows = rows.unionByName(write_site_reports(spark, complete, f"{out}/{name}"))
        except Exception as exc:  # one report's failure must not stop the others
            log.error("report %s failed: %s", name, exc)
            errors[name] = f"{type(exc).__name__}: {exc}"
    return rows, errors


def run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Archive the sample reports of 2023 and of 2024 and compare them figure by figure."""
    archive = RunArchive(spark, scratch_path(spark, "run_comparison"))
    tables = [read_table(spark, root, name) for name in ("registrations", "encounters", "facilities")]
    runs = []
    for year in (2023, 2024):
        rows = sample_reports(spark, *tables, dt.date(year, 1, 1), dt.date(year, 12, 31))
        archive.write_run(rows, dt.date(year + 1, 1, 15))
        runs.append(archive.read(dt.date(year + 1, 1, 15)))
    return compare_runs(*runs)


RUN_COMPARISON_SQL = f"""
SELECT report, site_id, gender, age_band, sum(b) AS patients_before, sum(a) AS patients_after,
       coalesce(sum(a), 0) - coalesce(sum(b), 0) AS difference
FROM (SELECT report, site_id, gender, age_band, patients AS b, NULL AS a FROM ({SITE_REPORTS_SQL.replace("2024", "2023")}) x
      UNION ALL
      SELECT report, site_id, gender, age_band, NULL, patients FROM ({SITE_REPORTS_SQL}) y) z
GROUP BY report, site_id, gender, age_band"""


# -- the nightly run ----------------------------------------------------------------------

def nightly_run(spark: SparkSession, root: str, base: str, run_date: dt.date,
                start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Refresh staging, write per-site report files, merge them, archive and publish the run.

    Site files are read back the way a default CSV reader does (empty text is
    NULL) and rows without a facility name or holding 'facility' are dropped,
    as the merged deliverable has always been. The publication changes only
    after the run is fully archived; until then the previous one stays.
    """
    started = time.monotonic()
    publication = Publication(spark, f"{base}/published")
    log.info("previous publication: %s", publication.run_date() or "none")
    site_files = f"{base}/site_files/run_date={run_date.isoformat()}/attempt={uuid.uuid4().hex[:12]}"
    run_site_reports(spark, root, start, end, site_files, read_back=False)
    schema = StructType([StructField(c, StringType()) for c in
                         ("facility", "indicator", "gender", "age_band", "patients", "report", "site_id")])
    merged = L.drop_header_rows(read_csv_by_site(spark, site_files, schema, empty_text_as_null=True))
    archive = RunArchive(spark, f"{base}/archive")
    archive.write_run(merged.select("report", *L.REPORT_COLUMNS), run_date)
    publication.publish(archive, run_date)
    log.info("report run %s finished in %.1f s", run_date, time.monotonic() - started)
    return publication.read(with_run_date=True).select("run_date", "report", *L.REPORT_COLUMNS)


def reporting_run(spark: SparkSession, root: str) -> DataFrame:
    """The nightly report run for 2024, published under run date 2025-01-15."""
    return nightly_run(spark, root, scratch_path(spark, "reporting_run"), RUN_DATE)


REPORTING_RUN_SQL = f"""
WITH rendered AS (
  SELECT report, nullif(facility, '') AS facility, CAST(site_id AS VARCHAR) AS site_id,
         nullif(indicator, '') AS indicator, nullif(gender, '') AS gender,
         nullif(age_band, '') AS age_band, CAST(patients AS VARCHAR) AS patients
  FROM ({SITE_REPORTS_SQL}) s)
SELECT DATE '2025-01-15' AS run_date, * FROM rendered
WHERE facility IS NOT NULL AND NOT contains(facility, 'facility')"""
