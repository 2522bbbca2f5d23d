"""Reports, report files, staging, archive and publication on small made-up rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from carelake.functions.dates import PeriodError, parse_period
from carelake.operators import reports as Rp
from carelake.plans.staging import StagingSpec, refresh_staging
from carelake.sinks.report_files import read_bundle, read_csv_by_site, write_bundle, write_csv_by_site
from carelake.sinks.run_archive import Publication, RunArchive, RunNotFound
from carelake.sources import report_lines as L

LINES = "line_id bigint, file_id bigint, report string, file_name string, line_no int, line string"
HEADER = L.EXPECTED_HEADER


def lines_df(spark, files):
    """Made-up report files: {file_id: (file_name, [lines])}."""
    rows, line_id = [], 0
    for file_id, (name, lines) in files.items():
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, file_id, name.split("_")[0] + "_" + name.split("_")[1], name, no, text))
    return spark.createDataFrame(rows, LINES)


def test_csv_lines_parse_by_header_name(spark):
    files = {
        1: ("REPORT_1_5.results.csv", [HEADER, '"St ""Anne"", East",5,TX_NEW,F,<15,3\r', ',5,TX_NEW,,50+,1']),
        2: ("REPORT_1_6.results.csv", ["site_id,facility,indicator,gender,age_band,patients", "6,Main facility,TX_NEW,M,15-24,2"]),
    }
    got = {r.file_id * 10 + r.line_no: tuple(r)[3:] for r in L.parse_report_files(lines_df(spark, files)).collect()}
    assert got == {
        12: ('St "Anne", East', "5", "TX_NEW", "F", "<15", "3"),
        13: (None, "5", "TX_NEW", None, "50+", "1"),
        22: ("Main facility", "6", "TX_NEW", "M", "15-24", "2"),
    }


def test_header_filter_modes(spark):
    df = spark.createDataFrame([("facility",), ("Main facility",), (None,), ("Facility Four",)], "facility string")
    contains = sorted(r.facility for r in L.drop_header_rows(df).collect())
    exact = sorted((r.facility for r in L.drop_header_rows(df, mode="exact").collect()), key=repr)
    assert contains == ["Facility Four"]
    assert exact == sorted(["Main facility", None, "Facility Four"], key=repr)


def test_prefix_does_not_catch_longer_names_and_merge_rejects_bad_headers(spark):
    files = {
        1: ("REPORT_1_5.results.csv", [HEADER, "A,5,TX,F,<15,1", HEADER]),
        2: ("REPORT_10_5.results.csv", [HEADER, "B,5,TX,F,<15,1"]),
        3: ("REPORT_1_6.results.csv", ["site_id,facility,indicator,gender,age_band,patients", "6,C,TX,M,<15,2"]),
    }
    lines = lines_df(spark, files)
    assert sorted(r.file_id for r in L.select_report_files(lines, "REPORT_1").collect()) == [1, 1, 1, 3, 3]
    rows, bad = L.merge_reports(lines, ["REPORT_1", "REPORT_10"])
    assert sorted((r.report, r.facility) for r in rows.collect()) == [("REPORT_1", "A"), ("REPORT_10", "B")]
    assert [r.file_id for r in bad.collect()] == [3]


def test_amalgamate_leaves_out_exactly_one_header(spark):
    files = {1: ("REPORT_1_5.results.csv", [HEADER, "A,5,TX,F,<15,1"]),
             2: ("REPORT_1_6.results.csv", [HEADER + "\r", "B,6,TX,M,<15,2"])}
    got = sorted(r.facility for r in L.amalgamate(lines_df(spark, files), "REPORT_1").collect())
    assert got == ["A", "B", "facility"]


REPORT_SCHEMA = StructType([
    StructField("facility", StringType()), StructField("indicator", StringType()),
    StructField("gender", StringType()), StructField("age_band", StringType()),
    StructField("patients", LongType()), StructField("site_id", IntegerType()),
])


def test_csv_per_site_round_trip_keeps_awkward_text(spark):
    rows = [  # made-up facility names chosen to stress CSV quoting
        ('St "Anne", East', "TX_NEW", "F", "<15", 3, 5),
        ("  Ndolo Dispensary  ", "TX_NEW", "", "50+", 1, 5),
        ("Café–Nord", "TX_NEW", " M", "15-24", 2, 7),
        ("", "TX_NEW", "F", "25-49", 4, 8),
    ]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    out = tempfile.mkdtemp(prefix="csv-") + "/reports"
    write_csv_by_site(df, out)
    back = read_csv_by_site(spark, out, REPORT_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert back.inputFiles() and len(back.inputFiles()) == 3  # one file per site


def test_bundle_keeps_each_report_and_its_columns(spark):
    root = tempfile.mkdtemp(prefix="bundle-")
    write_bundle(spark, {"A": spark.createDataFrame([(1, "x")], "k int, a string"),
                         "B": spark.createDataFrame([(2, 5)], "k int, b int")}, root)
    got = sorted((r.report, r.k, r.a, r.b) for r in read_bundle(spark, root).collect())
    assert got == [("A", 1, "x", None), ("B", 2, None, 5)]


def test_archive_rewrite_replaces_one_day_and_publish_needs_a_completed_run(spark):
    base = tempfile.mkdtemp(prefix="archive-")
    archive, publication = RunArchive(spark, f"{base}/archive"), Publication(spark, f"{base}/published")
    day1, day2 = dt.date(2025, 1, 14), dt.date(2025, 1, 15)
    rows = spark.createDataFrame([("REPORT_1", "a"), ("REPORT_4", "b")], "report string, v string")
    archive.write_run(rows, day1)
    archive.write_run(rows, day2)
    archive.write_run(rows.where("report <> 'REPORT_4'"), day2)
    got = sorted((r.run_date, r.report, r.v) for r in archive.read().collect())
    assert got == [(day1, "REPORT_1", "a"), (day1, "REPORT_4", "b"), (day2, "REPORT_1", "a")]
    publication.publish(archive, day1)
    with pytest.raises(RunNotFound):
        publication.publish(archive, dt.date(2025, 1, 16))
    assert sorted(r.v for r in publication.read().collect()) == ["a", "b"]
    publication.publish(archive, day2)
    assert [tuple(r) for r in publication.read().collect()] == [("REPORT_1", "a")]


def test_period_is_checked_before_staging_is_touched(spark):
    for start, end in [("2024-13-01", "2024-12-31"), ("2024-02-30", "2024-03-01"), ("2024/01/01", "2024-12-31"),
                       ("2024-12-31", "2024-01-01")]:
        with pytest.raises(PeriodError):
            parse_period(start, end)


def test_staging_refresh_twice_equals_once_and_skips_empty_site_lists(spark):
    location = tempfile.mkdtemp(prefix="staging-")
    src = spark.createDataFrame([(1, 5, dt.date(2024, 3, 1)), (2, 5, dt.date(2023, 3, 1)), (3, 9, dt.date(2024, 5, 1)),
                                 (4, None, dt.date(2024, 5, 1))], "row_id bigint, site_id int, day date")
    spec = [StagingSpec("staging_test_rows", src, "day")]
    sites = spark.createDataFrame([(5,), (6,)], "site_id int")
    for _ in range(2):
        status = refresh_staging(spark, spec, sites, "2024-01-01", "2024-12-31", location=location).collect()
        assert [(s.table_name, s.rows, s.sites) for s in status] == [("staging_test_rows", 1, 1)]
    none = refresh_staging(spark, spec, spark.createDataFrame([], "site_id int"), "2024-01-01", "2024-12-31",
                           location=location)
    assert none.count() == 0 and spark.table("staging_test_rows").count() == 1


def test_name_list_must_match_columns(spark):
    with pytest.raises(ValueError):
        Rp.name_columns(spark.createDataFrame([(1, 2)], "a int, b int"), ["x"])


def test_bound_parameters_are_data_only(spark):
    df = spark.createDataFrame([(1, "F"), (2, "M")], "patient_id bigint, gender string")
    hostile = "F' OR '1'='1"  # made-up input that would change pasted SQL
    got = Rp.run_parameterised(spark, "SELECT patient_id FROM {t} WHERE gender = :g", {"g": hostile}, {"t": df})
    assert got.count() == 0


def test_flat_folder_files_merge_like_stored_lines(spark):
    import os

    folder = tempfile.mkdtemp(prefix="flat-")
    files = {  # made-up report files as a report run leaves them in one folder
        "REPORT_1_5.results.csv": f"{HEADER}\nA,5,TX_NEW,F,<15,1\n",
        "REPORT_1_6.results.csv": f"{HEADER}\r\n,6,TX_NEW,M,<15,2\r\nMain facility,6,TX_NEW,F,<15,3\n",
        "REPORT_10_5.results.csv": f"{HEADER}\nB,5,TX_NEW,F,<15,1\n",
        "notes.txt": "not a report\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    lines = L.read_report_file_lines(spark, folder)
    assert lines.count() == 7
    rows, bad = L.merge_reports(lines, ["REPORT_1", "REPORT_2"])
    assert sorted((r.report, r.facility, r.site_id) for r in rows.collect()) == [("REPORT_1", "A", "5")]
    assert bad.count() == 0
    assert L.read_report_file_lines(spark, folder, "REPORT_3_*").count() == 0


def test_report_folder_with_line_breaks_bad_headers_and_merged_files(spark, tmp_path):
    from carelake.plans.reporting import merge_report_folder

    files = {  # made-up report files
        "REPORT_1_5.a.csv": f'{HEADER}\r\n"St\nAnne, ""N""",5,TX_NEW,F,<15,1\r\n"open,5,TX_NEW,F,<15,2\r\n',
        "REPORT_1_5.b.csv": f"{HEADER}\nA,5,TX_NEW,F,<15,1\nA,5,TX_NEW,F,<15,1\n\n{HEADER}",
        "REPORT_1_amalgamated.csv": f"{HEADER}\nmerged,5,TX_NEW,F,<15,9\n",
        "REPORT_2_5.csv": "site_id,facility,indicator,gender,age_band,patients\n5,A,TX_NEW,F,<15,1\n",
        "REPORT_2_6.csv": "\n",
        "report_3_5.csv": f"{HEADER}\nlower,5,TX_NEW,F,<15,1\n",
        "REPORT_10_5.csv": f"{HEADER}\nten,5,TX_NEW,F,<15,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    rows, rejected, missing = merge_report_folder(spark, str(tmp_path), ["REPORT_1", "REPORT_2", "REPORT_3"])
    assert sorted((r.report, r.facility, r.patients) for r in rows.collect()) == [
        ("REPORT_1", '"open', "2"), ("REPORT_1", "A", "1"), ("REPORT_1", "A", "1"), ("REPORT_1", 'St\nAnne, "N"', "1")]
    assert sorted((r.file_name, r.header) for r in rejected.collect()) == [
        ("REPORT_2_5.csv", "site_id,facility,indicator,gender,age_band,patients"), ("REPORT_2_6.csv", None)]
    assert missing == ["REPORT_3"]


def test_recreate_empties_a_staging_table(spark):
    from carelake.plans.staging import recreate_staging

    location = tempfile.mkdtemp(prefix="staging-")
    src = spark.createDataFrame([(1, 5, dt.date(2024, 3, 1))], "row_id bigint, site_id int, day date")
    spec = [StagingSpec("staging_recreated_rows", src, "day")]
    refresh_staging(spark, spec, spark.createDataFrame([(5,)], "site_id int"), "2024-01-01", "2024-12-31",
                    location=location)
    assert spark.table("staging_recreated_rows").count() == 1
    recreate_staging(spark, spec, location=location)
    assert spark.table("staging_recreated_rows").count() == 0
    assert spark.table("staging_recreated_rows").columns == ["row_id", "site_id", "day"]


def test_an_empty_rerun_replaces_its_day_with_nothing(spark):
    archive = RunArchive(spark, tempfile.mkdtemp(prefix="archive-") + "/archive")
    day1, day2 = dt.date(2025, 1, 14), dt.date(2025, 1, 15)
    rows = spark.createDataFrame([("REPORT_1", "a")], "report string, v string")
    archive.write_run(rows, day1)
    archive.write_run(rows, day2)
    archive.write_run(rows.where("false"), day2)
    assert [(r.run_date, r.v) for r in archive.read().collect()] == [(day1, "a")]


def test_publication_keeps_its_attempt_when_the_day_is_archived_again(spark):
    base = tempfile.mkdtemp(prefix="archive-")
    archive, publication = RunArchive(spark, f"{base}/archive"), Publication(spark, f"{base}/published")
    day = dt.date(2025, 1, 15)
    archive.write_run(spark.createDataFrame([("REPORT_1", "published")], "report string, v string"), day)
    publication.publish(archive, day)
    archive.write_run(spark.createDataFrame([("REPORT_1", "newer")], "report string, v string"), day)
    assert [r.v for r in publication.read().collect()] == ["published"]
    assert [r.v for r in archive.read().collect()] == ["newer"]


def test_nightly_rerun_on_the_same_day_replaces_only_that_day(spark, root):
    from carelake.plans.reporting import nightly_run

    base = tempfile.mkdtemp(prefix="nightly-")
    day1, day2 = dt.date(2025, 1, 14), dt.date(2025, 1, 15)
    rows = nightly_run(spark, root, base, day1).count()
    nightly_run(spark, root, base, day2)
    published = nightly_run(spark, root, base, day2)
    assert {r.run_date for r in published.select("run_date").distinct().collect()} == {day2}
    assert published.count() == rows
    per_day = {r.run_date: r["count"] for r in RunArchive(spark, f"{base}/archive").read().groupBy("run_date").count().collect()}
    assert per_day == {day1: rows, day2: rows}
