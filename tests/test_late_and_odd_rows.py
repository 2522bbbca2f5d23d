"""Rows that earlier lost data: late visits, far dates, new columns, line breaks, deep JSON. All made up."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.functions.ids import _is_json_document, json_id_texts, valid_id_text
from carelake.operators.clean import dedupe_by_key
from carelake.operators.visits import overdue_appointments
from carelake.plans.pulls import pull_tables
from carelake.sinks.pull_store import PullStore
from carelake.sinks.report_files import read_csv_by_site, write_csv_by_site
from carelake.sinks.run_archive import RunArchive
from carelake.streaming.encounter_pull import start_encounter_pull


def test_a_visit_ten_days_late_is_pulled_once(spark, tmp_path):
    schema = "row_id long, patient_id long, gender string, recorded_at timestamp"
    landing = f"{tmp_path}/landing"
    for rows in ([(1, 7, None, dt.datetime(2024, 5, 20))],
                 [(2, 8, "F", dt.datetime(2024, 5, 10)), (1, 7, None, dt.datetime(2024, 5, 20))]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        start_encounter_pull(spark, landing, spark.read.parquet(landing).schema, f"{tmp_path}/out",
                             f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(r.row_id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [1, 2]


def test_far_booking_is_not_overdue(spark):
    visits = spark.createDataFrame([(1, 5, dt.date(2024, 1, 2), dt.date(9999, 12, 31)),
                                    (2, 5, dt.date(2024, 1, 2), dt.date(2024, 2, 1))],
                                   "patient_id long, site_id int, encounter_date date, next_visit_date date")
    found = overdue_appointments(visits, dt.date(2024, 6, 1)).collect()
    assert [(r.patient_id, r.last_visit, r.next_visit_date, r.days_overdue) for r in found] == \
        [(2, dt.date(2024, 1, 2), dt.date(2024, 2, 1), 121)]


def test_json_of_any_length_and_depth():
    deep = "[" * 20_000 + '{"a[": "]"}' + "]" * 20_000
    assert _is_json_document("9" * 5000) and _is_json_document(deep)
    assert not _is_json_document(deep + "]") and not _is_json_document("[1] 2") and not _is_json_document("[01]")


@pytest.mark.parametrize("inner,valid", [
    ("1", True), ("", True), ('{"a": [], "b": {"c": null}}', True), ('"\\u00e9 \\" ]"', True), ("-0.5e+3 , true", True),
    ("1[2]", False), ("1,", False), ('{"a"}', False), ('{"a": 1,}', False), ("{1: 2}", False), ("'a'", False),
    ("01", False), ("1.", False), ("NaN", False), ('"a\nb"', False), ("}", False), ("[1 2]", False), ('"\\x"', False),
])
def test_deeply_nested_json_is_judged_in_one_pass(inner, valid):
    """The same verdict as for the plain text in two brackets, and soon."""
    assert _is_json_document(f"[[{inner}]]") is valid
    started = time.monotonic()
    assert _is_json_document("[" * 200_000 + inner + "]" * 200_000 + " \n") is valid
    assert time.monotonic() - started < 2


def test_ids_in_text(spark):
    row = spark.createDataFrame([('{"m": "of [1, 22] and [3,x] and [4 ,5] [] [6"}', "123\n")], "body string, id string")
    assert row.select(json_id_texts("body"), valid_id_text("id")).first()[:] == (["1", "22"], False)


def test_row_without_row_id_keeps_its_values(spark):
    rows = spark.createDataFrame([(None, 5, "F")], "row_id long, patient_id long, gender string")
    assert [tuple(r) for r in dedupe_by_key(rows, ["patient_id"], "row_id").collect()] == [(None, 5, "F")]


def test_later_column_is_read(spark, tmp_path):
    store = PullStore(spark, f"{tmp_path}/target")
    store.append(spark.createDataFrame([(1,)], "a int"))
    store.append(spark.createDataFrame([(2, "x")], "a int, b string"))
    assert sorted((r.a, r.b, r.pull_number) for r in store.read().collect()) == [(1, None, 1), (2, "x", 2)]


def test_numbered_report_names_stay_text(spark, tmp_path):
    archive = RunArchive(spark, f"{tmp_path}/archive")
    archive.write_run(spark.createDataFrame([("007", 1), ("010", 2)], "report string, n int"), dt.date(2024, 1, 1))
    assert {r.report for r in archive.read().collect()} == {"007", "010"}


def test_line_breaks_survive_report_files(spark, tmp_path):
    names = ["St\nAnne", "a\r\nb", 'q"u,o', " x "]
    rows = spark.createDataFrame([(n, 1) for n in names], "facility string, site_id int")
    write_csv_by_site(rows, f"{tmp_path}/csv")
    schema = StructType([StructField("facility", StringType()), rows.schema["site_id"]])
    assert sorted(r.facility for r in read_csv_by_site(spark, f"{tmp_path}/csv", schema).collect()) == sorted(names)


def test_a_target_that_cannot_be_opened_fails_alone(spark, tmp_path):
    source = spark.createDataFrame([(1, 2, 3)], "row_id long, patient_id long, site_id int")
    broken = lambda: PullStore.create_from(spark, f"{tmp_path}/a", source)  # it has no pull_number
    status = pull_tables(spark, [("bad", source, broken, ("row_id",)),
                                 ("good", source, PullStore(spark, f"{tmp_path}/b"), ("row_id",))])
    assert [(r.table_name, r.status, r.rows_written) for r in status.orderBy(F.col("table_name")).collect()] == \
        [("bad", "failed", 0), ("good", "ok", 1)]
