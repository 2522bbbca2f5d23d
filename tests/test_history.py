"""Versions over pulls, repaired ids and compared runs on small made-up rows."""

from __future__ import annotations

from carelake.operators import history as H
from carelake.plans.pulls import repair_target
from carelake.sinks.pull_store import PullStore


def test_a_version_that_comes_back_has_two_rows(spark):
    rows = [("1", "F", 1), ("1", "F", 1), ("1", "F", 3), ("1", "M", 5), ("1", "F", 7), (None, None, 3), (None, None, 5),
            ("9", "F", None)]
    found = H.registration_versions(spark.createDataFrame(rows, "patient_id string, gender string, pull_number int"),
                                    ("patient_id", "gender")).collect()
    assert {tuple(r) for r in found} == {("1", "F", 1, 3), ("1", "M", 5, 5), ("1", "F", 7, 7), (None, None, 3, 5)}
    assert len(found) == 4


def test_repair_keeps_numbers_and_sets_the_rest_aside(spark, tmp_path):
    ids = [" 123", "123.0", "0123", "NA", "", "-5", "12.5", "7\n", "9223372036854775808", None, "123 .0"]
    rows = spark.createDataFrame([(i, 4) for i in ids], "patient_id string, pull_number int")
    target = PullStore.create_from(spark, f"{tmp_path}/target", rows)
    found = [tuple(r) for r in repair_target(target, f"{tmp_path}/unusable").collect()]
    assert len(found) == 9 and set(found) == {("123", 4, False)} | {(i, 4, True) for i in ids[3:]}
    assert [tuple(r) for r in target.read().collect()] == [("123", 4)]
    assert target.next_pull_number() == 5
    again = repair_target(target, f"{tmp_path}/unusable_again")
    assert [tuple(r) for r in again.collect()] == [("123", 4, False)]


def test_compared_runs_list_figures_of_either(spark):
    schema = "report string, site_id int, gender string, age_band string, patients bigint"
    before = spark.createDataFrame([("A", 1, "F", "all", 3), ("A", 1, "", "all", 2)], schema)
    after = spark.createDataFrame([("A", 1, "F", "all", 3), ("A", 2, "F", "all", 4)], schema)
    assert {tuple(r) for r in H.compare_runs(before, after).collect()} == {
        ("A", 1, "F", "all", 3, 3, 0), ("A", 1, "", "all", 2, None, -2), ("A", 2, "F", "all", None, 4, 4)}
