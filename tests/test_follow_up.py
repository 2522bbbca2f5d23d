"""Follow-up jobs and incremental pulls on small made-up rows with hand-written results."""

from __future__ import annotations

import datetime as dt

import pytest

from carelake.operators import follow_up as U
from carelake.operators import pulls as P
from carelake.operators import reports as Rp
from carelake.plans.pulls import pull_changes
from carelake.plans.reporting import PERIOD_END, PERIOD_START, VIRAL_LOAD_TESTED_REPORT, run_sql_reports
from carelake.session import scratch_path
from carelake.sinks.pull_store import PullStore
from carelake.sources.tables import read_table

REGISTER = "row_id bigint, patient_id bigint, site_id int, gender string, birth_date date, enrolled_on date, " \
           "art_number string, updated_at timestamp"
VISITS = "row_id bigint, patient_id bigint, site_id int, encounter_date date, recorded_at timestamp, " \
         "next_visit_date date, regimen string, viral_load bigint"


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(f"2024-{text}") if text else None


def visit(row_id, patient, date, booked=None, regimen=None, load=None, hour=8):
    return (row_id, patient, 5, day(date), dt.datetime(2024, 12, 1, hour), day(booked), regimen, load)


@pytest.fixture(scope="module")
def visits(spark):
    rows = [visit(1, 10, "01-10", "02-10", "R01", 900), visit(2, 10, "02-12", "03-10", "R02"),
            visit(3, 10, "02-12", None, "R01", hour=9), visit(4, 10, "04-08", "05-01", None, 0),
            visit(5, 10, "04-20"), visit(6, 10, "12-01", regimen="R01"), visit(7, None, "01-01"),
            visit(8, 11, "03-01", "03-05")]
    return spark.createDataFrame(rows + rows[:2], VISITS)


@pytest.fixture(scope="module")
def register(spark):
    day_0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(1, 10, 5, "F", None, day("02-20"), None, day_0), (2, 10, 5, None, None, day("03-02"), "A", day_0),
                                  (3, 12, 5, "M", None, day("01-05"), None, day_0), (4, 13, None, "M", None, day("01-05"), None, day_0),
                                  (5, None, 5, "M", None, day("01-05"), None, day_0)], REGISTER)


def test_line_list(register, visits):
    found = {r.patient_id: tuple(r)[2:] for r in U.patient_line_list(register, visits).collect()}
    assert found == {
        # The change to R02 and back on one day starts the current regimen anew that day.
        10: (day("02-20"), 6, day("12-01"), None, "R01", day("02-12"), 0, day("04-08")),
        11: (None, 1, day("03-01"), day("03-05"), None, None, None, None),
        12: (day("01-05"), 0, None, None, None, None, None, None)}


def test_episodes(visits):
    found = sorted(tuple(r) for r in U.treatment_episodes(visits).collect())
    # 29 days after the appointment of 10 March; the visit without an appointment interrupts nothing.
    assert found == [(10, 5, 1, day("01-10"), day("02-12"), 2, day("03-10"), 29),
                     (10, 5, 2, day("04-08"), day("12-01"), 3, None, None),
                     (11, 5, 1, day("03-01"), day("03-01"), 1, day("03-05"), None)]


def test_retention(register, visits):
    found = sorted(tuple(r) for r in U.cohort_retention(register, visits).collect())
    assert found == [(5, day("01-01"), 0, 2, 1, 0.5), (5, day("01-01"), 1, 2, 1, 0.5), (5, day("01-01"), 3, 2, 1, 0.5)]


def test_area_totals_keep_unlabelled_sites_apart(spark):
    rows = spark.createDataFrame([("R", "I", "F", None, s, n) for s, n in ((1, 2), (2, 3), (3, 5))],
                                 "report string, indicator string, gender string, age_band string, site_id int, patients bigint")
    sites = spark.createDataFrame([(1, "North", "Hill"), (2, "South", "Hill"), (3, None, None)],
                                  "site_id int, zone string, district string")
    found = {(r.level, r.zone, r.district): (r.sites, r.patients) for r in Rp.area_totals(rows, sites).collect()}
    assert found == {("district", "North", "Hill"): (1, 2), ("district", "South", "Hill"): (1, 3),
                     ("district", None, None): (1, 5), ("zone", "North", None): (1, 2), ("zone", "South", None): (1, 3),
                     ("zone", None, None): (1, 5), ("country", None, None): (3, 10)}


def test_incremental_pulls(spark, register):
    fields = "row_id", "patient_id", "site_id", "gender", "birth_date", "enrolled_on", "art_number", "updated_at"
    old = [(2, "10", 5, "Unknown", None, day("03-02"), "A", None, 3), (3, "12", 5, "F", None, day("01-05"), None, None, 3),
           (9, "99", None, "F", None, None, None, None, 3), (9, "98", 5, "F", None, None, None, None, 2)]
    target = spark.createDataFrame(old, REGISTER.replace("patient_id bigint", "patient_id string") + ", pull_number int")
    store = PullStore(spark, scratch_path(spark, "incremental"))

    def pull(rows):
        number = pull_changes(rows, target, store)
        return number, {(r.patient_id, r.site_id): r.change for r in store.read().where(f"pull_number = {number or 0}").collect()}

    assert pull(register) == (4, {("12", 5): "changed", ("13", None): "added", ("99", None): "removed"})
    assert pull(register) == (None, {})
    assert pull(register.where("row_id <> 4")) == (5, {("13", None): "removed"})
    assert pull(register) == (6, {("13", None): "added"})
    now = P.apply_changes(P.latest_snapshot(target), store.read())
    assert now.columns == list(fields)
    assert {(r.patient_id, r.site_id, r.gender) for r in now.collect()} == {
        ("10", 5, "Unknown"), ("12", 5, "M"), ("13", None, "M")}


def test_report_for_one_site_runs_for_all(spark, root):
    tables = {name: read_table(spark, root, name) for name in ("facilities", "encounters")}
    one_site = """SELECT f.facility, f.site_id, 'VL_TESTED', e.gender, 'all', count(DISTINCT e.patient_id)
                  FROM {facilities} f JOIN {encounters} e ON e.site_id = f.site_id
                  WHERE f.site_id = :site_id AND e.viral_load IS NOT NULL AND e.patient_id IS NOT NULL
                    AND e.encounter_date BETWEEN :start AND :end
                  GROUP BY f.facility, f.site_id, e.gender"""
    rows, errors = run_sql_reports(spark, {"A": one_site, "B": VIRAL_LOAD_TESTED_REPORT}, tables, PERIOD_START, PERIOD_END,
                                   scratch_path(spark, "one_site"))
    assert errors == {}
    by_report = {name: {tuple(r)[1:] for r in rows.where(f"report = '{name}'").collect()} for name in "AB"}
    assert by_report["A"] == by_report["B"] and len(by_report["A"]) > 100
