"""Physical plans: filters reach the scan, scans read only needed columns, Python stays out of the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from carelake.plans import pulls, reconcile, reporting, visits


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_null_key_filter_is_pushed_into_the_scan(spark, root):
    text = plan_text(pulls.drop_null_keys(spark, root))
    assert re.search(r"PushedFilters: \[IsNotNull\(patient_id\)\]", text)


def test_monthly_counts_read_only_the_columns_they_need(spark, root):
    text = plan_text(visits.site_monthly_visits(spark, root))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == \
        ["encounter_date", "patient_id", "row_id", "site_id"]


def test_latest_snapshot_filters_on_a_literal(spark, root):
    text = plan_text(pulls.pull_latest_snapshot(spark, root))
    assert re.search(r"PushedFilters: \[IsNotNull\(pull_number\), EqualTo\(pull_number,\d+\)\]", text)


def test_reports_run_without_python(spark, root):
    for job in (reporting.report_new_registrations, reporting.report_patients_seen, visits.late_encounters,
                visits.overdue_appointments, reporting.report_csv_parse):
        text = plan_text(job(spark, root))
        assert "EvalPython" not in text and "SortAggregate" not in text, job.__name__


def test_only_the_json_check_runs_python(spark, root):
    text = plan_text(reconcile.json_payload_check(spark, root))
    assert len(re.findall(r"ArrowEvalPython \(\d+\)", text)) == 1
    assert "EvalPython" not in plan_text(reconcile.reconcile_ids(spark, root))  # answers checked once, upstream
