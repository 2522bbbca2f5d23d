"""Every job with a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from carelake.plans import follow_up, pulls, reconcile, reporting, staging, visits
from tests.rowcompare import assert_same_rows

CASES = [
    ("drop_null_keys", pulls.drop_null_keys, pulls.DROP_NULL_KEYS_SQL),
    ("fill_defaults", pulls.fill_defaults, pulls.FILL_DEFAULTS_SQL),
    ("cast_key", pulls.cast_key, pulls.CAST_KEY_SQL),
    ("dedupe_by_key", pulls.dedupe_by_key, pulls.DEDUPE_BY_KEY_SQL),
    ("next_pull_number", pulls.next_pull_number, pulls.NEXT_PULL_NUMBER_SQL),
    ("cleaning_rejects", pulls.cleaning_rejects, pulls.CLEANING_REJECTS_SQL),
    ("registration_conflicts", pulls.registration_conflicts, pulls.REGISTRATION_CONFLICTS_SQL),
    ("multi_site_patients", pulls.multi_site_patients, pulls.MULTI_SITE_PATIENTS_SQL),
    ("unparseable_ids", pulls.unparseable_ids, pulls.UNPARSEABLE_IDS_SQL),
    ("source_table_scan", pulls.source_table_scan, pulls.SOURCE_TABLE_SCAN_SQL),
    ("clean_and_stamp", pulls.clean_and_stamp, pulls.CLEAN_AND_STAMP_SQL),
    ("registrations_pull", pulls.registrations_pull, pulls.REGISTRATIONS_PULL_SQL),
    ("multi_table_pull", pulls.multi_table_pull, pulls.MULTI_TABLE_PULL_SQL),
    ("pull_latest_snapshot", pulls.pull_latest_snapshot, pulls.PULL_LATEST_SNAPSHOT_SQL),
    ("pull_counts", pulls.pull_counts, pulls.PULL_COUNTS_SQL),
    ("pull_delta", pulls.pull_delta, pulls.PULL_DELTA_SQL),
    ("encounter_dedupe", visits.encounter_dedupe, visits.ENCOUNTER_DEDUPE_SQL),
    ("restrict_to_sites", visits.restrict_to_sites, visits.RESTRICT_TO_SITES_SQL),
    ("site_monthly_visits", visits.site_monthly_visits, visits.SITE_MONTHLY_VISITS_SQL),
    ("late_encounters", visits.late_encounters, visits.LATE_ENCOUNTERS_SQL),
    ("unknown_site_rows", visits.unknown_site_rows, visits.UNKNOWN_SITE_ROWS_SQL),
    ("site_activity_summary", visits.site_activity_summary, visits.SITE_ACTIVITY_SUMMARY_SQL),
    ("overdue_appointments", visits.overdue_appointments, visits.OVERDUE_APPOINTMENTS_SQL),
    ("distinct_sites", visits.distinct_sites, visits.DISTINCT_SITES_SQL),
    ("distinct_ids", visits.distinct_ids, visits.DISTINCT_IDS_SQL),
    ("site_id_lookup", visits.site_id_lookup, visits.SITE_ID_LOOKUP_SQL),
    ("successful_responses", reconcile.successful_responses, reconcile.SUCCESSFUL_RESPONSES_SQL),
    ("json_payload_check", reconcile.json_payload_check, reconcile.JSON_PAYLOAD_CHECK_SQL),
    ("extract_ids", reconcile.extract_ids, reconcile.EXTRACT_IDS_SQL),
    ("long_id_numbers", reconcile.long_id_numbers, reconcile.LONG_ID_NUMBERS_SQL),
    ("api_patient_ids", reconcile.api_patient_ids, reconcile.API_PATIENT_IDS_SQL),
    ("comparable_requests", reconcile.comparable_requests, reconcile.COMPARABLE_REQUESTS_SQL),
    ("failed_requests", reconcile.failed_requests, reconcile.FAILED_REQUESTS_SQL),
    ("reconcile_ids", reconcile.reconcile_ids, reconcile.RECONCILE_IDS_SQL),
    ("missing_from_db", reconcile.missing_from_db, reconcile.MISSING_FROM_DB_SQL),
    ("missing_from_api", reconcile.missing_from_api, reconcile.MISSING_FROM_API_SQL),
    ("diff_summary", reconcile.diff_summary, reconcile.DIFF_SUMMARY_SQL),
    ("report_new_registrations", reporting.report_new_registrations, reporting.REPORT_NEW_REGISTRATIONS_SQL),
    ("report_patients_seen", reporting.report_patients_seen, reporting.REPORT_PATIENTS_SEEN_SQL),
    ("drop_incomplete_rows", reporting.drop_incomplete_rows, reporting.DROP_INCOMPLETE_ROWS_SQL),
    ("name_columns", reporting.name_columns, reporting.NAME_COLUMNS_SQL),
    ("parameterised_query", reporting.parameterised_query, reporting.PARAMETERISED_QUERY_SQL),
    ("site_reports", reporting.site_reports, reporting.SITE_REPORTS_SQL),
    ("csv_per_site", reporting.csv_per_site, reporting.CSV_PER_SITE_SQL),
    ("report_bundle", reporting.report_bundle, reporting.REPORT_BUNDLE_SQL),
    ("run_labels", reporting.run_labels, reporting.RUN_LABELS_SQL),
    ("report_prefix_select", reporting.report_prefix_select, reporting.REPORT_PREFIX_SELECT_SQL),
    ("header_mismatch_files", reporting.header_mismatch_files, reporting.HEADER_MISMATCH_FILES_SQL),
    ("report_csv_parse", reporting.report_csv_parse, reporting.REPORT_CSV_PARSE_SQL),
    ("drop_header_rows", reporting.drop_header_rows, reporting.DROP_HEADER_ROWS_SQL),
    ("amalgamate_reports", reporting.amalgamate_reports, reporting.AMALGAMATE_REPORTS_SQL),
    ("consolidate_reports", reporting.consolidate_reports, reporting.CONSOLIDATE_REPORTS_SQL),
    ("run_archive", reporting.run_archive, reporting.RUN_ARCHIVE_SQL),
    ("run_publish", reporting.run_publish, reporting.RUN_PUBLISH_SQL),
    ("reporting_run", reporting.reporting_run, reporting.REPORTING_RUN_SQL),
    ("staging_refresh", staging.staging_refresh, staging.STAGING_REFRESH_SQL),
    ("report_lost_to_follow_up", reporting.report_lost_to_follow_up, reporting.REPORT_LOST_TO_FOLLOW_UP_SQL),
    ("report_returned_to_care", reporting.report_returned_to_care, reporting.REPORT_RETURNED_TO_CARE_SQL),
    ("site_daily_visits", visits.site_daily_visits, visits.SITE_DAILY_VISITS_SQL),
    ("report_viral_suppression", reporting.report_viral_suppression, reporting.REPORT_VIRAL_SUPPRESSION_SQL),
    ("implausible_weights", visits.implausible_weights, visits.IMPLAUSIBLE_WEIGHTS_SQL),
    ("registration_versions", pulls.registration_versions, pulls.REGISTRATION_VERSIONS_SQL),
    ("target_repair", pulls.target_repair, pulls.TARGET_REPAIR_SQL),
    ("incremental_pull", pulls.incremental_pull, pulls.INCREMENTAL_PULL_SQL),
    ("patient_line_list", follow_up.patient_line_list, follow_up.PATIENT_LINE_LIST_SQL),
    ("treatment_episodes", follow_up.treatment_episodes, follow_up.TREATMENT_EPISODES_SQL),
    ("cohort_retention", follow_up.cohort_retention, follow_up.COHORT_RETENTION_SQL),
    ("mismatch_trace", reconcile.mismatch_trace, reconcile.MISMATCH_TRACE_SQL),
    ("area_reports", reporting.area_reports, reporting.AREA_REPORTS_SQL),
    ("run_comparison", reporting.run_comparison, reporting.RUN_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root, duck, name, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_root, odd_duck, name, job, sql):
    """The same comparison over tables full of NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd_root), odd_duck, sql)
