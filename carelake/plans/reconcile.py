"""Reconciliation jobs over the stored API answers and the register.

Each job takes ``(spark, root)``. The ``*_SQL`` constants state the results in
DuckDB SQL; they find ids by walking the parsed JSON tree, an independent
route from the regular expressions the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import reconcile as R
from carelake.sources.api import AttachColumns, GetPage, fetch_every_page
from carelake.sources.tables import read_table


def fetch_and_compare(requests: DataFrame, register: DataFrame, get_page: GetPage, path: str,
                      workers: int = 64, attach: AttachColumns | None = None) -> DataFrame:
    """Work through a request list: fetch all pages, store them in ``path``, then compare ids with the register.

    Returns one row per different request, failed ones included. Running it again with the
    same ``path`` only fetches pages that were not answered before.
    """
    answers = fetch_every_page(requests, get_page, path, workers, attach)
    wanted = requests.select(*R.REQUEST_KEYS).distinct()
    return R.request_outcomes(answers.join(wanted, list(R.REQUEST_KEYS), "left_semi"), register)


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def successful_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every stored answer, flagged ok for status 200."""
    return R.successful_responses(_answers(spark, root))


SUCCESSFUL_RESPONSES_SQL = """
SELECT response_id, site_id, indicator, start_date, end_date, page, status, status = 200 AS ok
FROM api_responses"""


def json_payload_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored body is one valid JSON document, and whether the answer is usable."""
    return R.json_payload_check(_answers(spark, root))


JSON_PAYLOAD_CHECK_SQL = """
SELECT response_id, status, coalesce(json_valid(body), false) AS valid_json,
       status = 200 AND coalesce(json_valid(body), false) AS usable
FROM api_responses"""


def extract_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patient ids in each usable answer."""
    return R.response_ids(_answers(spark, root)).select("response_id", "patient_id")


# Ids of usable answers: children of arrays whose children are all unsigned
# integers, plus bracketed digit lists inside string values.
FOUND_IDS_CTE = r"""
usable AS (
  SELECT * FROM api_responses WHERE status = 200 AND coalesce(json_valid(body), false)),
nodes AS (
  SELECT u.response_id, t.id AS node, t.parent, t.type, t.atom, t.value
  FROM usable u, json_tree(u.body) t),
int_arrays AS (
  SELECT a.response_id, a.node
  FROM nodes a JOIN nodes c ON c.response_id = a.response_id AND c.parent = a.node
  WHERE a.type = 'ARRAY'
  GROUP BY 1, 2 HAVING bool_and(c.type IN ('UBIGINT', 'DOUBLE') AND regexp_full_match(c.atom, '[0-9]+'))),
string_lists AS (
  SELECT response_id,
         unnest(list_transform(string_split(json_extract_string(value, '$'), '['), lambda x: string_split(x, ']'))) AS parts
  FROM nodes WHERE type = 'VARCHAR' AND contains(value, '[')),
string_ids AS (
  SELECT response_id, string_split_regex(parts[1], ',\s*') AS ids FROM string_lists WHERE len(parts) > 1),
numbers AS (
  SELECT c.response_id, CAST(c.atom AS VARCHAR) AS number
  FROM int_arrays a JOIN nodes c ON c.response_id = a.response_id AND c.parent = a.node
  UNION ALL
  SELECT response_id, unnest(ids)
  FROM string_ids WHERE len(list_filter(ids, lambda i: NOT regexp_full_match(i, '[0-9]+'))) = 0),
found AS (
  SELECT DISTINCT response_id, TRY_CAST(number AS BIGINT) AS patient_id
  FROM numbers WHERE TRY_CAST(number AS BIGINT) IS NOT NULL),
request_ids AS (
  SELECT DISTINCT u.site_id, u.indicator, u.start_date, u.end_date, f.patient_id
  FROM found f JOIN usable u USING (response_id)),
compared AS (
  SELECT DISTINCT site_id, indicator, start_date, end_date FROM usable),
held AS (
  SELECT DISTINCT c.site_id, c.indicator, c.start_date, c.end_date, CAST(g.patient_id AS BIGINT) AS patient_id
  FROM compared c JOIN registrations g ON g.site_id = c.site_id),
differences AS (
  SELECT *, 'missing_from_db' AS side FROM (SELECT * FROM request_ids EXCEPT SELECT * FROM held)
  UNION ALL
  SELECT *, 'missing_from_api' AS side FROM (SELECT * FROM held EXCEPT SELECT * FROM request_ids))"""

EXTRACT_IDS_SQL = f"WITH {FOUND_IDS_CTE}\nSELECT response_id, patient_id FROM found"


def long_id_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers that usable answers list as ids but that 64 bits can't hold, with their answer."""
    return R.long_numbers(_answers(spark, root)).select("response_id", "long_number")


LONG_ID_NUMBERS_SQL = f"""WITH {FOUND_IDS_CTE}
SELECT DISTINCT response_id, number AS long_number FROM numbers WHERE TRY_CAST(number AS BIGINT) IS NULL"""


def api_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids per request over all its usable pages and attempts."""
    return R.api_patient_ids(_answers(spark, root))


API_PATIENT_IDS_SQL = f"WITH {FOUND_IDS_CTE}\nSELECT * FROM request_ids"


def comparable_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests with at least one usable answer, even an empty one."""
    return R.comparable_requests(_answers(spark, root))


COMPARABLE_REQUESTS_SQL = """
SELECT site_id, indicator, start_date, end_date,
       count(*) FILTER (WHERE status = 200 AND coalesce(json_valid(body), false)) AS usable_answers,
       count(*) AS attempts
FROM api_responses GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (WHERE status = 200 AND coalesce(json_valid(body), false)) > 0"""


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests without a usable answer, with their latest status and error."""
    return R.failed_requests(_answers(spark, root))


FAILED_REQUESTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, indicator, start_date, end_date
                               ORDER BY fetched_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY site_id, indicator, start_date, end_date) AS attempts,
         count(*) FILTER (WHERE status = 200 AND coalesce(json_valid(body), false))
           OVER (PARTITION BY site_id, indicator, start_date, end_date) AS usable_answers
  FROM api_responses)
SELECT site_id, indicator, start_date, end_date, attempts, status AS last_status, error AS last_error
FROM ranked WHERE rn = 1 AND usable_answers = 0"""


def reconcile_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids on one side only, per compared request, with the side they are missing from."""
    return R.reconcile(R.checked_answers(_answers(spark, root)), read_table(spark, root, "registrations"))


RECONCILE_IDS_SQL = f"WITH {FOUND_IDS_CTE}\nSELECT * FROM differences"


def missing_from_db(spark: SparkSession, root: str) -> DataFrame:
    """Ids the API reports that the register does not hold for the site."""
    return R.missing_from_db(R.checked_answers(_answers(spark, root)), read_table(spark, root, "registrations"))


MISSING_FROM_DB_SQL = f"""WITH {FOUND_IDS_CTE}
SELECT site_id, indicator, start_date, end_date, patient_id FROM differences WHERE side = 'missing_from_db'"""


def missing_from_api(spark: SparkSession, root: str) -> DataFrame:
    """Ids the register holds for the site that the API does not report."""
    return R.missing_from_api(R.checked_answers(_answers(spark, root)), read_table(spark, root, "registrations"))


MISSING_FROM_API_SQL = f"""WITH {FOUND_IDS_CTE}
SELECT site_id, indicator, start_date, end_date, patient_id FROM differences WHERE side = 'missing_from_api'"""


def diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per compared request: ids on each side and how many are missing each way."""
    return R.diff_summary(R.checked_answers(_answers(spark, root)), read_table(spark, root, "registrations"))


DIFF_SUMMARY_SQL = f"""WITH {FOUND_IDS_CTE}
SELECT c.site_id, c.indicator, c.start_date, c.end_date,
       (SELECT count(*) FROM request_ids i WHERE i.site_id = c.site_id AND i.indicator = c.indicator
          AND i.start_date = c.start_date AND i.end_date = c.end_date) AS api_ids,
       (SELECT count(*) FROM (SELECT DISTINCT patient_id FROM registrations g WHERE g.site_id = c.site_id)) AS db_ids,
       (SELECT count(*) FROM differences d WHERE d.side = 'missing_from_db' AND d.site_id = c.site_id
          AND d.indicator = c.indicator AND d.start_date = c.start_date AND d.end_date = c.end_date) AS missing_from_db,
       (SELECT count(*) FROM differences d WHERE d.side = 'missing_from_api' AND d.site_id = c.site_id
          AND d.indicator = c.indicator AND d.start_date = c.start_date AND d.end_date = c.end_date) AS missing_from_api
FROM compared c"""


def mismatch_trace(spark: SparkSession, root: str) -> DataFrame:
    """Where else each id occurs that only the API or only the register lists."""
    return R.trace_mismatches(R.checked_answers(_answers(spark, root)), *[
        read_table(spark, root, name) for name in ("registrations", "encounters", "pull_history")])


MISMATCH_TRACE_SQL = rf"""WITH {FOUND_IDS_CTE},
visited AS (
  SELECT d.site_id, d.indicator, d.start_date, d.end_date, d.patient_id, count(DISTINCT e.row_id) AS visits
  FROM differences d JOIN encounters e ON e.site_id = d.site_id AND e.patient_id = d.patient_id
    AND e.encounter_date >= d.start_date AND e.encounter_date <= d.end_date
  GROUP BY ALL),
elsewhere AS (
  SELECT d.site_id, d.patient_id, count(DISTINCT g.site_id) AS sites
  FROM (SELECT DISTINCT site_id, patient_id FROM differences) d
  JOIN registrations g ON g.patient_id = d.patient_id AND g.site_id <> d.site_id
  GROUP BY ALL),
pulled AS (
  SELECT site_id, TRY_CAST(digits AS BIGINT) AS patient_id, max(pull_number) AS last_pull
  FROM (SELECT *, regexp_replace(trim(patient_id, ' '), '\.0+$', '') AS digits FROM pull_history)
  WHERE regexp_full_match(digits, '[0-9]+') GROUP BY ALL)
SELECT site_id, indicator, start_date, end_date, patient_id, side, coalesce(visits, 0) AS visits_in_period,
       coalesce(sites, 0) AS other_sites, last_pull
FROM differences LEFT JOIN visited USING (site_id, indicator, start_date, end_date, patient_id)
LEFT JOIN elsewhere USING (site_id, patient_id) LEFT JOIN pulled USING (site_id, patient_id)"""
