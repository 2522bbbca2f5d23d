"""Id extraction and reconciliation on small made-up API answers."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.operators import reconcile as R

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
FETCHED = dt.datetime(2024, 4, 1, 8, 0, 0)
SCHEMA = ("response_id bigint, site_id int, indicator string, start_date date, end_date date, "
          "page int, status int, body string, error string, fetched_at timestamp")


def answers(spark, rows):
    """Made-up stored answers: (response_id, site_id, status, body)."""
    return spark.createDataFrame(
        [(rid, site, "TX_NEW", D1, D2, 1, status, body, None if status == 200 else "err", FETCHED)
         for rid, site, status, body in rows], SCHEMA)


def ids_of(spark, body):
    out = R.response_ids(answers(spark, [(1, 5, 200, body)])).collect()
    return sorted(r.patient_id for r in out)


@pytest.mark.parametrize("body,expected", [
    ('{"a":[1,2],"b":{"c":[2,3]}}', [1, 2, 3]),
    ('{"a":[ 4 , 5 ]}', [4, 5]),
    ('[[6],[7,8]]', [6, 7, 8]),
    ('{"n":"see [13]"}', [13]),
    ('{"n":"lists [1, 2] and [3,4]"}', [1, 2, 3, 4]),
    ('{"a":[]}', []),
    ('{"a":["9"]}', []),
    ('{"a":[1.5]}', []),
    ('{"id":14}', []),
    ('{"a":[10,null]}', []),
    ('{"a":[-11,12]}', []),
    ('{"a":[1e3]}', []),
    ('{"a":[1, [2]]}', [2]),
    ('{"[15]": [16]}', [16]),
    ('{"a":[1,1,1]}', [1]),
    ('{"a":[1,2]} trailing', []),
    ('{"a":[1,2]', []),
    ('<html>[3]</html>', []),
    ('{"a":[99999999999999999999, 1]}', [1]),
    ('{"n":"see [99999999999999999999, 2]"}', [2]),
])
def test_extracted_ids(spark, body, expected):
    assert ids_of(spark, body) == expected


def test_long_numbers_are_reported_and_reject_nothing(spark):
    df = answers(spark, [(1, 5, 200, "[1, 99999999999999999999]"), (2, 5, 200, "[9223372036854775808]"),
                         (3, 5, 500, "[99999999999999999999]"), (4, 6, 200, "[2]")])
    assert sorted((r.response_id, r.long_number) for r in R.long_numbers(df).collect()) == \
        [(1, "99999999999999999999"), (2, "9223372036854775808")]
    assert {r.site_id: r.usable_answers for r in R.comparable_requests(df).collect()} == {5: 2, 6: 1}
    assert sorted((r.site_id, r.patient_id) for r in R.api_patient_ids(df).collect()) == [(5, 1), (6, 2)]


def test_fifty_thousand_ids(spark):
    body = '{"patients": [' + ", ".join(str(i) for i in range(1, 50_001)) + "]}"
    out = R.response_ids(answers(spark, [(1, 5, 200, body)]))
    assert out.count() == 50_000


def test_validity_flags(spark):
    df = answers(spark, [(1, 5, 200, '{"a": 1}'), (2, 5, 200, ''), (3, 5, 200, None),
                         (4, 5, 500, '{"a": 1}'), (5, 5, 200, ' [1] '), (6, 5, 200, 'NaN')])
    got = {r.response_id: (r.valid_json, r.usable) for r in R.json_payload_check(df).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (False, False),
                   4: (True, False), 5: (True, True), 6: (False, False)}


def register(spark, rows):
    return spark.createDataFrame(rows, "site_id int, patient_id bigint")


def test_reconcile_both_directions_and_gates(spark):
    api = answers(spark, [
        (1, 1, 200, "[1, 2, 3]"),
        (2, 2, 200, "[1, 2]"),
        (3, 3, 200, "{}"),
        (4, 4, 500, None),
    ])
    reg = register(spark, [(1, 2), (1, 3), (1, 3), (1, 4), (2, 2), (2, 1), (3, 1), (4, 1), (1, None)])
    got = sorted(((r.site_id, r.patient_id, r.side) for r in R.reconcile(api, reg).collect()), key=repr)
    assert got == sorted([
        (1, 1, "missing_from_db"), (1, 4, "missing_from_api"), (1, None, "missing_from_api"),
        (3, 1, "missing_from_api"),
    ], key=repr)
    summary = {r.site_id: (r.api_ids, r.db_ids, r.missing_from_db, r.missing_from_api)
               for r in R.diff_summary(api, reg).collect()}
    assert summary == {1: (3, 4, 1, 2), 2: (2, 2, 0, 0), 3: (0, 1, 0, 1)}
    for api_ids, db_ids, miss_db, miss_api in summary.values():
        assert api_ids - miss_db == db_ids - miss_api


def test_failed_request_takes_latest_answer(spark):
    rows = [(1, 7, 503, None), (2, 7, 401, None)]
    df = answers(spark, rows)
    failed = R.failed_requests(df).collect()
    assert len(failed) == 1 and failed[0].attempts == 2 and failed[0].last_status == 401


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    api=st.dictionaries(st.integers(1, 4), st.tuples(st.sampled_from([200, 200, 500]),
                                                       st.lists(st.integers(1, 8), max_size=6)), max_size=4),
    held=st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 8))), max_size=20),
)
def test_reconcile_matches_set_differences(spark, api, held):
    rows = [(site, site, status, json.dumps({"patients": ids}) if status == 200 else None)
            for site, (status, ids) in api.items()]
    answers_df = answers(spark, rows) if rows else spark.createDataFrame([], SCHEMA)
    reg = spark.createDataFrame(held, "site_id int, patient_id bigint") if held else \
        spark.createDataFrame([], "site_id int, patient_id bigint")
    got = sorted(((r.site_id, r.patient_id, r.side) for r in R.reconcile(answers_df, reg).collect()), key=repr)
    want = []
    for site, (status, ids) in api.items():
        if status != 200:
            continue
        api_ids, db_ids = set(ids), {p for s, p in held if s == site}
        want += [(site, p, "missing_from_db") for p in api_ids - db_ids]
        want += [(site, p, "missing_from_api") for p in db_ids - api_ids]
    assert got == sorted(want, key=repr)
    sides = {}
    for site, pid, side in got:
        sides.setdefault((site, pid), set()).add(side)
    assert all(len(s) == 1 for s in sides.values())  # the two differences are disjoint


def test_escaped_quotes_keep_string_lists_inside_their_string(spark):
    assert ids_of(spark, r'{"n": "a \"[5]\" b", "m": [6]}') == [5, 6]


def test_text_register_ids_compare_as_numbers(spark):
    api = answers(spark, [(1, 1, 200, "[1, 2, 3]")])
    reg = spark.createDataFrame([(1, "1"), (1, " 2"), (1, "NA"), (1, None), (1, "2.0")],
                                "site_id int, patient_id string")
    got = sorted(((r.patient_id, r.side) for r in R.reconcile(api, reg).collect()), key=repr)
    assert got == sorted([(3, "missing_from_db"), (None, "missing_from_api")], key=repr)


def test_request_outcomes(spark):
    """Made-up answers: site 1 in two pages, one at the second attempt; site 2 misses a page; site 3 fails."""
    rows = [(1, 1, 1, 200, "[1, 2]"), (2, 1, 2, 503, None), (3, 1, 2, 200, "[3]"), (4, 2, 1, 200, "[1]"),
            (5, 2, 2, 504, None), (6, 3, 1, 404, None), (7, 4, 1, 200, "{}"), (8, 5, 1, 200, "[1")]
    df = spark.createDataFrame([(i, site, "TX_NEW", D1, D2, page, status, body, None, FETCHED)
                                for i, site, page, status, body in rows], SCHEMA)
    reg = register(spark, [(1, 2), (1, 9), (1, None), (2, 1), (4, 7), (5, 1)])
    got = {r.site_id: tuple(r)[4:] for r in R.request_outcomes(df, reg).collect()}
    assert got == {1: (200, 2, 3, 2, 2), 2: (504, 1, None, None, None), 3: (404, 0, None, None, None),
                   4: (200, 1, 0, 0, 1), 5: (200, 0, None, None, None)}


def test_trace_counts_visits_sites_and_pulls_of_each_mismatch(spark, capsys):
    api = answers(spark, [(1, 1, 200, "[1, 9]"), (2, 2, 200, "[]")])
    reg = spark.createDataFrame([(1, 1), (1, 2), (1, None), (2, 2), (3, 9)], "site_id int, patient_id bigint")
    visits = spark.createDataFrame([(1, 1, 2, D1), (1, 1, 2, D1), (2, 1, 2, D1), (3, 1, 2, D2), (4, 1, 2, dt.date(2024, 4, 1)),
                                    (5, 1, None, D1)], "row_id bigint, site_id int, patient_id bigint, encounter_date date")
    target = spark.createDataFrame([(1, "2.0", 3), (1, " 2", 4), (2, "9", 5)], "site_id int, patient_id string, pull_number int")
    traced = R.trace_mismatches(api, reg, visits, target)
    got = {(r.site_id, r.patient_id, r.side): (r.visits_in_period, r.other_sites, r.last_pull) for r in traced.collect()}
    assert got == {(1, 9, "missing_from_db"): (0, 1, None), (1, 2, "missing_from_api"): (3, 1, 4),
                   (1, None, "missing_from_api"): (0, 0, None), (2, 2, "missing_from_api"): (0, 1, None)}
    capsys.readouterr()
    R.missing_from_api(api, reg).explain()
    assert "LeftAnti" not in capsys.readouterr().out  # pairs of requests and ids are not joined again


def test_long_id_lists_take_time_in_proportion(spark):
    ids_of(spark, "[1]")  # starts the workers
    start = time.monotonic()
    assert ids_of(spark, json.dumps({"patients": [*range(150_000), 7]})) == list(range(150_000))
    assert time.monotonic() - start < 20  # comparing each id with all others takes minutes
