"""Cleaning, pull numbering and the pull target, on small made-up rows."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.operators import clean as C
from carelake.operators import pulls as P
from carelake.sinks.pull_store import PullStore
from carelake.sources.tables import MissingColumnsError, require_columns

REG = "row_id bigint, patient_id bigint, site_id int, gender string"


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_cleaning_edge_cases(spark):
    df = spark.createDataFrame([
        (1, None, 1, "F"),
        (2, 1, 1, "F"), (3, 1, 1, None),
        (4, 1, 2, "F"),
        (5, 2, None, "M"), (6, 2, None, "M"),
        (7, 3, 1, None),
        (8, 4, 1, ""),
    ], REG)
    out = {(r.patient_id, r.site_id): r.gender for r in C.clean(df).collect()}
    assert set(out) == {("1", 1), ("1", 2), ("2", None), ("3", 1), ("4", 1)}
    assert out[("1", 1)] == "F"  # the lowest row_id survives
    assert out[("3", 1)] == "Unknown" and out[("4", 1)] == ""


def test_default_applies_after_dedupe(spark):
    df = spark.createDataFrame([(1, 9, 1, None), (2, 9, 1, "F")], REG)
    assert rows_of(C.clean(df), "gender") == [("Unknown",)]


def test_nan_id_in_float_column_is_dropped(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 1), (None, 1)], "patient_id double, site_id int")
    assert C.drop_null_keys(df).count() == 1


def test_fill_defaults_rejects_missing_column(spark):
    with pytest.raises(ValueError):
        C.fill_defaults(spark.createDataFrame([(1,)], "x int"), {"gender": "Unknown"})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.integers(1, 3)),
                          st.sampled_from([None, "F", "M", "", " f"])), max_size=25))
def test_dedupe_is_idempotent_and_leaves_unique_keys(spark, rows):
    df = spark.createDataFrame([(i, p, s, g) for i, (p, s, g) in enumerate(rows)], REG)
    once = C.dedupe_by_key(df, order_by="row_id")
    twice = C.dedupe_by_key(once, order_by="row_id")
    assert rows_of(once, *df.columns) == rows_of(twice, *df.columns)
    keys = [(r.patient_id, r.site_id) for r in once.collect()]
    assert len(keys) == len(set(keys)) == len({(p, s) for p, s, _ in rows})


@pytest.mark.parametrize("numbers,expected", [([], 1), ([None, None], 1), ([0, None], 1), ([3, 7, None], 8)])
def test_next_pull_number(spark, numbers, expected):
    df = spark.createDataFrame([(n,) for n in numbers], "pull_number int")
    assert P.next_pull_value(df) == expected


def test_target_without_counter_is_an_error(spark):
    with pytest.raises(ValueError):
        P.next_pull_number(spark.createDataFrame([(1,)], "x int"))


def test_pull_delta_with_one_pull_adds_everything(spark):
    df = spark.createDataFrame([("1", 5, 3), ("1", 5, 3), ("2", None, 3), ("9", 1, None)],
                               "patient_id string, site_id int, pull_number int")
    assert rows_of(P.pull_delta(df), "patient_id", "site_id", "change") == \
        sorted([("1", 5, "added"), ("2", None, "added")], key=repr)


def test_missing_target_starts_at_one_and_counts_up(spark):
    store = PullStore(spark, tempfile.mkdtemp(prefix="pulls-") + "/target")
    assert not store.exists() and store.next_pull_number() == 1
    snapshot = spark.createDataFrame([(1, "1", 1, "F")], "row_id bigint, patient_id string, site_id int, gender string")
    assert store.append(snapshot) == (1, 1)
    assert store.append(snapshot) == (2, 1)
    assert rows_of(store.read(), "pull_number") == [(1,), (2,)]


def test_a_stopped_load_is_invisible_and_its_number_is_reused(spark):
    store = PullStore(spark, tempfile.mkdtemp(prefix="pulls-") + "/target")
    snapshot = spark.createDataFrame([(1, "1", 1), (2, "2", 1)], "row_id bigint, patient_id string, site_id int")
    store.append(snapshot)
    # A load that fails in its last task, and what a lost Spark application may leave behind.
    broken = snapshot.unionByName(snapshot.withColumn("site_id", F.raise_error(F.lit("stopped")).cast("int")))
    with pytest.raises(Exception, match="stopped"):
        store.append(broken)
    snapshot.write.parquet(f"{store.path}/.spark-staging-lost/pull_number=2")
    assert store.read().count() == 2 and store.next_pull_number() == 2
    assert store.append(snapshot) == (2, 2)
    assert rows_of(store.read().groupBy("pull_number").count(), "pull_number", "count") == [(1, 2), (2, 2)]


def test_existing_rows_keep_their_numbers(spark):
    earlier = spark.createDataFrame([(1, "1", None), (2, "2", 4), (3, "3", 4)],
                                    "row_id bigint, patient_id string, pull_number int")
    store = PullStore.create_from(spark, tempfile.mkdtemp(prefix="pulls-") + "/target", earlier)
    assert store.next_pull_number() == 5
    assert rows_of(store.read(), "row_id", "pull_number") == [(1, None), (2, 4), (3, 4)]


def test_required_columns_are_named(spark):
    df = spark.createDataFrame([(1,)], "patient_id bigint")
    with pytest.raises(MissingColumnsError, match="site_id, gender"):
        require_columns(df, ["patient_id", "site_id", "gender"])


def test_next_pull_number_of_a_plain_target(spark):
    from carelake.sinks.pull_store import next_pull_number_at

    base = tempfile.mkdtemp(prefix="plain-")
    assert next_pull_number_at(spark, f"{base}/missing") == 1
    spark.createDataFrame([(1, 3), (2, None)], "row_id bigint, pull_number int").write.parquet(f"{base}/t")
    assert next_pull_number_at(spark, f"{base}/t") == 4
    spark.createDataFrame([(1,)], "row_id bigint").write.parquet(f"{base}/no_counter")
    with pytest.raises(ValueError):
        next_pull_number_at(spark, f"{base}/no_counter")


def test_an_empty_first_load_is_committed_with_no_rows(spark):
    store = PullStore(spark, tempfile.mkdtemp(prefix="pulls-") + "/target")
    empty = spark.createDataFrame([], "row_id bigint, patient_id string, site_id int")
    assert store.append(empty) == (1, 0)
    assert store.next_pull_number() == 2
    back = store.read()
    assert back.count() == 0 and back.columns == ["row_id", "patient_id", "site_id", "pull_number"]
