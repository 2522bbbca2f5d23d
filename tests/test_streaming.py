"""Streaming jobs on small made-up visit files, including a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from carelake.streaming.daily_visits import read_daily_counts, start_daily_counts
from carelake.streaming.encounter_pull import start_encounter_pull

SCHEMA = ("row_id bigint, patient_id bigint, site_id int, gender string, encounter_date date, "
          "recorded_at timestamp")


def visit(row_id, patient, site, gender, day, recorded_day):
    return (row_id, patient, site, gender, dt.date(2024, 1, day), dt.datetime(2024, 1, recorded_day, 9))


def test_pull_survives_restart_without_loss_or_repeat(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, target, ckpt = f"{base}/landing", f"{base}/target", f"{base}/ckpt"
    first = [visit(1, 10, 5, None, 1, 1), visit(1, 10, 5, None, 1, 1), visit(2, None, 5, "F", 1, 2)]
    second = [visit(3, 11, None, "", 2, 3), visit(4, 12, 6, "M", 1, 20)]  # a visit recorded 19 days late
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    start_encounter_pull(spark, landing, schema, target, ckpt, files_per_batch=1).awaitTermination()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_encounter_pull(spark, landing, schema, target, ckpt, files_per_batch=1).awaitTermination()
    start_encounter_pull(spark, landing, schema, target, ckpt, files_per_batch=1).awaitTermination()
    got = sorted((r.row_id, r.patient_id, r.site_id, r.gender) for r in spark.read.parquet(target).collect())
    assert got == [(1, "10", 5, "Unknown"), (3, "11", None, ""), (4, "12", 6, "M")]


def test_daily_counts_update_late_rows_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, target, ckpt = f"{base}/landing", f"{base}/target", f"{base}/ckpt"
    first = [visit(1, 10, 5, "F", 1, 1), visit(1, 10, 5, "F", 1, 1), visit(2, 11, 5, "M", 1, 1),
             visit(3, None, None, "M", 1, 2)]
    second = [visit(4, 10, 5, "F", 1, 25), visit(5, 12, 5, "F", 1, 26), visit(2, 11, 5, "M", 1, 1)]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    start_daily_counts(spark, landing, schema, target, ckpt, files_per_batch=1).awaitTermination()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_daily_counts(spark, landing, schema, target, ckpt, files_per_batch=1).awaitTermination()
    got = sorted(((r.site_id, r.encounter_date.day, r.visits, r.patients)
                  for r in read_daily_counts(spark, target).collect()), key=repr)
    assert got == sorted([(5, 1, 4, 3), (None, 1, 1, 0)], key=repr)


def test_copy_arriving_in_a_later_batch_is_written_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, target, ckpt = f"{base}/landing", f"{base}/target", f"{base}/ckpt"
    original = [visit(7, 70, 5, "F", 3, 3)]
    resent = [visit(7, 70, 5, "F", 3, 3), visit(8, 71, 5, None, 3, 4)]  # made-up re-sent copy plus a new row
    spark.createDataFrame(original, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    start_encounter_pull(spark, landing, schema, target, ckpt).awaitTermination()
    spark.createDataFrame(resent, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_encounter_pull(spark, landing, schema, target, ckpt).awaitTermination()
    got = sorted((r.row_id, r.gender) for r in spark.read.parquet(target).collect())
    assert got == [(7, "F"), (8, "Unknown")]
