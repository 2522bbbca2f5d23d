"""Column expressions on small made-up values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.functions.dates import age_band, utc_date, whole_years
from carelake.functions.ids import valid_id_text

D = dt.date


@pytest.mark.parametrize("birth,on,years,band", [
    (D(2000, 2, 29), D(2015, 2, 28), 14, "<15"),
    (D(2000, 2, 29), D(2015, 3, 1), 15, "15-24"),
    (D(2000, 1, 1), D(2024, 12, 31), 24, "15-24"),
    (D(1999, 12, 31), D(2024, 12, 31), 25, "25-49"),
    (D(1975, 1, 1), D(2024, 12, 31), 49, "25-49"),
    (D(1974, 12, 31), D(2024, 12, 31), 50, "50+"),
    (D(2025, 6, 1), D(2024, 12, 31), -1, "<15"),
    (None, D(2024, 12, 31), None, None),
])
def test_whole_years_and_band(spark, birth, on, years, band):
    df = spark.createDataFrame([(birth, on)], "birth date, on date")
    row = df.select(whole_years("birth", "on").alias("y"), age_band(whole_years("birth", "on")).alias("b")).first()
    assert (row.y, row.b) == (years, band)


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert df.select(utc_date("ts")).first()[0] == utc_date_expected(df, spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def utc_date_expected(df, spark):
    micros = df.select(F.unix_micros("ts")).first()[0]
    return dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)


@pytest.mark.parametrize("text,valid", [
    ("123", True), (" 123 ", True), ("0009223372036854775807", True), ("9223372036854775808", False),
    ("123.0", False), ("NA", False), ("", False), ("-5", False), ("\t7", False), ("١٢", False),
])
def test_valid_id_text(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(valid_id_text("t")).first()[0] is valid
