"""Compare a Spark result with rows from DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_con, sql: str, limit_report: int = 5):
    got = normalise(spark_df.collect())
    want = normalise(duck_con.execute(sql).fetchall())
    if got != want:
        extra = list((got - want).items())[:limit_report]
        missing = list((want - got).items())[:limit_report]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} rows, duckdb {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")
