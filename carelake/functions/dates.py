"""Date expressions: ages, age bands, UTC calendar dates and report periods."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_years(birth: Column | str, on: Column | str) -> Column:
    """Whole years completed from ``birth`` to ``on`` (negative if born later)."""
    b, o = _col(birth), _col(on)
    not_yet = (F.month(o) < F.month(b)) | ((F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b)))
    return (F.year(o) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def age_band(age: Column) -> Column:
    """'<15', '15-24', '25-49' or '50+'; NULL for an unknown age."""
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 15, "<15")
            .when(age < 25, "15-24")
            .when(age < 50, "25-49")
            .otherwise("50+"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when ``later`` comes first)."""
    return F.datediff(_col(later), _col(earlier)).cast("int")


_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class PeriodError(ValueError):
    """Report period bounds that are not real dates in order."""


def parse_period(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Strictly parse ``YYYY-MM-DD`` bounds; the start may not follow the end.

    Runs on the driver before any table is touched, so a bad period changes
    nothing.
    """
    def parse(value, label):
        if isinstance(value, dt.date):
            return value
        if not isinstance(value, str) or not _DATE_TEXT.fullmatch(value):
            raise PeriodError(f"{label} {value!r} is not of the form YYYY-MM-DD")
        try:
            return dt.date.fromisoformat(value)
        except ValueError as exc:
            raise PeriodError(f"{label} {value!r} is not a real date") from exc

    first, last = parse(start, "start"), parse(end, "end")
    if first > last:
        raise PeriodError(f"start {first} is after end {last}")
    return first, last
