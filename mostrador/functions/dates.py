"""Date expressions and filters for local timestamps.

Values are never converted to instants, so results do not depend on the session time zone. Filters
compare the raw column with literals, so predicate pushdown can skip Parquet row groups.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight on that day."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Return the start date of a timestamp's day, week (from Monday), month, quarter or year."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period grain {grain!r}")
    day = F.to_date(timestamp)
    return day if grain == "day" else F.trunc(day, grain)


def month_start(timestamp: Column | str) -> Column:
    return period_start(timestamp, "month").alias("month_start")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(F.to_date(timestamp)) + 1).alias("iso_weekday")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def is_before(timestamp: str, cutoff: date | datetime) -> Column:
    return F.col(timestamp) < local_timestamp_literal(cutoff)


def is_on_or_after(timestamp: str, cutoff: date | datetime) -> Column:
    return F.col(timestamp) >= local_timestamp_literal(cutoff)


def is_after_day(timestamp: str, day: date) -> Column:
    """Check whether the timestamp's date is after `day`."""
    return is_on_or_after(timestamp, day + timedelta(days=1))


def is_on_or_before_day(timestamp: str, day: date) -> Column:
    """Check whether the timestamp's date is on or before `day`."""
    return is_before(timestamp, day + timedelta(days=1))


def in_years(timestamp: str, years: Iterable[int]) -> Column:
    return _in_date_ranges(
        timestamp, [(date(year, 1, 1), date(year + 1, 1, 1)) for year in years]
    )


def in_months(timestamp: str, month_starts: Iterable[date]) -> Column:
    ranges = [
        (start, (start + timedelta(days=31)).replace(day=1)) for start in month_starts
    ]
    return _in_date_ranges(timestamp, ranges)


def _in_date_ranges(timestamp: str, ranges: list[tuple[date, date]]) -> Column:
    merged: list[tuple[date, date]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            start = merged.pop()[0]
        merged.append((start, end))
    predicates = [
        is_on_or_after(timestamp, start) & is_before(timestamp, end)
        for start, end in merged
    ]
    return reduce(or_, predicates) if predicates else F.lit(False)
