"""Date predicates and calendar helpers."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import ColumnOrName

REPORT_YEAR = 2022

# Sentinel date reported by a POS terminal after a clock reset.
RESET_CLOCK_DAY = date(2000, 1, 1)


def in_date_range(date_col: str, start: date, end: date) -> Column:
    """Check that a date or timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return F.expr(f"{date_col} >= DATE '{start}' AND {date_col} < DATE '{end}'")


def has_valid_date(date_col: str) -> Column:
    """Check that a date or timestamp does not fall on the clock-reset sentinel date."""
    return F.to_date(date_col) != RESET_CLOCK_DAY


def in_year(date_col: str, year: int = REPORT_YEAR) -> Column:
    """Check that a date or timestamp is in ``year``, using a range to allow data skipping."""
    return in_date_range(date_col, date(year, 1, 1), date(year + 1, 1, 1))


def on_days(date_col: str, days: Collection[date | None]) -> Column:
    """Check that a date or timestamp falls on one of ``days``, where None matches null.

    Consecutive days are merged into ranges so that scans can skip the data between them.
    """
    ordinals = {day.toordinal() for day in days if day}
    starts = sorted(ordinal for ordinal in ordinals if ordinal - 1 not in ordinals)
    ends = sorted(ordinal for ordinal in ordinals if ordinal + 1 not in ordinals)
    predicates = [
        f"{date_col} >= DATE '{start}' AND {date_col} < DATE '{end}' + 1"
        for start, end in zip(
            map(date.fromordinal, starts), map(date.fromordinal, ends)
        )
    ]
    if None in days:
        predicates.append(f"{date_col} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")


def get_week_starts(days: Collection[date]) -> set[date]:
    """Return the distinct :func:`week_start` dates for ``days``."""
    return {day - timedelta(days=day.weekday()) for day in days}


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(date_col), "week")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def iso_weekday(date_col: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1
