"""Calendar arithmetic that does not depend on the session's time zone.

Months and quarters are indexed consecutively from year 0, so that differences and ranges of
periods are plain integer arithmetic.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def month_label(date_col: str) -> Column:
    """Format a date's month as a label such as ``2024-03``."""
    return F.expr(f"date_format({date_col}, 'yyyy-MM')")


def month_index(date_col: str) -> Column:
    """Return a date's month index, counted from year 0."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_index_from_date(day: date) -> int:
    """Return the :func:`month_index` of a Python date."""
    return day.year * 12 + day.month - 1


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the month-end dates from ``start_date`` to ``end_date``, inclusive."""
    next_months = range(
        month_index_from_date(start_date) + 1, month_index_from_date(end_date) + 2
    )
    candidates = (
        date(month // 12, month % 12 + 1, 1) - timedelta(days=1)
        for month in next_months
    )
    return [month_end for month_end in candidates if month_end <= end_date]


def format_month_index(index: str) -> Column:
    """Format a month index as a label such as ``2024-03``."""
    return month_label(f"add_months(DATE '0001-01-01', ({index}) - 12)")


def quarter_index(date_col: str) -> Column:
    """Return a date's calendar quarter index, counted from year 0."""
    return F.expr(f"year({date_col}) * 4 + quarter({date_col}) - 1")


def quarter_index_from_date(day: date) -> int:
    """Return the :func:`quarter_index` of a Python date."""
    return month_index_from_date(day) // 3


def format_quarter_index(index: str) -> Column:
    """Format a quarter index as a label such as ``2024-Q1``."""
    return F.expr(f"format_string('%04d-Q%d', ({index}) DIV 4, ({index}) % 4 + 1)")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    midnight = f"{micros} - pmod({micros}, {MICROS_PER_DAY})"
    return F.expr(f"date_from_unix_date(int(({midnight}) DIV {MICROS_PER_DAY}))")


def utc_midnight(date_col: str) -> Column:
    """Return the start-of-day timestamp for a date in UTC."""
    return F.expr(f"timestamp_micros(unix_date({date_col}) * {MICROS_PER_DAY})")
