"""Calendar arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``unix_seconds`` first convert to the session time zone,
which shifts timestamps that fall into a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
HOURS_PER_WEEK = 7 * 24

_EPOCH = date(1970, 1, 1)
# Length of the Gregorian calendar cycle in years and days.
_CYCLE_YEARS, _CYCLE_DAYS = 400, 146_097

# A Monday earlier than any real timestamp, so offsets are never negative and integer division rounds down.
_ORIGIN = date(1, 1, 1)

# Month names as displayed in reports.
MONTH_NAMES = (
    "ЯНВАРЬ",
    "ФЕВРАЛЬ",
    "МАРТ",
    "АПРЕЛЬ",
    "МАЙ",
    "ИЮНЬ",
    "ИЮЛЬ",
    "АВГУСТ",
    "СЕНТЯБРЬ",
    "ОКТЯБРЬ",
    "НОЯБРЬ",
    "ДЕКАБРЬ",
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: date) -> Column:
    """Convert a naive ``datetime``, or a ``date`` at midnight, to a literal that supports predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def hours(count: int) -> Column:
    return F.expr(f"INTERVAL {count:d} HOURS")


def minutes_interval(count: int) -> Column:
    return F.expr(f"INTERVAL {count:d} MINUTES")


def seconds(count: Column | str) -> Column:
    return F.expr("INTERVAL 1 SECOND") * _to_column(count)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def second_index(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole seconds since ``_ORIGIN``. Use :func:`from_second_index` to convert back."""
    return (_to_column(timestamp) - timestamp_literal(_ORIGIN)).cast("long")


def from_second_index(index: Column | str) -> Column:
    return timestamp_literal(_ORIGIN) + seconds(index)


def hour_index(timestamp: Column | str) -> Column:
    """Return whole hours since ``_ORIGIN``. Modulo 24 gives the hour of day; modulo 168, the hours since Monday."""
    return F.floor(second_index(timestamp) / SECONDS_PER_HOUR)


def from_hour_index(index: Column | str) -> Column:
    return from_second_index(_to_column(index).cast("long") * SECONDS_PER_HOUR)


def date_to_hour_index(day: date) -> int:
    """Return the :func:`hour_index` of a date at midnight."""
    return (day - _ORIGIN).days * 24


def truncate_to_hour(timestamp: Column | str) -> Column:
    return from_hour_index(hour_index(timestamp))


def truncate_to_day(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def day_index(timestamp: Column | str) -> Column:
    """Return days since the Unix epoch. Unlike Python dates, the index is not limited to the years 1 to 9999."""
    return F.unix_date(truncate_to_day(timestamp))


def date_to_day_index(day: date) -> int:
    """Return the :func:`day_index` of a date."""
    return day.toordinal() - _EPOCH.toordinal()


def format_day_index(index: int) -> str:
    """Format a :func:`day_index` as a date string that matches Spark's output."""
    cycles, remaining_days = divmod(index, _CYCLE_DAYS)
    day = _EPOCH + timedelta(days=remaining_days)
    year = day.year + cycles * _CYCLE_YEARS
    return f"{year:{'04d' if 0 <= year <= date.max.year else '+05d'}}-{day:%m-%d}"


def parse_day_index(date_str: str) -> int:
    """Parse a date string into a :func:`day_index`. This is the inverse of :func:`format_day_index`."""
    year, month, day = map(int, date_str.rsplit("-", 2))
    cycles, remaining_years = divmod(year - _EPOCH.year, _CYCLE_YEARS)
    return (
        date_to_day_index(date(_EPOCH.year + remaining_years, month, day))
        + cycles * _CYCLE_DAYS
    )


def is_in_days(timestamp: Column | str, day_indexes: Collection[int]) -> Column:
    """Return whether the :func:`day_index` of ``timestamp`` is in ``day_indexes``."""
    return day_index(timestamp).isin(*sorted(day_indexes))


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    return F.trunc(truncate_to_day(timestamp), "month")


def start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def pad_two_digits(number: Column | str) -> Column:
    return F.lpad(_to_column(number).cast("string"), 2, "0")


def month_name(timestamp: Column | str) -> Column:
    """Return the month's display name. Null timestamps map to December, as they always have in reports."""
    return F.element_at(
        F.lit(list(MONTH_NAMES)),
        F.coalesce(F.month(truncate_to_day(timestamp)), F.lit(12)),
    )


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return year, quarter, month, day and hour as string columns formatted for reports."""
    day = truncate_to_day(timestamp)
    return {
        "dt_year": F.year(day).cast("string"),
        "dt_quarter": F.quarter(day).cast("string"),
        "dt_month": pad_two_digits(F.month(day)),
        "dt_day": pad_two_digits(F.dayofmonth(day)),
        "dt_hour": pad_two_digits(F.hour(timestamp)),
    }


def year_and_month(timestamp: Column | str) -> dict[str, Column]:
    """Return the year zero-padded to four digits and the month to two, so that they sort lexicographically."""
    parts = calendar_parts(timestamp)
    year = parts["dt_year"]
    padded_year = F.when(year.rlike(r"\A[0-9]{1,3}\z"), F.lpad(year, 4, "0")).otherwise(
        year
    )
    return {"dt_year": padded_year, "dt_month": parts["dt_month"]}
