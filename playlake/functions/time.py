"""Time expressions: audit clock, UTC dates, millisecond cut and look-back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone whose wall-clock reading is stored in the audit columns.
AUDIT_ZONE = "Europe/Helsinki"

_MICROS_PER_DAY = 86_400_000_000
MAX_LOOKBACK_HOURS = 24


def run_start() -> dt.datetime:
    """The current instant, timezone-aware UTC; the default audit ``now``."""
    return dt.datetime.now(dt.timezone.utc)


def as_utc(value) -> dt.datetime:
    """An instant as an aware UTC datetime; naive values and strings are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def timestamp_literal(value) -> Column:
    """A timestamp literal for an instant; naive values and strings are UTC."""
    return F.lit(as_utc(value))


def audit_time(now=None, zone: str = AUDIT_ZONE) -> Column:
    """Audit time: the wall-clock reading of ``now`` in ``zone``, whole seconds.

    The reading is stored as if it were a UTC instant, which is how the lake
    has always recorded load times.  ``now`` defaults to the current instant
    and is fixed once, so every row of a job carries the same value.
    """
    instant = as_utc(now if now is not None else run_start())
    return F.date_trunc("second", F.from_utc_timestamp(F.lit(instant), zone))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp (NULL stays NULL)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def to_millis(ts) -> Column:
    """A timestamp cut to whole milliseconds, as the serving tables keep it."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_millis(F.floor(F.unix_micros(col) / F.lit(1000)))


def lookback_cutoff(as_of, hours) -> Column:
    """``as_of`` minus ``hours`` hours; both may be columns or Python values."""
    anchor = as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
    span = hours if isinstance(hours, Column) else F.lit(int(hours))
    return anchor - F.make_dt_interval(hours=span)


def check_lookback_hours(hours: int) -> int:
    """Look-backs are limited to one day, as the lookup route allows."""
    if hours is None or int(hours) > MAX_LOOKBACK_HOURS:
        raise ValueError(f"hours must be at most {MAX_LOOKBACK_HOURS}, got {hours}")
    return int(hours)


def year_bounds(year: int) -> tuple:
    """Half-open UTC range ``[year-01-01, (year+1)-01-01)`` as literals.

    Filtering on a range instead of ``year(ts) = y`` lets the bound reach the
    Parquet reader as a pushed filter.
    """
    lo = dt.datetime(int(year), 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(int(year) + 1, 1, 1, tzinfo=dt.timezone.utc)
    return F.lit(lo), F.lit(hi)
