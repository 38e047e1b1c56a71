"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
# Timestamps count microseconds in 64 bits.
_LAST_SECOND = (2**63 - 1) // 1_000_000 - 1


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """Read ``value`` as a UTC instant; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def instant_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, exact to the microsecond."""
    inst = parse_instant(value)
    micros = int((inst - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def day_of(value: str | dt.datetime) -> dt.date:
    """The UTC calendar date of an instant."""
    return parse_instant(value).date()


def lookback_start_date(as_of: str | dt.datetime, days: int) -> dt.date:
    """First date of a lookback: the date of ``as_of`` minus ``days``, inclusive."""
    return day_of(as_of) - dt.timedelta(days=days)


def lookback_start(as_of: str | dt.datetime, days: int) -> dt.datetime:
    """Midnight UTC of the first date of a lookback of ``days`` days."""
    d = lookback_start_date(as_of, days)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def epoch_ms_to_second(ts: Column | str) -> Column:
    """Epoch milliseconds to a timestamp floored to whole seconds.

    Floors with integer arithmetic, so negative times round down. Null stays
    null, and so does a time beyond what a timestamp can hold.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    rest = c % F.lit(1000)
    seconds = ((c - rest) / F.lit(1000)).cast("bigint") - F.when(rest < 0, 1).otherwise(0)
    return F.when(F.abs(seconds) <= _LAST_SECOND, F.timestamp_seconds(seconds))
