"""Time expressions.

Source times are epoch microseconds (``bigint``). Outputs are UTC wall times
(``timestamp_ntz``). Every expression here is computed from epoch values, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col: Column | str, n: int) -> Column:
    """Integer division rounding toward negative infinity."""
    c = _c(col)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("bigint")


def event_millis(micros: Column | str) -> Column:
    """Epoch microseconds floored (not rounded) to epoch milliseconds."""
    return floor_div(micros, 1000)


def ntz_from_millis(millis: Column | str) -> Column:
    """Epoch milliseconds as UTC wall time."""
    return F.timestamp_add("MILLISECOND", _c(millis), F.expr(_NTZ_EPOCH))


def ntz_from_micros(micros: Column | str) -> Column:
    """Epoch microseconds as UTC wall time."""
    return F.timestamp_add("MICROSECOND", _c(micros), F.expr(_NTZ_EPOCH))


def event_time(micros: Column | str) -> Column:
    """Event time of a payment: microseconds floored to milliseconds, UTC wall time."""
    return ntz_from_millis(event_millis(micros))


def utc_wall(ts: Column | str) -> Column:
    """An instant (``timestamp``) as UTC wall time (``timestamp_ntz``)."""
    return ntz_from_micros(F.unix_micros(_c(ts)))


def instant_from_ntz(ts: Column | str) -> Column:
    """A UTC wall time back to an instant."""
    return F.timestamp_micros(ntz_micros(ts))


def ntz_micros(ts: Column | str) -> Column:
    """Epoch microseconds of a UTC wall time."""
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _c(ts))


def floor_ntz(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long epoch-aligned window holding a UTC wall time."""
    micros = ntz_micros(ts)
    step = seconds * 1_000_000
    return ntz_from_micros(micros - F.pmod(micros, F.lit(step)))


def minute_start(ts: Column | str) -> Column:
    """Start of the UTC minute holding a UTC wall time (``timestamp_ntz``)."""
    return floor_ntz(ts, 60)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a UTC wall time (``timestamp_ntz``)."""
    return floor_ntz(ts, 3600)


def year_month(ts: Column | str) -> Column:
    """Integer month bucket of a UTC wall time, such as 202603."""
    c = _c(ts)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def shift(ts: Column | str, amount: str) -> Column:
    """Add an interval literal such as ``'30 DAYS'`` or ``'-5 SECONDS'``."""
    return _c(ts) + F.expr(f"INTERVAL {amount}")


def seconds_floor(ts: Column | str) -> Column:
    """Cut a UTC wall time (``timestamp_ntz``) to whole seconds.

    ``date_trunc`` would return a session-zone ``timestamp``; flooring the
    epoch value keeps the type and is the same in every session time zone.
    """
    return floor_ntz(ts, 1)


def format_millis(ts: Column | str) -> Column:
    """UTC wall time as ``YYYY-MM-DD HH:MM:SS.mmm`` text."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss.SSS")


def now_ntz(now: str | None) -> Column:
    """A fixed processing time (UTC text) or the query's clock, cut to seconds."""
    if now is None:
        return seconds_floor(utc_wall(F.current_timestamp()))
    return seconds_floor(F.lit(now).cast("timestamp_ntz"))
