"""Time literals and period arithmetic shared by the jobs.

Instants (``timestamp`` columns) are built from timezone-aware UTC datetimes; wall-clock
times (``timestamp_ntz`` columns) from their text, so neither depends on the machine's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def utc(text_or_value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from ISO text or a datetime (naive means UTC)."""
    value = (
        dt.datetime.fromisoformat(text_or_value) if isinstance(text_or_value, str) else text_or_value
    )
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp`` literal for the UTC instant ``value``."""
    return F.lit(utc(value))


def ntz_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for the wall-clock time ``value``."""
    naive = utc(value).replace(tzinfo=None)
    return F.lit(naive.isoformat(sep=" ")).cast("timestamp_ntz")


def micros(t: Column | str) -> Column:
    """Microseconds since 1970 of either kind of timestamp."""
    return F.unix_micros((F.col(t) if isinstance(t, str) else t).cast("timestamp"))


def floor_minute(value: dt.datetime) -> dt.datetime:
    return value.replace(second=0, microsecond=0)


def period_start(
    t: Column, origin: dt.datetime, period: str | dt.timedelta, ntz: bool = False
) -> Column:
    """Start of the fixed period holding ``t``: periods of ``period`` laid from ``origin``.

    ``period`` is a timedelta, or the text '1 month' / 'N months' for calendar months that
    start on the first day of a month. Set ``ntz`` when ``t`` is a ``timestamp_ntz`` column.
    NULL when ``t`` is NULL.
    """
    out_type = "timestamp_ntz" if ntz else "timestamp"
    if isinstance(period, str):
        months = _months(period)
        index = (F.year(t) - origin.year) * 12 + (F.month(t) - origin.month)
        shift = index - F.pmod(index, F.lit(months))
        first = F.lit(dt.date(origin.year, origin.month, 1))
        return F.add_months(first, shift).cast(out_type)
    step = int(period.total_seconds() * 1_000_000)
    origin_us = int(utc(origin).timestamp() * 1_000_000)
    micros = F.unix_micros(t.cast("timestamp"))
    start = micros - F.pmod(micros - F.lit(origin_us), F.lit(step))
    return F.timestamp_micros(start).cast(out_type)


def period_end(start: Column, period: str | dt.timedelta, ntz: bool = False) -> Column:
    """End (exclusive) of the period that begins at ``start``."""
    if isinstance(period, str):
        out = F.add_months(start.cast("date"), _months(period))
        return out.cast("timestamp_ntz" if ntz else "timestamp")
    step = int(period.total_seconds() * 1_000_000)
    end = F.timestamp_micros(F.unix_micros(start.cast("timestamp")) + F.lit(step))
    return end.cast("timestamp_ntz") if ntz else end


def _months(text: str) -> int:
    parts = text.strip().split()
    if len(parts) == 2 and parts[1].rstrip("s") == "month":
        return int(parts[0])
    raise ValueError(f"unsupported period {text!r}")
