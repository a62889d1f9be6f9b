"""Epoch-aligned, half-open time periods and fixed evaluation windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def period_start(ts: Column | str, seconds: int | Column) -> Column:
    """Start of the ``seconds``-long period holding ``ts`` (epoch-aligned)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    width = (F.lit(seconds) if isinstance(seconds, int) else seconds).cast("bigint") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc(text: str) -> dt.datetime:
    """A naive datetime for a UTC wall-clock time, as the session time zone is UTC."""
    return dt.datetime.fromisoformat(text)


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def periods_column(start: dt.datetime, end: dt.datetime, seconds: Column | int) -> Column:
    """An array of every period start in ``[start, end)`` for a per-row period length."""
    width = (F.lit(seconds) if isinstance(seconds, int) else seconds).cast("bigint") * F.lit(1_000_000)
    lo = F.unix_micros(ts_lit(start))
    hi = F.unix_micros(ts_lit(end))
    return F.transform(F.sequence(lo, hi - width, width), lambda m: F.timestamp_micros(m))
