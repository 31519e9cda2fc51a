"""UTC calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_timestamp(text: str) -> Column:
    """Timestamp literal for ``YYYY-MM-DD[ HH:MM:SS]`` read as UTC, whatever the session time zone."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
