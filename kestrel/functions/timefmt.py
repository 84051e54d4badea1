"""Epoch-time Column functions that do not depend on the session time zone.

Text is assembled from the UTC day number and the seconds of that day, so a
session configured for another zone still prints UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2017-08-21 18:26:40 UTC, the default origin for elapsed-time columns.
DEFAULT_ORIGIN_EPOCH = 1503340000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (fractional) -> TIMESTAMP, truncated to the microsecond."""
    return F.timestamp_micros(F.floor(_col(seconds) * F.lit(1_000_000)).cast("long"))


def timestamp_to_epoch(ts: Column | str) -> Column:
    """TIMESTAMP -> epoch seconds as a double."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def format_epoch_minutes(seconds: Column | str) -> Column:
    """Epoch seconds -> 'yyyy-MM-dd HH:mm' in UTC, seconds dropped (not rounded).

    Built from the UTC day number and the seconds of that day, so no step
    passes through the session time zone (which could shift a time that falls
    into a daylight-saving gap there)."""
    micros = F.floor(_col(seconds) * F.lit(1_000_000)).cast("long")
    day_micros = 86_400_000_000
    days = F.floor(micros / F.lit(day_micros)).cast("long")
    second_of_day = F.floor((micros - days * F.lit(day_micros)) / F.lit(1_000_000)).cast("long")
    day = F.date_from_unix_date(days.cast("int"))
    return F.format_string("%04d-%02d-%02d %02d:%02d", F.year(day), F.month(day), F.dayofmonth(day),
                           F.floor(second_of_day / 3600).cast("int"),
                           F.floor((second_of_day % 3600) / 60).cast("int"))


def elapsed_seconds(seconds: Column | str, origin_epoch: int = DEFAULT_ORIGIN_EPOCH) -> Column:
    """Whole seconds from the origin to the time, rounded down."""
    return F.floor(_col(seconds) - F.lit(float(origin_epoch))).cast("long")


def floor_div(c: Column, unit: int) -> Column:
    return F.floor(c / F.lit(unit)).cast("long")
