"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_seconds(ts: Column, unit: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / unit) * unit)


def utc_minute(ts: Column) -> Column:
    return _floor_seconds(ts, 60)


def utc_hour(ts: Column) -> Column:
    return _floor_seconds(ts, 3600)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
