"""Time formats of exported files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name stamp: UTC year, month, day, hour (00-23) and minute.
STAMP_PATTERN = "yyyyMMddHHmm"
# Timestamps inside exported CSV: UTC with microseconds and a Z suffix.
CSV_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def file_stamp(ts: Column) -> Column:
    """``yyyyMMddHHmm`` of a timestamp column, in UTC whatever the session zone."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")), STAMP_PATTERN)


def stamp_of(when: datetime) -> str:
    """``yyyyMMddHHmm`` of a Python datetime (naive values are taken as UTC)."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    return when.astimezone(timezone.utc).strftime("%Y%m%d%H%M")
