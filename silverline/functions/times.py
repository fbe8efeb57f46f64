"""Time literals that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_timestamp(value: datetime) -> Column:
    """A TIMESTAMP literal for a naive UTC wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")


def ntz_timestamp(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")
