"""Calendar helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def day_of(ts: Column) -> Column:
    """Calendar day of a wall-clock (``timestamp_ntz``) value."""
    return F.to_date(ts.cast("timestamp_ntz"))
