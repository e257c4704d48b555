"""Column expressions for dates, timestamps and numeric measures."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    to_timestamp_ntz,
    try_divide,
    unix_date,
    unix_micros,
)

# A standard deviation this small relative to the mean is floating-point noise from constant values.
NOISE_RATIO = 1e-13


def charge_year(date_col: str = "charge_date") -> Column:
    """Extract the year from a yyyymmdd number without validating the date."""
    return (col(date_col) / 10000).cast("int")


def utc_time(timestamp_col: str) -> Column:
    """Convert to a UTC ``timestamp_ntz``, as used in the tables, in any session time zone."""
    elapsed = make_dt_interval(
        secs=unix_micros(timestamp_col).cast("decimal(19,0)") / 1_000_000
    )
    return to_timestamp_ntz(lit("1970-01-01")) + elapsed


def period_start(timestamp_col: str, period_seconds: int) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its fixed-length period.

    Periods are aligned to midnight and independent of the session time zone.
    """
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    elapsed = (
        hour(timestamp_col) * 3600 + minute(timestamp_col) * 60 + second(timestamp_col)
    )
    return midnight + make_dt_interval(secs=elapsed - elapsed % period_seconds)


def epoch_minutes(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` to whole minutes since the Unix epoch."""
    epoch_days = unix_date(col(timestamp_col).cast("date")).cast("long")
    return epoch_days * 1440 + hour(timestamp_col) * 60 + minute(timestamp_col)


def zscore(value_col: str, mean: float | None, stddev: float | None) -> Column:
    """Return the z-score, or 0 for a null value or a zero or undefined standard deviation."""
    if (
        mean is None
        or stddev is None
        or not abs(mean) * NOISE_RATIO < stddev < math.inf
    ):
        return lit(0.0)
    return coalesce((col(value_col) - mean) / stddev, lit(0.0))


def share_at_least(count_col: str, total_col: str, min_fraction: float) -> Column:
    """Check whether ``count_col / total_col`` is greater than or equal to ``min_fraction``.

    Dividing keeps the boundary exact: 7 / 100 is the same double as 0.07, while
    0.07 * 100 is slightly more than 7.
    """
    return try_divide(count_col, total_col) >= min_fraction
