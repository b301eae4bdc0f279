"""Arithmetic on timezone-naive timestamps.

All table timestamps are UTC and stored as timestamp_ntz. Spark's `unix_micros`, `date_trunc` and
`timestampdiff` first convert these values to the session time zone, which shifts them around
daylight saving transitions. These helpers are independent of the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, window

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def subtract_clamped(moment: datetime, duration: timedelta) -> datetime:
    """Subtract `duration` from `moment`, clamping the result to `datetime.min`."""
    return moment - min(duration, moment - datetime.min)


def time_literal(moment: datetime) -> Column:
    """Return a timestamp_ntz literal that supports Parquet predicate pushdown."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def epoch_micros(time_col: str) -> Column:
    """Convert `time_col` to microseconds since the Unix epoch."""
    # Casting an interval truncates to whole seconds, so scale the time of day before the cast.
    return expr(
        f"unix_date(date(`{time_col}`)) * 86400000000L"
        f" + bigint((`{time_col}` - cast(date(`{time_col}`) AS timestamp_ntz)) * 1000000)"
    )


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return the start of the tumbling window for `time_col`. Drops rows with a null timestamp."""
    return window(time_col, f"{to_micros(width)} microseconds")["start"]
