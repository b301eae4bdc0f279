"""Sessionization based on an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyweir.functions.times import time_bucket

START, END = "session_start", "session_end"


def instant_span(time_col: str) -> list[Column]:
    """Return the start and end columns of a zero-length span at `time_col`."""
    return [col(time_col).alias(START), col(time_col).alias(END)]


def merge_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's spans into sessions when they are at most `gap` apart.

    A span runs from `session_start` to `session_end`. It can be a single event or a previously
    merged session, so this works for both full tables and streaming micro-batches.
    `measures` are aggregates that keep their input column name and can be reapplied to their own
    results, such as `F.sum("n").alias("n")`.

    Spans that start in the same time bucket of width `gap` always share a session, so they are
    pre-aggregated to reduce shuffle size. The window then processes at most one row per key and
    bucket, regardless of how many events the key has.
    """
    aggs = [F.min(START).alias(START), F.max(END).alias(END), *measures]
    buckets = spans.groupBy(*keys, time_bucket(START, gap).alias("_cell")).agg(*aggs)

    window = Window.partitionBy(*keys).orderBy(START)
    prev_max_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_id = count_if("_after_pause").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("_after_pause", col(START) - prev_max_end > lit(gap))
        .withColumn("_session", session_id)
        .groupBy(*keys, "_session")
        .agg(*aggs)
        .drop("_session")
    )
