"""Sketch-based traffic metrics that trade a small, known error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from tallyweir.functions.events import (
    event_day,
    event_type,
    has_latency,
    has_user_and_time,
)
from tallyweir.operators.sketches import find_heavy_hitters, estimate_rolling_distinct
from tallyweir.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users for each day and for the seven-day window ending on that day.

    The standard error is 0.8%. Duplicates do not affect a sketch, so no events are shuffled.
    """
    visits = (
        read_table(spark, data_dir, "activity_log")
        .filter(has_user_and_time())
        .select(event_day(), "user_id")
    )
    estimates = estimate_rolling_distinct(visits, "event_day", "user_id", days=7)
    return estimates.toDF("event_day", "day_users", "week_users")


def approx_frequent_paths(
    spark: SparkSession, data_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the raw page paths that account for at least `share` of all events with a path.

    The count error is less than `error` times the number of those events. Paths that fall short of
    `share` by less than `error` may appear as false positives.
    """
    events = (
        read_table(spark, data_dir, "activity_log")
        .select("event_id", "page_path")
        .distinct()
    )
    return find_heavy_hitters(events, "page_path", share, error)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of measured latency per event type.

    Each estimate is an observed value with a rank error of at most 0.05%.
    """
    quantiles = percentile_approx(
        "latency_ms", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        read_table(spark, data_dir, "activity_log")
        .filter(has_latency())
        .select("event_id", event_type(), "latency_ms")
        .distinct()
        .groupBy("event_type")
        .agg(count("*").alias("event_count"), quantiles.alias("quantiles"))
        .select("event_type", "event_count", *quantile_cols)
    )
