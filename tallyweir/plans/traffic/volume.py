"""Exact event and user counts by time, route and account segment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping,
    lag,
    lit,
    when,
)

from tallyweir.functions.events import event_day, event_type, has_latency, sum_money
from tallyweir.functions.routes import normalize_route
from tallyweir.functions.times import time_bucket
from tallyweir.sources.tables import read_table


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count, distinct users, total amount and mean latency per day and event type."""
    latency = when(has_latency(), col("latency_ms")).alias("latency_ms")
    return (
        read_table(spark, data_dir, "activity_log")
        .filter("event_time IS NOT NULL")
        .select("event_id", event_day(), event_type(), "user_id", "amount", latency)
        .distinct()
        .groupBy("event_day", "event_type")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            sum_money("amount").alias("amount_sum"),
            avg("latency_ms").alias("avg_latency_ms"),
        )
    )


def sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, errors and distinct users in one-hour windows that slide every 15 minutes.

    A user is counted only for their first active 15-minute bucket in a window, that is, when their
    previous active bucket is outside it. This turns the exact distinct count into a plain sum, so
    the 4x expansion into windows is never shuffled. Each user has at most one row per bucket.
    """
    user_buckets = (
        read_table(spark, data_dir, "activity_log")
        .filter("event_time IS NOT NULL")
        .select(
            "event_id",
            "user_id",
            time_bucket("event_time", timedelta(minutes=15)).alias("quarter"),
            (event_type() == "error").alias("is_error"),
        )
        .distinct()
        .groupBy("user_id", "quarter")
        .agg(count("*").alias("events"), count_if("is_error").alias("errors"))
    )
    prev_bucket = lag("quarter").over(Window.partitionBy("user_id").orderBy("quarter"))
    is_first_in_window = "quarter_before IS NULL OR quarter_before < window_start"
    return (
        user_buckets.withColumn("quarter_before", prev_bucket)
        .withColumn("minutes", explode(lit([0, 15, 30, 45])))
        .withColumn("window_start", expr("quarter - minutes * INTERVAL 1 MINUTE"))
        .groupBy("window_start")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("errors").alias("error_count"),
            count(when(expr(is_first_in_window), col("user_id"))).alias("user_count"),
        )
    )


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct raw paths per route template, such as '/catalog/:id'.

    Events are counted per raw path first, so that each path is reduced to its route only once.
    """
    return (
        read_table(spark, data_dir, "activity_log")
        .filter("page_path IS NOT NULL")
        .select("event_id", "page_path")
        .distinct()
        .groupBy("page_path")
        .count()
        .groupBy(normalize_route("page_path").alias("route"))
        .agg(F.sum("count").alias("event_count"), count("*").alias("path_count"))
    )


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users for every combination of market, plan tier and event type.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for market, 2 for tier and 1 for event
    type. Events with an unknown user, profile or plan are grouped under null.

    Each user has one market and one tier, so distinct user counts are additive over those two
    dimensions. Only the event type needs a per-user rollup; the cube is then built from sums alone.
    """
    per_user = (
        read_table(spark, data_dir, "activity_log")
        .select("event_id", "user_id", event_type())
        .distinct()
        .groupingSets([["user_id", "event_type"], ["user_id"]], "user_id", "event_type")
        .agg(count("*").alias("events"), grouping("event_type").alias("all_types"))
    )
    per_segment = (
        per_user.join(read_table(spark, data_dir, "user_profiles"), "user_id", "left")
        .groupBy("market", "plan_id", "event_type", "all_types")
        .agg(F.sum("events").alias("events"), count("user_id").alias("users"))
        .join(read_table(spark, data_dir, "service_plans"), "plan_id", "left")
    )
    type_cols = ["event_type", "all_types"]
    grouping_sets = [
        [*dims, *type_cols] for dims in (["market", "tier"], ["market"], ["tier"], [])
    ]
    return (
        per_segment.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr("4 * grouping(market) + 2 * grouping(tier) + all_types").alias(
                "rolled_up"
            ),
            F.sum("events").alias("event_count"),
            F.sum("users").alias("user_count"),
        )
        .select(
            "rolled_up", "market", "tier", "event_type", "event_count", "user_count"
        )
    )
