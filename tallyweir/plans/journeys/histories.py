"""Sessionization and other analyses that depend on the order of a user's events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tallyweir.functions.events import (
    SESSION_GAP,
    event_type,
    has_latency,
    has_user_and_time,
    sum_money,
    revenue,
)
from tallyweir.functions.routes import normalize_route
from tallyweir.operators.ordered import with_max_before, with_running_values
from tallyweir.operators.sessions import END, START, instant_span, merge_sessions
from tallyweir.operators.slices import Slices
from tallyweir.operators.smoothing import with_exponential_average
from tallyweir.sources.tables import read_table


def user_sessions(
    spark: SparkSession, data_dir: str, *, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each user's sessions with their event count, entry page and revenue.

    Inactivity longer than `gap` starts a new session; inactivity of exactly `gap` does not.
    """
    events = (
        read_table(spark, data_dir, "activity_log")
        .filter(has_user_and_time())
        .select("event_id", "user_id", "event_time", "page_path", revenue())
        .distinct()
    )
    spans = events.select(
        "user_id",
        *instant_span("event_time"),
        lit(1).alias("event_count"),
        struct("event_time", "event_id", "page_path").alias("entry"),
        "revenue",
    )
    aggregations = [
        F.sum("event_count").alias("event_count"),
        F.min("entry").alias("entry"),
        sum_money("revenue").alias("revenue"),
    ]
    return merge_sessions(spans, ["user_id"], gap, aggregations).selectExpr(
        "user_id", START, END, "event_count", "entry.page_path AS entry_path", "revenue"
    )


def last_view_before_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the user's latest page view strictly before it.

    Ties between views are broken by highest event id. Events without a user, a timestamp or an
    earlier view are kept, with null view columns.
    """
    log = read_table(spark, data_dir, "activity_log")
    key_columns = ["event_id", "user_id", "event_time"]
    is_view = event_type() == "view"
    matchable = log.filter(has_user_and_time()).select(
        *key_columns,
        is_view.alias("is_view"),
        when(is_view, col("page_path")).alias("page_path"),
    )
    slices = Slices.plan(log, ["user_id"], ["event_time"], where=has_user_and_time())
    view = when(col("is_view"), struct("event_time", "event_id", "page_path"))
    matched = with_max_before(matchable.distinct(), slices, "view", view).selectExpr(
        *key_columns,
        "view.event_id AS view_event_id",
        "view.event_time AS view_time",
        "view.page_path AS view_path",
    )
    unmatchable = log.filter(~has_user_and_time()).select(*key_columns).distinct()
    return matched.unionByName(unmatchable, allowMissingColumns=True)


def smoothed_latency(
    spark: SparkSession, data_dir: str, *, weight: float = 0.2
) -> DataFrame:
    """Return each user's smoothed latency as of every event with a latency measurement.

    This is an exponentially weighted moving average (EWMA) over the user's full history, where
    `weight` is the smoothing factor applied to the latest event.
    """
    log = read_table(spark, data_dir, "activity_log")
    is_measured = has_user_and_time() & has_latency()
    slices = Slices.plan(
        log, ["user_id"], ["event_time", "event_id"], where=is_measured
    )
    latencies = log.filter(is_measured).select(
        "event_id", "user_id", "event_time", "latency_ms"
    )
    return with_exponential_average(
        latencies.distinct(), slices, "smoothed_ms", "latency_ms", weight
    ).drop("event_time")


def route_transitions(
    spark: SparkSession, data_dir: str, *, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count route-to-route transitions between each user's consecutive page views.

    `from_route` is null when the user has no previous view within `gap`, so those rows represent
    entry pages. Views without a path are ignored.
    """
    log = read_table(spark, data_dir, "activity_log")
    is_view = (
        has_user_and_time() & (event_type() == "view") & col("page_path").isNotNull()
    )
    route = normalize_route("page_path").alias("to_route")
    views = (
        log.filter(is_view)
        .select("event_id", "user_id", "event_time", route)
        .distinct()
    )
    slices = Slices.plan(log, ["user_id"], ["event_time", "event_id"], where=is_view)
    is_within_gap = expr("event_time - before.event_time") <= lit(gap)
    return (
        with_running_values(
            views, slices, previous={"before": struct("event_time", "to_route")}
        )
        .groupBy(
            when(is_within_gap, col("before.to_route")).alias("from_route"), "to_route"
        )
        .agg(count("*").alias("view_count"))
    )
