"""An incrementally refreshed summary table of usage per user and day."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.events import (
    MONEY_TYPE,
    event_day,
    has_user_and_time,
    sum_money,
    revenue,
)
from tallyweir.sources.folders import Folder, resolve_work_folder
from tallyweir.sources.loads import DEFAULT_LOADS, Journal, Source
from tallyweir.sources.stored import DatePartitionedTable

_EVENT_COLUMNS = (
    "event_id",
    "received_at",
    "event_time",
    "user_id",
    "event_type",
    "amount",
)


def usage_table(work_folder: Folder) -> DatePartitionedTable:
    """Return the table of event count, revenue and latest arrival time per user and day."""
    return DatePartitionedTable(
        work_folder / "daily_usage",
        f"user_id bigint, event_day date, event_count bigint, revenue {MONEY_TYPE},"
        " last_received_at timestamp_ntz",
        "event_day",
    )


def _aggregate_usage(usage: DataFrame) -> DataFrame:
    return usage.groupBy("user_id", "event_day").agg(
        F.sum("event_count").alias("event_count"),
        sum_money("revenue").alias("revenue"),
        F.max("last_received_at").alias("last_received_at"),
    )


def daily_usage_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally refresh the stored usage per user and day from the activity log.

    A late event rewrites only its own date partition, without rereading that day's events. Nothing
    is double counted because each event is in one journal load, and each load is applied once.
    Rerun with the same `work_dir` to resume or to load new and changed files.
    """
    work_folder = resolve_work_folder(spark, "daily_usage_refresh", work_dir)
    table = usage_table(work_folder)
    journal = Journal(
        work_folder,
        Source.open(spark, data_dir, "activity_log"),
        _EVENT_COLUMNS,
        "event_id",
    )
    for load_name in chain(journal.folder.names(), journal.take_in(loads)):
        if load_name > table.progress.get("last_load", ""):
            usage = (
                journal.read(load_name)
                .filter(has_user_and_time())
                .select("event_id", "user_id", event_day(), revenue(), "received_at")
                .distinct()
                .selectExpr("*", "1 AS event_count", "received_at AS last_received_at")
            )
            table.upsert(usage, _aggregate_usage, last_load=load_name)
    return table.read()
