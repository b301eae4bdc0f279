"""Daily event counts from a stream with duplicate and late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.events import (
    MONEY_TYPE,
    event_day,
    event_type,
    is_on_time,
    sum_money,
)
from tallyweir.sources.folders import Folder, resolve_work_folder
from tallyweir.sources.loads import DEFAULT_LOADS, Journal, Source
from tallyweir.sources.stored import KeyedTable
from tallyweir.streaming import steps
from tallyweir.streaming.replay import replay

COLUMNS = ("event_id", "received_at", "event_time", "event_type", "amount")


def get_daily_counts_table(work: Folder) -> KeyedTable:
    """Return the table of totals by day and event type."""
    return KeyedTable(
        work / "daily_counts",
        f"event_day date, event_type string, event_count bigint, amount_sum {MONEY_TYPE}",
        lambda df: df.groupBy("event_day", "event_type").agg(
            F.sum("event_count").alias("event_count"),
            sum_money("amount_sum").alias("amount_sum"),
        ),
    )


def daily_counts_writer(events: DataFrame, work: Folder) -> DataStreamWriter:
    """Build a writer that adds on-time events to the stored totals, including incomplete days.

    Apart from the totals, state is limited to the IDs of events received in the last hour.
    """
    table = get_daily_counts_table(work)
    on_time_df = events.filter(is_on_time()).select(
        "event_id",
        "received_at",
        event_day(),
        event_type(),
        col("amount").alias("amount_sum"),
    )

    def write_batch(batch: steps.Batch) -> None:
        table.upsert(batch.events.withColumn("event_count", lit(1)), batch_id=batch.id)

    return steps.write_new_events(on_time_df, work, table, write_batch)


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Stream the activity log into a table of counts and amounts by day and event type.

    Events are deduplicated and counted only if their event time is within 24 hours of arrival.
    """
    work = resolve_work_folder(spark, "stream_daily_counts", work_dir)
    journal = Journal(
        work, Source.open(spark, data_dir, "activity_log"), COLUMNS, "event_id"
    )
    replay(journal, loads, lambda events: daily_counts_writer(events, work))
    return get_daily_counts_table(work).read()
