"""Each user's lifetime totals and latest action, from the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.events import (
    MONEY_TYPE,
    event_type,
    has_user_and_time,
    sum_money,
    revenue,
)
from tallyweir.sources.folders import Folder, resolve_work_folder
from tallyweir.sources.loads import DEFAULT_LOADS, Journal, Source
from tallyweir.sources.stored import KeyedTable
from tallyweir.streaming import steps
from tallyweir.streaming.replay import replay

COLUMNS = ("event_id", "received_at", "event_time", "user_id", "event_type", "amount")


def get_user_state_table(work: Folder) -> KeyedTable:
    """Return the table of current user state, with one row per user."""
    return KeyedTable(
        work / "user_state",
        "user_id bigint, event_count bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,"
        f" last_type string, revenue {MONEY_TYPE}, last_event_id bigint",
        _merge_user_states,
    )


def _merge_user_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("user_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_seen").alias("first_seen"),
            F.max(struct("last_seen", "last_event_id", "last_type")).alias("latest"),
            sum_money("revenue").alias("revenue"),
        )
        .select("user_id", "event_count", "first_seen", "latest.*", "revenue")
    )


def user_state_writer(events: DataFrame, work: Folder) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch of events into the user state table.

    Apart from that table, state is limited to the IDs of events received in the last hour.
    """
    table = get_user_state_table(work)

    def write_batch(batch: steps.Batch) -> None:
        updates_df = batch.events.select(
            "user_id",
            lit(1).alias("event_count"),
            col("event_time").alias("first_seen"),
            col("event_time").alias("last_seen"),
            col("event_id").alias("last_event_id"),
            event_type().alias("last_type"),
            revenue(),
        )
        table.upsert(updates_df, batch_id=batch.id)

    valid_df = events.select(*COLUMNS).filter(has_user_and_time())
    return steps.write_new_events(valid_df, work, table, write_batch)


def stream_user_state(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Stream the activity log into per-user totals, first and last event times, and latest action.

    Late events always count. The latest action is chosen by event time, then ID, not by arrival.
    """
    work = resolve_work_folder(spark, "stream_user_state", work_dir)
    journal = Journal(
        work, Source.open(spark, data_dir, "activity_log"), COLUMNS, "event_id"
    )
    replay(journal, loads, lambda events: user_state_writer(events, work))
    return get_user_state_table(work).read().drop("last_event_id")
