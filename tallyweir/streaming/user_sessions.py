"""Streaming sessionization in which late events can extend or merge user sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.events import SESSION_GAP, ARRIVAL_TOLERANCE, is_on_time
from tallyweir.functions.times import time_literal
from tallyweir.operators.sessions import END, START, instant_span, merge_sessions
from tallyweir.sources.folders import Folder, resolve_work_folder
from tallyweir.sources.loads import DEFAULT_LOADS, Journal, Source
from tallyweir.sources.stored import AppendTable
from tallyweir.streaming import steps
from tallyweir.streaming.replay import replay

COLUMNS = ("event_id", "received_at", "event_time", "user_id")
# How long after a session ends an on-time event can still arrive and extend it.
_OPEN_SESSION_TIMEOUT = SESSION_GAP + ARRIVAL_TOLERANCE + steps.ARRIVAL_SLACK


def get_sessions_table(work: Folder) -> AppendTable:
    """Return the table of all sessions, with open sessions stored as provisional rows."""
    return AppendTable(
        work / "sessions",
        f"user_id bigint, {START} timestamp_ntz, {END} timestamp_ntz, event_count bigint",
    )


def sessions_writer(events: DataFrame, work: Folder) -> DataStreamWriter:
    """Build a writer that merges each micro-batch of events with the open sessions.

    Once no on-time event can extend a session, it is finalized and never reprocessed. Spark's
    `session_window` would withhold open sessions and send all of a user's events to one task.
    This approach keeps the table complete and pre-aggregates hot user keys before the shuffle.
    """
    on_time_df = events.select(*COLUMNS).filter(
        is_on_time() & col("user_id").isNotNull()
    )
    table = get_sessions_table(work)
    agg_exprs = [F.sum("event_count").alias("event_count")]

    def write_batch(batch: steps.Batch) -> None:
        spans_df = batch.events.select(
            "user_id", *instant_span("event_time"), lit(1).alias("event_count")
        )
        all_spans_df = spans_df.unionByName(table.read_provisional())
        sessions_df = merge_sessions(
            all_spans_df, ["user_id"], SESSION_GAP, agg_exprs
        ).persist()
        is_open = time_literal(batch.now) - col(END) <= lit(_OPEN_SESSION_TIMEOUT)
        try:
            table.append(
                sessions_df.filter(~is_open),
                sessions_df.filter(is_open),
                batch_id=batch.id,
            )
        finally:
            sessions_df.unpersist()

    return steps.write_new_events(on_time_df, work, table, write_batch)


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Stream the activity log into a table of sessions, split on inactivity of over 30 minutes.

    User events are deduplicated and counted only if their event time is within 24 hours of
    arrival. Sessions that are still open when the log ends are included.
    """
    work = resolve_work_folder(spark, "stream_user_sessions", work_dir)
    journal = Journal(
        work, Source.open(spark, data_dir, "activity_log"), COLUMNS, "event_id"
    )
    replay(journal, loads, lambda events: sessions_writer(events, work))
    return get_sessions_table(work).read()
