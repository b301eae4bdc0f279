"""Shared deduplication, state and checkpointing helpers for the streaming jobs.

The jobs expect input ordered by `received_at`, within a tolerance of `ARRIVAL_SLACK`. State
eviction relies only on this ordering; micro-batch boundaries do not affect results.

State is kept in stored tables instead of Spark's state store, which fixes its partition count on
the first run, sends all duplicates of an event to one task, and silently drops late rows. Here,
each batch is planned independently, is partially aggregated before the shuffle, and fails if a
row arrives too late.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.times import subtract_clamped, time_literal
from tallyweir.sources.folders import Folder
from tallyweir.sources.stored import ExpiringTable, StoredTable

ARRIVAL_SLACK = timedelta(hours=1)


class RetentionPolicy(NamedTuple):
    """Event columns to retain until the `clock` column lags the latest arrival by over `span`."""

    schema: str = "event_id bigint, received_at timestamp_ntz"
    clock: str = "received_at"
    span: timedelta = ARRIVAL_SLACK


ID_ONLY_RETENTION = RetentionPolicy()


class Batch(NamedTuple):
    """A micro-batch's deduplicated new events, the retained events and the latest arrival seen."""

    id: int
    events: DataFrame
    remembered: DataFrame
    now: datetime


def get_recent_events_table(
    work: Folder, retention: RetentionPolicy = ID_ONLY_RETENTION
) -> ExpiringTable:
    """Return the state table of a job's retained events."""
    return ExpiringTable(work / "recent_events", retention.schema)


def write_new_events(
    events: DataFrame,
    work: Folder,
    table: StoredTable,
    write_fn: Callable[[Batch], None],
    retention: RetentionPolicy = ID_ONLY_RETENTION,
) -> DataStreamWriter:
    """Build a writer that passes events to `write_fn`, deduplicated within and across batches.

    `write_fn` must commit to `table` and record `batch_id` in its progress metadata. An event that
    is out of order by more than `ARRIVAL_SLACK` fails the stream with ValueError.
    """
    state_table = get_recent_events_table(work, retention)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds_df = batch_df.agg(
            F.min("received_at"), F.max("received_at"), F.max(retention.clock)
        )
        min_arrival, max_arrival, max_time = bounds_df.first()
        if min_arrival is None:
            return
        now = advance_clock(state_table, min_arrival, max_arrival, ARRIVAL_SLACK)
        seen_df = state_table.read().filter(
            col("received_at") >= time_literal(min_arrival)
        )
        new_df = batch_df.distinct().join(seen_df, "event_id", "left_anti")
        if is_pending(table, batch_id):
            write_fn(Batch(batch_id, new_df, state_table.read(), now))
        cutoff = subtract_clamped(now, retention.span)
        retained_df = new_df.filter(col(retention.clock) >= time_literal(cutoff))
        state_table.append(
            retained_df, max_time, cutoff, batch_id=batch_id, now=now.isoformat()
        )

    return write_each_batch_once(events, work, state_table, process_batch)


def advance_clock(
    table: StoredTable, min_arrival: datetime, max_arrival: datetime, slack: timedelta
) -> datetime:
    """Return the latest arrival time across the batch and the `now` progress value of `table`."""
    now = datetime.fromisoformat(table.progress.get("now", min_arrival.isoformat()))
    if now - min_arrival > slack:
        raise ValueError(f"a row that arrived at {min_arrival} came after later ones")
    return max(now, max_arrival)


def is_pending(table: StoredTable, batch_id: int) -> bool:
    """Check if `table` has yet to commit the batch. Spark replays the last batch on restart."""
    return batch_id > table.progress.get("batch_id", -1)


def write_each_batch_once(
    stream: DataFrame,
    work: Folder,
    table: StoredTable,
    write_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build an idempotent writer that skips batches already committed to `table`.

    `write_fn(batch_df, batch_id)` must commit to `table` last, recording `batch_id` as progress.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(table, batch_id):
            write_fn(batch_df, batch_id)

    return create_checkpointed_writer(stream, work).foreachBatch(process_batch)


def create_checkpointed_writer(stream: DataFrame, work: Folder) -> DataStreamWriter:
    """Build a writer that checkpoints stream offsets in the job's work folder."""
    return stream.writeStream.option("checkpointLocation", (work / "checkpoint").path)
