"""Streaming deduplication of intake lines that partners have retried."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.times import time_literal
from tallyweir.operators.sessions import END, instant_span, merge_sessions
from tallyweir.sources.folders import Folder, resolve_work_folder
from tallyweir.sources.loads import DEFAULT_LOADS, Journal, Source
from tallyweir.sources.stored import AppendTable, StoredTable
from tallyweir.streaming import steps
from tallyweir.streaming.replay import replay

COLUMNS = ("line_id", "received_at", "raw_line")
RETRY_WINDOW = timedelta(hours=1)
# An out-of-order line could turn an already emitted line into a retry.
_NO_SLACK = timedelta(0)


def get_deduplicated_lines_table(work: Folder) -> AppendTable:
    """Return the output table of lines with retries removed."""
    return AppendTable(
        work / "kept_lines",
        "line_id bigint, received_at timestamp_ntz, raw_line string",
    )


def get_recent_texts_table(work: Folder) -> StoredTable:
    """Return the state table with the last arrival and emitted line of each unexpired text."""
    return StoredTable(
        work / "recent_texts",
        "raw_line string, last_seen timestamp_ntz,"
        " kept struct<received_at: timestamp_ntz, line_id: bigint>",
    )


def drop_repeats_writer(lines: DataFrame, work: Folder) -> DataStreamWriter:
    """Build a writer that drops retries and appends the rest. Input must be in arrival order.

    Every retry resets the one-hour window for its text, unlike `dropDuplicatesWithinWatermark`.
    Lines are therefore sessionized by text, and the first line of each session is emitted. A
    session carried over in state from an earlier batch emits nothing new.
    """
    output_table = get_deduplicated_lines_table(work)
    state_table = get_recent_texts_table(work)
    agg_exprs = [F.min("first").alias("first"), F.min("kept").alias("kept")]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read().select(
            "raw_line", "kept", *instant_span("last_seen")
        )
        first_col = struct("received_at", "line_id").alias("first")
        spans_df = batch_df.select(
            "raw_line", first_col, *instant_span("received_at")
        ).unionByName(state_df, allowMissingColumns=True)
        sessions_df = merge_sessions(
            spans_df, ["raw_line"], RETRY_WINDOW, agg_exprs
        ).persist()
        try:
            min_arrival, max_arrival, out_of_order_id = sessions_df.selectExpr(
                "min(first.received_at)",
                f"max({END})",
                "min(if(first < kept, first.line_id, NULL))",
            ).first()
            if min_arrival is None:
                return
            now = steps.advance_clock(state_table, min_arrival, max_arrival, _NO_SLACK)
            if out_of_order_id is not None:
                raise ValueError(
                    f"line {out_of_order_id} came after later ones with its text"
                )
            if steps.is_pending(output_table, batch_id):
                first_lines_df = sessions_df.filter("kept IS NULL").select(
                    "first.*", "raw_line"
                )
                output_table.append(first_lines_df, batch_id=batch_id)
            active_df = sessions_df.filter(
                time_literal(now) - col(END) <= lit(RETRY_WINDOW)
            )
            next_state_df = active_df.withColumn("kept", coalesce("kept", "first"))
            next_state_df = next_state_df.withColumnRenamed(END, "last_seen")
            state_table.replace(next_state_df, batch_id=batch_id, now=now.isoformat())
        finally:
            sessions_df.unpersist()

    return steps.write_each_batch_once(lines, work, state_table, write_batch)


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Stream partner intake lines, dropping any whose exact text arrived in the preceding hour.

    Dropped lines also reset the window, so a text is emitted again only after an hour without it.
    """
    work = resolve_work_folder(spark, "stream_drop_repeats", work_dir)
    journal = Journal(
        work, Source.open(spark, data_dir, "intake_lines"), COLUMNS, "line_id"
    )
    replay(journal, loads, lambda lines: drop_repeats_writer(lines, work), _NO_SLACK)
    return get_deduplicated_lines_table(work).read()
