"""Replay a table through a streaming job in arrival order.

Use this to backfill a job from history, or to run it on a schedule over a growing table. The
stream watches a journal directory in which loads are published one at a time, so each load
becomes one micro-batch regardless of its file count. As with Spark's own streaming checkpoints,
the filesystem must support atomic renames.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.times import subtract_clamped
from tallyweir.sources.loads import Journal
from tallyweir.streaming.steps import ARRIVAL_SLACK


def replay(
    journal: Journal,
    num_batches: int,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    slack: timedelta = ARRIVAL_SLACK,
) -> None:
    """Stream the journal's source through `build_writer`, blocking until all rows are processed.

    A later call resumes where this one stopped and picks up new source rows. If a new row's
    arrival time is more than `slack` before the latest one processed, the state it needs has
    already been evicted. In that case ValueError is raised and the stream is left unchanged.
    """
    reader = journal.folder.spark.readStream.schema(journal.schema)
    query = build_writer(
        reader.parquet(journal.folder.path, recursiveFileLookup=True)
    ).start()
    try:
        query.processAllAvailable()
        watermark = subtract_clamped(journal.last_arrival() or datetime.min, slack)
        for _ in journal.take_in(num_batches, watermark):
            query.processAllAvailable()
    finally:
        query.stop()
