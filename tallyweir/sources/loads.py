"""Incremental ingestion of a growing source table, at a cost that depends only on the new data.

New data is detected by file, never by row timestamp: a job records the files it has processed, and
a later run reads every file added or modified since in full, regardless of the age of its rows.
The new rows are split into loads by arrival time.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.types import StructType

from tallyweir.functions.times import EPOCH, MICROSECOND, to_micros, time_literal
from tallyweir.operators.slices import SLICE_COLUMN, Slices
from tallyweir.session import get_shuffle_partitions
from tallyweir.sources.folders import Folder
from tallyweir.sources.stored import StoredTable
from tallyweir.sources.tables import read_table, get_table_path

DEFAULT_LOADS = 3
# A large source is split into more loads than requested, to limit the work lost on interruption.
MAX_PARTITION_ROWS = 5_000_000

_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class Source(NamedTuple):
    """An input table, with a fingerprint of each file's path, size and modification time."""

    rows: DataFrame
    stamps: list[int]

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, name: str) -> "Source":
        """List and fingerprint the files of table `name` without reading their contents."""
        files = spark.read.format("binaryFile").load(get_table_path(data_dir, name))
        fingerprints = sorted(
            fp for (fp,) in files.selectExpr(_FILE_FINGERPRINT_EXPR).collect()
        )
        return cls(read_table(spark, data_dir, name), fingerprints)

    def new_rows(self, processed: Iterable[int]) -> DataFrame | None:
        """Scan the files whose fingerprint is not in `processed`; return None if there are none."""
        new = sorted(set(self.stamps).difference(processed))
        if len(new) == len(self.stamps):
            return self.rows
        return (
            self.rows.filter(
                f"{_FILE_FINGERPRINT_EXPR} IN ({', '.join(map(str, new))})"
            )
            if new
            else None
        )


class Load(NamedTuple):
    """A batch of rows with arrival times from `first` to `last`, inclusive."""

    first: datetime
    last: datetime

    def overlaps(self, other: "Load") -> bool:
        """Return whether the arrival time ranges of the two loads overlap."""
        return self.first <= other.last and other.first <= self.last

    def holds_row(self) -> Column:
        """Return a predicate for this load's rows that can be pushed down to the Parquet scan."""
        return col("received_at").between(
            time_literal(self.first), time_literal(self.last)
        )


def plan_loads(df: DataFrame, count: int) -> list[Load]:
    """Split `df` by arrival time into about `count` loads of roughly equal size.

    Rows with the same arrival time, such as duplicates of an event, stay in the same load.
    """
    if count < 1:
        raise ValueError("at least one load is needed")
    max_load_rows = MAX_PARTITION_ROWS * get_shuffle_partitions(df.sparkSession)
    percentiles = [(index + 1) / count for index in range(count)]
    stats = df.agg(
        F.count("*").alias("total"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        percentile_approx("received_at", percentiles, 20 * count).alias("quantiles"),
    )
    split_points_expr = (
        "array_distinct(filter(quantiles, bound -> first <= bound AND bound < last))"
    )
    n_rows, first, last, ends = stats.selectExpr(
        "total", "first", "last", split_points_expr
    ).first()
    if n_rows > count * max_load_rows:
        return plan_loads(df, math.ceil(n_rows / max_load_rows))
    if first is None:
        return []
    starts = [first, *(end + MICROSECOND for end in ends)]
    return [Load(*bounds) for bounds in zip(starts, [*ends, last])]


def iter_pending_loads(
    source: Source, table: StoredTable, count: int
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Yield the rows of each load not yet in `table`, and the progress to commit with them.

    Rows from a modified file are replayed, so processing must be idempotent. If it is not, use a
    `Journal`.
    """
    pending_df = source.new_rows(table.progress.get("files", []))
    if pending_df is None:
        return
    checkpoint = table.progress.get("begun")
    if checkpoint and checkpoint["files"] == source.stamps:
        high_watermark = time_literal(datetime.fromisoformat(checkpoint["last"]))
        pending_df = pending_df.filter(col("received_at") > high_watermark)
    loads = plan_loads(pending_df, count)
    for load in loads[:-1]:
        checkpoint = {"files": source.stamps, "last": load.last.isoformat()}
        yield pending_df.filter(load.holds_row()), {"begun": checkpoint}
    for load in loads[-1:]:
        yield pending_df.filter(load.holds_row()), {
            "begun": None,
            "files": source.stamps,
        }


class Journal:
    """An append-only copy of a source's `columns` in numbered loads, each `key` in only one load.

    Rows with the same key must have the same arrival time. Each load is a folder that is committed
    by an atomic rename and whose name encodes its arrival time range. New rows are deduplicated
    only against loads that overlap their range, so in-order data needs almost no comparisons.
    """

    def __init__(
        self, work_folder: Folder, source: Source, columns: Sequence[str], key: str
    ):
        self.folder = work_folder / "journal"
        self.schema = StructType([source.rows.schema[name] for name in columns])
        self._staging = work_folder / "staging"
        self._source = source
        self._key = key
        self.folder.create()

    def read(self, *names: str) -> DataFrame:
        """Read the named loads. Each name must be in `folder.names()`."""
        paths = (f"{self.folder.path}/{name}" for name in names)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def last_arrival(self) -> datetime | None:
        """Return the arrival time up to which rows have been ingested, or None if empty."""
        return max(
            (_parse_load_range(name).last for name in self.folder.names()), default=None
        )

    def take_in(
        self, count: int, min_arrival: datetime = datetime.min
    ) -> Iterator[str]:
        """Ingest the source's new rows as about `count` loads, yielding each name once committed.

        Raises ValueError without adding anything if a new row arrived before `min_arrival`.
        """
        manifests = [name for name in self._staging.names() if name.endswith(".json")]
        df = self._source.new_rows(
            self._staging.read_json(manifests[-1]) if manifests else []
        )
        if df is None:
            return
        if loads := plan_loads(df, count):
            new_df = self._unknown(df, Load(loads[0].first, loads[-1].last))
            if loads[0].first < min_arrival:
                late_df = new_df.filter(col("received_at") < time_literal(min_arrival))
                for (arrival,) in late_df.select("received_at").take(1):
                    raise ValueError(
                        f"a row that arrived at {arrival} came after later ones"
                    )
            yield from self._add(new_df, loads)
        self._staging.publish_json(f"{len(manifests):010d}.json", self._source.stamps)

    def _unknown(self, df: DataFrame, span: Load) -> DataFrame:
        df = df.select(*self.schema.names)
        overlapping = [
            name
            for name in self.folder.names()
            if span.overlaps(_parse_load_range(name))
        ]
        if not overlapping:
            return df
        existing_keys = (
            self.read(*overlapping)
            .filter(span.holds_row())
            .select(self._key)
            .distinct()
        )
        return (
            df.distinct()
            .join(existing_keys, self._key, "left_anti")
            .select(*self.schema.names)
        )

    def _add(self, df: DataFrame, loads: Sequence[Load]) -> Iterator[str]:
        """Stage all loads in one pass, then move them into the journal one at a time."""
        split_points = [(0, to_micros(load.last - EPOCH)) for load in loads[:-1]]
        sliced_df = Slices.restore(df, [], ["received_at"], split_points).assign(df)
        staging_folder = self._staging / uuid.uuid4().hex
        loads_df = sliced_df.selectExpr(*df.columns, f"{SLICE_COLUMN} DIV 2 AS load")
        loads_df.write.partitionBy("load").parquet(staging_folder.path)

        staged_partitions = set(staging_folder.names())
        load_id = len(self.folder.names())
        for index, load in enumerate(loads):
            if f"load={index}" in staged_partitions:
                name = f"{load_id:010d}_{to_micros(load.first - EPOCH)}_{to_micros(load.last - EPOCH)}"
                staging_folder.move(f"load={index}", f"{self.folder.path}/{name}")
                load_id += 1
                yield name


def _parse_load_range(name: str) -> Load:
    return Load(*(EPOCH + int(bound) * MICROSECOND for bound in name.split("_")[1:]))
