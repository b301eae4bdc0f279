"""Shuffle large numbers of small integer records as compressed columnar payloads.

A Spark row costs about twenty bytes in a shuffle, several times the size of the word it describes.
Instead, a task's records for one shard are serialized into a single payload row. Sorted keys are
delta-encoded and each byte plane is compressed separately, which takes a few bytes per record.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from tallyweir.llm.arrays import release_memory, find_run_starts, sum_by_key
from tallyweir.session import get_shuffle_partitions

PAYLOAD_SCHEMA = "shard int, kind int, records int, columns array<binary>"

Columns = Sequence[np.ndarray]
ShardHandler = Callable[[int, Iterator[tuple[int, Columns]]], Iterable[pa.RecordBatch]]
Reducer = Callable[..., Columns]

_COMBINE_BUFFER_RECORDS = 1 << 20


def split_by_shard(
    shard_ids: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, Columns]]:
    """Split columns that are already sorted by shard into per-shard slices."""
    starts = find_run_starts(shard_ids).tolist()
    for start, end in zip(starts, [*starts[1:], len(shard_ids)]):
        yield int(shard_ids[start]), [column[start:end] for column in columns]


def serialize_payloads(
    shard_slices: Iterable[tuple[int, Columns]], kind: int = 0
) -> pa.RecordBatch:
    """Serialize each shard slice as one payload. The first column is the key, ideally sorted."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [
        {
            "shard": shard,
            "kind": kind,
            "records": len(keys),
            "columns": [
                _compress_column(c, compressor)
                for c in (np.diff(keys, prepend=0), *values)
            ],
        }
        for shard, (keys, *values) in shard_slices
    ]
    fields = [(name, pa.int32()) for name in ("shard", "kind", "records")]
    schema = pa.schema([*fields, ("columns", pa.list_(pa.binary()))])
    return pa.RecordBatch.from_pylist(rows, schema)


def deserialize_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield payloads one at a time, with `columns` decoded into arrays."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for offset in range(0, len(batch), 16):
            for row in batch.slice(offset, 16).to_pylist():
                key_deltas, *values = (
                    _decompress_column(column, decompressor)
                    for column in row["columns"]
                )
                yield row | {"columns": [key_deltas.cumsum(), *values]}
    release_memory()


def map_shards(parcels: DataFrame, handler: ShardHandler, schema: str) -> DataFrame:
    """Call `handler(shard, payloads)` for each shard, with (kind, columns) pairs sorted by kind.

    Payloads are streamed. If the salt column `lane` is present, each salt bucket of a shard is
    processed separately.
    """
    group_keys = [name for name in ("shard", "lane") if name in parcels.columns]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard, *_), rows in groupby(
            deserialize_payloads(batches), itemgetter("shard", *group_keys)
        ):
            yield from handler(shard, map(itemgetter("kind", "columns"), rows))

    # With about one shard per partition, hashing would give some several and leave others empty.
    n_partitions = get_shuffle_partitions(parcels.sparkSession)
    partition_key = expr(
        "shard + bigint(hash(lane))" if "lane" in group_keys else "shard"
    )
    partitioned = parcels.repartitionById(
        n_partitions, pmod(partition_key, lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions(*group_keys, "kind").mapInArrow(
        process_partition, schema
    )


def compute_partial_sums(
    blocks: Iterable[Columns], reducer: Reducer = sum_by_key
) -> Iterator[Columns]:
    """Yield partial sums by key, buffering about a million records at a time."""
    buffer, n_records = [], 0
    for columns in blocks:
        buffer.append(columns)
        n_records += len(columns[0])
        if n_records >= _COMBINE_BUFFER_RECORDS:
            yield _reduce_blocks(buffer, reducer)
            buffer, n_records = [], 0
    if buffer:
        yield _reduce_blocks(buffer, reducer)


def merge_partial_sums(
    parcels: Iterable[tuple[int, Columns]], reducer: Reducer = sum_by_key
) -> Columns:
    """Sum a shard's payloads by key incrementally, using little memory beyond the result."""
    total: list[Columns] = []
    for partial_sums in compute_partial_sums(
        (columns for _, columns in parcels), reducer
    ):
        total = [
            _reduce_blocks([*total, partial_sums], reducer) if total else partial_sums
        ]
    return total[0]


def add_up(
    shard: int, parcels: Iterable[tuple[int, Columns]]
) -> Iterator[pa.RecordBatch]:
    """Sum a shard's payloads by key into a single payload. Used as a `map_shards` handler."""
    yield serialize_payloads([(shard, merge_partial_sums(parcels))])


def _reduce_blocks(blocks: list[Columns], reducer: Reducer) -> Columns:
    return reducer(*map(np.concatenate, zip(*blocks)))


def _compress_column(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    values = np.ascontiguousarray(values, "<i8")
    byte_width = max(1, (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    stream = compressor.compressobj(size=byte_width * len(values))
    planes = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    ]
    return b"".join([bytes([byte_width]), *planes, stream.flush()])


def _decompress_column(
    block: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(block[1:]), np.uint8).reshape(
        block[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()
