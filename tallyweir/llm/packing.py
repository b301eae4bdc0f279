"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) counts open sequences by gap
(remaining capacity) and places each piece to minimize the sum of the squared counts. This keeps a
few gaps of every size available, so later pieces can find an exact fit.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyweir.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from tallyweir.llm.corpus import deduplicate_documents, small_arrow_batches
from tallyweir.llm.texts import to_text_buffer, iter_chunks
from tallyweir.llm.token_ids import CachingEncoder
from tallyweir.sources.folders import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 4 << 20
_PLACEMENT_SCHEMA = "doc_id bigint, piece int, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    shard_pieces: int = 25_000,
) -> DataFrame:
    """Bin-pack `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset) per piece, where
    `ids` holds little-endian 32-bit token ids. `end_id` is appended to each document's tokens.
    Only documents longer than `capacity` are split, and only the first piece can be shorter.

    `tokenizer_file` is read on the driver, by default from the directory in the TOKENIZER_DIR
    environment variable. Pieces are hash-partitioned into shards of about `shard_pieces` and each
    shard is packed independently, which wastes about half a sequence per shard.

    A null or empty text encodes to just `end_id`. Pieces of equal length are placed in id order.
    Null and duplicate ids are handled as in `deduplicate_documents`, other columns are ignored,
    and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    texts = deduplicate_documents(docs.select(col("doc_id").cast("bigint"), "text"))
    pieces = texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        partial(_tokenize_and_split, definition, capacity, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    with small_arrow_batches(docs):
        pieces = materialize(pieces.withColumn("ids_crc32", crc32("ids")), "pieces")

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        local_sequence_ids, offsets = pack_sum_of_squares(
            shard["length"].to_pylist(), capacity
        )
        sequence_ids = (shard["shard"].to_numpy() << 32) + local_sequence_ids
        columns = [shard["doc_id"], shard["piece"], sequence_ids, offsets]
        return pa.table(columns, ["doc_id", "piece", "sequence_id", "offset"])

    shard_id = pmod(
        xxhash64("doc_id", "piece"), lit(pieces.count() // shard_pieces + 1)
    )
    piece_lengths = pieces.select("doc_id", "piece", "length", shard_id.alias("shard"))
    placements = piece_lengths.groupBy("shard").applyInArrow(
        pack_shard, _PLACEMENT_SCHEMA
    )
    return pieces.join(placements, ["doc_id", "piece"]).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `ids`, `doc_ids` and `lengths` in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence id and offset of each.

    A new sequence is opened only if no open one has room: all pieces are known up front, so no
    more will arrive to fill a gap opened just to diversify gap sizes. Ties go to the smallest gap.
    """
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    placements = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for index, length in enumerate(lengths):
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if len(gaps):
            # The old gap's count decreases and, unless the sequence is full, the new one's rises.
            cost_delta = (
                1
                - 2 * gap_counts[gaps]
                + (gaps > length) * (2 * gap_counts[gaps - length] + 1)
            )
            gap = int(gaps[cost_delta.argmin()])
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        if gap > length:
            gap_counts[gap - length] += 1
            sequences_by_gap[gap - length].append(sequence_id)
        placements[:, index] = sequence_id, capacity - gap
    return placements[0], placements[1]


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(definition.value)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        token_ids, doc_offsets = encoder.encode(to_text_buffer(chunk["text"]))
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
        doc_lengths = np.diff(doc_offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer(4 * lengths_to_offsets(lengths)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_indices), buffers
                ).cast("binary"),
            }
        )
