"""Find and remove long repeated passages using sharded suffix arrays.

A window is any `min_bytes` consecutive bytes of a document. Its anchor (minimizer) is the minimum
hash of its shorter, fixed-length substrings, so identical windows have the same anchor regardless
of position. Adjacent windows usually share an anchor and are grouped into one piece. Every
occurrence of a window is therefore in a piece with the same anchor, so pieces can be partitioned
by anchor into shards that are sorted independently, each in a small, fixed amount of memory.

Pieces are first shuffled without their text. A piece with a unique anchor cannot repeat elsewhere,
and identical pieces are deduplicated, so duplicates never increase shard size. A hot anchor that
still has too many distinct pieces, e.g. at the boundary of a very common passage, is salted across
several shards. Each of those shards forwards one occurrence of every window to the next pass,
which splits them again using longer anchors. In the final pass the anchor is the whole window.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyweir.functions.columns import let, null_to_empty
from tallyweir.llm.arrays import (
    offsets_to_parent_indices,
    find_run_starts,
    rolling_hashes,
    rolling_min,
)
from tallyweir.llm.corpus import deduplicate_documents, small_arrow_batches
from tallyweir.llm.suffix_sort import compute_lcp_array, build_suffix_array
from tallyweir.llm.texts import (
    TextBuffer,
    to_text_buffer,
    iter_chunks,
    split_on_whitespace,
    hash_strings,
)
from tallyweir.session import get_shuffle_partitions
from tallyweir.sources.folders import ScratchSpace, materialize

_SLAB_BYTES = 1 << 17
_SHARD_BYTES = 1 << 16
_MAX_LOOP_WINDOWS = 1024
_WORD_CHUNK_BYTES = 1 << 20
_HASH_BYTES = 8
_PIECE_SCHEMA = "doc_id bigint, origin int, start int, length int, anchor bigint, digest bigint, looped boolean"


def find_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 400, max_pieces: int = 128
) -> DataFrame:
    """Return (doc_id, spans) for each document in `docs` (doc_id, text) with a repeated passage.

    A byte is repeated if it is part of `min_bytes` consecutive bytes of UTF-8 text that also occur
    at another position, in the same or another document. All occurrences count, including
    overlapping ones. `spans` lists the maximal runs of such bytes as sorted, 0-based (start, end).

    `max_pieces` limits how much one anchor adds to a shard and does not affect the result. Null
    texts are treated as empty. Null and duplicate ids are handled as in `deduplicate_documents`,
    so a redelivered document does not count as a repeat. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("a passage has at least one byte")
    texts = deduplicate_documents(docs.select(col("doc_id").cast("bigint"), "text"))
    segments = texts.selectExpr("doc_id", "0 AS origin", "cast(text AS binary) AS text")
    span_dfs = []
    with small_arrow_batches(docs), ScratchSpace("repeats") as scratch:
        for anchor_bytes in sorted(
            {max(min_bytes // 4, 1), max(min_bytes - 15, 1), min_bytes}
        ):
            pieces = segments.mapInArrow(
                partial(_split_into_pieces, min_bytes, anchor_bytes), _PIECE_SCHEMA
            )
            duplicate_spans, distinct_pieces = _deduplicate_pieces(pieces, scratch)
            # When the anchor is the whole window, pieces differ only in length, which is bounded.
            is_hot = (col("count") > max_pieces) & lit(anchor_bytes < min_bytes)
            hot_anchors = scratch.keep(
                distinct_pieces.groupBy("anchor").count().filter(is_hot)
            )
            pieces_with_text = _with_text(
                _salt_hot_anchors(distinct_pieces, hot_anchors, max_pieces), segments
            )
            shard_results = scratch.keep(
                _find_repeats_by_shard(pieces_with_text, min_bytes)
            )
            span_dfs += [
                duplicate_spans,
                shard_results.filter("text IS NULL").drop("text"),
            ]
            if hot_anchors.isEmpty():
                break
            forwarded = shard_results.filter("text IS NOT NULL")
            segments = forwarded.selectExpr("doc_id", "start AS origin", "text")
        return materialize(
            _merge_spans(reduce(DataFrame.unionByName, span_dfs)), "repeated-spans"
        )


def find_repeated_word_spans(docs: DataFrame, *, min_words: int = 51) -> DataFrame:
    """Like `find_repeated_spans`, but measure passages and `spans` in words instead of bytes.

    Words are split on runs of ASCII whitespace, preserving case and punctuation. Each word is
    replaced by its 64-bit hash for sorting, so all passages of `min_words` words have equal width.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = deduplicate_documents(docs.select(col("doc_id").cast("bigint"), "text"))
    with small_arrow_batches(docs), ScratchSpace("repeats") as scratch:
        hashed_docs = scratch.keep(
            texts.mapInArrow(_hash_words, "doc_id bigint, text binary")
        )
        byte_spans = find_repeated_spans(hashed_docs, min_bytes=min_words * _HASH_BYTES)

    # A span can extend a few bytes into the hashes of the non-matching words on either side.
    def to_word_span(span: Column) -> Column:
        start = ceil(span["start"] / _HASH_BYTES)
        end = floor(span["end"] / _HASH_BYTES)
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    return byte_spans.withColumn("spans", transform("spans", to_word_span))


def remove_repeats(docs: DataFrame, *, min_bytes: int = 400) -> DataFrame:
    """Remove the passages found by `find_repeated_spans` from the text of `docs`.

    A character partially covered by a span is removed entirely, so the text stays valid UTF-8.
    Documents reduced to only whitespace are dropped. All other documents, including those with
    null or empty text, and all other columns are preserved.
    """
    docs = deduplicate_documents(docs)
    rows = docs.select("doc_id", struct("*").alias("row"))
    joined = join_spans(rows, find_repeated_spans(docs, min_bytes=min_bytes))
    text = col("row.text")
    has_no_spans = col("spans").isNull()
    cleaned_text = remove_spans(text, col("spans"), whole_characters=True).cast(
        "string"
    )
    row = col("row").withField("text", when(has_no_spans, text).otherwise(cleaned_text))
    retained_rows = F.filter(
        array(row), lambda doc: has_no_spans | doc["text"].rlike(r"\S")
    )
    return joined.select(inline(retained_rows))


def join_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join `spans` to `docs`. Spans grow with the corpus, so they are not broadcast."""
    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left")


def remove_spans(
    text: Column, spans: Column, *, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of `text` outside `spans`. Null text and spans are treated as empty."""

    def concat_gaps(data: Column) -> Column:
        def align_to_boundary(offset: Column, direction: int) -> Column:
            def step(position: Column, _: Column) -> Column:
                is_continuation = substring(data, position + 1, 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )
                return when(is_continuation, position + direction).otherwise(position)

            return (
                aggregate(lit([1, 2, 3]), offset, step) if whole_characters else offset
            )

        starts = array_prepend(
            transform(spans, lambda span: align_to_boundary(span["end"], 1)), 0
        )
        ends = transform(spans, lambda span: align_to_boundary(span["start"], -1))
        gaps = zip_with(
            starts,
            array_append(ends, length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return when(spans.isNull(), data).otherwise(array_join(gaps, "").cast("binary"))

    return let(null_to_empty(text).cast("binary"), concat_gaps)


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with the concatenated hashes of its words."""
    for chunk in iter_chunks(batches, _WORD_CHUNK_BYTES):
        words = split_on_whitespace(to_text_buffer(chunk["text"]))
        hashes = hash_strings(words.distinct)[words.codes]
        contents = (
            doc_hashes.tobytes() for doc_hashes in np.split(hashes, words.bounds[1:-1])
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text": pa.array(contents, pa.binary())}
        )


def _split_into_pieces(
    width: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split segments into pieces. Each segment starts at byte offset `origin` in its document."""
    for chunk in iter_chunks(batches, _SLAB_BYTES):
        texts = to_text_buffer(chunk["text"])
        origins = chunk["origin"].to_numpy()
        for slab_offset in range(0, len(texts.data) - width + 1, _SLAB_BYTES):
            data = texts.data[slab_offset : slab_offset + _SLAB_BYTES + width - 1]
            slab = TextBuffer(data, texts.bounds - slab_offset)
            rows, starts, ends, anchors, is_periodic = _find_anchor_runs(
                slab, width, anchor_bytes
            )
            raw = data.tobytes()
            contents = (
                raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            )
            digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "origin": origins[rows],
                    "start": (origins[rows] + starts - slab.bounds[rows]).astype(
                        np.int32
                    ),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "digest": digests.view(np.int64),
                    "looped": is_periodic,
                }
            )


def _find_anchor_runs(
    slab: TextBuffer, width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's row, byte range and anchor, and whether the anchor recurs within it.

    Only these periodic (`looped`) pieces can contain the same window twice.
    """
    hashes = rolling_hashes(slab.data, anchor_bytes)
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed_hashes = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = rolling_min(packed_hashes, width - anchor_bytes + 1)

    boundaries = np.concatenate(
        [find_run_starts(minimizers), slab.bounds, slab.bounds - width + 1]
    )
    boundaries = np.unique(boundaries.clip(0, len(minimizers)))
    rows = np.searchsorted(slab.bounds, boundaries[:-1], "right") - 1
    within_text = boundaries[:-1] + width <= slab.bounds[rows + 1]
    rows = rows[within_text]
    starts = boundaries[:-1][within_text]
    stops = boundaries[1:][within_text]
    anchors = hashes[minimizers[starts] & position_mask]

    first = find_run_starts(
        rows, anchors, (starts - slab.bounds[rows]) // _MAX_LOOP_WINDOWS
    )
    last = np.append(first, len(starts))[1:] - 1
    return (
        rows[first],
        starts[first],
        stops[last] + width - 1,
        anchors[first],
        last > first,
    )


def _deduplicate_pieces(
    pieces: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicated pieces and the distinct pieces that need suffix sorting."""
    pieces = scratch.keep(pieces)
    anchors = pieces.groupBy("anchor").agg(
        count("*").alias("pieces"),
        expr("min(digest) < max(digest) OR max(looped) AS mixed"),
    )
    anchors = scratch.keep(anchors.filter("pieces > 1 OR mixed").drop("pieces"))
    candidates = scratch.keep(pieces.join(anchors, "anchor"))
    scratch.discard(pieces, anchors)

    dedup_keys = ["anchor", "digest", "length"]
    mixed_pieces = candidates.filter("mixed")
    first_occurrence = F.min(struct("doc_id", "origin", "start"))
    distinct_pieces = mixed_pieces.groupBy(dedup_keys).agg(
        count("*").alias("copies"), first_occurrence.alias("first")
    )
    distinct_pieces = scratch.keep(
        distinct_pieces.select(*dedup_keys, "copies", "first.*")
    )
    duplicates = mixed_pieces.join(
        distinct_pieces.filter("copies > 1"), dedup_keys, "left_semi"
    )
    duplicates = duplicates.unionByName(candidates.filter("NOT mixed"))
    return (
        duplicates.selectExpr("doc_id", "start", "start + length AS end"),
        distinct_pieces,
    )


def _salt_hot_anchors(
    pieces: DataFrame, hot_anchors: DataFrame, max_pieces: int
) -> DataFrame:
    """Salt each of `hot_anchors` (anchor, count) into several keys and flag the salted pieces."""
    salt = pmod("digest", ceil(col("count") / max_pieces))
    return pieces.join(hot_anchors, "anchor", "left").withColumns(
        {"anchor": xxhash64("anchor", salt), "salted": col("count").isNotNull()}
    )


def _with_text(pieces: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each piece's bytes. Pieces are grouped by segment so its text is joined only once."""
    pieces_by_segment = pieces.groupBy("doc_id", "origin").agg(
        collect_list(struct("anchor", "salted", "start", "length")).alias("pieces")
    )

    def attach_text(data: Column, piece: Column) -> Column:
        position = piece["start"] - col("origin") + 1
        return piece.withField("text", substring(data, position, piece["length"]))

    pieces_with_text = let(
        col("text"), lambda data: transform("pieces", lambda p: attach_text(data, p))
    )
    return pieces_by_segment.join(segments, ["doc_id", "origin"]).select(
        "doc_id", inline(pieces_with_text)
    )


def _find_repeats_by_shard(pieces: DataFrame, width: int) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_anchor(batches):
            yield from _find_shard_repeats(shard, width)

    # Suffix sorting costs far more per byte than AQE assumes when it coalesces partitions.
    return (
        pieces.select("anchor", "salted", "doc_id", "start", "text")
        .repartition(get_shuffle_partitions(pieces.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(process_partition, "doc_id bigint, start int, end int, text binary")
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup pieces sorted by anchor into small batches, keeping each anchor in one batch."""
    pending: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, _SHARD_BYTES):
        pieces = pa.concat_batches([*pending, chunk])
        last_anchor_start = int(find_run_starts(pieces["anchor"].to_numpy())[-1])
        if last_anchor_start:
            yield pieces.slice(0, last_anchor_start)
        pending = [pieces.slice(last_anchor_start)]
    yield from pending


def _find_shard_repeats(shard: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans of suffixes that share a `width`-byte prefix with a suffix array neighbour.

    Then yield rows with non-null text for the next pass: the ranges of salted pieces that contain
    one occurrence of each of their windows.
    """
    texts = to_text_buffer(shard["text"])
    rows = offsets_to_parent_indices(texts.bounds)
    is_window = np.arange(len(rows)) + width <= texts.bounds[1:][rows]
    suffix_array = build_suffix_array(texts.data, width)
    suffix_array = suffix_array[is_window[suffix_array]]
    matches_next = compute_lcp_array(texts.data, suffix_array, width) == width

    is_repeated = np.zeros(len(rows), bool)
    is_repeated[suffix_array[:-1][matches_next]] = is_repeated[
        suffix_array[1:][matches_next]
    ] = True
    is_forwarded = is_window & np.asarray(shard["salted"])[rows]
    is_forwarded[suffix_array[1:][matches_next]] = False

    for mask, include_text in ((is_repeated, False), (is_forwarded, True)):
        positions = np.flatnonzero(mask)
        run_starts = find_run_starts(
            positions - np.arange(len(positions)), rows[positions]
        )
        starts, span_rows = positions[run_starts], rows[positions[run_starts]]
        ends = starts + np.diff(run_starts, append=len(positions)) + width - 1
        shift = shard["start"].to_numpy()[span_rows] - texts.bounds[span_rows]
        contents = (
            texts.data[a:b].tobytes() if include_text else None
            for a, b in zip(starts, ends)
        )
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(span_rows),
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
                "text": pa.array(contents, pa.binary()),
            }
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. Gaps occur where running start and end counts match."""
    endpoints = spans.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    merged = endpoints.selectExpr(
        "doc_id",
        "filter(starts, (edge, i) -> i = 0 OR ends[i - 1] < edge) AS start",
        "filter(ends, (edge, i) -> i = size(ends) - 1 OR edge < starts[i + 1]) AS end",
    )
    return merged.select("doc_id", arrays_zip("start", "end").alias("spans"))
