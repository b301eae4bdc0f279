"""Detect benchmark items in documents, verbatim or with different numbers, names and units.

Both sides are tokenized twice, literally and as templates, then split into token windows and joined
on the window hashes. A fixed-size Bloom filter prunes non-matching document windows before the
join, so the benchmark can be any size. Windows that match at the same relative offset form an
alignment.

A document's signature (the `trace` column) identifies the windows it shares with the benchmark.
Duplicate documents have the same signature, as do documents that quote the same passage, so each
distinct signature is aligned only once.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    inline,
    least,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tallyweir.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    rolling_hashes,
)
from tallyweir.llm.corpus import deduplicate_documents, small_arrow_batches
from tallyweir.llm.templates import LITERAL, NAME, TokenizedTexts, tokenize_texts
from tallyweir.llm.texts import to_text_buffer, iter_chunks
from tallyweir.sources.folders import materialize

_CHUNK_BYTES = 4 << 20
_BLOOM_INDEX_BITS = 26
# With fewer literal tokens than this, a template is just a list of numbers or names.
_MIN_LITERALS = 3
_WINDOW_SCHEMA = (
    "id bigint, as_template boolean, hash bigint, place int, width int, tokens int,"
    " slots array<struct<is_name: boolean, value: bigint>>"
)
_JOIN_KEYS = ["as_template", "hash", "width"]

Batches = Iterable[pa.RecordBatch]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return (doc_id, item_id, verbatim, coverage) for each `benchmark` item found in a document.

    An alignment is a match if its windows of `window` (default 8) tokens cover at least
    `min_tokens` (default 13) tokens of the item, or all of a shorter item, and its slots are
    consistent: equal values in the item map to equal values in the document, and distinct names map
    to distinct names. `coverage` is the fraction of the item covered by the best alignment.
    `verbatim` is true if the literal tokens alone produced a match.

    Items with null text or fewer than `min_item_tokens` (default 5) tokens never match. Items are
    deduplicated by text, keeping the lowest item_id, which may be null. Null and duplicate doc_ids
    are handled as in `deduplicate_documents`, null texts are treated as empty, and other columns
    are ignored.

    Returns one row per document-item pair. To filter a corpus, use `find_contaminated_documents`.
    """
    doc_signatures, matches = _match_signatures(docs, benchmark, **options)
    return doc_signatures.join(matches, "trace").drop("trace")


def find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return (doc_id, n_items, item_id, verbatim, coverage) for each contaminated document.

    See `find_benchmark_matches` for the matching rules. The last three columns describe the best
    match, with ties broken by lowest item_id. Matches are aggregated per signature, so a passage
    shared by many documents and many items never expands to one row per pair.
    """
    doc_signatures, matches = _match_signatures(docs, benchmark, **options)
    match = struct("item_id", "verbatim", "coverage")
    best_match = min_by(match, expr("struct(-coverage, NOT verbatim, item_id)"))
    summaries = matches.groupBy("trace").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    contaminated = doc_signatures.join(
        materialize(summaries, "benchmark-matches"), "trace"
    )
    return materialize(
        contaminated.select("doc_id", "n_items", "best.*"), "contaminated"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_id, verbatim, coverage) for every document.

    The last three columns are as in `find_contaminated_documents`, and null for clean documents.
    An empty benchmark leaves all documents clean. Empty `docs` yields an empty result.
    """
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    contaminated = find_contaminated_documents(docs, benchmark, **options)
    return docs.join(contaminated, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "verbatim",
        "coverage",
    )


def _match_signatures(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """Return signatures (doc_id, trace) and their matches (trace, item_id, verbatim, coverage)."""
    valid_text = make_valid_utf8("text").alias("text")
    items = benchmark.groupBy(valid_text).agg(
        F.min("item_id").cast("bigint").alias("id")
    )
    item_windows = items.mapInArrow(
        partial(_extract_item_windows, window, min_item_tokens), _WINDOW_SCHEMA
    )
    item_windows = materialize(item_windows, "benchmark-windows")
    widths = [width for (width,) in item_windows.select("width").distinct().collect()]

    texts = deduplicate_documents(docs.select("doc_id", valid_text))
    doc_windows = texts.selectExpr("cast(doc_id AS bigint) AS id", "text").mapInArrow(
        partial(_extract_document_windows, _build_bloom_filter(item_windows), widths),
        _WINDOW_SCHEMA,
    )
    with small_arrow_batches(docs):
        signatures = materialize(
            _build_signatures(doc_windows.join(item_windows, _JOIN_KEYS, "left_semi")),
            "benchmark-traces",
        )

    unique_signatures = signatures.groupBy("trace").agg(
        first("windows").alias("windows")
    )
    hits = (
        unique_signatures.select("trace", inline("windows"))
        .alias("doc")
        .join(item_windows.alias("item"), _JOIN_KEYS)
    )
    alignments = (
        hits.selectExpr(
            "trace",
            "item.id AS item_id",
            "item.tokens",
            "as_template",
            "doc.place - item.place AS shift",
            "sequence(item.place, item.place + width - 1) AS covered",
            "zip_with(item.slots, doc.slots, (old, new) -> struct(old, new)) AS fillings",
        )
        .groupBy("trace", "item_id", "tokens", "as_template", "shift")
        .agg(
            size(_collect_array_union("covered")).alias("covered"),
            _collect_array_union("fillings").alias("fillings"),
        )
        .filter(col("covered") >= least("tokens", lit(min_tokens)))
        .filter(_is_consistent(col("fillings")))
    )
    matches = alignments.groupBy("trace", "item_id").agg(
        expr("NOT min(as_template) AS verbatim"),
        expr("max(covered / tokens) AS coverage"),
    )
    return signatures.select("doc_id", "trace"), matches


def _build_signatures(matched_windows: DataFrame) -> DataFrame:
    """Return (doc_id, trace, windows): each document's matched windows and their SHA-256 digest.

    Positions are relative to the first matched window of each tokenization (literal or template),
    so preceding text does not affect the signature.
    """
    grouped = matched_windows.groupBy(col("id").alias("doc_id")).agg(
        sort_array(collect_list(struct(*_JOIN_KEYS, "place", "slots"))).alias(
            "windows"
        ),
        expr("min(if(as_template, place, NULL)) AS template_start"),
        expr("min(if(as_template, NULL, place)) AS literal_start"),
    )

    def normalize_position(window: Column) -> Column:
        start = when(window["as_template"], col("template_start"))
        return window.withField(
            "place", window["place"] - start.otherwise(col("literal_start"))
        )

    normalized = grouped.select(
        "doc_id", transform("windows", normalize_position).alias("windows")
    )
    return normalized.withColumn(
        "trace", unhex(sha2(col("windows").cast("string"), 256))
    )


def _collect_array_union(array_col: str) -> Column:
    return array_distinct(flatten(collect_list(array_col)))


def _is_consistent(substitutions: Column) -> Column:
    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    names = F.filter(substitutions["new"], lambda slot: slot["is_name"])
    return all_distinct(substitutions["old"]) & all_distinct(names)


def _build_bloom_filter(windows: DataFrame) -> Broadcast:
    """Build and broadcast an 8 MiB Bloom filter with two bits set per window hash."""
    bit_exprs = [
        f"shiftright(hash, {shift}) & {(1 << _BLOOM_INDEX_BITS) - 1}"
        for shift in (0, 32)
    ]
    words = (
        windows.selectExpr(f"explode(array({', '.join(bit_exprs)})) AS bit")
        .groupBy(expr("bit DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << (_BLOOM_INDEX_BITS - 6), "<i8")
    bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _is_bit_set(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_indices = hashes & ((1 << _BLOOM_INDEX_BITS) - 1)
    return (bitset[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8)) & 1 == 1


def _extract_item_windows(
    window: int, min_item_tokens: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield all benchmark item windows. An item shorter than `window` forms a single window."""
    for chunk in iter_chunks(batches, _CHUNK_BYTES // 8):
        for as_template, tokenized in enumerate(
            tokenize_texts(to_text_buffer(chunk["text"]))
        ):
            widths = np.minimum(np.diff(tokenized.bounds), window)[
                offsets_to_parent_indices(tokenized.bounds)
            ]
            for width in range(min(min_item_tokens, window), window + 1):
                hashes = rolling_hashes(tokenized.symbols, width).view(np.int64)
                starts = np.flatnonzero(widths[: len(hashes)] == width)
                yield _build_window_batch(
                    chunk["id"], tokenized, as_template, width, starts, hashes
                )


def _extract_document_windows(
    bit_filter: Broadcast, widths: Sequence[int], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        for as_template, tokenized in enumerate(
            tokenize_texts(to_text_buffer(chunk["text"]))
        ):
            for width in widths:
                hashes = rolling_hashes(tokenized.symbols, width).view(np.int64)
                starts = np.flatnonzero(_is_bit_set(bit_filter.value, hashes))
                starts = starts[_is_bit_set(bit_filter.value, hashes[starts] >> 32)]
                yield _build_window_batch(
                    chunk["id"], tokenized, as_template, width, starts, hashes
                )


def _build_window_batch(
    ids: pa.Array,
    tokenized: TokenizedTexts,
    as_template: int,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of the windows at `starts` that fit in one text and have enough literals."""
    row_indices = np.searchsorted(tokenized.bounds, starts, "right") - 1
    token_indices = starts[:, None] + np.arange(width)
    is_slot = tokenized.kinds[token_indices] != LITERAL
    valid = starts + width <= tokenized.bounds[row_indices + 1]
    valid &= (~is_slot).sum(axis=1) >= min(_MIN_LITERALS, width)
    row_indices = row_indices[valid]
    starts = starts[valid]
    token_indices = token_indices[valid]
    is_slot = is_slot[valid]

    slot_indices = token_indices[is_slot]
    fields = [
        tokenized.kinds[slot_indices] == NAME,
        tokenized.values[slot_indices].view(np.int64),
    ]
    slots = pa.StructArray.from_arrays(fields, ["is_name", "value"])
    slot_offsets = lengths_to_offsets(is_slot.sum(axis=1)).astype(np.int32)
    return pa.record_batch(
        {
            "id": ids.take(row_indices),
            "as_template": np.full(len(row_indices), bool(as_template)),
            "hash": hashes[starts],
            "place": (starts - tokenized.bounds[row_indices]).astype(np.int32),
            "width": np.full(len(row_indices), width, np.int32),
            "tokens": np.diff(tokenized.bounds)[row_indices].astype(np.int32),
            "slots": pa.ListArray.from_arrays(slot_offsets, slots),
        }
    )
