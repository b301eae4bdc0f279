"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Hash each document's shingles with one hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets are deduplicated.
2. Index each document by its rarest sketch values (prefix filtering): enough to share a posting
   list with each of its near duplicates, but usually none that come from boilerplate.
3. Pick the most representative document in each posting list as its pivot. Lists with the same
   pivot overlap heavily and are merged into one candidate group. Pairs are never materialized.
4. Process each candidate group in bounded blocks. A task filters candidates with union sketches,
   verifies them against the full sets, and emits only a spanning forest of the edges.
5. For groups that span several blocks, compare still-unconnected documents across blocks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from tallyweir.llm.arrays import to_list_array
from tallyweir.llm.corpus import deduplicate_documents, small_arrow_batches
from tallyweir.llm.shingles import (
    SimilarityConfig,
    ShingleSetBlock,
    compute_shingle_sets,
)
from tallyweir.llm.texts import to_text_buffer, iter_chunks
from tallyweir.operators.graph import with_component
from tallyweir.sources.folders import ScratchSpace, materialize

_CHUNK_BYTES = 4 << 20
# Minimum weight of a shingle set in a block, which also caps the number of sets per block.
_MIN_WEIGHT = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_size: int = 64,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) and return (doc_id, n_shingles, component_id, kept).

    A document's shingle set contains its distinct n-grams of `shingle_words` words, after
    splitting on ASCII whitespace and lowercasing A to Z. A shorter text is a single shingle. Two
    documents share an edge if the Jaccard similarity of their full sets is at least `min_percent`
    percent. component_id is the smallest doc_id in the connected component; that document is kept.

    Edges are verified against the 64-bit hashes of all shingles. Sketching misses a true edge with
    probability below one in a billion. `block_shingles` bounds memory without affecting results.

    Null texts and texts without words have empty sets and form singleton components. Null and
    duplicate ids are handled as in `deduplicate_documents`, other columns are ignored, and empty
    input produces empty output.
    """
    likeness = SimilarityConfig(shingle_words, min_percent, sketch_size)
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the threshold must be from 1 to 100"
        )
    if likeness.allowed_misses() >= sketch_size:
        raise ValueError(
            f"sketches of {sketch_size} values cannot find {min_percent}% likeness"
        )
    texts = deduplicate_documents(docs.select(col("doc_id").cast("bigint"), "text"))

    with small_arrow_batches(docs), ScratchSpace("near-duplicates") as scratch:
        schema = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>"
        sketches = scratch.keep(
            texts.mapInArrow(partial(_compute_sketches, likeness), schema)
        )
        unique_sketches = scratch.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch"))
        )
        candidates = _build_candidate_groups(
            _build_inverted_index(unique_sketches, likeness, scratch),
            block_shingles,
            scratch,
        )
        shingle_sets = scratch.keep(
            texts.join(candidates, "doc_id", "left_semi").mapInArrow(
                partial(_compute_full_shingle_sets, likeness),
                "doc_id bigint, shingles array<bigint>",
            )
        )

        edges = _find_duplicate_edges(
            _assign_blocks(candidates), shingle_sets, likeness
        )
        labels = with_component(
            unique_sketches.select("doc_id", "digest"), "doc_id", edges, "label"
        )
        labels = scratch.keep(labels)
        multi_block = candidates.filter("blocks > 1")
        if not multi_block.isEmpty():
            overlap_bounds = _with_overlap_bound(
                multi_block.join(labels.drop("digest"), "doc_id"), shingle_sets, scratch
            )
            unresolved = overlap_bounds.filter(
                f"100 * reach >= {min_percent} * n_shingles"
            )
            edges = _find_duplicate_edges(
                _assign_block_pairs(unresolved, block_shingles, scratch),
                shingle_sets,
                likeness,
            )
            labels = with_component(labels, "label", edges, "label")

        components = sketches.join(labels.drop("doc_id"), "digest", "left").select(
            "doc_id", "n_shingles", coalesce("label", "doc_id").alias("component_id")
        )
        return materialize(
            components.withColumn("kept", expr("doc_id = component_id")), "groups"
        )


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        shingle_sets = compute_shingle_sets(
            to_text_buffer(chunk["text"]), likeness.shingle_words
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "sketch": to_list_array(
                    [shingles[: likeness.sketch_size] for shingles in shingle_sets]
                ),
            }
        )


def _compute_full_shingle_sets(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        shingle_sets = compute_shingle_sets(
            to_text_buffer(chunk["text"]), likeness.shingle_words
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "shingles": to_list_array(shingle_sets)}
        )


def _build_inverted_index(
    unique_sketches: DataFrame, likeness: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build the inverted index as (value, doc_id, n_shingles, oddness) rows.

    At most m values of a sketch are missing from a near duplicate's sketch. The rarest value they
    share is therefore among the m + 1 rarest of each, so only that prefix is indexed.
    """
    postings = unique_sketches.select(
        "doc_id", "n_shingles", explode("sketch").alias("value")
    )
    shared_value_counts = scratch.keep(
        postings.groupBy("value").count().filter("count > 1")
    )
    shared_by_doc = (
        postings.join(shared_value_counts, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(sort_array(collect_list(struct("count", "value"))).alias("shared"))
    )
    max_difference = expr(
        f"n_shingles * {100 - likeness.min_percent} DIV {likeness.min_percent}"
    )
    max_misses = least(max_difference, lit(likeness.allowed_misses()))
    n_unique = least("n_shingles", lit(likeness.sketch_size)) - size("shared")
    pivot_rank = struct(n_unique, -col("shared")[0]["count"], "n_shingles", "doc_id")
    prefix = F.slice(
        "shared.value", 1, greatest(max_misses + 1 - n_unique, lit(0)).cast("int")
    )
    return scratch.keep(
        shared_by_doc.select(
            "doc_id",
            "n_shingles",
            pivot_rank.alias("oddness"),
            explode(prefix).alias("value"),
        )
    )


def _document_weight() -> Column:
    return greatest("n_shingles", lit(_MIN_WEIGHT))


def _block_count(weight: Column, n_sets: Column, block_shingles: int) -> Column:
    return least(ceil(weight / block_shingles), n_sets).cast("int")


def _build_candidate_groups(
    postings: DataFrame, block_shingles: int, scratch: ScratchSpace
) -> DataFrame:
    """Return (pivot, doc_id, n_shingles, blocks) for candidate groups of two or more documents."""
    pivots = postings.groupBy("value").agg(F.min("oddness")["doc_id"].alias("pivot"))
    candidates = postings.join(scratch.keep(pivots), "value").select(
        "pivot", "doc_id", "n_shingles"
    )
    candidates = scratch.keep(candidates.distinct())
    n_blocks = _block_count(F.sum(_document_weight()), count("*"), block_shingles)
    group_stats = candidates.groupBy("pivot").agg(
        count("*").alias("size"), n_blocks.alias("blocks")
    )
    return scratch.keep(
        candidates.join(
            scratch.keep(group_stats.filter("size > 1").drop("size")), "pivot"
        )
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, replicating the pivot to connect them."""
    blocks_expr = (
        "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(hash(doc_id), blocks)))"
    )
    return candidates.selectExpr(
        "pivot", "doc_id", "doc_id AS label", f"explode({blocks_expr}) AS tile"
    )


def _with_overlap_bound(
    candidates: DataFrame, shingle_sets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add `reach`: how many of a candidate's shingles occur in other components of its group."""
    spans_components = (F.min("label") < F.max("label")).alias("mixed")
    candidates = scratch.keep(candidates)
    multi_component_groups = scratch.keep(
        candidates.groupBy("pivot").agg(spans_components).filter("mixed")
    )
    postings = (
        candidates.join(multi_component_groups, "pivot", "left_semi")
        .join(shingle_sets, "doc_id")
        .select(
            "pivot", "doc_id", "n_shingles", "label", explode("shingles").alias("value")
        )
    )
    shared_shingles = scratch.keep(
        postings.groupBy("pivot", "value").agg(spans_components).filter("mixed")
    )
    return (
        postings.join(shared_shingles, ["pivot", "value"], "left_semi")
        .groupBy("pivot", "doc_id", "n_shingles", "label")
        .agg(count("*").alias("reach"))
    )


def _assign_block_pairs(
    candidates: DataFrame, block_shingles: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign candidates to tiles (block pairs) to compare the different components of a group.

    The group's largest component gets dedicated blocks, which need no comparison with each other.
    """
    candidates = scratch.keep(candidates)
    component_stats = candidates.groupBy("pivot", "label").agg(
        F.sum(_document_weight()).alias("weight"), count("*").alias("size")
    )
    largest = F.max(struct("weight", "size", "label"))
    remaining_totals = (
        F.sum("weight") - largest["weight"],
        F.sum("size") - largest["size"],
    )
    block_counts = component_stats.groupBy("pivot").agg(
        largest["label"].alias("main_label"),
        _block_count(largest["weight"], largest["size"], block_shingles).alias("main"),
        _block_count(*remaining_totals, block_shingles).alias("loose"),
    )
    block_expr = "if(label = main_label, loose + pmod(hash(doc_id), main), pmod(hash(doc_id), loose))"
    paired_blocks_expr = "sequence(0, if(label = main_label, loose, loose + main) - 1)"
    return (
        candidates.join(scratch.keep(block_counts.filter("loose > 0")), "pivot")
        .selectExpr(
            "pivot",
            "doc_id",
            "label",
            f"{block_expr} AS own",
            f"explode({paired_blocks_expr}) AS other",
        )
        .selectExpr("pivot", "doc_id", "label", "sort_array(array(own, other)) AS tile")
    )


def _find_duplicate_edges(
    tiles: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges between the component labels of near duplicates within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy()
        block = ShingleSetBlock(shingles.flatten().to_numpy(), sizes, likeness)
        edges = np.array(list(block.spanning_links(tile["label"].to_numpy())), np.int64)
        return pa.table(list(edges.reshape(-1, 2).T), ["one", "other"])

    tiles_with_shingles = tiles.join(shingle_sets, "doc_id").drop("doc_id")
    return tiles_with_shingles.groupBy("pivot", "tile").applyInArrow(
        find_tile_edges, "one bigint, other bigint"
    )
