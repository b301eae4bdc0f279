"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with sharded counts.

    P(w | u v) = backoff(u v) * (bonus(u v w) + P(w | v))

where `bonus` is the discounted trigram count divided by the total discount for the context u v.
Every unigram, bigram and trigram in the training text is counted. The mass discounted from
unigrams is redistributed over all words of each word shape, including unseen words.

Counts are sharded by word pair. Each shard also receives the statistics of the rare words in its
bigrams. Statistics for frequent words have a fixed size and are broadcast.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tallyweir.llm.arrays import sum_by_key
from tallyweir.llm.ngrams import decode, encode, fold, assign_shards, sum_ngram_counts
from tallyweir.llm.parcels import (
    PAYLOAD_SCHEMA,
    Columns,
    add_up,
    split_by_shard,
    map_shards,
    serialize_payloads,
    deserialize_payloads,
)
from tallyweir.llm.texts import to_text_buffer, iter_chunks
from tallyweir.llm.vocabulary import (
    CODE_MASK,
    FIRST_SHAPE,
    FIRST_WORD_CODE,
    MAX_FREQUENT_WORDS,
    find_frequent_words,
    is_rare,
    build_shape_lookup,
    trigrams,
)
from tallyweir.session import get_shuffle_partitions
from tallyweir.sources.folders import materialize

# Assumed number of out-of-vocabulary words per word shape.
UNSEEN_PER_SHAPE = 100_000

_CHUNK_BYTES = 2 << 20
_TRAINING_BYTES_PER_SHARD = 4 << 20
# Counts are bucketed into levels 1 to 5, where 5 means five or more.
_COUNT_LEVELS = np.arange(1, 6)
# Per-word statistics: number of predecessors, total successor count, and successors per level.
_NUM_WORD_STATS = 2 + len(_COUNT_LEVELS)
_REPLIES, _SUMMARY = range(2)

Batches = Iterable[pa.RecordBatch]
Payloads = Iterator[tuple[int, Columns]]


class SmoothingTables(NamedTuple):
    """Tables shared by all shards: per-order discounts, per-code stats and probability floors."""

    discounts: dict[int, np.ndarray]
    tallies: np.ndarray
    floors: np.ndarray
    bigrams: int

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each n-gram count at the given `order`."""
        return self.discounts[order][np.minimum(counts, 3)]

    def word_weights(self, word_ids: np.ndarray, word_stats: np.ndarray) -> Columns:
        """Return each word's unigram probability, backoff weight and bigram denominator."""
        predecessors = word_stats[0]
        totals = word_stats[1]
        successors = word_stats[2:]
        discounted_probs = (predecessors - self.taken(1, predecessors)) / self.bigrams
        denominators = np.maximum(totals, 1)
        backoffs = np.where(
            totals > 0, self.taken(2, _COUNT_LEVELS) @ successors / denominators, 1
        )
        return (
            discounted_probs + self.floors[word_ids & CODE_MASK],
            backoffs,
            denominators,
        )


class TrigramModel(NamedTuple):
    """Materialized payloads of trigram counts and rare-word stats, plus fixed-size broadcasts."""

    counts: DataFrame
    rare_words: DataFrame
    shards: int
    frequent: Broadcast
    tables: Broadcast


def fit_model(
    trusted_docs: DataFrame, *, short_ids: int = MAX_FREQUENT_WORDS
) -> TrigramModel:
    """Fit the model on all n-grams in the `text` column. The shard count scales with input size.

    The `short_ids` most frequent words are encoded in two bytes; this does not affect results.
    """
    if not 0 <= short_ids <= MAX_FREQUENT_WORDS:
        raise ValueError(f"there are at most {MAX_FREQUENT_WORDS} short ids")
    spark = trusted_docs.sparkSession
    texts = trusted_docs.select("text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        get_shuffle_partitions(spark), total_bytes // _TRAINING_BYTES_PER_SHARD
    )
    frequent_words = spark.sparkContext.broadcast(find_frequent_words(texts, short_ids))

    partial_counts = texts.mapInArrow(
        partial(_count_trigrams, frequent_words, num_shards), PAYLOAD_SCHEMA
    )
    counts = materialize(
        map_shards(
            partial_counts, partial(_sum_trigram_counts, num_shards), PAYLOAD_SCHEMA
        ),
        "trigrams",
    )
    continuations = counts.mapInArrow(
        partial(_count_continuations, num_shards), PAYLOAD_SCHEMA
    )
    partial_stats = map_shards(
        continuations, partial(_compute_partial_word_stats, num_shards), PAYLOAD_SCHEMA
    )
    word_stats = materialize(
        map_shards(partial_stats, _merge_word_stats, PAYLOAD_SCHEMA), "words"
    )

    summary = map_shards(
        word_stats.filter(col("kind") == _SUMMARY), add_up, PAYLOAD_SCHEMA
    ).toArrow()
    counts_of_counts = (
        counts.mapInArrow(_compute_counts_of_counts, "level bigint, n bigint")
        .groupBy("level")
        .sum("n")
    )
    tables = _tables(
        summary.to_batches(),
        dict(counts_of_counts.collect()),
        build_shape_lookup(frequent_words.value),
    )
    rare_words = word_stats.filter(col("kind") == _REPLIES)
    return TrigramModel(
        counts,
        rare_words,
        num_shards,
        frequent_words,
        spark.sparkContext.broadcast(tables),
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts 1 to 4.

    Falls back to half of each count when there is too little data for the estimate.
    """
    counts = np.arange(1, 4)
    if counts_of_counts.all():
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimate = (
            counts - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
        )
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.append(0, counts / 2)


def _count_trigrams(frequent: Broadcast, shards: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        _, u, v, w = trigrams(
            to_text_buffer(chunk["text"]), frequent.value, mark_echoes=False
        )
        targets = np.flatnonzero(v | w)
        *ngrams, counts = fold(
            u[targets], v[targets], w[targets], np.ones_like(targets)
        )
        yield serialize_payloads(encode(shards, ngrams, counts))


def _sum_trigram_counts(shards: int, _: int, parcels: Payloads) -> Batches:
    *ngrams, counts = sum_ngram_counts(parcels)
    yield serialize_payloads(encode(shards, ngrams, counts))


def _compute_counts_of_counts(batches: Batches) -> Batches:
    for payload in deserialize_payloads(batches):
        yield pa.record_batch(
            {
                "level": _COUNT_LEVELS,
                "n": _one_hot_count_levels(payload["columns"][-1]).sum(axis=1),
            }
        )


def _one_hot_count_levels(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, _COUNT_LEVELS[-1]) == _COUNT_LEVELS[:, None]


def _count_continuations(shards: int, batches: Batches) -> Batches:
    for payload in deserialize_payloads(batches):
        _, v, w, counts = decode(payload["columns"])
        *bigrams, continuations = fold(v, w, np.ones_like(counts))
        yield serialize_payloads(encode(shards, bigrams, continuations))


def _compute_partial_word_stats(shards: int, shard: int, parcels: Payloads) -> Batches:
    """Compute partial word statistics from this shard's bigrams and repartition them by word."""
    v, w, counts = sum_ngram_counts(parcels)
    words, inverse = np.unique(np.append(v, w), return_inverse=True)
    left, right = inverse.reshape(2, -1)
    word_stats = [np.bincount(right, minlength=len(words))]
    word_stats += [
        np.bincount(left, weights, len(words))
        for weights in (counts, *_one_hot_count_levels(counts))
    ]
    target_shards = assign_shards(words, words, shards)
    order = np.argsort(target_shards, kind="stable")
    columns = target_shards, words, np.full_like(words, shard), *word_stats
    yield serialize_payloads(split_by_shard(*(column[order] for column in columns)))


def _merge_word_stats(_: int, parcels: Payloads) -> Batches:
    """Send merged rare-word stats back to their source shards, and aggregate all words by code."""
    words, source_shards, *partial_stats = map(
        np.concatenate, zip(*(columns for _, columns in parcels))
    )
    distinct_words, *word_stats = sum_by_key(words, *partial_stats)
    rare = np.flatnonzero(is_rare(words))
    indices = np.searchsorted(distinct_words, words[rare])
    yield serialize_payloads(
        split_by_shard(
            source_shards[rare], words[rare], *(stat[indices] for stat in word_stats)
        ),
        _REPLIES,
    )
    levels = _one_hot_count_levels(word_stats[0]).astype(np.int64)
    yield serialize_payloads(
        [(0, sum_by_key(distinct_words & CODE_MASK, *word_stats, *levels))], _SUMMARY
    )


def _tables(
    summary: Batches, trigrams_by_level: dict[int, int], shapes: np.ndarray
) -> SmoothingTables:
    stats_by_code = np.zeros(
        (_NUM_WORD_STATS + len(_COUNT_LEVELS), len(shapes)), np.int64
    )
    for payload in deserialize_payloads(summary):
        codes, *sums = payload["columns"]
        stats_by_code[:, codes] = sums
    word_stats, words_by_level = np.split(stats_by_code, [_NUM_WORD_STATS])
    counts_of_counts = {
        1: words_by_level.sum(axis=1),
        2: word_stats[2:].sum(axis=1),
        3: np.array([trigrams_by_level.get(level, 0) for level in _COUNT_LEVELS]),
    }
    discounts_by_order = {
        order: discounts(counts[:4]) for order, counts in counts_of_counts.items()
    }

    num_bigrams = max(int(counts_of_counts[2].sum()), 1)
    discounted_mass = (
        discounts_by_order[1][np.minimum(_COUNT_LEVELS, 3)]
        @ counts_of_counts[1]
        / num_bigrams
        or 1
    )
    seen_per_shape = np.bincount(shapes, words_by_level.sum(axis=0))
    floors = (
        discounted_mass
        * (seen_per_shape + 1)
        / (seen_per_shape + 1).sum()
        / (seen_per_shape + UNSEEN_PER_SHAPE)
    )
    # From here on, a shape code on its own represents an out-of-vocabulary word.
    word_stats[:, FIRST_SHAPE:FIRST_WORD_CODE] = 0
    return SmoothingTables(discounts_by_order, word_stats, floors[shapes], num_bigrams)
