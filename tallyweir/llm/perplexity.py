"""Compute document perplexity by joining trigrams against a sharded Kneser-Ney model.

log P(w | u v) is log(backoff(u v) * backoff(v) * P(w)), plus a gain if v w was seen in training and
another if u v w was. Only the document total matters, so both backoffs can be applied one word
early. This co-locates all terms for a trigram in the shard of its last two words.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from tallyweir.llm.arrays import lookup_sorted
from tallyweir.llm.kneser_ney import Batches, Payloads, SmoothingTables, TrigramModel
from tallyweir.llm.ngrams import decode, encode, fold, hash_rows, assign_shards
from tallyweir.llm.parcels import (
    PAYLOAD_SCHEMA,
    Columns,
    add_up,
    split_by_shard,
    map_shards,
    serialize_payloads,
    compute_partial_sums,
    merge_partial_sums,
    deserialize_payloads,
)
from tallyweir.llm.texts import to_text_buffer, iter_chunks
from tallyweir.llm.vocabulary import CODE_MASK, is_rare, trigrams
from tallyweir.session import get_shuffle_partitions
from tallyweir.sources.folders import ScratchSpace, materialize

_CHUNK_BYTES = 4 << 20
_DOCUMENTS_PER_SHARD = 1_000_000
_SKEW_SAMPLE_FRACTION = 0.01
# Log values are quantized to integer multiples of this unit so that sums are order-independent.
_LOG_UNIT = 1e-4
_WORDS, _BONUSES, _BACKOFFS, _REQUESTS = range(4)


def compute_perplexities(
    docs: DataFrame, model: TrigramModel, *, passes: int = 3
) -> DataFrame:
    """Return (doc_id, n_words, perplexity) for `docs` with at least one word. Ids must be unique.

    Every word and the end of the text are scored. An n-gram model does not penalize repetition of
    a likely word, so a word that repeats the previous two is treated as unseen.

    Each of the `passes` scans all texts and joins them with a range of the shards. More passes
    reduce shuffle disk usage without affecting results.
    """
    if passes < 1:
        raise ValueError("scoring takes at least one pass")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    shards = model.shards

    def to_requests(df: DataFrame, part: range) -> DataFrame:
        return df.mapInArrow(
            partial(_build_requests, model.frequent, shards, part), PAYLOAD_SCHEMA
        )

    n_salt_buckets = _count_salt_buckets(
        to_requests(texts.sample(fraction=_SKEW_SAMPLE_FRACTION, seed=0), range(shards))
    )
    n_doc_shards = (
        max(
            get_shuffle_partitions(docs.sparkSession),
            texts.count() // _DOCUMENTS_PER_SHARD,
        )
        | 1
    )

    def compute_losses(part: range) -> DataFrame:
        salted_requests = to_requests(texts, part).withColumn(
            "lane", spark_partition_id() % n_salt_buckets
        )
        all_salts = explode(sequence(lit(0), n_salt_buckets - 1))
        payloads = salted_requests.unionByName(
            _build_weight_payloads(model, part).withColumn("lane", all_salts)
        )
        partial_losses = map_shards(
            payloads,
            partial(_score_requests, model.tables, n_doc_shards),
            PAYLOAD_SCHEMA,
        )
        return map_shards(partial_losses, add_up, PAYLOAD_SCHEMA)

    shards_per_pass = -(-shards // passes)
    with ScratchSpace("costs") as scratch:
        shard_ranges = (
            range(start, start + shards_per_pass)
            for start in range(0, shards, shards_per_pass)
        )
        losses = reduce(
            DataFrame.unionByName,
            (scratch.keep(compute_losses(part)) for part in shard_ranges),
        )
        scores = map_shards(
            losses,
            _aggregate_perplexity,
            "doc_id bigint, n_words bigint, perplexity double",
        )
        return materialize(scores, "perplexities")


def _count_salt_buckets(sampled_requests: DataFrame) -> Column:
    """Return the salt bucket count for each row's shard, to limit skew from frequent bigrams."""
    records_by_shard = dict(sampled_requests.groupBy("shard").sum("records").collect())
    records_per_task = sum(records_by_shard.values()) / get_shuffle_partitions(
        sampled_requests.sparkSession
    )
    bucket_counts = [
        round(records_by_shard.get(shard, 0) / records_per_task)
        for shard in range(max(records_by_shard, default=-1) + 1)
    ]
    n_buckets = get(from_json(lit(str(bucket_counts)), "array<int>"), col("shard"))
    return greatest(n_buckets, lit(1))


def _find_in_shard_range(
    part: range, left: np.ndarray, right: np.ndarray, shards: int
) -> np.ndarray:
    shard_ids = assign_shards(left, right, shards)
    return np.flatnonzero((shard_ids >= part.start) & (shard_ids < part.stop))


def _quantize_log_loss(log_values: np.ndarray) -> np.ndarray:
    return np.rint(-log_values / _LOG_UNIT).astype(np.int64)


def _build_weight_payloads(model: TrigramModel, part: range) -> DataFrame:
    """Build the model weight payloads that the shards in `part` need to score requests."""
    rare_words = model.rare_words.filter(col("shard").between(part[0], part[-1]))
    ngram_weights = model.counts.mapInArrow(
        partial(_counts_to_weights, model.tables, model.shards, part), PAYLOAD_SCHEMA
    )
    return ngram_weights.unionByName(rare_words.withColumn("kind", lit(_WORDS)))


def _counts_to_weights(
    tables: Broadcast, shards: int, part: range, batches: Batches
) -> Batches:
    """Convert counts into backoffs, sharded by (u, v), and trigram bonuses, sharded by (v, w)."""
    for payload in deserialize_payloads(batches):
        u, v, w, counts = decode(payload["columns"])
        discounts = tables.value.taken(3, counts)
        _, context_indices = np.unique(hash_rows(u, v), return_inverse=True)
        discount_mass = np.bincount(context_indices, discounts)
        if payload["shard"] in part:
            *bigrams, totals = fold(u, v, counts)
            yield serialize_payloads(
                encode(
                    shards, bigrams, _quantize_log_loss(np.log(discount_mass / totals))
                ),
                _BACKOFFS,
            )

        selected = _find_in_shard_range(part, v, w, shards)
        bonuses = _quantize_log_loss(
            np.log(
                (counts - discounts)[selected]
                / discount_mass[context_indices[selected]]
            )
        )
        yield serialize_payloads(
            encode(
                shards,
                [v[selected], w[selected], u[selected]],
                abs(bonuses),
                bonuses < 0,
            ),
            _BONUSES,
        )


def _build_requests(
    frequent: Broadcast, shards: int, part: range, batches: Batches
) -> Batches:
    """Build lookups for each document's distinct trigrams, storing a doc_id once per payload."""
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        chunk = chunk.sort_by("doc_id")
        doc_indices, u, v, w = trigrams(
            to_text_buffer(chunk["text"]), frequent.value, mark_echoes=True
        )
        selected = _find_in_shard_range(part, v, w, shards)
        v, w, u, doc_indices, counts = fold(
            v[selected],
            w[selected],
            u[selected],
            doc_indices[selected],
            np.ones_like(selected),
        )
        doc_ids = chunk["doc_id"].to_numpy()
        shard_slices = []
        for shard, (*columns, shard_doc_indices) in encode(
            shards, [v, w, u], counts, doc_indices
        ):
            has_requests = np.bincount(shard_doc_indices, minlength=len(chunk)) > 0
            doc_id_deltas = np.diff(doc_ids[has_requests], prepend=0)
            shard_slices.append(
                (
                    shard,
                    (
                        *columns,
                        has_requests.cumsum()[shard_doc_indices] - 1,
                        doc_id_deltas,
                    ),
                )
            )
        yield serialize_payloads(shard_slices, _REQUESTS)


def _score_requests(
    tables: Broadcast, homes: int, _: int, parcels: Payloads
) -> Batches:
    """Emit this shard's per-document log loss and prediction count, sharded by doc_id % `homes`."""
    for doc_ids, *sums in compute_partial_sums(
        _ShardWeights(tables.value).join(parcels)
    ):
        order = np.argsort(doc_ids % homes, kind="stable")
        doc_ids, losses, n_predictions = (column[order] for column in (doc_ids, *sums))
        yield serialize_payloads(
            split_by_shard(doc_ids % homes, doc_ids, losses, n_predictions)
        )


class _ShardWeights:
    """Model weights for one shard. Each lookup table is a (sorted keys, values) pair."""

    def __init__(self, tables: SmoothingTables):
        self._tables = tables
        empty_lookup = np.zeros(0, np.int64), np.zeros(0)
        self._pair_gains = self._trigram_gains = self._context_costs = empty_lookup
        self._hold_words([np.zeros((1 + len(tables.tallies), 0), np.int64)])

    def join(self, parcels: Payloads) -> Iterator[Columns]:
        """Load the weights, which arrive first, then stream and score the requests."""
        for kind, group in groupby(parcels, itemgetter(0)):
            blocks = map(itemgetter(1), group)
            if kind == _WORDS:
                self._hold_words(blocks)
            elif kind == _BONUSES:
                self._hold_gains(*map(np.concatenate, zip(*map(decode, blocks))))
            elif kind == _BACKOFFS:
                u, v, losses = decode(next(blocks))
                self._context_costs = _sort_by_key(hash_rows(u, v), losses)
            else:
                yield from (self._charge(*decode(block)) for block in blocks)

    def _hold_words(self, blocks: Iterable[Columns]) -> None:
        rare_ids, *rare_counts = map(np.concatenate, zip(*blocks))
        codes = np.arange(len(self._tables.floors))
        self._rare_places = _sort_by_key(
            rare_ids, len(codes) + np.arange(len(rare_ids))
        )
        self._unigrams, self._backoffs, self._divisors = self._tables.word_weights(
            np.append(codes, rare_ids), np.hstack([self._tables.tallies, rare_counts])
        )

    def _places(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's index in the weight arrays. Unseen words fall back to their shape."""
        indices = word_ids & CODE_MASK
        rare_mask = is_rare(word_ids)
        indices[rare_mask] = np.maximum(
            indices[rare_mask], lookup_sorted(*self._rare_places, word_ids[rare_mask])
        )
        return indices

    def _hold_gains(self, *columns: np.ndarray) -> None:
        v, w, u, magnitudes, is_negative = columns
        bigram_keys, bigram_indices = np.unique(hash_rows(v, w), return_inverse=True)
        *word_ids, continuation_counts = fold(v, w, np.ones_like(magnitudes))
        left, right = map(self._places, word_ids)
        discounted_probs = (
            continuation_counts - self._tables.taken(2, continuation_counts)
        ) / self._divisors[left]
        backoff_probs = self._backoffs[left] * self._unigrams[right]
        bonuses = np.exp(_LOG_UNIT * np.where(is_negative, magnitudes, -magnitudes))
        self._pair_gains = bigram_keys, np.log1p(discounted_probs / backoff_probs)
        self._trigram_gains = _sort_by_key(
            hash_rows(v, w, u),
            np.log1p(bonuses / (discounted_probs + backoff_probs)[bigram_indices]),
        )

    def _charge(self, *columns: np.ndarray) -> Columns:
        v, w, u, counts, doc_indices, doc_id_deltas = columns
        bigram_keys = hash_rows(v, w)
        word_indices = self._places(w)
        gains = lookup_sorted(*self._pair_gains, bigram_keys)
        seen = np.flatnonzero(gains)
        gains[seen] += lookup_sorted(
            *self._trigram_gains, hash_rows(v[seen], w[seen], u[seen])
        )
        # A bigram of two boundary tokens is not a prediction; it adds the first word's backoff.
        is_prediction = (v | w) > 0
        losses = (
            _quantize_log_loss(
                np.log(self._unigrams[word_indices] * self._backoffs[word_indices])
                + gains
            )
            * is_prediction
        )
        losses = losses + lookup_sorted(*self._context_costs, bigram_keys)
        sums = (
            np.bincount(doc_indices, counts * column)
            for column in (losses, is_prediction)
        )
        return doc_id_deltas.cumsum(), *(column.astype(np.int64) for column in sums)


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> Columns:
    order = np.argsort(keys)
    return keys[order], values[order]


def _aggregate_perplexity(_: int, parcels: Payloads) -> Batches:
    doc_ids, losses, n_predictions = merge_partial_sums(parcels)
    perplexity = np.exp(_LOG_UNIT * losses / n_predictions)
    yield pa.record_batch(
        {"doc_id": doc_ids, "n_words": n_predictions - 1, "perplexity": perplexity}
    )
