"""Encode n-grams of word ids and shard them by one of their bigrams.

N-grams are stored as a list of columns: the two words of that bigram, then the third word, if any.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tallyweir.llm.arrays import mix64, find_run_starts
from tallyweir.llm.parcels import Columns, split_by_shard, merge_partial_sums
from tallyweir.llm.vocabulary import (
    CODE_BITS,
    CODE_MASK,
    FIRST_SHAPE,
    FIRST_WORD_CODE,
    is_rare,
)


def hash_rows(*ids: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each row of the given columns."""
    hashes = np.uint64(1)
    for column in ids:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def assign_shards(left: np.ndarray, right: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard bigrams by their last word if it is rare, or by both words to spread frequent ones."""
    hashes = hash_rows(left * ~is_rare(right), right)
    return (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def fold(*columns: np.ndarray) -> Columns:
    """Sum the last column grouped by all the others, returning rows in ascending hash order."""
    *ids, counts = columns
    hashes = hash_rows(*ids)
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    first_indices = order[starts]
    return [
        *(column[first_indices] for column in ids),
        np.add.reduceat(counts[order], starts),
    ]


def encode(
    n_shards: int, ngrams: Columns, *values: np.ndarray
) -> Iterator[tuple[int, Columns]]:
    """Yield each shard's sorted bigram codes, third-word codes, rare-word hashes and values."""
    ids = np.stack(ngrams)
    bigram_codes = ((ids[1] & CODE_MASK) << CODE_BITS) + (ids[0] & CODE_MASK)
    shard_ids = assign_shards(ids[0], ids[1], n_shards)
    order = np.argsort((bigram_codes << CODE_BITS) + (ids[-1] & CODE_MASK))
    order = order[np.argsort(shard_ids[order], kind="stable")]
    for shard, (indices,) in split_by_shard(shard_ids[order], order):
        shard_ngrams = ids.take(indices, axis=1)
        encoded_words = (
            bigram_codes[indices],
            shard_ngrams[2:].ravel() & CODE_MASK,
            shard_ngrams[is_rare(shard_ngrams)] >> CODE_BITS,
        )
        yield shard, (*encoded_words, *(column[indices] for column in values))


def decode(columns: Columns) -> Columns:
    """Decode one shard's output from `encode` into n-gram and value columns."""
    bigram_codes, third_word_codes, rare_hashes, *values = columns
    ids = np.concatenate(
        [bigram_codes & CODE_MASK, bigram_codes >> CODE_BITS, third_word_codes]
    )
    ids[(ids >= FIRST_SHAPE) & (ids < FIRST_WORD_CODE)] += rare_hashes << CODE_BITS
    return [*ids.reshape(-1, len(bigram_codes)), *values]


def sum_ngram_counts(payloads: Iterable[tuple[int, Columns]]) -> Columns:
    """Decode a shard's payloads and sum the counts for each distinct n-gram."""
    return merge_partial_sums(
        ((kind, decode(columns)) for kind, columns in payloads), fold
    )
