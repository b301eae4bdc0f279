"""Language identification with per-document language proportions.

Each language is modelled as a distribution over hashed byte n-grams, which gives every word a
likelihood. A document's words are drawn from a mixture of languages. Expectation-maximisation
estimates the proportions, and a language is added only if its log-likelihood gain exceeds a
penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from tallyweir.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallyweir.llm.mixtures import fit_sparse_mixtures
from tallyweir.llm.texts import to_text_buffer, split_alphanumeric, iter_chunks

UNDETERMINED = "und"
# Together with the number of buckets, this caps the model size at 256 MB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 18
_NGRAM_SIZES = (1, 3, 4, 5)
_SMOOTHING = 0.1
# No single word should rule out a language: names, loanwords and typos occur in all of them.
_MIN_RELATIVE_LIKELIHOOD = 1e-6
_MAX_BUFFERED_LANGUAGES = 32
_CHUNK_BYTES = 2 << 20
_CHUNK_BYTES_TIMES_LANGUAGES = 16 << 20
# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

Batches = Iterable[pa.RecordBatch]


class LanguageModel(NamedTuple):
    """Languages in alphabetical order, with the bucket log-probabilities for each language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on all n-grams in `labelled_docs` (text, lang).

    Rows with a null lang or no letters are ignored. Duplicate rows are counted each time.
    """
    training_docs = labelled_docs.filter("lang IS NOT NULL").selectExpr(
        "make_valid_utf8(text) AS text", "lang"
    )
    if training_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts = training_docs.mapInArrow(
        _count_ngrams, "lang string, bucket int, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        totals["lang"], value_set=pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    # Give unseen n-grams the same probability in every language; otherwise noise would be
    # classified as the language with the least training data.
    lang_totals = counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log(counts / lang_totals + _SMOOTHING / lang_totals.max(initial=1)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 4.0
) -> DataFrame:
    """Return (doc_id, lang_pred, score, languages) for each row of `docs` (doc_id, text).

    `languages` lists the selected (lang, proportion) pairs by descending proportion, with ties
    broken alphabetically. `lang_pred` and `score` come from the first entry. Each additional
    language must improve the log-likelihood by more than `penalty` * ln(1 + word count).

    Null texts, texts with no letters, and all texts under an empty model yield "und", 0 and an
    empty list. Null and duplicate ids pass through, and other columns are ignored. No shuffle is
    needed.
    """
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = StructType([texts.schema["doc_id"]])
    schema.add(
        *StructType.fromDDL("languages array<struct<lang: string, proportion: double>>")
    )
    return texts.mapInArrow(
        partial(_predict_languages, broadcast_model, penalty), schema
    ).selectExpr(
        "doc_id",
        f"coalesce(get(languages, 0).lang, '{UNDETERMINED}') AS lang_pred",
        "coalesce(get(languages, 0).proportion, 0) AS score",
        "languages",
    )


def _count_words(
    text: pa.Array, groups: np.ndarray
) -> tuple[pa.Array, np.ndarray, ...]:
    """Return the lowercased vocabulary, and (group, word, count) for words containing a letter."""
    words = split_alphanumeric(to_text_buffer(text))
    vocab_size = max(len(words.distinct), 1)
    keys = groups[offsets_to_parent_indices(words.bounds)] * vocab_size + words.codes
    keys, counts = np.unique(keys, return_counts=True)
    groups, codes = np.divmod(keys, vocab_size)
    has_letter = np.array(pc.utf8_is_alpha(words.distinct))
    non_alpha = np.flatnonzero(~has_letter)
    has_letter[non_alpha] = pc.match_substring_regex(
        words.distinct.take(non_alpha), r"\pL"
    )
    mask = has_letter[codes]
    return pc.utf8_lower(words.distinct), groups[mask], codes[mask], counts[mask]


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-word offsets for each n-gram size.

    Words are padded with a space on each side. A padded word shorter than the n-gram size yields
    a single n-gram.
    """
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    spaced = to_text_buffer(pc.binary_join_element_wise(space, words, space, empty))
    padded = np.concatenate([spaced.data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(spaced.data), "<u8", padded, strides=1).copy()
    lengths = np.diff(spaced.bounds)
    for size in _NGRAM_SIZES:
        counts = np.maximum(lengths - size + 1, 1)
        unused_bits = np.repeat(
            (64 - 8 * np.minimum(lengths, size)).astype(np.uint64), counts
        )
        ngrams = (
            byte_windows[concat_ranges(spaced.bounds[:-1], counts)]
            << unused_bits
            >> unused_bits
        )
        buckets = (ngrams * np.uint64(_HASH_MULTIPLIER)) >> np.uint64(64 - _BUCKET_BITS)
        yield buckets.view(np.int64), lengths_to_offsets(counts)


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        langs = chunk["lang"].dictionary_encode()
        lang_indices = np.array(langs.indices, np.int64)
        words, groups, codes, counts = _count_words(chunk["text"], lang_indices)
        for group, lang in enumerate(langs.dictionary.to_pylist()):
            lang_mask = groups == group
            for buckets, offsets in _hash_ngrams(words.take(codes[lang_mask])):
                np.add.at(
                    totals[lang],
                    buckets,
                    np.repeat(counts[lang_mask], np.diff(offsets)),
                )
            if len(totals) > _MAX_BUFFERED_LANGUAGES:
                yield _build_count_batch(*totals.popitem())
    yield from (
        _build_count_batch(lang, bucket_counts)
        for lang, bucket_counts in totals.items()
    )


def _build_count_batch(lang: str, bucket_counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(bucket_counts).astype(np.int32)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(buckets)),
            "bucket": buckets,
            "n": bucket_counts[buckets],
        }
    )


def _compute_relative_likelihoods(
    words: pa.Array, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return each word's likelihood per language, relative to its most likely language.

    Each byte appears in several overlapping n-grams, so log-likelihoods are scaled to count it
    only once.
    """
    log_likelihoods = np.zeros((len(log_probabilities), len(words)), np.float32)
    for buckets, offsets in _hash_ngrams(words):
        for total, lang_log_probs in zip(log_likelihoods, log_probabilities):
            total += np.add.reduceat(lang_log_probs[buckets], offsets[:-1])
    relative = np.exp(
        (log_likelihoods - log_likelihoods.max(axis=0)) / sum(_NGRAM_SIZES)
    )
    return np.ascontiguousarray(np.maximum(relative, _MIN_RELATIVE_LIKELIHOOD).T)


def _predict_languages(
    shared: Broadcast, penalty: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    languages, log_probabilities = shared.value
    chunk_bytes = min(
        _CHUNK_BYTES, _CHUNK_BYTES_TIMES_LANGUAGES // max(len(languages), 1)
    )
    for chunk in iter_chunks(batches, chunk_bytes):
        proportions = np.zeros((len(chunk), len(languages)))
        words, rows, codes, counts = _count_words(chunk["text"], np.arange(len(chunk)))
        if languages and len(rows):
            nonempty_rows, vocab_sizes = np.unique(rows, return_counts=True)
            offsets = lengths_to_offsets(vocab_sizes)
            counts = counts.astype(np.float32)
            penalties = penalty * np.log1p(np.add.reduceat(counts, offsets[:-1]))
            likelihoods = _compute_relative_likelihoods(words, log_probabilities)[codes]
            proportions[nonempty_rows] = fit_sparse_mixtures(
                likelihoods, counts, offsets, penalties
            )

        rows, lang_indices = np.nonzero(proportions)
        lang_indices = lang_indices[
            np.lexsort((-proportions[rows, lang_indices], rows))
        ]
        fields = [
            pa.array(languages, pa.string()).take(lang_indices),
            proportions[rows, lang_indices],
        ]
        list_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays(fields, ["lang", "proportion"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "languages": pa.ListArray.from_arrays(list_offsets, entries),
            }
        )
