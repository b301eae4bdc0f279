"""Token IDs for a language model with an unbounded vocabulary.

Words keep their case and punctuation, which are strong quality signals. The low 16 bits of an ID
are its code. A frequent word has a dedicated code, used only to reduce shuffle size. For any other
word, the code is its word shape (its use of capitals, digits and symbols), and the next 40 bits
come from its hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, floor, log2, split

from tallyweir.llm.arrays import offsets_to_parent_indices
from tallyweir.llm.texts import (
    TextBuffer,
    to_text_buffer,
    between,
    split_on_whitespace,
    hash_strings,
)
from tallyweir.sources.folders import ScratchSpace

CODE_BITS = 16
CODE_MASK = (1 << CODE_BITS) - 1
BOUNDARY, ECHO, FIRST_SHAPE = 0, 1, 2
FIRST_WORD_CODE = FIRST_SHAPE + 48
MAX_FREQUENT_WORDS = CODE_MASK + 1 - FIRST_WORD_CODE

_HASH_BITS = 40


def find_frequent_words(texts: DataFrame, max_words: int) -> pa.Array:
    """Return the `max_words` most frequent words that occur at least twice."""
    words = texts.select(explode(split("text", r"[ \t-\r]+")).alias("word"))
    counts = words.filter("word != ''").groupBy("word").count().filter("count > 1")
    with ScratchSpace("vocabulary") as scratch:
        counts = scratch.keep(counts)
        # Each task would return a full top-N list, so first prune words that cannot make the top N.
        histogram = counts.groupBy(floor(log2("count"))).count().collect()
        min_bucket, num_candidates = 0, 0
        for bucket, num_words in sorted(histogram, reverse=True):
            if num_candidates < max_words:
                min_bucket, num_candidates = bucket, num_candidates + num_words
        candidates = counts.filter(floor(log2("count")) >= min_bucket)
        frequent_words = candidates.orderBy(desc("count"), "word").limit(max_words)
        rows = frequent_words.select(col("word").cast("binary")).collect()
    return pa.array([bytes(word) for (word,) in rows], pa.large_binary())


def is_rare(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the IDs that contain a hash in addition to their code."""
    return ids > CODE_MASK


def build_shape_lookup(frequent_words: pa.Array) -> np.ndarray:
    """Build an array mapping each code to its word shape. BOUNDARY and ECHO map to themselves."""
    return np.append(
        np.arange(FIRST_WORD_CODE), _compute_word_shapes(to_text_buffer(frequent_words))
    )


def trigrams(
    texts: TextBuffer, frequent_words: pa.Array, *, mark_echoes: bool
) -> list[np.ndarray]:
    """Return the row index and the three token IDs of each trigram.

    Each text is padded with two BOUNDARY tokens at both ends. With `mark_echoes`, a word equal to
    both preceding words is replaced with ECHO. A text without words has no trigrams.
    """
    words = split_on_whitespace(texts)
    ids = _ids(words.distinct, frequent_words)[words.codes]
    row_indices = offsets_to_parent_indices(words.bounds)
    if mark_echoes:
        is_repeat = (words.codes[1:] == words.codes[:-1]) & (
            row_indices[1:] == row_indices[:-1]
        )
        ids[2:][is_repeat[1:] & is_repeat[:-1]] = ECHO

    lengths = np.diff(words.bounds)
    padding = 2 * (lengths > 0)
    padded = np.full(2 + len(ids) + padding.sum(), BOUNDARY)
    padded[np.arange(len(ids)) + padding.cumsum()[row_indices]] = ids
    row_indices = np.repeat(np.arange(len(lengths)), lengths + padding)
    return [row_indices, padded[:-2], padded[1:-1], padded[2:]]


def _ids(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    vocab_indices = (
        pc.index_in(words, value_set=frequent_words).fill_null(-1).to_numpy()
    )
    hashes = (hash_strings(words) >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    rare_ids = (np.maximum(hashes, 1) << CODE_BITS) + _compute_word_shapes(
        to_text_buffer(words)
    )
    return np.where(vocab_indices >= 0, FIRST_WORD_CODE + vocab_indices, rare_ids)


def _compute_word_shapes(words: TextBuffer) -> np.ndarray:
    def count(mask: np.ndarray, cap: int) -> np.ndarray:
        return np.minimum(np.add.reduceat(mask, words.bounds[:-1], dtype=np.int32), cap)

    upper = between(words.data, "A", "Z")
    digit = between(words.data, "0", "9")
    lower = between(words.data, "a", "z") | (words.data >= 0x80)
    symbols = count(~(upper | digit | lower), 3)
    return (
        FIRST_SHAPE
        + 16 * count(upper, 2)
        + 8 * count(lower, 1)
        + 4 * count(digit, 1)
        + symbols
    )
