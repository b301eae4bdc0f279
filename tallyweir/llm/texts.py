"""Store and tokenize batches of texts as flat byte arrays, avoiding a Python object per word."""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyweir.llm.arrays import lengths_to_offsets, release_memory

MAX_CHUNK_ROWS = 1 << 14


class TextBuffer(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts and the offsets that delimit them."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Dictionary-encoded words: word i is `distinct[codes[i]]`, at bytes `starts[i]:ends[i]`.

    `bounds` holds the word offsets that delimit each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `text`, or a single oversized row.

    This bounds task memory by the longest document, regardless of the session's batch size.
    """
    for batch in batches:
        bounds = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1 - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, MAX_CHUNK_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows
    release_memory()


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a `TextBuffer`, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(
    texts: TextBuffer, word_mask: np.ndarray, *split_points: np.ndarray
) -> WordSpans:
    """Split texts into maximal runs of bytes in `word_mask`, also splitting at `split_points`."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    for positions in (texts.bounds, *split_points):
        continues_word[positions] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1

    offsets = np.append(np.column_stack([starts, ends]), len(word_mask))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    encoded = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
    bounds = np.searchsorted(starts, texts.bounds)
    return WordSpans(
        encoded.dictionary, encoded.indices.to_numpy(), starts, ends, bounds
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive range from `first` to `last`."""
    return (data >= ord(first)) & (data <= ord(last))


def split_on_whitespace(texts: TextBuffer) -> WordSpans:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    return split_words(
        texts, (texts.data != ord(" ")) & ~between(texts.data, "\t", "\r")
    )


def split_alphanumeric(texts: TextBuffer) -> WordSpans:
    """Split valid UTF-8 texts into word and number strings, dropping punctuation and symbols.

    A period or comma between digits is kept as part of the number. Each Chinese, Japanese or
    Korean character is a separate word.
    """
    data = texts.data
    is_digit = between(data, "0", "9")
    word_mask = is_digit | between(data | 0x20, "a", "z") | (data >= 0x80)
    word_mask[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    )

    lead_offsets = np.flatnonzero(data >= 0xC2)
    lead_bytes = data[lead_offsets]
    char_widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    codepoints = lead_bytes & (0x7F >> char_widths)
    for i in range(1, 4):
        extended = (codepoints << 6) | (data.take(lead_offsets + i, mode="clip") & 0x3F)
        codepoints = np.where(i < char_widths, extended, codepoints)
    is_separator = np.isin(
        codepoints,
        [
            codepoint
            for codepoint in np.unique(codepoints)
            if _is_separator(chr(codepoint))
        ],
    )
    for i in range(4):
        word_mask[lead_offsets[is_separator & (i < char_widths)] + i] = False
    cjk_starts = lead_offsets[(lead_bytes >= 0xE3) & (lead_bytes <= 0xED)]
    words = split_words(texts, word_mask, cjk_starts, cjk_starts + 3)
    return words._replace(distinct=words.distinct.cast(pa.large_string()))


def _is_separator(character: str) -> bool:
    return not unicodedata.category(character).startswith(("L", "M", "Nd"))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
