"""Encode batches of texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyweir.llm.arrays import lengths_to_offsets, concat_ranges
from tallyweir.llm.texts import TextBuffer, between, split_words

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_BYTES = 48
_WORDS_PER_CALL = 256
_SAFE_SPLIT_PATTERN = re.compile(rb" [^\x00-\x20\xc2\xe1-\xe3]")


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word without changing the output.

    A byte-level tokenizer never merges across certain boundaries, so texts can be split there
    into cacheable words. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return little-endian 32-bit token ids and per-text offsets for valid UTF-8 texts."""
        split_points = _find_safe_split_points(texts.data) if self._may_cut else []
        words = split_words(texts, np.ones(len(texts.data), bool), *split_points)
        encoded = self._encode_words(words.distinct)
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        lengths = token_counts[words.codes]
        positions = concat_ranges(
            lengths_to_offsets(token_counts)[words.codes], lengths
        )
        return (
            np.frombuffer(b"".join(encoded), "<u4")[positions],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _encode_words(self, distinct_words: pa.Array) -> list[bytes]:
        if len(self._cache) > _MAX_CACHED_WORDS:
            self._cache.clear()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, words))
        batchable_indices = []
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            if len(word) > _MAX_CACHED_BYTES:
                encoded[index] = self._ids(word).tobytes()
            elif self._may_cut and _SAFE_SPLIT_PATTERN.match(word):
                batchable_indices.append(index)
            else:
                encoded[index] = self._cache[word] = self._ids(word).tobytes()

        # Call overhead dominates for short texts, so concatenate uncached words into one input.
        for batch_start in range(0, len(batchable_indices), _WORDS_PER_CALL):
            batch_indices = batchable_indices[
                batch_start : batch_start + _WORDS_PER_CALL
            ]
            batch_words = [words[index] for index in batch_indices]
            ids = self._ids(b"".join(batch_words))
            token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                lengths_to_offsets([*map(len, batch_words)])
            )
            raw = ids.tobytes()
            byte_offsets = (4 * token_offsets).tolist()
            for index, start, end in zip(batch_indices, byte_offsets, byte_offsets[1:]):
                encoded[index] = self._cache[words[index]] = raw[start:end]
        return encoded

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_safe_split_points(data: np.ndarray) -> list[np.ndarray]:
    """Return the offsets where the byte-level pre-tokenizer regex always starts a new match."""
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    starts_visible_char = (
        (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    )
    is_letter = between(data | 0x20, "a", "z")
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_single_newline = (
        between(data[:-2], "!", "~")
        & (data[1:-1] == ord("\n"))
        & starts_visible_char[2:]
    )
    return [
        np.flatnonzero((data[:-1] == ord(" ")) & starts_visible_char[1:]),
        np.flatnonzero(is_letter[:-1] & is_period_or_comma[1:]) + 1,
        np.flatnonzero(is_single_newline) + 2,
    ]
