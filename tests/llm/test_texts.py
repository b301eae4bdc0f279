"""Tests for the array helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import parcels
from tallyweir.llm.arrays import rolling_hashes, rolling_min
from tallyweir.llm.texts import (
    to_text_buffer,
    split_alphanumeric,
    iter_chunks,
    split_on_whitespace,
)

hypothesis_settings = settings(deadline=None, database=None)


def to_word_lists(words):
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("ab \t\n\r\x0b\x1c\xa0é😀", max_size=12), min_size=2)
)
def test_split_on_whitespace_matches_regex(texts):
    actual = split_on_whitespace(to_text_buffer(pa.array(texts, pa.string()).slice(1)))
    assert to_word_lists(actual) == [
        re.findall(rb"[^ \t-\r]+", (t or "").encode()) for t in texts[1:]
    ]


def test_split_alphanumeric_drops_ascii_and_multibyte_symbols():
    texts = ["“Größe”—1,200.5 km, (x_1)…", "中文。ok😀ok«a»", "3.", ".4", None]
    assert to_word_lists(split_alphanumeric(to_text_buffer(pa.array(texts)))) == [
        ["Größe", "1,200.5", "km", "x", "1"],
        ["中", "文", "ok", "ok", "a"],
        ["3"],
        ["4"],
        [],
    ]


def test_only_single_row_chunks_exceed_size_limit():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    actual = [chunk["text"].to_pylist() for chunk in iter_chunks([batch], 4)]
    assert actual == [["aa", None, "bb"], ["c" * 9], ["d"]]


@hypothesis_settings
@given(st.lists(st.integers(0, 1), min_size=12, max_size=60), st.integers(1, 12))
def test_rolling_hashes_and_min_match_brute_force(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert rolling_min(np.array(values), width).tolist() == list(map(min, windows))


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1), min_size=1, max_size=3
    )
)
def test_payload_serialization_round_trips_int64_values(columns):
    (payload,) = parcels.deserialize_payloads(
        [parcels.serialize_payloads([(7, list(map(np.array, columns)))], kind=2)]
    )
    assert (payload["shard"], payload["kind"]) == (7, 2)
    assert [column.tolist() for column in payload["columns"]] == columns
