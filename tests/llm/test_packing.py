"""Tests that sequence packing preserves all tokens and follows the sum-of-squares heuristic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyweir.llm.corpus import read_corpus
from tallyweir.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_documents,
    pack_sum_of_squares,
)
from tallyweir.llm.texts import to_text_buffer
from tallyweir.llm.token_ids import CachingEncoder
from tests.llm.support import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, make_documents_df


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    rng = random.Random(0)
    fragments = [
        *"ab.,!' \n\n\t\r\0\x1c\x85\xa0é中😀17",
        "  ",
        "'s",
        "the",
        "\u2003",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    ids, offsets = CachingEncoder(read_tokenizer_definition(name)).encode(
        to_text_buffer(pa.array(texts))
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert (
            actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_each_placement_minimizes_sum_of_squared_gap_counts():
    lengths = random.Random(0).choices(range(1, 13), k=400)
    gaps = []
    for length, sequence, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):

        def compute_cost(candidate, length=length):
            new_gaps = [
                gap - length * (index == candidate) for index, gap in enumerate(gaps)
            ]
            return (
                sum(count**2 for gap, count in Counter(new_gaps).items() if gap),
                gaps[candidate],
            )

        candidates = [index for index, gap in enumerate(gaps) if gap >= length]
        if candidates:
            assert sequence in candidates and compute_cost(sequence) == min(
                map(compute_cost, candidates)
            )
        else:
            assert sequence == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


def assert_round_trip(packed_df, texts, capacity):
    """Assert that packing is lossless, and return the sequence count and its lower bound."""
    pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    piece_counts = Counter()
    for piece in pieces:
        ids = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert zlib.crc32(ids) == piece.ids_crc32
        assert (piece.piece, piece.start) == (
            piece_counts[piece.doc_id],
            len(restored[piece.doc_id]),
        )
        assert piece.length == capacity or (piece.piece == 0 and piece.length > 0)
        restored[piece.doc_id] += np.frombuffer(ids, "<u4").tolist()
        piece_counts[piece.doc_id] += 1
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    assert max(map(len, sequences.values())) <= 4 * capacity
    return len(sequences), sum(piece.length for piece in pieces) / capacity


def test_sharded_packing_is_near_optimal_on_sample_corpus(spark, given_dir):
    docs_df = read_corpus(spark, given_dir, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    n_sequences, lower_bound = assert_round_trip(
        pack_documents(docs_df, shard_pieces=700), texts, 2048
    )
    assert n_sequences < 1.01 * lower_bound


def test_handles_edge_case_rows_and_lengths_near_capacity(spark):
    extra_docs = {10 + count: " a" * count for count in (62, 63, 64, 127, 128)}
    packed_df = pack_documents(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *extra_docs.items()]), capacity=64
    )
    assert_round_trip(packed_df, EDGE_CASE_DOCUMENTS | extra_docs, 64)


def test_handles_empty_corpus(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
