"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from tallyweir.llm import jobs
from tallyweir.llm.corpus import read_corpus
from tallyweir.llm.near_duplicates import find_near_duplicate_groups
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    generate_words,
)
from tests.support import assert_rows


def cluster_by_brute_force(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (key, len(shingles[key]), min(group), key == min(group))
        for key, group in groups.items()
    ]


def generate_edge_case_corpus():
    """Generate near-threshold clusters, a chain of edits, a shared passage and very short texts."""
    rng, texts = random.Random(1), []

    def apply_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        return words

    for length, max_edits in ((40, 2), (120, 4), (600, 20)):
        original = generate_words(rng, length)
        texts += [
            " ".join(apply_edits(original, rng.randint(1, max_edits)))
            for _ in range(40)
        ]
    chain_words = generate_words(rng, 100)
    texts += [" ".join(chain_words := apply_edits(chain_words, 2)) for _ in range(30)]
    passage = generate_text(rng, 100)
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(60)
    ]
    texts += [
        "a b c d e f g",
        "A  B c d e f g h",
        "a b c d e f",
        "a b",
        "A\tB",
        "É b",
        "é b",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block_shingles", [500_000, 1_500])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    texts = generate_edge_case_corpus()
    docs_df = make_documents_df(spark, texts)
    groups_df = find_near_duplicate_groups(
        docs_df, shingle_words=4, block_shingles=block_shingles
    )
    assert_rows(groups_df, cluster_by_brute_force(texts, 4))


def test_groups_match_brute_force_on_sample_corpus(spark, given_dir):
    texts = dict(
        read_corpus(spark, given_dir, "documents").select("doc_id", "text").collect()
    )
    assert_rows(jobs.near_copies(spark, given_dir), cluster_by_brute_force(texts, 4))


def test_handles_edge_case_rows(spark):
    extra_docs = {7: f"{LONG_TEXT} and more", 8: None, 9: "said  TWICE"}
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *extra_docs.items()])
    )
    assert_rows(groups_df, cluster_by_brute_force(EDGE_CASE_DOCUMENTS | extra_docs, 5))


def test_handles_empty_corpus(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_rejects_sketch_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="cannot find"):
        find_near_duplicate_groups(make_documents_df(spark, []), sketch_size=4)
