"""Tests for perplexity against a reference Kneser-Ney model, and for quality filtering."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyweir.llm import jobs
from tallyweir.llm.corpus import read_corpus
from tallyweir.llm.kneser_ney import UNSEEN_PER_SHAPE, fit_model
from tallyweir.llm.perplexity import compute_perplexities
from tallyweir.llm.quality import classify_quality
from tallyweir.llm.vocabulary import FIRST_WORD_CODE, MAX_FREQUENT_WORDS
from tallyweir.session import settings
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)


class ReferenceKneserNey:
    """Dict-based modified Kneser-Ney model for alphabetic words. "|" is the boundary token."""

    def __init__(self, texts):
        self.shapes = Counter(map(self.shape, {"|", *" ".join(texts).split()}))
        counts = Counter(
            trigram for text in texts for trigram in self.trigrams(text.split())
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for context_len in (2, 1, 0):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[context_len] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def shape(self, word):
        return word if word in ("|", "ECHO") else word.istitle()

    def trigrams(self, words, repeat_positions=()):
        tokens = [
            "|",
            "|",
            *("ECHO" if i in repeat_positions else t for i, t in enumerate(words)),
            "|",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, context, word):
        shape_count = self.shapes[self.shape(word)]
        base_prob = (
            (shape_count + 1)
            / (self.shapes.total() + FIRST_WORD_CODE)
            / (shape_count + UNSEEN_PER_SHAPE)
        )
        backoff_prob = self.probability(context[1:], word) if context else base_prob
        counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return backoff_prob
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        count = counts.get(word, 0)
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        words = text.split()
        repeat_positions = {
            i for i in range(2, len(words)) if words[i] == words[i - 1] == words[i - 2]
        }
        log_probs = [
            math.log(self.probability((u, v), w))
            for u, v, w in self.trigrams(words, repeat_positions)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize(
    ("partitions", "short_ids", "passes"),
    [("1", MAX_FREQUENT_WORDS, 3), ("24", 40, 2), ("5", 0, 1)],
)
def test_perplexity_matches_reference_regardless_of_sharding(
    spark, partitions, short_ids, passes
):
    rng = random.Random(3)
    vocab = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    vocab[::7] = map(str.title, vocab[::7])
    weights = [1 / rank for rank in range(1, len(vocab) + 1)]
    texts = [
        " ".join(rng.choices(vocab, weights, k=rng.randint(1, 90))) for _ in range(260)
    ]
    train_texts = texts[:200] + texts[:30] + texts[:8] + texts[:3]
    # Repeat one text enough times that the shards holding its bigrams are skewed and must be split.
    eval_texts = dict(
        enumerate([*texts, "so so so so new", *[" ".join(vocab[:2])] * 4000])
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        model = fit_model(
            make_documents_df(spark, enumerate(train_texts)), short_ids=short_ids
        )
        actual = compute_perplexities(
            make_documents_df(spark, eval_texts), model, passes=passes
        ).collect()

    reference_model = ReferenceKneserNey(train_texts)
    expected = {
        text: reference_model.perplexity(text) for text in set(eval_texts.values())
    }
    assert sorted(row.doc_id for row in actual) == list(eval_texts)
    for doc_id, n_words, perplexity in actual:
        assert n_words == len(eval_texts[doc_id].split())
        assert perplexity == pytest.approx(expected[eval_texts[doc_id]], rel=3e-4)


def test_vocabulary_can_exceed_frequent_word_limit(spark):
    def make_text(start):
        return " ".join(f"w{number}" for number in range(start, start + 100))

    texts = [make_text(start) for start in range(0, 2 * MAX_FREQUENT_WORDS, 100)]
    model = fit_model(make_documents_df(spark, enumerate(texts * 2)))
    scores = compute_perplexities(
        make_documents_df(spark, [(-1, make_text(10**6)), *enumerate(texts)]),
        model,
        passes=1,
    )
    scores = dict(scores.select("doc_id", "perplexity").collect())
    assert scores.pop(-1) > 100_000 and max(scores.values()) < 2


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, given_dir):
    trusted_df = jobs.read_trusted_ids(spark, given_dir).where("doc_id % 2 = 0")
    predictions_df = classify_quality(
        read_corpus(spark, given_dir, "documents"), trusted_df
    )
    held_out_df = read_corpus(spark, given_dir, "labels").where("doc_id % 2 = 1")
    keep_rate = (
        predictions_df.join(held_out_df, "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate[1] >= 0.98 and keep_rate[0] <= 0.15


def test_each_language_has_its_own_threshold(spark):
    rng = random.Random(0)
    small_vocab_df = make_documents_df(
        spark,
        {i: generate_text(rng, 50, syllables="a b") for i in range(160)},
        "simple",
    )
    large_vocab_df = make_documents_df(
        spark, {i: generate_text(rng, 50) for i in range(200, 360)}, None
    )
    probe_text = generate_text(rng, 50)
    probe_dfs = [
        make_documents_df(spark, {i: probe_text}, lang)
        for i, lang in ((-1, "simple"), (-2, None))
    ]
    docs_df = (
        small_vocab_df.union(large_vocab_df).union(probe_dfs[0]).union(probe_dfs[1])
    )
    docs_df = docs_df.union(make_documents_df(spark, {-3: probe_text}, "unknown"))
    predictions_df = classify_quality(docs_df, docs_df.where("doc_id >= 0")).where(
        "doc_id < 0"
    )
    assert dict(predictions_df.select("doc_id", "kept").collect()) == {
        -1: False,
        -2: True,
        -3: True,
    }


@pytest.mark.parametrize("trusted", ["true", "false"])
def test_handles_edge_case_rows(spark, trusted):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, lang=None)
    predictions = classify_quality(docs_df, docs_df.where(trusted)).collect()
    word_counts = {
        doc_id: len((text or "").split())
        for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    }
    assert sorted((row.doc_id, row.n_words) for row in predictions) == sorted(
        word_counts.items()
    )
    for row in predictions:
        assert (row.perplexity is None) == (row.n_words == 0)
        assert row.kept == (
            row.n_words > 0 and row.perplexity <= (row.threshold or math.inf)
        )


def test_handles_empty_corpus(spark):
    assert classify_quality(
        make_documents_df(spark, []), make_documents_df(spark, [])
    ).isEmpty()
