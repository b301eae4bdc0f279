"""Tests for benchmark contamination detection. All questions are synthetic."""

import random

from tallyweir.llm import jobs
from tallyweir.llm.contamination import find_benchmark_matches, flag_contaminated
from tallyweir.llm.corpus import SCHEMAS, read_corpus
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, make_df

TEMPLATE = (
    "{} walks {} to the market and buys {} pears. Then {} gives {} of them to {} on the way home."
    " How many pears does {} have left?"
)
QUESTION = TEMPLATE.format("Tom", "3 miles", "12", "Tom", "five", "Ann", "Tom")
SHORT_QUESTION = "what is the colour of snow"


def make_benchmark_df(spark, *rows):
    return make_df(spark, SCHEMAS["benchmark"], rows)


def test_matches_verbatim_copies_and_consistent_substitutions(spark):
    variant = TEMPLATE.format(
        "Li Wei", "1,200.5 km", "ninety", "Li Wei", "7", "Émile", "Li Wei"
    )
    passages = {
        1: QUESTION,
        2: QUESTION.upper().replace(" ", "\n "),
        3: variant,
        4: " ".join(QUESTION.split()[5:18]),
        5: "What is the colour of snow?",
        6: " ".join(QUESTION.split()[5:17]),
        7: TEMPLATE.format("Max", "2 km", "9", "Eva", "4", "Ida", "Joe"),
        8: TEMPLATE.format("Max", "2 km", "9", "Max", "4", "Max", "Max"),
        9: "Max walks 2 km to the station and buys 9 stamps.",
        10: "what is the colour of rain",
    }
    rng = random.Random(0)
    texts = {
        doc_id: f"{generate_text(rng, 30)}: {text} {generate_text(rng, 30)}"
        for doc_id, text in passages.items()
    }
    benchmark_df = make_benchmark_df(spark, (1, QUESTION), (2, SHORT_QUESTION))
    matches_df = find_benchmark_matches(make_documents_df(spark, texts), benchmark_df)
    expected = [
        (1, 1, True, 1.0),
        (2, 1, True, 1.0),
        (3, 1, False, 1.0),
        (4, 1, True, 13 / 30),
    ]
    assert_rows(matches_df, [*expected, (5, 2, True, 1.0)])


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(
        spark, {1: "what is the", 2: "colour of snow"}
    ).coalesce(1)
    assert find_benchmark_matches(
        docs_df, make_benchmark_df(spark, (1, SHORT_QUESTION))
    ).isEmpty()


def test_flags_match_brute_force_on_sample_corpus(spark, given_dir):
    items = [text for _, text in read_corpus(spark, given_dir, "benchmark").collect()]
    ngrams = [item.split() for item in items]
    ngrams = {
        " ".join(words[start : start + 13])
        for words in ngrams
        for start in range(len(words) - 12)
    }
    texts = (
        read_corpus(spark, given_dir, "documents").select("doc_id", "text").collect()
    )
    texts = {doc_id: " ".join(text.split()) for doc_id, text in texts}
    expected = [
        (doc_id, any(ngram in text for ngram in ngrams))
        for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        jobs.benchmark_leaks(spark, given_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_handles_edge_case_rows(spark):
    items = [
        (9, QUESTION),
        *[(8, QUESTION)] * 2,
        (None, SHORT_QUESTION),
        (1, None),
        (2, "said twice"),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (7, f"{LONG_TEXT} {QUESTION}"), (8, SHORT_QUESTION)]
    )
    expected = [(doc_id, False, 0, None, None, None) for doc_id in EDGE_CASE_DOCUMENTS]
    expected += [(7, True, 1, 8, True, 1.0), (8, True, 1, None, True, 1.0)]
    assert_rows(flag_contaminated(docs_df, make_benchmark_df(spark, *items)), expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, (1, QUESTION))
    ).isEmpty()
    (row,) = flag_contaminated(
        make_documents_df(spark, {1: SHORT_QUESTION}), make_benchmark_df(spark)
    ).collect()
    assert not row.contaminated


def test_shared_passage_does_not_cause_join_explosion(spark):
    # A synthetic instruction that prefixes every benchmark item and appears in every document.
    prefix = "read the question below with care and then choose the one answer that fits it best"
    benchmark_df = spark.range(5_000).selectExpr(
        "id AS item_id", f"'{prefix} q' || id AS text"
    )
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"repeat('so ', int(id % 50)) || '{prefix} d' || id AS text"
    )
    grouped_flags = flag_contaminated(docs_df, benchmark_df).groupBy(
        "n_items", "item_id", "verbatim", "coverage"
    )
    assert_rows(grouped_flags.count(), [(5_000, 0, True, 16 / 17, 20_000)])
