"""Tests for the corpus pipeline on synthetic documents with injected defects."""

import random

import pytest

import corpus_pipeline
from tallyweir.llm.corpus import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.llm.test_packing import assert_round_trip
from tests.support import make_df


def write_corpus(spark, data_dir, texts, trusted=(), items=()):
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        "labels": [(doc_id, 1, 0) for doc_id in trusted],
        "benchmark": list(enumerate(items)),
    }
    for name, rows in tables.items():
        make_df(spark, SCHEMAS[name], rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_removes_exactly_the_injected_defects(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = {doc_id: generate_text(rng, 150) for doc_id in range(120)}
    passage, item, prefix, suffix = (
        generate_text(rng, count) for count in (51, 30, 90, 90)
    )
    defective_docs = {
        200: " ".join(f"{word.upper()}!!" for word in generate_text(rng, 80).split()),
        201: "tane " * 200,
        202: clean_docs[1],
        203: f"{clean_docs[2]} mi",
        204: f"{prefix} {passage}",
        205: f"{passage}\n{suffix}",
        206: f"{generate_text(rng, 80)} {item} {generate_text(rng, 80)}",
    }
    data_dir = write_corpus(
        spark, tmp_path, clean_docs | defective_docs, trusted=range(100), items=[item]
    )
    expected = clean_docs | {204: f"{prefix} ", 205: f"\n{suffix}"}
    assert_round_trip(corpus_pipeline.run(spark, data_dir), expected, 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, lang=None)
    result_df = stage(spark, docs_df, write_corpus(spark, tmp_path, {}))
    dropped_blank_ids = {1, 2, 3} if name == "quality_classifier" else set()
    if name == "best_fit_packing":
        assert {row.doc_id for row in result_df.collect()} == set(EDGE_CASE_DOCUMENTS)
    else:
        assert result_df.dtypes == docs_df.dtypes
        expected = [
            row
            for row in EDGE_CASE_DOCUMENTS.items()
            if row[0] not in dropped_blank_ids
        ]
        assert sorted(
            map(tuple, result_df.select("doc_id", "text").collect())
        ) == sorted(expected)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()
