"""Tests that Order MinHash matches a reference implementation and is sensitive to edits."""

import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from tallyweir.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    generate_words,
)
from tests.support import assert_rows, get_final_plan, make_df


def spark_hash(*values):
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return struct.unpack("q", struct.pack("Q", digest))[0]


def compute_reference_fingerprint(text, tuple_size, n_tuples):
    words = [word.encode() for word in text.split()]
    occurrences = Counter()
    ranks = []
    for pos in range(len(words)):
        kmer = spark_hash(*words[max(pos - 1, 0) : pos + 1][::-1]) >> 28 << 28
        ranks.append(
            spark_hash(struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer]))
            >> 28
        )
        occurrences[kmer] += 1
    hex_digest = ""
    for tuple_index in range(n_tuples):
        origin = (2 * tuple_index + 1) * 2**35 // n_tuples - 2**35
        by_rank = sorted(
            range(len(ranks)), key=lambda pos: (ranks[pos] - origin) % 2**36
        )
        selected_ranks = (
            struct.pack("<q", ranks[pos])
            for pos in sorted((by_rank * tuple_size)[:tuple_size])
        )
        hex_digest += f"{spark_hash(*selected_ranks) & 0xFFFFFFFF:08X}"
    return hex_digest


@pytest.mark.parametrize(("size", "tuples"), [(2, 64), (3, 8)])
def test_fingerprints_match_reference(spark, size, tuples):
    rng = random.Random(0)
    texts = [
        generate_text(rng, count, syllables="a b")
        for count in (1, 2, 3, 4, 7, 8, 9, 64, 500)
    ]
    texts.append("la " * 300)
    actual_df = make_documents_df(spark, enumerate(texts)).select(
        "text", fingerprint("text", tuple_size=size, tuples=tuples)
    )
    assert_rows(
        actual_df,
        [(text, compute_reference_fingerprint(text, size, tuples)) for text in texts],
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(1)
    words = generate_words(rng, 2000)

    def apply_edits(step):
        return ["edit" if pos % step == 0 else word for pos, word in enumerate(words)]

    variants = [
        words,
        apply_edits(100),
        apply_edits(20),
        apply_edits(5),
        generate_words(rng, 2000),
    ]
    variants += [words[1000:] + words[:1000], words * 3]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    fingerprints_df = make_df(spark, "one string, other string", pairs).select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    scores = fingerprints_df.select(
        fingerprint_similarity(col("one"), col("other"))
    ).collect()
    identical, light, medium, heavy, unrelated, swapped, tripled = (
        score for (score,) in scores
    )
    assert 1 == identical > light > medium > heavy > unrelated == 0
    # Both variants have nearly the same k-mer set as the original text.
    assert 0.3 < swapped < 0.7 and tripled < 0.3


def test_handles_edge_case_rows(spark):
    rows = (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .select("text", fingerprint("text").alias("print"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {len(row.print) for row in rows} == {512}
    distinct = {((row.text or "").strip(), row.print) for row in rows}
    assert len(distinct) == len(dict(distinct)) == len(set(dict(distinct).values()))
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_final_plan(spark.range(9).select(fingerprint(col("id").cast("string"))))
    assert "Exchange" not in plan and "Python" not in plan
