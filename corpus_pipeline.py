"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except
the last preserve the input columns, including extra ones. Every stage drops rows with a null
doc_id, deduplicates by doc_id, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyweir.llm.contamination import find_contaminated_documents
from tallyweir.llm.corpus import filter_by_doc_ids, deduplicate_documents, read_corpus
from tallyweir.llm.jobs import read_trusted_ids
from tallyweir.llm.near_duplicates import find_near_duplicate_groups
from tallyweir.llm.packing import pack_documents
from tallyweir.llm.quality import classify_quality
from tallyweir.llm.repeats import remove_repeats
from tallyweir.sources.folders import materialize

# Roughly 50 tokens; a 50-word passage exceeds this threshold.
MIN_REPEAT_BYTES = 200


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as similar to the trusted subset. Drop those with no words."""
    docs = deduplicate_documents(docs)
    return filter_by_doc_ids(
        docs, classify_quality(docs, read_trusted_ids(spark, sf_dir)).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate group, plus all documents with no words."""
    docs = deduplicate_documents(docs)
    return filter_by_doc_ids(docs, find_near_duplicate_groups(docs).filter("kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that become empty.

    Recomputes n_chars. Texts that were already null or empty are left unchanged.
    """
    cleaned = remove_repeats(docs, min_bytes=MIN_REPEAT_BYTES)
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    docs = deduplicate_documents(docs)
    contaminated = find_contaminated_documents(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )
    return docs.join(contaminated.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
