"""Schemas, readers and document-level helpers for the training corpus tables."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct

from tallyweir.session import settings
from tallyweir.sources.folders import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MAX_BROADCAST_IDS = 2_000_000


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `data_dir/table_name.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per doc_id, preserving all columns.

    Rows with a null doc_id are dropped, since no result could reference them. Among duplicates,
    the row whose text sorts last is kept. Only the ids are shuffled unless duplicates exist.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    sort_key = struct("text", struct("*").cast("string"))
    deduplicated = valid_docs.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("row")
    )
    return materialize(deduplicated.select("row.*"), "documents")


def small_arrow_batches(docs: DataFrame) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches at 3 MB to limit Python worker memory."""
    return settings(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}
    )


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose doc_id is in `ids`.

    Up to two million ids are broadcast to avoid shuffling the text.
    """
    ids = ids.select("doc_id")
    can_broadcast = ids.count() <= _MAX_BROADCAST_IDS
    return docs.join(broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi")
