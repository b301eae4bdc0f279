"""Jobs that apply the operators to the tables in a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from tallyweir.functions.columns import null_to_empty
from tallyweir.llm.chat import format_conversations
from tallyweir.llm.contamination import flag_contaminated
from tallyweir.llm.corpus import deduplicate_documents, read_corpus
from tallyweir.llm.extraction import extract_text
from tallyweir.llm.fingerprints import fingerprint
from tallyweir.llm.languages import fit_language_model, identify_languages
from tallyweir.llm.near_duplicates import find_near_duplicate_groups
from tallyweir.llm.packing import assemble_sequences, pack_documents
from tallyweir.llm.quality import classify_quality
from tallyweir.llm.repeats import (
    join_spans,
    find_repeated_spans,
    find_repeated_word_spans,
    remove_spans,
)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), shingle_words=4
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity and keep flag using a model fit on trusted documents."""
    return classify_quality(
        read_corpus(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Order MinHash fingerprint of each document."""
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 400+ bytes and return counts, the remaining text and its digest.

    `n_bytes` is the length before removal. The removal counts and digest are byte-based. `text`
    also drops any character that a span partially covers, so it stays valid UTF-8. Null texts are
    treated as empty.

    Fifty words are often under 400 bytes, so `n_repeated_words` counts the input words in repeats
    of over fifty words, whether or not they were removed. `has_repeat` flags either kind of repeat.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        total = expr(
            f"aggregate({spans_col}, 0, (total, span) -> total + span.end - span.start)"
        )
        return zeroifnull(total).cast("bigint")

    docs = deduplicate_documents(read_corpus(spark, data_dir, "documents"))
    word_spans = find_repeated_word_spans(docs).withColumnRenamed("spans", "word_spans")
    remaining_text = remove_spans(col("text"), col("spans"), whole_characters=True)
    return join_spans(join_spans(docs, find_repeated_spans(docs)), word_spans).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        sum_span_lengths("spans").alias("n_removed"),
        zeroifnull(array_size("spans")).cast("bigint").alias("n_spans"),
        sha2(remove_spans(col("text"), col("spans")), 256).alias("kept_sha256"),
        remaining_text.cast("string").alias("text"),
        sum_span_lengths("word_spans").alias("n_repeated_words"),
        expr("spans IS NOT NULL OR word_spans IS NOT NULL").alias("has_repeat"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return pack_documents(read_corpus(spark, data_dir, "documents")).drop("ids")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Build the packed training sequences with their token ids and source documents."""
    docs = read_corpus(spark, data_dir, "documents")
    return assemble_sequences(pack_documents(docs, tokenizer_file, capacity=capacity))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def chat_windows(
    spark: SparkSession, data_dir: str, *, budget: int = 2048, history: int = 512
) -> DataFrame:
    """Format conversations into context windows with loss masks."""
    turns = read_corpus(spark, data_dir, "conversations")
    return format_conversations(turns, budget=budget, history=history)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
