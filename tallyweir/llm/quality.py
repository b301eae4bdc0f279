"""Classify document quality by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from tallyweir.llm.corpus import (
    filter_by_doc_ids,
    deduplicate_documents,
    small_arrow_batches,
)
from tallyweir.llm.kneser_ney import fit_model
from tallyweir.llm.perplexity import compute_perplexities
from tallyweir.sources.folders import ScratchSpace, materialize

_HOLDOUT_MODULUS = 4
_MIN_HOLDOUT_DOCS = 20


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    quantile: float = 0.99,
    tolerance: float = 10.0,
) -> DataFrame:
    """Classify `docs` (doc_id, text, lang) as (doc_id, lang, n_words, perplexity, threshold, kept).

    A Kneser-Ney model is trained on three quarters of the documents in `trusted_ids` (doc_id). The
    rest are held out to measure the perplexity of unseen, high-quality text. The split hashes the
    text, so exact duplicates land on the same side. Each language's threshold is `tolerance` times
    the `quantile` of its held-out perplexities, and documents at or below it are kept. Training
    documents have lower perplexity than comparable unseen ones.

    A null lang is treated as a separate language. Languages with fewer than 20 held-out documents
    fall back to the highest threshold of any language. If there are no held-out documents at all,
    there is no threshold and every text with at least one word is kept. Null texts and texts
    without words have null perplexity and are rejected. Null and duplicate ids are handled as in
    `deduplicate_documents`, other columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_documents(docs.select("doc_id", "text", "lang"))
    is_held_out = pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0
    with small_arrow_batches(docs), ScratchSpace("quality") as scratch:
        trusted_docs = scratch.keep(
            filter_by_doc_ids(docs, trusted_ids).withColumn("held_out", is_held_out)
        )
        holdout_docs = scratch.keep(
            trusted_docs.filter("held_out").select("doc_id", "lang")
        )
        model = fit_model(trusted_docs.filter("NOT held_out"))
        scratch.discard(trusted_docs)
        scores = compute_perplexities(docs, model)

        threshold = tolerance * percentile_approx("perplexity", quantile, 100_000)
        language_thresholds = scratch.keep(
            holdout_docs.join(scores, "doc_id")
            .groupBy(col("lang").alias("language"))
            .agg(threshold.alias("threshold"), count("*").alias("documents"))
        )
        fallback_threshold = lit(
            language_thresholds.agg(F.max("threshold")).first()[0]
        ).cast("double")
        reliable_thresholds = language_thresholds.filter(
            col("documents") >= _MIN_HOLDOUT_DOCS
        )
        classified_docs = (
            docs.join(scores, "doc_id", "left")
            .join(reliable_thresholds, expr("lang <=> language"), "left")
            .withColumn("threshold", coalesce("threshold", fallback_threshold))
            .selectExpr(
                "doc_id",
                "lang",
                "coalesce(n_words, 0) AS n_words",
                "perplexity",
                "threshold",
                "coalesce(perplexity <= threshold, perplexity IS NOT NULL) AS kept",
            )
        )
        return materialize(classified_docs, "quality")
