"""Classify URLs with rules and logistic regression on character n-grams, using Spark built-ins."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    expr,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract,
    split,
    sqrt,
    transform,
    translate,
    when,
)

from tallyweir.functions.columns import let, null_to_empty
from tallyweir.sources.folders import ScratchSpace

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_SIZES = (3, 4, 5)
# Weights are embedded in query plans as small integers because Spark keeps many copies of a plan.
_DECIMALS = 4


class UrlRule(NamedTuple):
    """A verdict for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """A logistic regression with a weight per n-gram hash bucket. Positive margins mean block."""

    weights: Sequence[float]
    intercept: float


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL has no host part."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def fit_url_model(
    labelled: DataFrame,
    *,
    buckets: int = 1 << 15,
    penalty: float = 1e-4,
    passes: int = 20
) -> UrlModel:
    """Train a model on `labelled` (url, blocked) using up to `passes` aggregations over all rows.

    The loss is the mean logistic loss plus `penalty` times half the squared L2 norm of the weights.
    Rows with a null label are excluded and duplicate rows each count. With empty input, the model
    blocks nothing.
    """
    features = _hash_features(url_host("url"), url_path("url"), buckets).alias(
        "features"
    )
    examples = labelled.filter("blocked IS NOT NULL").select(
        features, col("blocked").cast("int")
    )
    with ScratchSpace("url-examples") as scratch:
        examples = scratch.keep(examples)
        num_examples = max(examples.count(), 1)

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            return (
                _compute_total_gradient(examples, params) / num_examples
                + penalty * params
            )

        params = _minimize_lbfgs(compute_gradient, np.zeros(buckets + 1), passes)
    return UrlModel(params[:-1].tolist(), float(params[-1]))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add host, path, rule, block_probability and verdict to rows with a `url`, without a shuffle.

    The longest matching rule sets the verdict, with ties going to the first listed. `rule` is its
    host and path. If no rule matches, `rule` is null and a probability above 0.5 blocks the URL.

    A null URL or one without `://` has an empty host and path. All rows are kept, including
    duplicates, and existing columns with the same name as an output column are overwritten.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = from_json(
        lit(json.dumps([rule._asdict() for rule in sorted_rules])),
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_rule(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    features = _hash_features(host, path, len(model.weights))
    model_verdict = when(col("block_probability") > 0.5, "block").otherwise("allow")
    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("rule", get(F.filter(rule_array, matches_rule), 0))
        .withColumn(
            "block_probability",
            let(features, lambda indices: _predict_probability(indices, model)),
        )
        .withColumn("verdict", coalesce("rule.verdict", model_verdict))
        .withColumn("rule", concat("rule.host", "rule.path"))
    )


def _hash_features(host: Column, path: Column, buckets: int) -> Column:
    """Return distinct n-gram buckets, hashing host and path separately and mapping digits to 0."""

    def hash_ngrams(field_id: int, characters: Column) -> Column:
        def hash_ngrams_at(_: Column, start: Column) -> Column:
            window = [
                get(characters, start + offset) for offset in range(max(_NGRAM_SIZES))
            ]
            hashes = (F.hash(lit(field_id), *window[:size]) for size in _NGRAM_SIZES)
            return array(*(pmod(ngram_hash, lit(buckets)) for ngram_hash in hashes))

        return flatten(transform(characters, hash_ngrams_at))

    def hash_field(field_id: int, text: Column) -> Column:
        normalized = translate(
            text, _ASCII_UPPERCASE + "123456789", _ASCII_UPPERCASE.lower() + "0" * 9
        )
        characters = split(concat(lit("^"), normalized, lit("$")), "")
        return let(characters, lambda chars: hash_ngrams(field_id, chars))

    return array_distinct(concat(hash_field(0, host), hash_field(1, path)))


def _l2_scale_factor(features: Column) -> Column:
    return 1 / sqrt(F.size(features))


def _predict_probability(features: Column, model: UrlModel) -> Column:
    quantized_weights = [round(weight * 10**_DECIMALS) for weight in model.weights]
    # The optimizer constant-folds the weights, except on local relations, which it evaluates first.
    weight_sum = let(
        from_json(lit(json.dumps(quantized_weights, separators=",:")), "array<int>"),
        lambda weights: aggregate(
            features, lit(0.0), lambda acc, bucket: acc + weights[bucket]
        ),
    )
    return 1 / (
        1
        + exp(
            -(weight_sum / 10**_DECIMALS * _l2_scale_factor(features) + model.intercept)
        )
    )


def _compute_total_gradient(examples: DataFrame, params: np.ndarray) -> np.ndarray:
    """Return the loss gradient summed over `examples`. The last element is for the intercept."""
    model = UrlModel(params[:-1].tolist(), float(params[-1]))
    features = col("features")
    errors = examples.select(
        "features",
        _l2_scale_factor(features).alias("scale"),
        (_predict_probability(features, model) - col("blocked")).alias("error"),
    )
    bucket_sums = (
        errors.selectExpr(
            "error", "scale", "explode(array_append(features, -1)) AS bucket"
        )
        .groupBy("bucket")
        .agg(expr("sum(if(bucket < 0, error, error * scale)) AS total"))
    )
    (totals,) = bucket_sums.selectExpr(
        "map_from_entries(collect_list(struct(bucket, total)))"
    ).first()
    gradient = np.zeros_like(params)
    gradient[list(totals)] = list(totals.values())
    return gradient


def _minimize_lbfgs(
    gradient_fn: Callable[[np.ndarray], np.ndarray], params: np.ndarray, passes: int
) -> np.ndarray:
    """Minimize a convex loss with L-BFGS, halving the step size after a large overshoot."""
    gradient = gradient_fn(params)
    history = []
    step_size = 1.0
    for _ in range(passes - 1):
        step = (step_size * _compute_descent_direction(gradient, history)).round(
            _DECIMALS
        )
        if not step.any():
            break
        new_gradient = gradient_fn(params + step)
        if new_gradient @ step > -0.5 * (gradient @ step):
            step_size /= 2
        else:
            history.append((step, new_gradient - gradient))
            params = params + step
            gradient = new_gradient
            step_size = 1.0
    return params


def _compute_descent_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    for step, grad_delta in history[-1:]:
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = direction + step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
