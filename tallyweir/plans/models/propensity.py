"""Purchase propensity scoring: the probability that each user buys within a given horizon."""

import math
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    expr,
    least,
    lit,
    log1p,
    regr_slope,
)

from tallyweir.functions.events import event_day, event_type, has_user_and_time
from tallyweir.sources.folders import ScratchSpace, materialize
from tallyweir.sources.tables import read_table

CUTOFF = date(2024, 4, 15)
HORIZON_DAYS = 14

# Smoothing term added to a user's tenure so that a busy first day does not inflate their rates.
_GRACE_DAYS = 7
# Cap on inactivity, in average visit intervals. Beyond this the user is considered churned.
_MAX_MISSED_VISITS = 10
_REGULARIZATION = 0.001
# Upper limit on the histogram bins for scores and counts.
_SCORE_BINS = 1000
_MIN_USERS_PER_OUTCOME = 5


class _PredictionWindow(NamedTuple):
    """The days of history before a prediction date, and the prediction horizon in days."""

    history: int
    horizon: int


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the probability of a purchase within the horizon for each user seen before `cutoff`.

    Training features come from a snapshot one horizon before `cutoff`, or halfway through the log
    if it is too short for that. The label is whether the user purchased between the snapshot and
    `cutoff`. The baseline is a logistic regression on past purchase count alone; a model on
    activity rates and recency replaces it if it ranks held-out users clearly better. Probabilities
    are then rescaled to the history and horizon lengths used for scoring.

    Data from `cutoff` onward never leaks into the model; `bought` is returned only for evaluation.
    """
    with ScratchSpace("purchase_propensity") as scratch:
        daily_activity = scratch.keep(
            _aggregate_daily_activity(read_table(spark, data_dir, "activity_log"))
        )
        scoring_window = _PredictionWindow(
            _count_history_days(daily_activity, cutoff), horizon_days
        )
        train_horizon = min(horizon_days, scoring_window.history // 2)
        train_window = _PredictionWindow(
            scoring_window.history - train_horizon, train_horizon
        )
        users = daily_activity.groupBy("user_id").agg(
            _snapshot(cutoff - timedelta(days=train_horizon), train_horizon).alias(
                "earlier"
            ),
            _snapshot(cutoff, horizon_days).alias("current"),
        )
        users = materialize(users.filter("current IS NOT NULL"), "purchase_propensity")

    examples = users.filter("earlier IS NOT NULL").selectExpr(
        "earlier.*",
        "int(earlier.later_purchases > 0) AS label",
        "pmod(hash(user_id), 2) AS fold",
    )
    prior_days = _estimate_prior_days(examples, train_window)

    def exposure(window: _PredictionWindow) -> float:
        return math.log1p(window.horizon / (prior_days + window.history))

    if weights := _fit_activity_model(examples, train_window):
        margin = _margin(_build_features(scoring_window), weights)
        exposure_ratio = exposure(scoring_window) / exposure(
            scoring_window._replace(horizon=train_window.horizon)
        )
    else:
        margin = _margin([log1p("purchases")], _fit_purchase_model(examples))
        exposure_ratio = exposure(scoring_window) / exposure(train_window)
    probability = 1 - F.pow(1 + exp(margin), -exposure_ratio)
    # Break ties by purchase count when probabilities are equal or round to 1.
    score = 0.9999 * probability + 0.0001 * expr("purchases / (purchases + 1)")
    return users.select("user_id", "current.*").select(
        "user_id",
        col("purchases").alias("past_purchases"),
        expr("later_purchases > 0 AS bought"),
        score.alias("score"),
    )


def _aggregate_daily_activity(log: DataFrame) -> DataFrame:
    events = log.filter(has_user_and_time()).select(
        "event_id", "user_id", event_day(), event_type()
    )
    return (
        events.distinct()
        .groupBy("user_id", "event_day")
        .agg(
            F.count("*").alias("events"),
            expr("count_if(event_type = 'click') AS clicks"),
            expr("count_if(event_type = 'purchase') AS purchases"),
        )
    )


def _count_history_days(daily_activity: DataFrame, cutoff: date) -> int:
    """Return the days of history before `cutoff` (at least 2), robust to outlier timestamps."""
    ages = daily_activity.select(
        datediff(lit(cutoff), "event_day").alias("age")
    ).filter("age > 0")
    (history_days,) = ages.selectExpr(
        "least(max(age), 1.1 * percentile(age, 0.95))"
    ).first()
    return max(round(history_days or 0), 2)


def _snapshot(snapshot_date: date, horizon_days: int) -> Column:
    """Aggregate a user's activity before `snapshot_date` and their purchases within the horizon.

    The result is null for users with no activity before `snapshot_date`.
    """
    age = f"datediff(DATE '{snapshot_date}', event_day)"
    history_filter = f"FILTER (WHERE {age} > 0)"
    return expr(f"""
        CASE WHEN max({age}) > 0 THEN struct(
            sum(events) {history_filter} AS events,
            sum(clicks) {history_filter} AS clicks,
            sum(purchases) {history_filter} AS purchases,
            count(*) {history_filter} AS visits,
            max({age}) AS days_known,
            min({age}) {history_filter} AS days_silent,
            sum(if({age} <= 0 AND {age} > -{horizon_days}, purchases, 0)) AS later_purchases
        ) END
        """)


def _estimate_prior_days(examples: DataFrame, train_window: _PredictionWindow) -> float:
    """Estimate the strength of the population prior, in equivalent days of user history.

    Under a gamma-Poisson model with a constant purchase rate per user, future purchases increase
    with past purchases at the slope horizon / (prior_days + history), and the log probability of
    no purchase is proportional to log(1 + slope).
    """
    (slope,) = examples.agg(regr_slope("later_purchases", "purchases")).first()
    return max(train_window.horizon / max(slope or 0, 1e-3) - train_window.history, 0)


def _build_features(window: _PredictionWindow) -> list[Column]:
    """Build activity rate and recency features.

    Rates are used instead of totals because histories are longer in scoring than in training.
    """
    count_columns = ("events", "clicks", "purchases", "visits")
    rates = [expr(f"{name} / (days_known + {_GRACE_DAYS})") for name in count_columns]
    rates.append(col("purchases") / window.history)
    missed_visits = expr(
        f"least(days_silent * visits / (days_known - days_silent + {_GRACE_DAYS}),"
        f" {_MAX_MISSED_VISITS})"
    )
    return [
        *(log1p(HORIZON_DAYS * rate) for rate in rates),
        F.log("days_silent"),
        missed_visits,
    ]


def _margin(features: list[Column], weights: list[float]) -> Column:
    """Return the log-odds. The last weight is the intercept."""
    return (
        sum(feature * weight for feature, weight in zip(features, weights))
        + weights[-1]
    )


def _build_score_histogram(examples: DataFrame, score_bin: Column) -> np.ndarray:
    """Return rows of (bin, user count, buyer count) in ascending bin order."""
    bins = examples.groupBy(least(score_bin, lit(_SCORE_BINS))).agg(
        F.count("*"), F.sum("label")
    )
    return np.array(sorted(bins.collect()), float).reshape(-1, 3)


def _compute_auc(histogram: np.ndarray) -> float:
    positives = histogram[:, 2]
    negatives = histogram[:, 1] - histogram[:, 2]
    return (
        positives
        @ (negatives.cumsum() - negatives / 2)
        / (positives.sum() * negatives.sum())
    )


def _fit_purchase_model(examples: DataFrame) -> list[float]:
    """Fit logistic regression weights on log(1 + purchases), with a non-negative slope.

    Two pseudo-observations, with a higher purchase probability for the one with a past purchase,
    keep the fit well defined for any training data.
    """
    pseudo_counts = [[0, 1, 0.25], [1, 1, 0.5]]
    purchases, users, buyers = np.vstack(
        [_build_score_histogram(examples, col("purchases")), pseudo_counts]
    ).T
    features = np.array([np.log1p(purchases), np.ones_like(purchases)])
    weights = np.zeros(2)
    for _ in range(100):
        probability = 1 / (1 + np.exp(-weights @ features))
        hessian = (features * users * probability * (1 - probability)) @ features.T
        newton_step = np.linalg.solve(
            hessian, features @ (buyers - users * probability)
        )
        weights += newton_step / max(1, np.abs(newton_step).max())
    if weights[0] < 0:
        return [0.0, math.log(buyers.sum() / (users - buyers).sum())]
    return weights.tolist()


def _fit_activity_model(
    examples: DataFrame, train_window: _PredictionWindow
) -> list[float] | None:
    """Fit weights for `_build_features` with two-fold cross-validation and return their mean.

    Return None if there are too few examples, or if the out-of-fold AUC does not exceed the
    purchase count baseline by more than sampling noise.
    """
    class_counts = [
        count for *_, count in examples.groupBy("fold", "label").count().collect()
    ]
    if len(class_counts) < 4 or min(class_counts) < _MIN_USERS_PER_OUTCOME:
        return None
    features = _build_features(train_window)
    # With few features, iteratively reweighted least squares (IRLS) needs far fewer passes than
    # gradient descent.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION + 10 / sum(class_counts), tol=1e-2
    )
    feature_vector = array_to_vector(array(*features)).alias("features")
    training = examples.select("fold", "label", feature_vector).persist()
    try:
        models = [
            regression.fit(training.filter(col("fold") != fold)) for fold in (0, 1)
        ]
    finally:
        training.unpersist()
    fold_weights = [
        [*model.coefficients.toArray().tolist(), model.intercept] for model in models
    ]

    oof_margin = array(*(_margin(features, weights) for weights in fold_weights))[
        col("fold")
    ]
    model_auc = _compute_auc(
        _build_score_histogram(examples, F.round(_SCORE_BINS / (1 + exp(-oof_margin))))
    )
    baseline_auc = _compute_auc(_build_score_histogram(examples, col("purchases")))
    min_gain = max(0.01, 0.25 / math.sqrt(2 * min(class_counts)))
    return (
        np.mean(fold_weights, axis=0).tolist()
        if model_auc > baseline_auc + min_gain
        else None
    )
