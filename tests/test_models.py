"""Tests for the ML jobs: exact output columns, holdout accuracy, and no future data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tallyweir.definitions import get_reference_sql
from tallyweir.operators.kmeans import refine_centres
from tallyweir.plans.models.propensity import purchase_propensity
from tallyweir.plans.models.segments import COUNT_COLUMNS, user_segments
from tallyweir.plans.traffic.per_user import event_counts_wide
from tests.support import (
    MONDAY,
    assert_rows,
    at,
    make_df,
    run_sql,
    to_tuples,
    write_tables,
)


def compute_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_propensity_returns_exact_counts_labels_and_valid_scores(spark, data_dir):
    sql = """
        WITH typed AS (
            SELECT DISTINCT event_id, user_id, event_time,
                   lower(trim(event_type, ' ')) = 'purchase' AS buys
            FROM activity_log WHERE user_id IS NOT NULL
        )
        SELECT user_id,
               count(*) FILTER (buys AND event_time < '2024-04-15'),
               count(*) FILTER (buys AND event_time::DATE BETWEEN '2024-04-15' AND '2024-04-28') > 0
        FROM typed GROUP BY user_id HAVING min(event_time) < '2024-04-15'
    """
    result = purchase_propensity(spark, data_dir)
    assert_rows(result.drop("score"), to_tuples(run_sql(data_dir, sql)))
    assert all(0 <= row.score <= 1 for row in result.collect())


@pytest.mark.parametrize("tables", ["given_dir", "large_dir"])
def test_propensity_beats_past_purchases_baseline_on_holdout(spark, request, tables):
    users = purchase_propensity(spark, request.getfixturevalue(tables)).toPandas()
    baseline = compute_auc(users.past_purchases, users.bought)
    assert compute_auc(users.score, users.bought) > baseline + 0.03
    assert users.score.mean() == pytest.approx(users.bought.mean(), abs=0.05)


@pytest.mark.parametrize("seed", range(2))
@pytest.mark.parametrize(("views", "first_day"), [(0.5, 0), (3, 0), (3, 29)])
def test_propensity_when_past_purchases_are_the_only_signal(
    spark, tmp_path, views, first_day, seed
):
    rng, log = np.random.default_rng(seed), []
    for user in range(4000):
        event_types = ["purchase"] * rng.poisson(rng.gamma(0.7, 3)) + [
            "view"
        ] * rng.poisson(views)
        for event_type, day in zip(event_types, rng.uniform(0, 56, len(event_types))):
            row = {
                "user_id": user,
                "event_time": MONDAY + timedelta(day),
                "event_type": event_type,
            }
            log += [row | {"event_id": len(log)}] * int(day >= first_day)
    users = purchase_propensity(
        spark, write_tables(tmp_path, activity_log=log)
    ).toPandas()
    baseline = compute_auc(users.past_purchases, users.bought)
    assert compute_auc(users.score, users.bought) >= baseline
    assert users.score.mean() == pytest.approx(users.bought.mean(), abs=0.06)


def test_scores_do_not_depend_on_events_after_the_cutoff(spark, given_dir, tmp_path):
    past_events = run_sql(
        given_dir, "SELECT * FROM activity_log WHERE event_time < '2024-04-15'"
    )
    past_only_df = purchase_propensity(
        spark, write_tables(tmp_path, activity_log=past_events.to_pylist())
    )
    scores = purchase_propensity(spark, given_dir).select("user_id", "score").collect()
    assert_rows(past_only_df.select("user_id", "score"), scores)


@pytest.mark.parametrize(
    "events",
    [
        pytest.param(
            [(1, datetime(2024, 4, 14), "purchase")], id="no history to train on"
        ),
        pytest.param([(1, at(), "view"), (2, at(), "view")], id="nobody buys"),
        pytest.param(
            [(1, at(), "view"), (1, at(days=30), "purchase")], id="everybody buys"
        ),
        pytest.param(
            [(1, at(), "view"), (2, at(), "view"), (1, at(days=30), "purchase")],
            id="all alike",
        ),
        pytest.param(
            [(1, at(), "click"), (2, at(), "view"), (1, at(days=30), "purchase")],
            id="separable",
        ),
    ],
)
def test_propensity_handles_degenerate_training_data(spark, tmp_path, events):
    log = [
        {
            "event_id": index,
            "user_id": user,
            "event_time": time,
            "event_type": event_type,
        }
        for index, (user, time, event_type) in enumerate(events)
    ]
    result = purchase_propensity(
        spark, write_tables(tmp_path, activity_log=log)
    ).collect()
    assert len(result) == len({user for user, *_ in events})
    assert all(0 <= row.score <= 1 for row in result)


def test_segments_return_exact_counts_and_group_identical_users(spark, data_dir):
    result = user_segments(spark, data_dir)
    counts = run_sql(data_dir, get_reference_sql(event_counts_wide)).select(
        ["user_id", *COUNT_COLUMNS]
    )
    assert_rows(result.drop("segment"), to_tuples(counts))
    points = result.drop("user_id").distinct().collect()
    assert len(points) == len({row[:-1] for row in points})
    assert {row.segment for row in points} <= {0, 1, 2, 3}


@pytest.mark.parametrize("tables", ["awkward_dir", "given_dir", "large_dir"])
def test_segments_converge_with_lower_inertia_than_activity_quartiles(
    spark, request, tables
):
    users = user_segments(spark, request.getfixturevalue(tables)).toPandas()
    users = users.assign(total=users[list(COUNT_COLUMNS)].sum(axis=1)).sort_values(
        ["total", "user_id"]
    )
    points = np.log1p(users[list(COUNT_COLUMNS)].to_numpy())
    segments = users.segment.to_numpy()
    user_indices = np.arange(len(users))

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    quartiles = 4 * user_indices // len(users)
    assert set(segments) == {0, 1, 2, 3}
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.98
    baseline = compute_squared_distances(quartiles)[user_indices, quartiles].sum()
    assert compute_squared_distances(segments)[user_indices, segments].sum() < baseline


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0.0, 3), (1.0, 1), (50.0, 1), (100.0, 1)], {0.25, 50.0, 100.0}),
        ([(1.0, 5), (2.0, 5)], {1.0, 2.0}),
    ],
)
def test_empty_clusters_are_reseeded_while_distinct_points_remain(
    spark, points, expected
):
    df = make_df(spark, "x double, weight int", points)
    centroids = refine_centres(df, ["x"], "weight", [[1.0]] * 3)
    assert {x for (x,) in centroids} == expected
