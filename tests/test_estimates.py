"""Check approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyweir.operators.sketches import find_heavy_hitters, estimate_rolling_distinct
from tallyweir.plans.traffic import estimates
from tallyweir.session import settings
from tests.support import run_sql, to_tuples


def test_active_users(spark, data_dir):
    users_by_day = defaultdict(set)
    visits = run_sql(data_dir, "SELECT event_time::DATE, user_id FROM activity_log")
    for day, user in to_tuples(visits):
        if day is not None and user is not None:
            users_by_day[day].add(user)

    result = estimates.approx_active_users(spark, data_dir).collect()
    assert sorted(row.event_day for row in result) == sorted(users_by_day)
    for day, daily_estimate, weekly_estimate in result:
        weekly_users = set().union(
            *(users_by_day.get(day - timedelta(days=lag), ()) for lag in range(7))
        )
        assert daily_estimate == pytest.approx(len(users_by_day[day]), rel=0.05, abs=2)
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_distinct_counts_with_cardinality_far_above_sketch_size(spark):
    df = spark.range(2_000_000).selectExpr(
        "date_add('2024-03-04', int(id % 4) * 2) AS day", "id"
    )
    result = estimate_rolling_distinct(df, "day", "id", days=5).orderBy("day").collect()
    assert [row.on_day for row in result] == pytest.approx([500_000] * 4, rel=0.03)
    assert [row.trailing for row in result] == pytest.approx(
        [5e5, 1e6, 1.5e6, 1.5e6], rel=0.03
    )


def assert_frequency_estimates(estimated, exact):
    total = sum(exact.values())
    assert {
        value for value, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for value, estimate in estimated.items():
        assert exact[value] >= 0.004 * total
        assert abs(estimate - exact[value]) <= 0.001 * total


def test_frequent_paths(spark, data_dir):
    sql = "SELECT page_path, count(DISTINCT event_id) FROM activity_log GROUP BY page_path"
    exact = {
        path: count
        for path, count in to_tuples(run_sql(data_dir, sql))
        if path is not None
    }
    assert_frequency_estimates(
        dict(estimates.approx_frequent_paths(spark, data_dir).collect()), exact
    )


@pytest.mark.parametrize("partitions", [1, 3, 100])
def test_heavy_hitters_at_threshold_with_long_tail(spark, partitions):
    df = spark.range(0, 300_000, 1, partitions).selectExpr("""
        CASE WHEN id % 200 = 0 THEN 'spread thinly' WHEN id < 1508 THEN 'only at first'
             WHEN id > 298800 THEN 'too rare' WHEN id % 3 = 0 THEN '' ELSE string(id) END AS value
        """)
    # Without partition coalescing, some merge tasks receive no sketches.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        estimated = dict(find_heavy_hitters(df, "value", 0.005, 0.001).collect())
    assert estimated.keys() == {"spread thinly", "only at first", ""}
    assert_frequency_estimates(
        estimated, dict(to_tuples(df.groupBy("value").count().toArrow()))
    )


def test_latency_quantiles(spark, data_dir):
    sql = """
        SELECT lower(trim(event_type, ' ')), list(latency_ms ORDER BY latency_ms)
        FROM (SELECT DISTINCT * FROM activity_log) WHERE latency_ms >= 0 GROUP BY 1
    """
    exact = dict(to_tuples(run_sql(data_dir, sql)))
    result = estimates.approx_latency_quantiles(spark, data_dir).collect()
    assert len(result) == len(exact)
    for row in result:
        latencies = exact[row.event_type]
        assert row.event_count == len(latencies)
        assert row.p50 <= row.p95 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in latencies
            assert (
                bisect_left(latencies, row[name])
                <= (quantile + 0.002) * len(latencies) + 1
            )
            assert (
                bisect_right(latencies, row[name])
                >= (quantile - 0.002) * len(latencies) - 1
            )
