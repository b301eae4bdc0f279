"""Check per-key ordered operators against Python references, using varied slice boundaries."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, pmod

from tallyweir.operators.funnel import compute_funnel_steps
from tallyweir.operators.joins import asof_join, salted_join
from tallyweir.operators.ordered import with_max_before, with_running_values
from tallyweir.operators.ranking import latest_per_key, top_n_per_key
from tallyweir.operators.sessions import instant_span, merge_sessions
from tallyweir.operators.slices import MIN_ROWS_CONF_KEY, SLICE_COLUMN, Slices
from tallyweir.operators.smoothing import with_exponential_average
from tallyweir.session import settings
from tests.support import assert_rows, at, make_df

SCHEMA = "key string, time timestamp_ntz, id bigint, value bigint"


def generate_skewed_rows(n_rows=600, seed=0):
    """Generate rows where half share a key and a third a timestamp, with null keys and values."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", None, f"key {rng.randrange(30)}"]),
            at(minutes=rng.choice([500, rng.randrange(2000), 30 * rng.randrange(60)])),
            row_id,
            rng.choice([None, *rng.sample(range(-50, 1000), 3)]),
        )
        for row_id in rng.sample(range(-n_rows, n_rows), n_rows)
    ]


def group_rows_by_key(rows):
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        grouped[row[0]].append(row)
    return grouped.values()


@pytest.fixture(
    params=["no cuts", "sampled cuts", "a cut on every row", "cuts between rows"]
)
def plan(request):
    """Return a slice planner for each boundary strategy. The strategy must not affect results."""

    def plan_slices(df, keys, order_by=()):
        slices = Slices.plan(df, keys, order_by)
        assert slices.cuts
        positions = sorted(
            {tuple(row) for row in df.select(*slices.position).collect()}
        )
        boundaries_by_strategy = {
            "no cuts": [],
            "sampled cuts": slices.cuts,
            "a cut on every row": positions,
            "cuts between rows": sorted(
                (*pos[:-1], pos[-1] + 1) for pos in positions[::7]
            ),
        }
        return replace(slices, cuts=boundaries_by_strategy[request.param])

    return plan_slices


def test_hot_key_is_split_evenly_and_other_keys_are_not_split(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id div 10) AS key", "id")
    slices = Slices.plan(df, ["key"], ["id"])
    sizes = slices.assign(df).groupBy("key", SLICE_COLUMN).count().collect()
    assert max(row["count"] for row in sizes) < 4_000
    assert {row[SLICE_COLUMN] for row in sizes if row.key != -1} == {0}


def test_boundary_count_does_not_grow_with_row_count(spark):
    assert len(Slices.plan(spark.range(20_000_000), [], ["id"]).cuts) <= 40


def test_detects_key_that_is_hot_only_after_filtering(spark):
    df = spark.range(100_000).selectExpr("if(id % 20 = 0, -1, id) AS key", "id")
    assert Slices.plan(df, ["key"], ["id"], where="id % 10 = 0").spread >= 4


def test_small_tables_are_split_only_without_partition_keys(spark):
    df = spark.range(1000).selectExpr("0 AS key", "id")
    with settings(spark, {MIN_ROWS_CONF_KEY: "1000"}):
        assert not Slices.plan(df, ["key"], ["id"]).cuts
        assert Slices.plan(df, [], ["id"]).cuts


def test_rejects_string_order_column(spark):
    with pytest.raises(TypeError, match="string"):
        Slices.plan(make_df(spark, SCHEMA, []), ["id"], ["key"])


def test_running_values(spark, plan):
    rows, expected = generate_skewed_rows(), []
    for group in group_rows_by_key(rows):
        values = [None, *(row[3] for row in group), None]
        total = None
        for index, row in enumerate(group):
            total = total if row[3] is None else (total or 0) + row[3]
            expected.append((*row, index + 1, total, values[index], values[index + 2]))
    df = make_df(spark, SCHEMA, rows)
    value_col = col("value")
    result = with_running_values(
        df,
        plan(df, ["key"], ["time", "id"]),
        totals={"number": lit(1), "total": value_col},
        previous={"before": value_col},
        following={"after": value_col},
    )
    assert_rows(result, expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_max_before_excludes_ties(spark, plan, keys):
    rows = generate_skewed_rows()

    def compute_max_before(row):
        earlier = (r[3] for r in rows if r[1] < row[1] and (not keys or r[0] == row[0]))
        return max((value for value in earlier if value is not None), default=None)

    df = make_df(spark, SCHEMA, rows)
    result = with_max_before(df, plan(df, keys, ["time"]), "greatest", col("value"))
    assert_rows(result, [(*row, compute_max_before(row)) for row in rows])


def test_asof_join(spark, plan):
    rows = generate_skewed_rows() + [("hot", None, 5000, 1)] * 2
    timeline_rows = [row[:3] for row in generate_skewed_rows(200, seed=1)] + [
        ("hot", None, 9000)
    ]

    def find_asof_version(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, version)
            for k, t, version in timeline_rows
            if k == key and t and t <= time
        ]
        return max(candidates)[1] if candidates else None

    df = make_df(spark, SCHEMA, rows)
    timeline = make_df(
        spark, "key string, time timestamp_ntz, version bigint", timeline_rows
    )
    result = asof_join(df, timeline, plan(df.dropna(subset="time"), ["key"], ["time"]))
    assert_rows(result, [(*row, find_asof_version(*row[:2])) for row in rows])


@pytest.mark.parametrize("weight", [0.001, 0.2, 0.999])
def test_exponential_average_over_many_blocks(spark, plan, weight):
    rows = [(*row[:3], abs(row[3] or 2**31)) for row in generate_skewed_rows(9000)]
    expected = []
    for group in group_rows_by_key(rows):
        average = float(group[0][3])
        for row in group:
            average = weight * row[3] + (1 - weight) * average
            expected.append((*row, average))
    df = make_df(spark, SCHEMA, rows)
    slices = plan(df, ["key"], ["time", "id"])
    assert_rows(
        with_exponential_average(df, slices, "average", "value", weight), expected
    )


def test_spike_decays_exponentially_across_blocks_and_slices(spark, plan):
    df = spark.range(3000).selectExpr("id", "if(id = 1900, 1000000, 0) AS value")
    result = with_exponential_average(df, plan(df, [], ["id"]), "average", "value", 0.2)
    for row in result.filter("id >= 1900").collect():
        assert math.isclose(
            row.average, 200_000 * 0.8 ** (row.id - 1900), rel_tol=1e-11
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, plan, how):
    df = make_df(spark, SCHEMA, generate_skewed_rows() * 2)
    labels = [("hot", 1), ("hot", 2), ("key 3", 3), (None, 4)]
    lookup = make_df(spark, "key string, label int", labels)
    result = salted_join(df, lookup, plan(df, ["key"]), how)
    assert_rows(result, df.join(lookup, "key", how).collect())


def test_funnel(spark, plan):
    rows = [row for row in generate_skewed_rows(2000) if row[0]]
    window = timedelta(hours=9)
    expected = []
    for group in group_rows_by_key(rows):
        entered_at = reached_at = None
        for step in range(4):
            times = [row[1] for row in group if row[2] % 4 == step]
            times = [
                time
                for time in times
                if not step or reached_at < time <= entered_at + window
            ]
            if not times:
                break
            entered_at, reached_at = entered_at or times[0], times[0]
            expected.append((group[0][0], entered_at, reached_at, f"step {step}"))
    df = make_df(spark, SCHEMA, rows)
    steps = {f"step {step}": pmod("id", lit(4)) == step for step in range(4)}
    assert_rows(
        compute_funnel_steps(df, plan(df, ["key"]), "time", steps, window), expected
    )


@pytest.mark.parametrize("minutes", [1, 7, 30])
def test_batch_and_incremental_sessionization(spark, minutes):
    rows = generate_skewed_rows()
    gap = timedelta(minutes=minutes)
    expected = []
    for group in group_rows_by_key(rows):
        for prev_row, (key, time, *_) in zip([None, *group], group):
            if prev_row is None or time - prev_row[1] > gap:
                expected.append([key, time, time, 0])
            expected[-1][2:] = time, expected[-1][3] + 1

    def merge(spans):
        return merge_sessions(spans, ["key"], gap, [F.sum("events").alias("events")])

    spans = make_df(spark, SCHEMA, rows).select(
        "*", *instant_span("time"), lit(1).alias("events")
    )
    assert_rows(merge(spans), expected)
    assert_rows(
        merge(merge(spans.filter("id < 0")).union(merge(spans.filter("id >= 0")))),
        expected,
    )


def test_top_and_latest_per_key(spark):
    rows = generate_skewed_rows()
    df = make_df(spark, SCHEMA, rows)
    first_two = [
        (*row, i + 1)
        for group in group_rows_by_key(rows)
        for i, row in enumerate(group[:2])
    ]
    assert_rows(top_n_per_key(df, ["key"], [asc("time"), asc("id")], 2), first_two)
    latest = [group[-1] for group in group_rows_by_key(rows)]
    assert_rows(latest_per_key(df.union(df), ["key"], ["time", "id"]), latest)
