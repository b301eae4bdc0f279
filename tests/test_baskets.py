"""Part pairs are counted in tasks of bounded size. All orders here are synthetic."""

import random
import re

import pytest

from tallyweir.plans.orders import baskets
from tallyweir.plans.orders.baskets import parts_bought_together
from tallyweir.session import get_shuffle_partitions
from tests.support import assert_matches_reference_sql, write_tables


def write_orders(data_dir, orders):
    line_items = [
        {"l_orderkey": key, "l_partkey": part}
        for key, parts in enumerate(orders)
        for part in parts
    ]
    return write_tables(data_dir, lineitem=line_items)


@pytest.fixture
def uneven_dir(tmp_path):
    """Skewed data: two hot parts in a third of the orders, and two large overlapping orders."""
    rng = random.Random(0)
    orders = [
        rng.choices(range(2, 400), k=4) + [0, 1] * (key % 3 == 0) for key in range(300)
    ]
    return write_orders(tmp_path, [*orders, range(1, 150), range(100, 450), [None]])


@pytest.mark.parametrize("n_orders", [40, 120])
def test_task_size_stays_bounded_as_pair_count_grows(spark, tmp_path, n_orders):
    data_dir = write_orders(
        tmp_path, [range(30 * key, 30 * key + 30) for key in range(n_orders)]
    )
    original_partitions = get_shuffle_partitions(spark)
    result = parts_bought_together(spark, data_dir, task_rows=2000)
    # Each task writes one file and counts 29 pairs for every part in that file.
    task_counts = (
        result.where("place = 1").groupBy("_metadata.file_path").count().collect()
    )
    assert sum(task["count"] for task in task_counts) == 30 * n_orders
    assert max(task["count"] for task in task_counts) * 29 < 3000
    assert get_shuffle_partitions(spark) == original_partitions


@pytest.mark.parametrize("large_basket", [100, 20])
def test_task_size_does_not_affect_result(spark, uneven_dir, large_basket):
    result = parts_bought_together(
        spark, uneven_dir, large_basket=large_basket, task_rows=900
    )
    assert_matches_reference_sql(result, parts_bought_together, uneven_dir)


def test_hot_parts_are_distributed_without_cross_joins_or_python_udfs(
    spark, uneven_dir, monkeypatch
):
    plans = []
    original_materialize = baskets.materialize

    def materialize_spy(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, purpose)

    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    parts_bought_together(spark, uneven_dir)
    parts_bought_together(spark, uneven_dir, large_basket=1000, task_rows=50_000)
    assert re.search(
        r"Exchange hashpartitioning\(part#.* other#.*\n.*partial_count", plans[-1]
    )
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", "".join(plans))
