"""Check physical plans for the properties needed to scale to large inputs."""

import re
from inspect import signature

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tallyweir.jobs import JOBS
from tallyweir.operators import graph
from tallyweir.operators.joins import salted_join
from tallyweir.operators.ordered import with_max_before, with_running_values
from tallyweir.operators.slices import Slices
from tallyweir.operators.smoothing import with_exponential_average
from tallyweir.plans.ingest.intake import validate_lines
from tallyweir.session import settings
from tallyweir.sources.stored import StoredTable
from tallyweir.sources.tables import read_table
from tests.support import get_final_plan

REPORTS = [
    name for name, job in JOBS.items() if "work_dir" not in signature(job).parameters
]

# Makes Spark plan small tables the way it would plan huge ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_unused_props(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(JOBS[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)
    assert ("props:string" in plan) == (
        name in ("props_totals", "event_tags", "campaign_revenue")
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in REPORTS])
def test_writes_avoid_cross_joins_python_udfs_and_unused_props(
    spark, awkward_dir, monkeypatch, name
):
    plans, original_conform = [], StoredTable._conform

    def conform_spy(table, df):
        conformed_df = original_conform(table, df)
        plans.append(conformed_df._jdf.queryExecution().sparkPlan().toString())
        return conformed_df

    monkeypatch.setattr(StoredTable, "_conform", conform_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        JOBS[name](spark, awkward_dir)
    assert plans and not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", "".join(plans)
    )
    assert ("props:string" in "".join(plans)) == (name == "user_erasure")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, given_dir):
    plan = get_final_plan(JOBS["pricing_summary"](spark, given_dir))
    assert "LessThanOrEqual(l_shipdate" in plan
    assert "l_extendedprice" not in plan


def test_top_lines_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(JOBS["top_lines_per_part"](spark, awkward_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("name", ["orders_without_lines", "orders_with_returns"])
def test_order_lines_are_aggregated_before_shuffle(spark, awkward_dir, name):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(JOBS[name](spark, awkward_dir))
    assert re.search(r"Exchange.*\n.*HashAggregate", plan)


def test_downstream_filters_do_not_duplicate_json_parsing(spark, awkward_dir):
    validated_df = validate_lines(read_table(spark, awkward_dir, "intake_lines"))
    plan_lines = get_final_plan(
        validated_df.where("reason IS NULL AND user_id > 0")
    ).splitlines()
    (parse_node,) = (line for line in plan_lines if "from_json" in line)
    # One initial parse, plus two fallbacks for rejected input that may have hit a parser limit.
    assert parse_node.count("from_json") == 3


def test_skew_join_splits_hot_order_customer_and_supplier_keys(
    spark, awkward_dir, tmp_path
):
    def make_skewed_key(name, remainder):
        return f"if(id % 3 = {remainder}, 0, id) AS {name}"

    price_exprs = ["rand(1) AS l_extendedprice", "rand(2) AS l_discount"]
    exprs_by_table = {
        "lineitem": [
            make_skewed_key("l_orderkey", 0),
            make_skewed_key("l_suppkey", 1),
            *price_exprs,
        ],
        "orders": ["id AS o_orderkey", make_skewed_key("o_custkey", 2)],
        "customer": ["id AS c_custkey", "1 AS c_nationkey"],
        "supplier": ["id AS s_suppkey", "1 AS s_nationkey"],
    }
    for name, exprs in exprs_by_table.items():
        spark.range(200_000).selectExpr(*exprs).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for name in ("nation", "region"):
        read_table(spark, awkward_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_final_plan(JOBS["revenue_by_nation"](spark, str(tmp_path))).count(
                "skew=true"
            )
            == 3
        )


def test_skew_join_splits_high_degree_parent(spark, monkeypatch):
    plans = []
    original_materialize = graph.materialize

    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        plans.append(get_final_plan(df))
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges_df = spark.range(1, 90_000).selectExpr(
        "id AS node", "if(id % 3 = 0, 1, -id) AS parent"
    )
    with settings(spark, LARGE_SCALE_CONF):
        graph.find_chain_roots(edges_df)
    assert "skew=true" in plans[0]


@pytest.mark.parametrize(
    "operator", ["running", "max before", "average", "salted join"]
)
def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark, operator):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id div 9) AS key", "id % 3 AS t", "id"
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        by_time = Slices.plan(df, ["key"], ["t"])
        by_id = Slices.plan(df, ["key"], ["t", "id"])
        result_df = {
            "running": with_running_values(df, by_id, totals={"out": col("id")}),
            "max before": with_max_before(df, by_time, "out", col("id")),
            "average": with_exponential_average(df, by_id, "out", "id", 0.2),
            "salted join": salted_join(
                df, df.groupBy("key").count().toDF("key", "out"), by_id
            ),
        }[operator]
        tagged_df = result_df.withColumn("task", spark_partition_id())
        task_stats = (
            tagged_df.groupBy("task")
            .agg(count("*").alias("rows"), F.max("out"))
            .collect()
        )
    assert max(task.rows for task in task_stats) < 9_000


def test_slice_lookup_with_max_boundaries_stays_under_jit_limit(spark, capsys):
    df = spark.range(1_000_000).selectExpr("id % 2 AS key", "id div 7 AS t", "id")
    cluster_conf = {
        "spark.sql.shuffle.partitions": "50000",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, cluster_conf):
        slices = Slices.plan(df, ["key"], ["t", "id"])
        slices.assign(df).explain("codegen")
    assert 15_000 < len(slices.cuts) < 25_000
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 6000
    )
