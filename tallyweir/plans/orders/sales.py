"""Sales reports: pricing summary, revenue by nation and top line items per part."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc, expr, when

from tallyweir.functions.times import time_literal
from tallyweir.operators.ranking import top_n_per_key
from tallyweir.plans.orders.places import nations
from tallyweir.sources.tables import read_table

SHIP_DATE_CUTOFF = datetime(1998, 9, 2)


def pricing_summary(
    spark: SparkSession, data_dir: str, *, shipped_by: datetime = SHIP_DATE_CUTOFF
) -> DataFrame:
    """Return total quantity, average discount and line count per return flag and line status.

    Includes all lines shipped at or before `shipped_by`, without deduplication.
    """
    return (
        read_table(spark, data_dir, "lineitem")
        .filter(col("l_shipdate") <= time_literal(shipped_by))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").alias("sum_quantity"),
            avg("l_discount").alias("avg_discount"),
            F.count("*").alias("line_count"),
        )
    )


def revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and revenue from domestic suppliers per customer nation.

    A line's revenue is its discounted price, or 0 if the price or discount is null. Lines with no
    matching nation are excluded; unknown suppliers are treated as non-domestic.

    Every join has a unique key on its right side, and the next step shuffles by a different key, so
    AQE can split a skewed order, customer or supplier. Names are joined last, after aggregating to
    one row per nation.
    """
    order_nations = (
        read_table(spark, data_dir, "orders")
        .join(read_table(spark, data_dir, "customer"), expr("o_custkey = c_custkey"))
        .select("o_orderkey", col("c_nationkey").alias("n_nationkey"))
    )
    revenue = expr("coalesce(l_extendedprice * (1 - l_discount), 0)")
    domestic_revenue = when(expr("s_nationkey = n_nationkey"), revenue).otherwise(0.0)
    totals = (
        read_table(spark, data_dir, "lineitem")
        .join(order_nations, expr("l_orderkey = o_orderkey"))
        .join(
            read_table(spark, data_dir, "supplier"),
            expr("l_suppkey = s_suppkey"),
            "left",
        )
        .groupBy("n_nationkey")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(revenue).alias("revenue"),
            F.sum(domestic_revenue).alias("domestic_revenue"),
        )
    )
    return nations(spark, data_dir).join(totals, "n_nationkey")


def top_lines_per_part(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the `count` highest-priced line items for each part, with their rank.

    Ties are broken by order key, line number and supplier key. Lines with a null part key or a null
    or NaN price are excluded; duplicate lines each get their own rank.
    """
    tie_breakers = ["l_orderkey", "l_linenumber", "l_suppkey"]
    lines = read_table(spark, data_dir, "lineitem").filter(
        "l_partkey IS NOT NULL AND l_extendedprice IS NOT NULL AND NOT isnan(l_extendedprice)"
    )
    order_by = [desc("l_extendedprice"), *map(asc_nulls_last, tie_breakers)]
    top_lines = top_n_per_key(lines, ["l_partkey"], order_by, count)
    return top_lines.select("l_partkey", "place", *tie_breakers, "l_extendedprice")
