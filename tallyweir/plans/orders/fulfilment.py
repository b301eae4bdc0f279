"""Reports on orders with missing or returned line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.sources.tables import read_table


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no line items."""
    lines = read_table(spark, data_dir, "lineitem")
    return _join_orders_to_lines(
        read_table(spark, data_dir, "orders"), lines, "left_anti"
    )


def orders_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order that has at least one line item with return flag 'R'."""
    returned_lines = read_table(spark, data_dir, "lineitem").filter(
        "l_returnflag = 'R'"
    )
    return _join_orders_to_lines(
        read_table(spark, data_dir, "orders"), returned_lines, "left_semi"
    )


def _join_orders_to_lines(orders: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    # Spark cannot split a skewed right side of a semi or anti join, so deduplicate the keys first.
    order_keys = lines.select(col("l_orderkey").alias("o_orderkey")).distinct()
    order_headers = orders.select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"
    )
    return order_headers.join(order_keys, "o_orderkey", how)
