"""Approximate aggregations using mergeable sketches whose size is independent of the input."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Number of tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 64


def estimate_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Estimate daily and trailing `days`-day distinct counts for each date that has rows.

    Returns `date_col`, `on_day` and `trailing`. The input is scanned once to build one HyperLogLog
    sketch per day; only the sketches are replicated across the windows they belong to.
    """
    daily = df.groupBy(date_col).agg(
        hll_sketch_agg(value_col, _HLL_PRECISION).alias("sketch")
    )
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(date_col, "age").alias(date_col))
        .agg(
            F.max(daily_estimate).alias("on_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing"),
        )
        .filter(col("on_day").isNotNull())
    )


def find_heavy_hitters(
    df: DataFrame, value_col: str, support: float, error: float
) -> DataFrame:
    """Return values that make up at least a `support` fraction of the non-nulls in `value_col`.

    `estimated_count` is accurate to within `error / 2` times the row count, so no frequent value
    is missed and no value with a frequency below `support - error` is reported.
    """
    if not 0 < error < support <= 1:
        raise ValueError("0 < error < share <= 1 is required")
    # A sketch with m counters has an error below 3 / m of the row count.
    num_counters = math.ceil(6 / error)
    top_k = math.ceil(1 / (support - error))
    return (
        df.filter(col(value_col).isNotNull())
        .select(
            value_col, pmod(spark_partition_id(), lit(_MERGE_TASKS)).alias("merge_task")
        )
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(`{value_col}`, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # Without a group, an empty partition emits an empty sketch, which Spark 4.1 fails to write.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select("total", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") / col("total") >= support - error / 2)
        .select(col("item").alias(value_col), col("count").alias("estimated_count"))
    )
