"""Exponentially weighted moving average (EWMA), computed with window sums.

The recurrence s[n] = alpha * x[n] + decay * s[n-1], with decay = 1 - alpha, unrolls to

    s[n] = decay**n * sum(alpha * x[k] / decay**k for k in 0..n) + decay**(n+1) * s[-1]

which is a running sum. Since 1 / decay**k would overflow, the sum restarts in each block of rows
and takes s[-1] from the previous block. Blocks are long enough that anything older has a weight
below 1e-200, which is negligible at double precision.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from tallyweir.operators.slices import Slices

_DECAY_PER_BLOCK = 1e-200


def with_exponential_average(
    df: DataFrame, slices: Slices, output_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add the per-key EWMA of `value_col`, which must be non-null.

    A key's first row gets its own value. Each later row gets `alpha` times its value plus
    `1 - alpha` times the previous average. The sort order must have no ties within a key.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    decay, x = 1 - alpha, col(value_col)
    block_size = _block_rows(decay)
    index = col("_index")
    offset = col("_index") % block_size

    first_term = coalesce(alpha * x + decay * col("_before_slice"), x)
    term = when(index == 0, first_term).otherwise(alpha * x)
    block_window = (
        slices.within("_block")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_ewma = col("_scale") * F.sum(term / col("_scale")).over(block_window)

    prev_block_window = slices.within().orderBy("_block").rangeBetween(-1, -1)
    prev_ewma = F.max(when(offset == block_size - 1, col(output_col))).over(
        prev_block_window
    )

    return (
        _with_average_before_slice(slices.assign(df), slices, value_col, alpha)
        .withColumn(
            "_index", row_number().over(slices.within().orderBy(*slices.order)) - 1
        )
        .withColumns(
            {"_block": floor(index / block_size), "_scale": F.pow(decay, offset)}
        )
        .withColumn(output_col, block_ewma)
        .withColumn(
            output_col, col(output_col) + decay * col("_scale") * zeroifnull(prev_ewma)
        )
        .select(*df.columns, output_col)
    )


def _block_rows(decay: float) -> int:
    return math.ceil(math.log(_DECAY_PER_BLOCK, decay))


def _with_average_before_slice(
    sliced_df: DataFrame, slices: Slices, value_col: str, alpha: float
) -> DataFrame:
    """Add `_before_slice`, the EWMA at the end of the key's previous slice, if any."""
    if not slices.cuts:
        return sliced_df.withColumn("_before_slice", lit(None).cast("double"))
    decay = 1 - alpha
    desc_window = slices.within().orderBy(*map(desc, slices.order))
    # Each slice maps the incoming average s to `closing + fade * s`.
    summaries = slices.summarize(
        sliced_df.withColumn("_age", row_number().over(desc_window) - 1),
        F.sum(alpha * col(value_col) * F.pow(decay, "_age")).alias("closing"),
        F.pow(decay, count("*")).alias("fade"),
        max_by(value_col, "_age").alias("first"),
    )
    slice_ewma = col("closing")
    slice_decay = col("fade")

    def lag_summary(col_name: str, offset: int) -> Column:
        return lag(col_name, offset, 0.0).over(slices.across())

    # Seed each series with its first value as the initial average.
    seed = when(row_number().over(slices.across()) == 1, col("first")).otherwise(0)
    summaries = summaries.withColumn("closing", slice_ewma + slice_decay * seed)
    # Prefix scan: each step doubles the slices a summary covers, until it covers all earlier ones.
    for bit in range((2 * slices.spread).bit_length()):
        summaries = summaries.withColumns(
            {
                "closing": slice_ewma + slice_decay * lag_summary("closing", 1 << bit),
                "fade": slice_decay * lag_summary("fade", 1 << bit),
            }
        )
    return slices.hand_over(
        sliced_df, summaries, _before_slice=lag(slice_ewma).over(slices.across())
    )
