"""Ordered window functions per key, computed slice by slice to handle skew."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyweir.operators.slices import SLICE_COLUMN, Slices


def with_running_values(
    df: DataFrame,
    slices: Slices,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lag/lead columns in a single shuffle.

    Each mapping goes from an output column name to its input expression. `totals` sums non-null
    values up to and including the current row. `previous` and `following` behave like `lag`
    and `lead`. The sort order of `slices` must have no ties within a key.
    """
    row_window = slices.within().orderBy(*slices.order)
    summary_window = slices.across()
    sort_key = struct(*slices.order)
    local_cols = {}
    aggs = {}
    carry_cols = {}
    output_cols = {}

    for name, value in (totals or {}).items():
        local_cols[name] = F.sum(value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        aggs[name] = F.sum(value)
        carry_cols[f"_{name}"] = F.sum(name).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        output_cols[name] = coalesce(col(f"_{name}") + col(name), name, f"_{name}")

    # Wrap lag/lead values in a struct to distinguish a null value from a missing row.
    for values, offset_fn, boundary_agg in (
        (previous, lag, max_by),
        (following, lead, min_by),
    ):
        for name, value in (values or {}).items():
            wrapped = struct(value.alias("value"))
            local_cols[name] = offset_fn(wrapped).over(row_window)
            aggs[name] = boundary_agg(wrapped, sort_key)
            carry_cols[f"_{name}"] = offset_fn(name).over(summary_window)
            output_cols[name] = coalesce(name, f"_{name}")["value"]

    sliced_df = slices.assign(df)
    windowed = sliced_df.withColumns(local_cols)
    if slices.cuts:
        summaries = slices.summarize(
            sliced_df, *(agg.alias(name) for name, agg in aggs.items())
        )
        windowed = slices.hand_over(windowed, summaries, **carry_cols)
    else:
        windowed = windowed.withColumns(dict.fromkeys(carry_cols, lit(None)))
    return windowed.withColumns(output_cols).drop(SLICE_COLUMN, *carry_cols)


def with_max_before(
    df: DataFrame, slices: Slices, output_col: str, value: Column
) -> DataFrame:
    """Add the maximum non-null `value` over strictly earlier rows with the same key.

    `slices` must be ordered by a single column. Ties are allowed, and tied rows are excluded from
    each other's window frames. A large group of ties falls on a split point, where rows do not
    depend on their own slice and are distributed across all tasks.
    """
    if len(slices.order) != 1:
        raise ValueError("the slices must be ordered by exactly one column")
    sliced_df = slices.assign(df)
    salt_cols = [when(slices.is_on_cut, xxhash64(*df.columns))] if slices.cuts else []
    window = slices.within(*salt_cols).orderBy(slices.position[1])
    result = sliced_df.withColumn(
        output_col,
        F.max(value).over(window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    if slices.cuts:
        summaries = slices.summarize(sliced_df, F.max(value).alias(output_col))
        prev_max = F.max(output_col).over(
            slices.across().rowsBetween(Window.unboundedPreceding, -1)
        )
        result = slices.hand_over(result, summaries, _before=prev_max)
        result = result.withColumn(output_col, greatest(output_col, "_before"))
    return result.drop(SLICE_COLUMN, "_before")
