"""Joins that Spark does not provide, or would run in a single task for a hot key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from tallyweir.functions.times import MICROSECOND
from tallyweir.operators.ordered import with_max_before
from tallyweir.operators.slices import Slices


def salted_join(
    df: DataFrame, lookup: DataFrame, slices: Slices, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join on the keys of `slices`, salting hot keys to reduce skew.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and the next operator does not rely on its partitioning. Use this in other cases, such as when
    `lookup` is an aggregate. Only the hot keys of `lookup` are replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join cannot be salted")
    if not slices.cuts:
        return df.join(lookup, list(slices.keys), how)
    num_salts = slices.salts
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    salt = pmod(F.hash(*df.columns, spark_partition_id()), num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        df.withColumn("_salt", salt)
        .join(replicated, [*slices.keys, "_salt"], how)
        .drop("_salt")
    )


def asof_join(df: DataFrame, timeline: DataFrame, slices: Slices) -> DataFrame:
    """Join each row to the latest `timeline` entry for its key at or before its timestamp.

    Both DataFrames need the key columns and the single time column of `slices`. Every row is
    returned exactly once, with nulls if unmatched; null keys and timestamps never match. Entries
    with the same timestamp are compared on their remaining columns, and the greatest is used.

    The DataFrames are unioned and sorted, so a row is never paired with multiple entries. Entries
    with the same key and timestamp go to one task; deduplicate them first if there can be many.
    """
    (time_col,) = slices.order
    join_cols = [*slices.keys, time_col]
    payload_cols = [name for name in timeline.columns if name not in join_cols]
    # Shift entries back one microsecond so they sort before rows with the same timestamp.
    entries = timeline.dropna(subset=join_cols).select(
        *slices.keys,
        (col(time_col) - lit(MICROSECOND)).alias(time_col),
        struct(time_col, *payload_cols).alias("_entry"),
    )
    combined = df.unionByName(entries, allowMissingColumns=True)
    return (
        with_max_before(combined, slices, "_match", col("_entry"))
        .filter(col("_entry").isNull())
        .select(
            *df.columns, *(col("_match")[name].alias(name) for name in payload_cols)
        )
    )
