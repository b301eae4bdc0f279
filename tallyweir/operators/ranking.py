"""Top-N and latest-record selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    For `n` below 1,000, Spark also applies the limit map-side, so even a hot key shuffles only
    `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols`."""
    latest_first = [desc(name) for name in version_cols]
    return top_n_per_key(df, keys, latest_first, 1, "_place").drop("_place")
