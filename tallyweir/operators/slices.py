"""Range partitioning of hot keys into task-sized slices.

A window partitioned by key sorts all of a key's rows in one task, which adaptive query execution
cannot split. To avoid this, a small sample determines split points in each hot key's sort order.
Windows then run per key and slice, and state is carried between slices through one summary row per
slice. Other keys have a single slice and need no carry-over.

Sampling only affects the split points. Results are exact and do not depend on them.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, TimestampNTZType

from tallyweir.functions.times import epoch_micros
from tallyweir.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
MIN_ROWS_CONF_KEY = "spark.tallyweir.minSliceRows"

_DEFAULT_MIN_ROWS = 50_000
_SLICES_PER_PARTITION = 4
# These two bound the sample size, split point count and broadcast size for any input size.
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 16
# A key with fewer samples than this may have been sampled by chance.
_MIN_SAMPLES_PER_SLICE = 4


@dataclass(frozen=True, eq=False)
class Slices:
    """A plan for partitioning rows by `keys`, sorting them by `order` and splitting hot keys.

    `position` is a row's sort key: the hash of its keys followed by its order values as bigints.
    `cuts` holds the sort keys used as split points, in ascending order. A plan applies to any
    DataFrame with the same key and order columns.
    """

    keys: Sequence[str]
    order: Sequence[str]
    position: Sequence[Column]
    cuts: Sequence[tuple[int, ...]]

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        where: Column | str = "true",
    ) -> Slices:
        """Detect hot keys and their split points among the rows of `df` that match `where`.

        Without keys, all rows form one group. Order columns must be integral or TIMESTAMP_NTZ.
        `df` is counted and sampled eagerly; for a plain Parquet scan, the count reads only the
        file footers.
        """
        # Without keys, split points are the only source of parallelism, so split small tables too.
        conf_value = df.sparkSession.conf.get(MIN_ROWS_CONF_KEY, str(_DEFAULT_MIN_ROWS))
        min_rows = int(conf_value) if keys else _SAMPLES_PER_SLICE
        sort_key = _build_sort_key(df, keys, order)
        return cls(
            keys, order, sort_key, _sample_split_points(df, where, sort_key, min_rows)
        )

    @classmethod
    def restore(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        splits: Iterable[Iterable],
    ) -> Slices:
        """Rebuild a plan from split points previously computed for the same columns."""
        return cls(
            keys, order, _build_sort_key(df, keys, order), sorted(map(tuple, splits))
        )

    @property
    def is_hot(self) -> Column:
        """Whether the row's key is split into multiple slices."""
        return self.position[0].isin(sorted({split[0] for split in self.cuts}))

    @property
    def is_on_cut(self) -> Column:
        """Whether the row is on a split point, so all rows in its slice share one sort key."""
        return col(SLICE_COLUMN) % 2 == 1

    @property
    def spread(self) -> int:
        """The number of tasks needed for the largest key."""
        return 1 + max(Counter(split[0] for split in self.cuts).values(), default=0)

    @property
    def salts(self) -> Column:
        """The number of salt values for the row's join key: `spread` for a hot key, otherwise 1."""
        return when(self.is_hot, self.spread).otherwise(1)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice number, which increases with the sort order within each key.

        Ranges between split points get even numbers; the split points themselves get odd numbers.
        """
        sliced_df = df.withColumn(SLICE_COLUMN, lit(0))
        if not self.cuts:
            return sliced_df
        splits = from_json(lit(json.dumps(self.cuts)), "array<array<bigint>>")
        index = col(SLICE_COLUMN)
        sort_key = col("_position")
        sliced_df = sliced_df.withColumn(
            "_position", _optimizer_barrier(when(self.is_hot, array(*self.position)))
        )
        # Binary search for the number of split points before the row, unrolled to allow codegen.
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = index + (1 << bit)
            next_index = when(
                get(splits, candidate - 1) < sort_key, candidate
            ).otherwise(index)
            sliced_df = sliced_df.withColumn(SLICE_COLUMN, next_index)
        on_split = when(get(splits, index) == sort_key, 1).otherwise(0)
        return sliced_df.withColumn(
            SLICE_COLUMN, _optimizer_barrier(2 * index + on_split)
        ).drop("_position")

    def within(self, *extra_keys: Column | str) -> WindowSpec:
        """Return an unordered window partitioned by key, slice and any `extra_keys`."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN, *extra_keys)

    def across(self) -> WindowSpec:
        """Return a window over each key's slice summaries, ordered by slice number."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def summarize(self, sliced_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each hot key into one summary row per slice."""
        return (
            sliced_df.filter(self.is_hot)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*aggregates)
        )

    def hand_over(
        self, sliced_df: DataFrame, summaries: DataFrame, **values: Column
    ) -> DataFrame:
        """Compute `values` on the summaries and broadcast join them to the rows of each slice.

        The values are null for non-hot keys. The broadcast has at most three rows per split point.
        """
        slice_id = struct(*self.keys, SLICE_COLUMN)
        carry_df = summaries.select(
            slice_id.alias("_slice_id"),
            *(value.alias(name) for name, value in values.items()),
        )
        joined = sliced_df.join(
            broadcast(carry_df), slice_id == col("_slice_id"), "left"
        )
        return joined.drop("_slice_id")


def _optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator, which is opaque to optimizer rules.

    Otherwise, rules that trace a join key's lineage would inline each binary search step into the
    next at exponential cost, and rules that eagerly evaluate local relations would parse the split
    points for every row.
    """
    return explode(array(value))


def _build_sort_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Column]:
    # Keys with colliding hashes share split points, but never a window partition or a summary.
    key_hash = xxhash64(*keys) if keys else lit(0).cast("bigint")
    return [key_hash, *(_to_sortable_long(df, name) for name in order)]


def _to_sortable_long(df: DataFrame, col_name: str) -> Column:
    """Convert a column to a bigint that preserves its sort order."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampNTZType):
        return epoch_micros(col_name)
    if isinstance(data_type, IntegralType):
        return col(col_name).cast("bigint")
    raise TypeError(
        f"cannot slice along {col_name}, which is a {data_type.simpleString()}"
    )


def _sample_split_points(
    df: DataFrame, where: Column | str, sort_key: Sequence[Column], min_rows: int
) -> list[tuple[int, ...]]:
    """Sample a few rows per slice and pick evenly spaced samples of each key as split points."""
    num_slices = min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    num_rows = df.count()
    if num_rows <= min_rows:
        return []
    fraction = min(1.0, _SAMPLES_PER_SLICE / max(min_rows, num_rows / num_slices))
    sample_df = (
        df.sample(fraction=fraction, seed=0).filter(where).select(array(*sort_key))
    )
    sample = sorted(
        tuple(point) for (point,) in sample_df.collect() if None not in point
    )
    step = max(
        len(sample) // num_slices, round(min_rows * fraction), _MIN_SAMPLES_PER_SLICE
    )
    samples_by_key = groupby(sample, key=lambda point: point[0])
    return [split for _, points in samples_by_key for split in list(points)[step::step]]
