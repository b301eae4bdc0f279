"""Funnel analysis: track each key's progress through a sequence of steps."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweir.operators.joins import salted_join
from tallyweir.operators.slices import Slices


def compute_funnel_steps(
    events: DataFrame,
    slices: Slices,
    time_col: str,
    steps: Mapping[str, Column],
    window: timedelta,
) -> DataFrame:
    """Return one row per key and step reached, with `step`, `entered_at` and `reached_at`.

    `steps` maps each step name, in order, to its event filter. A key enters the funnel once, at
    its earliest event matching the first step. It reaches each later step at the earliest matching
    event strictly after the previous step, provided that event is at most `window` after entry.

    Each step joins events to one row per key and takes a minimum, so the events of a hot key are
    never shuffled into a single task.
    """
    keys, ts = slices.keys, col(time_col)
    (first_step, entry_condition), *remaining_steps = steps.items()
    reached = (
        events.filter(entry_condition)
        .groupBy(*keys)
        .agg(F.min(time_col).alias("entered_at"), F.min(time_col).alias("reached_at"))
    )
    results = [reached.withColumn("step", lit(first_step))]
    in_window = (ts > col("reached_at")) & (ts - col("entered_at") <= lit(window))
    for step_name, condition in remaining_steps:
        reached = (
            salted_join(
                events.filter(condition).select(*keys, time_col), reached, slices
            )
            .filter(in_window)
            .groupBy(*keys)
            .agg(
                F.min("entered_at").alias("entered_at"),
                F.min(time_col).alias("reached_at"),
            )
        )
        results.append(reached.withColumn("step", lit(step_name)))
    return reduce(DataFrame.unionByName, results)
