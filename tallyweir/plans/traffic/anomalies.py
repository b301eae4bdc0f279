"""Anomaly detection for hourly traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    when,
)

from tallyweir.functions.events import event_type
from tallyweir.sources.folders import materialize
from tallyweir.sources.tables import read_table


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    history_days: int = 14,
    tolerance: float = 5.0
) -> DataFrame:
    """Compare hourly arrival counts per event type with the same hour on previous days.

    `usual_count` is the median over those days and `spread` is the median absolute deviation (MAD).
    An hour that deviates from the median by more than `tolerance * max(spread, 1)` is a spike or a
    drop. Hours without events are filled with 0 between the log's first and last hour. The verdict
    is null until a full `history_days` of history is available.
    """
    if history_days < 1:
        raise ValueError("at least one day of history is needed")
    # Hours since the Unix epoch, independent of time zone.
    hour = expr("unix_date(date(received_at)) * 24 + hour(received_at) AS hour")
    events = read_table(spark, data_dir, "activity_log").select(
        "event_id", event_type(), hour
    )
    counts = materialize(
        events.distinct().groupBy("event_type", "hour").count(), "hourly-counts"
    )
    min_hour, max_hour = counts.agg(F.min("hour"), F.max("hour")).first()

    hour_spine = explode(sequence(lit(min_hour or 0), lit(max_hour or 0)))
    zeros = (
        counts.select("event_type").distinct().select("event_type", hour_spine, lit(0))
    )
    hourly = (
        counts.union(zeros)
        .groupBy("event_type", "hour")
        .agg(F.sum("count").alias("events"))
    )
    hour_of_day_window = Window.partitionBy(
        "event_type", pmod("hour", lit(24))
    ).orderBy("hour")
    history = collect_list("events").over(
        hour_of_day_window.rowsBetween(-history_days, -1)
    )

    delta = col("events") - col("usual")
    threshold = tolerance * greatest("spread", lit(1))
    verdict = when(delta > threshold, "spike").when(delta < -threshold, "drop")
    abs_deviations = transform("history", lambda x: F.abs(x - col("usual")))
    return (
        hourly.withColumn("history", history)
        .withColumn("history", when(F.size("history") == history_days, col("history")))
        .withColumn("usual", _median(col("history"), history_days))
        .withColumn("spread", _median(abs_deviations, history_days))
        .select(
            "event_type",
            expr(
                "TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, hour) AS hour_start"
            ),
            col("events").alias("event_count"),
            col("usual").alias("usual_count"),
            "spread",
            verdict.when(delta.isNotNull(), "normal").alias("verdict"),
        )
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
