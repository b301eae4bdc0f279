"""Funnel and retention analysis by user cohort. Duplicate events do not affect the results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    to_date,
    trunc,
)

from tallyweir.functions.events import event_day, event_type, has_user_and_time
from tallyweir.operators.funnel import compute_funnel_steps
from tallyweir.operators.slices import Slices
from tallyweir.sources.tables import read_table

FUNNEL_STEPS = {"viewers": "view", "clickers": "click", "buyers": "purchase"}
CONVERSION_WINDOW = timedelta(days=7)


def purchase_funnel(
    spark: SparkSession, data_dir: str, *, limit: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Count the users who reach each funnel step (view, click, purchase), by day of first view.

    Each step must occur strictly after the previous one, and at most `limit` after the first view.
    """
    log = read_table(spark, data_dir, "activity_log")
    slices = Slices.plan(log, ["user_id"], where="user_id IS NOT NULL")
    steps = {
        name: event_type() == step_type for name, step_type in FUNNEL_STEPS.items()
    }
    return (
        compute_funnel_steps(
            log.filter(has_user_and_time()), slices, "event_time", steps, limit
        )
        .groupBy(to_date("entered_at").alias("entry_day"))
        .agg(*(count_if(col("step") == name).alias(name) for name in FUNNEL_STEPS))
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort who are active 0, 1, 2, ... weeks after their first.

    Weeks start on Monday. Events are reduced to a set of active weeks per user before the shuffle,
    so its size is bounded by the number of weeks rather than the number of events.
    """
    user_weeks = (
        read_table(spark, data_dir, "activity_log")
        .filter(has_user_and_time())
        .groupBy("user_id")
        .agg(collect_set(trunc(event_day(), "week")).alias("weeks"))
    )
    return (
        user_weeks.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_after")
        )
        .agg(count("*").alias("active_users"))
        # Every user is active in their first week, so the maximum weekly count is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
    )
