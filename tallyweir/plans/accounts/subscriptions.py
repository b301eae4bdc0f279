"""Subscription plan history per user, and subscriber counts and revenue per plan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, to_date

from tallyweir.functions.events import MONEY_TYPE, event_day, event_type, sum_money
from tallyweir.operators.joins import asof_join, salted_join
from tallyweir.operators.ordered import with_running_values
from tallyweir.operators.slices import Slices
from tallyweir.plans.accounts.profiles import select_upserts_and_deletes
from tallyweir.sources.folders import Folder, materialize, resolve_work_folder
from tallyweir.sources.stored import StoredTable
from tallyweir.sources.tables import read_table


def build_plan_timeline(
    profiles: DataFrame, updates: DataFrame, slices: Slices
) -> DataFrame:
    """Return one row per user and profile change time, with `since`, `plan_id` and `deleted`.

    Each timeline starts with the stored profile, and only strictly newer updates are kept.
    Timestamp ties are broken by highest update id. `slices` identifies the skewed user ids.
    """
    plan_updates = select_upserts_and_deletes(updates).selectExpr(
        "user_id",
        "changed_at",
        "update_id",
        "deleted",
        "if(deleted, NULL, plan_id) AS plan_id",
    )
    changes = (
        salted_join(
            plan_updates, profiles.select("user_id", "updated_at"), slices, "left"
        )
        .filter("updated_at IS NULL OR changed_at > updated_at")
        .groupBy("user_id", col("changed_at").alias("since"))
        .agg(
            max_by("plan_id", "update_id").alias("plan_id"),
            max_by("deleted", "update_id").alias("deleted"),
        )
    )
    initial = profiles.selectExpr(
        "user_id", "updated_at AS since", "plan_id", "false AS deleted"
    )
    return initial.unionByName(changes)


def build_plan_periods(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each user's continuous periods on one plan, from `valid_from` to `valid_to`."""
    slices = Slices.plan(
        updates.withColumnRenamed("changed_at", "since"), ["user_id"], ["since"]
    )

    def materialize_if_skewed(df: DataFrame) -> DataFrame:
        # The window reads its input twice when skewed keys are split into slices.
        return materialize(df, "plan-timeline") if slices.cuts else df

    state = struct("deleted", "plan_id")
    timeline = materialize_if_skewed(build_plan_timeline(profiles, updates, slices))
    lagged = with_running_values(timeline, slices, previous={"before": state})
    changes = materialize_if_skewed(
        lagged.filter(~col("before").eqNullSafe(state)).drop("before")
    )
    return (
        with_running_values(changes, slices, following={"valid_to": col("since")})
        .filter("NOT deleted")
        .selectExpr("user_id", "since AS valid_from", "valid_to", "plan_id")
    )


def history_table(work_folder: Folder) -> StoredTable:
    """Return the table that stores plan periods."""
    return StoredTable(
        work_folder / "plan_history",
        "user_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, plan_id bigint",
    )


def plan_history(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build and store each user's plan history as a type 2 slowly changing dimension (SCD).

    `valid_from` is inclusive; `valid_to` is exclusive and null for an open period. A delete closes
    a period without opening a new one. Any late-arriving change can split or merge past periods,
    so each run rebuilds the full history and then replaces the table.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    table = history_table(resolve_work_folder(spark, "plan_history", work_dir))
    table.replace(
        build_plan_periods(profiles, read_table(spark, data_dir, "profile_updates"))
    )
    return table.read()


def plan_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods started and ended per plan and day, with end-of-day subscribers and fees.

    Days with no changes for a plan are omitted. `monthly_fees` uses the list price and is null
    for plans without one.
    """
    profiles = read_table(spark, data_dir, "user_profiles")
    periods = build_plan_periods(
        profiles, read_table(spark, data_dir, "profile_updates")
    )
    daily_changes = (
        periods.unpivot("plan_id", ["valid_from", "valid_to"], "edge", "moment")
        .filter("moment IS NOT NULL")
        .groupBy("plan_id", to_date("moment").alias("change_day"))
        .agg(
            expr("count_if(edge = 'valid_from') AS begun"),
            expr("count_if(edge = 'valid_to') AS ended"),
        )
    )
    running_window = Window.partitionBy("plan_id").orderBy("change_day")
    fees = expr("subscribers * monthly_fee").cast(MONEY_TYPE).alias("monthly_fees")
    return (
        daily_changes.withColumn(
            "subscribers", F.sum(expr("begun - ended")).over(running_window)
        )
        .join(read_table(spark, data_dir, "service_plans"), "plan_id", "left")
        .select(
            "change_day", "plan_id", "plan_name", "begun", "ended", "subscribers", fees
        )
    )


def revenue_by_plan_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and revenue by day and the buyer's plan at the time of purchase.

    Each purchase is counted once. The plan is null for buyers who were anonymous, deleted or not
    yet known.
    """
    log = read_table(spark, data_dir, "activity_log")
    updates = read_table(spark, data_dir, "profile_updates")
    is_purchase = (event_type() == "purchase") & col("event_time").isNotNull()
    # Skew on a user id can come from either purchases or updates.
    join_keys = log.select("user_id", "event_time", is_purchase.alias("counts")).union(
        updates.selectExpr("user_id", "changed_at", "true")
    )
    slices = Slices.plan(join_keys, ["user_id"], ["event_time"], where="counts")

    purchases = log.filter(is_purchase).select(
        "event_id", "user_id", "event_time", "amount"
    )
    timeline = build_plan_timeline(
        read_table(spark, data_dir, "user_profiles"), updates, slices
    )
    plans = timeline.selectExpr("user_id", "since AS event_time", "plan_id")
    return (
        asof_join(purchases.distinct(), plans, slices)
        .groupBy(event_day(), "plan_id")
        .agg(count("*").alias("purchase_count"), sum_money("amount").alias("revenue"))
        .join(read_table(spark, data_dir, "service_plans"), "plan_id", "left")
        .select("event_day", "plan_id", "plan_name", "purchase_count", "revenue")
    )
