"""Attribute purchases to campaigns and anonymous events to users."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, max_by, when

from tallyweir.functions.events import (
    event_day,
    event_type,
    has_user_and_time,
    sum_money,
)
from tallyweir.functions.strict_json import as_string, parse_object
from tallyweir.operators.joins import asof_join
from tallyweir.operators.ranking import latest_per_key
from tallyweir.operators.slices import Slices
from tallyweir.sources.tables import read_table

CAMPAIGN_LOOKBACK = timedelta(days=7)


def campaign_revenue(
    spark: SparkSession, data_dir: str, *, lookback: timedelta = CAMPAIGN_LOOKBACK
) -> DataFrame:
    """Aggregate purchases and revenue by day and campaign, using last-touch attribution.

    A purchase is attributed to the user's latest event with a non-empty `campaign` property, from
    `lookback` before the purchase through the purchase time. Ties are broken by highest event id.
    Each purchase is counted once; unattributed purchases have a null campaign.
    """
    log = read_table(spark, data_dir, "activity_log")
    # Only parse JSON that could contain the key, either literally or with a Unicode escape.
    may_have_campaign = col("props").contains("campaign") | col("props").contains("\\u")
    touchpoints = (
        log.filter(has_user_and_time() & may_have_campaign)
        .select(
            "user_id", "event_time", "event_id", parse_object("props", ["campaign"])
        )
        .withColumn("campaign", as_string(col("campaign")))
        .filter("campaign != ''")
    )
    timeline = latest_per_key(
        touchpoints, ["user_id", "event_time"], ["event_id"]
    ).selectExpr("user_id", "event_time", "event_time AS touched_at", "campaign")
    purchases = (
        log.filter((event_type() == "purchase") & col("event_time").isNotNull())
        .select("event_id", "user_id", "event_time", "amount")
        .distinct()
    )
    campaign = when(expr("event_time - touched_at") <= lit(lookback), col("campaign"))
    return (
        asof_join(purchases, timeline, Slices.plan(log, ["user_id"], ["event_time"]))
        .groupBy(event_day(), campaign.alias("campaign"))
        .agg(count("*").alias("purchase_count"), sum_money("amount").alias("revenue"))
    )


def anonymous_event_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anonymous event with its device's last logged-in user and their last-seen time.

    Only logins at or before the event are matched, with ties broken by highest event id. Events
    without a device, a timestamp or a matching login are kept, with nulls.
    """
    log = read_table(spark, data_dir, "activity_log")
    has_device_and_time = expr("device_id IS NOT NULL AND event_time IS NOT NULL")
    logins = (
        log.filter(has_device_and_time & col("user_id").isNotNull())
        .groupBy("device_id", "event_time")
        .agg(max_by("user_id", "event_id").alias("likely_user_id"))
        .withColumn("last_seen", col("event_time"))
    )
    anonymous = (
        log.filter("user_id IS NULL")
        .select("event_id", "device_id", "event_time")
        .distinct()
    )
    slices = Slices.plan(log, ["device_id"], ["event_time"], where=has_device_and_time)
    matched = asof_join(anonymous.filter(has_device_and_time), logins, slices)
    return matched.unionByName(
        anonymous.filter(~has_device_and_time), allowMissingColumns=True
    )
