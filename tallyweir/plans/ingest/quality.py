"""Data quality and lateness reports for the activity log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tallyweir.functions.events import KNOWN_EVENT_TYPES, ARRIVAL_TOLERANCE, event_type
from tallyweir.operators.ordered import with_max_before
from tallyweir.operators.slices import Slices
from tallyweir.sources.tables import read_table

LATENESS_LIMITS = (60, 600, 3600, 86400, 259200)


def activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct events and events violating each quality rule, per arrival day.

    A user is unknown if they appear in neither the profiles nor the change feed. Events are
    pre-aggregated by user and day to limit join skew from highly active and anonymous users.
    """
    rules = {
        "no_time": expr("event_time IS NULL"),
        "clock_ahead": expr("event_time > received_at"),
        "late": expr("received_at - event_time") > lit(ARRIVAL_TOLERANCE),
        "no_user": expr("user_id IS NULL"),
        # Flag every user as unknown; the flag is cleared for those matched by the join below.
        "unknown_user": expr("user_id IS NOT NULL"),
        "unknown_type": ~event_type().isin(*KNOWN_EVENT_TYPES) | isnull("event_type"),
        "unpriced": (event_type() == "purchase") & isnull("amount"),
        "bad_latency": expr("latency_ms < 0"),
    }
    # Encode rule violations as a bitmask to keep the shuffled rows narrow.
    rule_bits = {name: 1 << index for index, name in enumerate(rules)}
    violation_mask = sum(
        when(rule, rule_bits[name]).otherwise(0) for name, rule in rules.items()
    )
    user_counts = (
        read_table(spark, data_dir, "activity_log")
        .withColumns({"received_day": to_date("received_at"), "broken": violation_mask})
        .groupBy("event_id", "received_day", "user_id", "broken")
        .agg(count("*").alias("copies"))
        .groupBy("received_day", "user_id", "broken")
        .agg(F.sum("copies").alias("deliveries"), count("*").alias("events"))
    )
    known_users = (
        read_table(spark, data_dir, "user_profiles")
        .select("user_id")
        .union(read_table(spark, data_dir, "profile_updates").select("user_id"))
        .distinct()
        .withColumn("is_known", lit(True))
    )
    return (
        user_counts.join(known_users, "user_id", "left")
        .withColumn(
            "broken",
            expr(f"if(is_known, broken - {rule_bits['unknown_user']}, broken)"),
        )
        .groupBy("received_day")
        .agg(
            F.sum("deliveries").alias("row_count"),
            F.sum("events").alias("event_count"),
            *(
                expr(f"sum(if((broken & {bit}) > 0, events, 0))").alias(name)
                for name, bit in rule_bits.items()
            ),
        )
    )


def lateness_profile(
    spark: SparkSession, data_dir: str, *, limits: Sequence[int] = LATENESS_LIMITS
) -> DataFrame:
    """Count the events a watermark would drop, for each allowed lateness in seconds.

    An event's lag is the maximum `event_time` received strictly before it minus its own. Events
    timestamped after their arrival (clock skew) are excluded. The global running maximum is
    computed in slices to avoid sorting the whole log in a single task.
    """
    log = read_table(spark, data_dir, "activity_log")
    has_valid_time = "event_time <= received_at"
    slices = Slices.plan(log, [], ["received_at"], where=has_valid_time)
    events = log.filter(has_valid_time).select("event_id", "received_at", "event_time")
    lags = with_max_before(
        events.distinct(), slices, "newest", col("event_time")
    ).selectExpr("newest - event_time AS lag")
    counts_per_limit = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            count("*").alias("event_count"),
            count_if(expr(f"lag > INTERVAL {seconds} SECONDS")).alias("missed_count"),
        )
        for seconds in limits
    ]
    return lags.agg(array(*counts_per_limit).alias("profile")).select(inline("profile"))
