"""Activity log column definitions and predicates shared by all jobs."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, to_date, trim, when

KNOWN_EVENT_TYPES = ("view", "click", "purchase", "signup", "error")
MONEY_TYPE = "decimal(22,2)"
SESSION_GAP = timedelta(minutes=30)
ARRIVAL_TOLERANCE = timedelta(hours=24)


def event_type() -> Column:
    """Return the event type, trimmed and lowercased. Null and '' remain distinct."""
    return lower(trim("event_type")).alias("event_type")


def event_day() -> Column:
    """Return the date of the event."""
    return to_date("event_time").alias("event_day")


def has_user_and_time() -> Column:
    """Check that both user_id and event_time are non-null."""
    return col("user_id").isNotNull() & col("event_time").isNotNull()


def is_on_time() -> Column:
    """Check that the event time is within 24 hours of the arrival time, in either direction."""
    return F.abs(col("received_at") - col("event_time")) <= lit(ARRIVAL_TOLERANCE)


def has_latency() -> Column:
    """Check that latency was measured; a negative value marks a missing measurement."""
    return col("latency_ms") >= 0


def revenue() -> Column:
    """Return the purchase amount (negative for refunds), or null for other event types."""
    return when(event_type() == "purchase", col("amount")).alias("revenue")


def sum_money(amount_col: str) -> Column:
    """Return the exact sum of non-null values in `amount_col`, or 0.00 if there are none."""
    # Most events have no amount; the filter skips the slow high-precision decimal update for them.
    return expr(
        f"coalesce(sum({amount_col}) FILTER (WHERE {amount_col} IS NOT NULL), 0)"
    ).cast(MONEY_TYPE)
