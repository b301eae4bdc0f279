"""Event counts per user and event type, in wide and long format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, zeroifnull

from tallyweir.functions.events import KNOWN_EVENT_TYPES, event_type
from tallyweir.sources.tables import read_table

CATEGORIES = (*KNOWN_EVENT_TYPES, "other")


def event_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, with a count per known event type and one for all other events."""
    # Encode event types as integers (0 for unknown types) to keep the shuffled rows narrow.
    code = zeroifnull(array_position(lit(list(KNOWN_EVENT_TYPES)), event_type())).alias(
        "code"
    )
    codes = {name: index + 1 for index, name in enumerate(KNOWN_EVENT_TYPES)} | {
        "other": 0
    }
    return (
        read_table(spark, data_dir, "activity_log")
        .filter("user_id IS NOT NULL")
        .select("event_id", "user_id", code)
        .distinct()
        .groupBy("user_id")
        .agg(
            *(
                expr(f"count_if(code = {codes[name]}) AS {name}_count")
                for name in CATEGORIES
            )
        )
    )


def event_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six rows per user, one per event category, including zero counts."""
    counts = [col(f"{name}_count").alias(name) for name in CATEGORIES]
    return event_counts_wide(spark, data_dir).unpivot(
        "user_id", counts, "category", "event_count"
    )
