"""Reports on the JSON properties of events.

Parsing is strict: properties must be exactly one standard JSON object, and each field must have
the expected JSON type. For example, "17" is not a valid integer and 2024 is not a valid campaign.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, zeroifnull

from tallyweir.functions.strict_json import (
    as_integer,
    as_string,
    get_elements,
    get_member,
    parse_object,
)
from tallyweir.sources.tables import read_table


def props_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and the count and sum of property `k` per campaign and client OS.

    Events with malformed properties are counted under a null campaign and OS. Parsing costs ten
    times as much as shuffling, so identical JSON strings are counted first and parsed once.
    """
    per_client = (
        read_table(spark, data_dir, "activity_log")
        .select("event_id", "props")
        .distinct()
        .groupBy("props")
        .agg(count("*").alias("events"))
        .select("events", parse_object("props", ["campaign", "client", "k"]))
        .withColumns(
            {"campaign": as_string(col("campaign")), "k": as_integer(col("k"))}
        )
        .groupBy("campaign", "client")
        .agg(
            F.sum("events").alias("event_count"),
            expr("sum(if(k IS NULL, 0, events)) AS k_count"),
            expr("sum(cast(k AS decimal(19,0)) * events) AS k_sum"),
        )
    )
    # Many events share a client object, so parse it only after aggregating.
    client_os = as_string(get_member(col("client"), "os")).alias("client_os")
    return per_client.groupBy("campaign", client_os).agg(
        F.sum("event_count").alias("event_count"),
        F.sum("k_count").alias("k_count"),
        zeroifnull(F.sum("k_sum")).alias("k_sum"),
    )


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event's `tags` array into one row per string, with its array index.

    Non-string elements are dropped without shifting the remaining indexes.
    """
    return (
        read_table(spark, data_dir, "activity_log")
        # JSON without a bracket cannot contain an array, so drop it before shuffling and parsing.
        .filter(col("props").contains("["))
        .select("event_id", "props")
        .distinct()
        .select("event_id", parse_object("props", ["tags"]))
        .select(
            "event_id", posexplode(get_elements(col("tags"))).alias("tag_index", "tag")
        )
        .withColumn("tag", as_string(col("tag")))
        .filter("tag IS NOT NULL")
    )
