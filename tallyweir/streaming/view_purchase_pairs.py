"""Streaming interval join of purchases to the views that preceded them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.events import ARRIVAL_TOLERANCE, event_type, is_on_time
from tallyweir.functions.times import time_bucket
from tallyweir.operators.joins import salted_join
from tallyweir.operators.slices import Slices
from tallyweir.sources.folders import Folder, resolve_work_folder
from tallyweir.sources.loads import DEFAULT_LOADS, Journal, Source
from tallyweir.sources.stored import AppendTable
from tallyweir.streaming import steps
from tallyweir.streaming.replay import replay

COLUMNS = (
    "event_id",
    "received_at",
    "event_time",
    "device_id",
    "event_type",
    "page_path",
)
LOOKBACK = timedelta(minutes=30)
# Retain each event for as long as a matching on-time event can still arrive.
RETENTION_POLICY = steps.RetentionPolicy(
    "event_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, device_id bigint,"
    " is_view boolean, view_path string",
    "event_time",
    LOOKBACK + ARRIVAL_TOLERANCE + steps.ARRIVAL_SLACK,
)


def get_pairs_table(work: Folder) -> AppendTable:
    """Return the output table of view-purchase pairs."""
    schema = "purchase_event_id bigint, view_event_id bigint, device_id bigint, view_path string"
    return AppendTable(work / "pairs", schema)


def new_pairs(new: DataFrame, remembered: DataFrame) -> DataFrame:
    """Return the view-purchase pairs that have at least one event in `new`.

    The join key is the device and a 30-minute time bucket, which spreads a hot device across
    buckets and limits each purchase to the views in two. Keys skewed in this batch are salted.
    """
    views_df = _select_views(new.unionByName(remembered))
    purchases_df = _select_purchases(new)
    salt_plan = Slices.plan(views_df, ["device_id", "cell"], ["view_event_id"])
    df = salted_join(views_df, purchases_df, salt_plan).unionByName(
        salted_join(_select_views(new), _select_purchases(remembered), salt_plan)
    )
    return df.filter(
        expr("bought_at - viewed_at").between(lit(timedelta(0)), lit(LOOKBACK))
    )


def _select_views(events: DataFrame) -> DataFrame:
    return events.filter("is_view").select(
        "device_id",
        time_bucket("event_time", LOOKBACK).alias("cell"),
        col("event_id").alias("view_event_id"),
        col("event_time").alias("viewed_at"),
        "view_path",
    )


def _select_purchases(events: DataFrame) -> DataFrame:
    df = events.filter("NOT is_view").withColumn(
        "cell", time_bucket("event_time", LOOKBACK)
    )
    return df.select(
        "device_id",
        explode(array("cell", col("cell") - lit(LOOKBACK))).alias("cell"),
        col("event_id").alias("purchase_event_id"),
        col("event_time").alias("bought_at"),
    )


def pairs_writer(events: DataFrame, work: Folder) -> DataStreamWriter:
    """Build a writer that joins each batch to itself and retained events, and appends the pairs."""
    table = get_pairs_table(work)
    is_view = event_type() == "view"
    is_valid = (
        is_on_time()
        & col("device_id").isNotNull()
        & event_type().isin("view", "purchase")
    )
    valid_df = events.filter(is_valid).select(
        "event_id",
        "received_at",
        "event_time",
        "device_id",
        is_view.alias("is_view"),
        when(is_view, col("page_path")).alias("view_path"),
    )

    def write_batch(batch: steps.Batch) -> None:
        new_df = batch.events.persist()
        try:
            table.append(new_pairs(new_df, batch.remembered), batch_id=batch.id)
        finally:
            new_df.unpersist()

    return steps.write_new_events(valid_df, work, table, write_batch, RETENTION_POLICY)


def stream_view_purchase_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    loads: int = DEFAULT_LOADS
) -> DataFrame:
    """Stream the activity log, pairing each purchase with views from the preceding 30 minutes.

    Both events must share a device and have an event time within 24 hours of their arrival.
    Either may arrive first.
    """
    work = resolve_work_folder(spark, "stream_view_purchase_pairs", work_dir)
    journal = Journal(
        work, Source.open(spark, data_dir, "activity_log"), COLUMNS, "event_id"
    )
    replay(journal, loads, lambda events: pairs_writer(events, work))
    return get_pairs_table(work).read()
