"""Rank pages by running PageRank on the user navigation graph."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    nullif,
    struct,
    substring_index,
    when,
)

from tallyweir.functions.events import SESSION_GAP, event_type, has_user_and_time
from tallyweir.operators.ordered import with_running_values
from tallyweir.operators.pagerank import page_rank
from tallyweir.operators.slices import Slices
from tallyweir.sources.folders import ScratchSpace
from tallyweir.sources.tables import read_table


def page_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = SESSION_GAP,
    damping: float = 0.85,
    max_error: float = 0.001,
) -> DataFrame:
    """Compute the PageRank of every viewed page in the page transition graph.

    A page is a path without its query string and fragment. A transition is two consecutive views
    of different pages by one user, at most `gap` apart; edges are weighted by transition count.
    Each score has a relative error of at most `max_error`.
    """
    log = read_table(spark, data_dir, "activity_log")
    is_view = (
        has_user_and_time() & (event_type() == "view") & col("page_path").isNotNull()
    )
    page = substring_index(substring_index("page_path", "?", 1), "#", 1).alias("target")
    views = (
        log.filter(is_view).select("event_id", "user_id", "event_time", page).distinct()
    )
    slices = Slices.plan(log, ["user_id"], ["event_time", "event_id"], where=is_view)
    view = struct("event_time", "target")
    lagged = with_running_values(views, slices, previous={"before": view})
    is_within_gap = expr("event_time - before.event_time") <= lit(gap)
    source = when(is_within_gap, nullif("before.target", "target")).alias("source")

    with ScratchSpace("page_importance") as scratch:
        edges = scratch.keep(
            lagged.groupBy(source, "target").agg(count("*").alias("weight"))
        )
        pages = edges.selectExpr("target AS node").distinct()
        ranks = page_rank(pages, edges.filter("source IS NOT NULL"), damping, max_error)
    return ranks.toDF("page", "importance")
