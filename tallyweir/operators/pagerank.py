"""PageRank by power iteration, with a guaranteed error bound on every node's rank."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from tallyweir.sources.folders import ScratchSpace, materialize


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, max_error: float
) -> DataFrame:
    """Return (node, rank) for the distinct `nodes` (node), given `edges` (source, target, weight).

    With probability `damping`, a random walk follows an outgoing edge chosen by weight. Otherwise,
    and at dangling nodes, it teleports to a random node. The ranks are its stationary distribution
    and sum to 1; each has a relative error of at most `max_error`.

    All rank originates from the teleport term that every node receives. So once no rank changes by
    more than a small fraction of that term, the relative error is at most twice that fraction.
    """
    if not 0 <= damping < 1 or max_error <= 0:
        raise ValueError("damping must be below 1, and some error must be allowed")
    with ScratchSpace("page-rank") as scratch:
        out_weights = edges.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("leaving")
        )
        # Ranks are scaled to a mean of 1.
        ranks = scratch.keep(
            nodes.join(out_weights, "node", "left").withColumn("rank", lit(1.0))
        )
        num_nodes, non_dangling_mass = ranks.selectExpr(
            "count(*)", "count(leaving)"
        ).first()
        converged = num_nodes == 0
        while not converged:
            teleport = 1 - damping * non_dangling_mass / num_nodes
            contributions = edges.join(ranks, expr("source = node")).selectExpr(
                "target AS node", "rank * weight / leaving AS inflow"
            )
            updated = (
                contributions.unionByName(ranks, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("leaving").alias("leaving"),
                    F.max("rank").alias("before"),
                    (teleport + damping * zeroifnull(F.sum("inflow"))).alias("rank"),
                )
            )
            metrics = Observation()
            max_delta = expr("max(abs(rank - before)) AS change")
            mass_expr = expr("sum(if(leaving IS NULL, 0, rank)) AS linked")
            prev_ranks = ranks
            ranks = scratch.keep(
                updated.observe(metrics, max_delta, mass_expr).drop("before")
            )
            scratch.discard(prev_ranks)
            non_dangling_mass, converged = (
                metrics.get["linked"],
                metrics.get["change"] <= teleport * max_error / 2.1,
            )
        return materialize(
            ranks.select("node", (col("rank") / num_nodes).alias("rank")), "page-rank"
        )
