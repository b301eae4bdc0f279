"""Chain roots and connected components, computed with iterative joins.

Both algorithms run to convergence regardless of chain length, and materialize each iteration to
the shared folder. Every join has a plain shuffle on both sides and a unique key on the right. This
plan shape lets adaptive query execution (AQE) split the rows of a high-degree node across many
tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from tallyweir.sources.folders import ScratchSpace, materialize

# All pointer jumps in an iteration reuse one shuffle of the lookup table.
_JUMPS_PER_PASS = 4


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Follow `links` (node, parent) to the root and return (node, top, parent, hops) per link.

    Each node has at most one link. Its chain ends `hops` links away at `top`, the node whose
    parent is null or has no link of its own. The returned `parent` is the parent of `top`. All
    three are null for nodes that are on a cycle or lead into one.

    Uses pointer jumping: each node skips the path already traversed by its furthest known
    ancestor, so the traversed path grows fivefold per iteration.
    """
    pending = links.selectExpr(
        "node", "node AS top", "parent", "0L AS hops", "parent IS NULL AS arrived"
    )
    resolved_dfs: list[DataFrame] = []
    targets: list[DataFrame] = []
    lookup, path_length = pending, 1
    with ScratchSpace("chains") as scratch:
        while True:
            for _ in range(_JUMPS_PER_PASS):
                pending = _jump_pointers(pending, lookup)
            path_length *= _JUMPS_PER_PASS + 1

            metrics = Observation()
            max_length = expr("max(if(arrived, hops + 1, 0)) AS longest")
            num_pending = expr("count_if(NOT arrived) AS waiting")
            updated = materialize(
                pending.observe(metrics, max_length, num_pending), "chains"
            )
            resolved_dfs.append(updated.filter("arrived"))
            pending = updated.filter("NOT arrived")

            # All chains shorter than `path_length` nodes are resolved. A longer chain would contain
            # one of exactly `path_length - 1` nodes; if there is none, only cycles remain.
            if metrics.get["waiting"] == 0 or metrics.get["longest"] < path_length - 1:
                result = reduce(DataFrame.unionByName, resolved_dfs).drop("arrived")
                return result.unionByName(
                    pending.select("node"), allowMissingColumns=True
                )

            # The lookup only needs the resolved nodes that a pending node points to.
            parents = pending.selectExpr("parent AS node").distinct()
            resolved = reduce(DataFrame.unionByName, targets, resolved_dfs[-1])
            stale, targets = targets, [
                scratch.keep(resolved.join(parents, "node", "left_semi"))
            ]
            scratch.discard(*stale)
            lookup = pending.unionByName(*targets)


def _jump_pointers(pending: DataFrame, lookup: DataFrame) -> DataFrame:
    ancestors = lookup.toDF(*(f"next_{name}" for name in lookup.columns))
    # Resolved nodes use their own ID as the join key, or a whole tree would shuffle to one task.
    join_condition = expr("if(arrived, node, parent) = next_node AND NOT arrived")
    return pending.join(ancestors, join_condition, "left").selectExpr(
        "node",
        "coalesce(next_top, top) AS top",
        "if(next_node IS NULL, parent, next_parent) AS parent",
        "hops + coalesce(next_hops + 1, 0) AS hops",
        "coalesce(next_arrived, true) AS arrived",
    )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID: the smallest node connected to `node_col`, including the node itself.

    `edges` has two node columns, is treated as undirected and may contain duplicates.

    Each iteration links every node to its smallest neighbour, if smaller than itself, and contracts
    the resulting trees to their roots. A node left unmerged in one iteration has a smaller
    neighbour in the next, so two iterations at least halve the number of nodes with edges.
    """
    labels = None
    with ScratchSpace("edges") as scratch:
        edges, num_edges = _materialize_distinct_edges(edges, scratch)
        while num_edges:
            links = edges.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("parent")
            )
            links = scratch.keep(links)
            roots = find_chain_roots(links).selectExpr("node", "parent AS root")
            labels = (
                roots
                if labels is None
                else _replace_with_roots(labels, "root", roots).unionByName(roots)
            )
            stale, contracted = edges, _replace_with_roots(
                _replace_with_roots(edges, "low", roots), "high", roots
            )
            edges, num_edges = _materialize_distinct_edges(contracted, scratch)
            scratch.discard(stale, links)
    singletons = df.withColumn(output_col, col(node_col))
    return (
        singletons
        if labels is None
        else _replace_with_roots(singletons, output_col, labels)
    )


def _materialize_distinct_edges(
    edges: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Materialize and count the deduplicated edges as (low, high), excluding self-loops."""
    metrics = Observation()
    distinct_edges = (
        edges.select(
            least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
        )
        .filter("low < high")
        .distinct()
        .observe(metrics, count("*").alias("edges"))
    )
    return scratch.keep(distinct_edges), metrics.get["edges"]


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its root, if it has one."""
    joined = df.join(
        roots.toDF("_node", "_root"), col(node_col) == col("_node"), "left"
    )
    return joined.withColumn(node_col, coalesce("_root", node_col)).drop(
        "_node", "_root"
    )
