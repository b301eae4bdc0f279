"""Weighted k-means with caller-supplied initial centres.

`pyspark.ml`'s KMeans only supports randomized initialization, which tends to waste a cluster on a
single distant outlier. Supplying trusted initial centres makes the clusters deterministic, and each
iteration can only improve on them. An iteration is one aggregation returning one row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

Point = Sequence[float]

# A point within this squared distance of its centre equals the centre up to rounding error.
_SAME_POINT_TOLERANCE = 1e-18


def nearest_centre(features: Sequence[str], centres: Sequence[Point]) -> Column:
    """Return a struct (squared `distance`, `index`) for the nearest of two or more centres."""
    candidates = []
    for index, centre in enumerate(centres):
        deltas = [f"(`{name}` - {value!r}D)" for name, value in zip(features, centre)]
        distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        candidates.append(f"struct({distance} AS distance, {index} AS index)")
    return expr(f"least({', '.join(candidates)})")


def refine_centres(
    points: DataFrame,
    features: Sequence[str],
    weight_col: str,
    centres: Sequence[Point],
    tolerance: float = 0.02,
) -> list[Point]:
    """Update each centre to the weighted mean of its points until convergence (Lloyd's algorithm).

    With the returned centres, at most a `tolerance` fraction of the total weight is closer to the
    mean of another cluster than to its own. No cluster is empty if there are enough distinct
    points. `points` is scanned once per iteration, so it should be cached or materialized.
    """
    centres, prev_centres = list(centres), None
    means = ", ".join(
        f"sum(`{name}` * `{weight_col}`) / sum(`{weight_col}`)" for name in features
    )
    while True:
        nearest = nearest_centre(features, centres)
        prev_index = (
            nearest_centre(features, prev_centres)["index"] if prev_centres else lit(-1)
        )
        clusters = (
            points.withColumns({"_cluster": nearest["index"], "_before": prev_index})
            .groupBy(col("_cluster").alias("cluster"))
            .agg(
                expr(f"sum(`{weight_col}`) AS weight"),
                expr(f"sum(if(_cluster = _before, 0, `{weight_col}`)) AS moved"),
                expr(f"array({means}) AS mean"),
            )
            .collect()
        )
        if not clusters:
            return centres
        updated = {row.cluster: row.mean for row in clusters}
        reassigned_ratio = sum(row.moved for row in clusters) / sum(
            row.weight for row in clusters
        )

        empty_ids = [index for index in range(len(centres)) if index not in updated]
        if empty_ids and (
            outlier := _find_farthest_point(points, features, nearest["distance"])
        ):
            updated[empty_ids[0]], prev_centres = outlier, None
        elif reassigned_ratio == 0:
            # An empty cluster duplicates another centre so that it adds no new decision region.
            return [
                updated.get(index, updated[min(updated)])
                for index in range(len(centres))
            ]
        elif reassigned_ratio <= tolerance:
            # The ratio measures convergence of the previous clusters, so return their centres.
            return prev_centres
        else:
            prev_centres = centres
        centres = [updated.get(index, centre) for index, centre in enumerate(centres)]


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], distance: Column
) -> Point | None:
    """Return the point farthest from its centre, or None if every point is a centre."""
    farthest = F.max(struct(distance, array(*features).alias("point")))
    return (
        points.filter(distance > _SAME_POINT_TOLERANCE)
        .agg(farthest["point"])
        .first()[0]
    )
