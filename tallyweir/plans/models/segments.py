"""User segmentation by k-means clustering of activity counts."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log1p, percentile_approx

from tallyweir.operators.kmeans import Point, nearest_centre, refine_centres
from tallyweir.plans.traffic.per_user import event_counts_wide
from tallyweir.sources.folders import materialize

COUNT_COLUMNS = ("view_count", "click_count", "purchase_count", "error_count")
_FEATURE_COLUMNS = tuple(f"log_{name}" for name in COUNT_COLUMNS)


def user_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Return each user's view, click, purchase and error counts with their assigned segment.

    Segments are k-means clusters of ln(1 + count), fitted on all users. Centroids are initialized
    from quantile bands of total activity, so segment 0 tends to be the least active. Users with
    identical counts form one weighted point, which keeps iterations cheap for any number of users.
    """
    if segments < 2:
        raise ValueError("at least two segments are needed")
    features = {
        feature: log1p(count) for feature, count in zip(_FEATURE_COLUMNS, COUNT_COLUMNS)
    }
    users = materialize(
        event_counts_wide(spark, data_dir).select("user_id", *COUNT_COLUMNS), "users"
    )
    points = materialize(
        users.groupBy(*COUNT_COLUMNS)
        .agg(F.count("*").alias("users"))
        .withColumns(features),
        "user_points",
    )
    centroids = refine_centres(
        points, _FEATURE_COLUMNS, "users", _compute_activity_band_means(users, segments)
    )
    segment = nearest_centre(_FEATURE_COLUMNS, centroids)["index"].alias("segment")
    return users.withColumns(features).select("user_id", *COUNT_COLUMNS, segment)


def _compute_activity_band_means(users: DataFrame, num_bands: int) -> list[Point]:
    """Return the mean feature vector of each quantile band of total activity.

    Both bounds of a band are inclusive, so no band is empty.
    """
    total_expr = " + ".join(COUNT_COLUMNS)
    quantiles = [index / num_bands for index in range(num_bands + 1)]
    (bounds,) = users.agg(percentile_approx(expr(total_expr), quantiles)).first()
    if bounds is None:
        return [[0.0] * len(COUNT_COLUMNS)] * num_bands

    def build_mean_expr(low: int, high: int) -> str:
        band_filter = f"FILTER (WHERE {total_expr} BETWEEN {low} AND {high})"
        return f"array({', '.join(f'avg(log1p({name})) {band_filter}' for name in COUNT_COLUMNS)})"

    return list(
        users.selectExpr(*(build_mean_expr(*band) for band in pairwise(bounds))).first()
    )
