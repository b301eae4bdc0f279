"""Market basket analysis of parts that are ordered together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    sort_array,
    when,
    zeroifnull,
)

from tallyweir.operators.ranking import top_n_per_key
from tallyweir.session import scoped_parallelism
from tallyweir.sources.folders import materialize
from tallyweir.sources.tables import read_table

_PAIR_COLUMNS = ["part", "baskets", "other", "other_baskets"]


def parts_bought_together(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    large_basket: int = 100,
    task_rows: int = 1_000_000,
) -> DataFrame:
    """Return the top `count` co-occurring parts for each part, with confidence and lift.

    A basket is the set of distinct parts in an order. Ties go to the less frequent part, then to
    the lower key. All baskets are counted, but those with more than `large_basket` parts skip the
    full pairwise expansion. Each task processes about `task_rows` lines or pairs, so the number of
    tasks scales with the input while their size stays constant. Neither limit affects the result.
    """
    lines = read_table(spark, data_dir, "lineitem").filter("l_partkey IS NOT NULL")
    with scoped_parallelism(spark, lines.count(), task_rows):
        items = lines.selectExpr("l_orderkey AS basket", "l_partkey AS part").distinct()
        items = materialize(items, "baskets")
        basket_sizes = materialize(items.groupBy("basket").count(), "baskets")
        parts = materialize(
            items.groupBy("part").agg(F.count("*").alias("baskets")), "baskets"
        )
    size = col("count")
    large_keys = basket_sizes.filter(size > large_basket)
    fanout = when(size > large_basket, count + 1).otherwise(size)
    n_baskets, n_pairs = basket_sizes.agg(
        F.count("*"), zeroifnull(F.sum(size * fanout))
    ).first()
    is_hot_key = col("baskets") * large_basket > task_rows

    with scoped_parallelism(spark, n_pairs, task_rows):
        if large_keys.isEmpty():
            pairs = _count_pairs(items, parts, is_hot_key)
        else:
            small_df, large_df = (
                items.join(large_keys, "basket", how) for how in ("anti", "semi")
            )
            pairs = _count_pairs(small_df, parts, is_hot_key)
            pairs = _add_large_baskets(pairs, large_df, parts, count, task_rows)
        top_pairs = _select_top_pairs(pairs, "part", count).selectExpr(
            "part AS l_partkey",
            "place",
            "other AS other_partkey",
            "together",
            "together / baskets AS confidence",
            f"together / baskets * {n_baskets} / other_baskets AS lift",
        )
        return materialize(top_pairs, "baskets")


def _select_top_pairs(pairs: DataFrame, key: str, count: int) -> DataFrame:
    order_by = [desc("together"), asc("other_baskets"), asc("other")]
    return top_n_per_key(pairs, [key], order_by, count)


def _count_pairs(items: DataFrame, parts: DataFrame, is_hot_key: Column) -> DataFrame:
    """Count the baskets in `items` that contain each pair, and include both parts' basket totals.

    Pairs are partitioned by part, so only each part's top pairs need another shuffle. A hot part
    could have too many pairs for one task, so its pairs are partitioned by both parts instead.
    """

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        pairs = df.select("part", "baskets", inline("others")).filter("part != other")
        return pairs.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("together"))

    others = expr(
        "collect_list(struct(part AS other, baskets AS other_baskets)) AS others"
    )
    baskets = (
        items.join(parts, "part").repartition("basket").groupBy("basket").agg(others)
    )
    exploded = baskets.selectExpr("inline(others) AS (part, baskets)", "others")
    pairs = aggregate_pairs(exploded.filter(~is_hot_key).repartition("part"))
    if parts.filter(is_hot_key).isEmpty():
        return pairs
    return pairs.unionByName(aggregate_pairs(exploded.filter(is_hot_key)))


def _add_large_baskets(
    pairs: DataFrame, items: DataFrame, parts: DataFrame, count: int, task_rows: int
) -> DataFrame:
    """Merge the large baskets in `items` into the pair counts, adding new top-N candidates.

    Parts that appear in the same large baskets form an equivalence class. Its members get the same
    co-occurrence counts from large baskets, so only the first few of each class can reach a top N
    through those baskets alone. Classes are paired instead of parts, which reduces one very large
    order to a single class.
    """
    members = items.groupBy("part").agg(
        sort_array(collect_list("basket")).alias("large")
    )
    members = members.join(parts, "part").withColumn(
        "class", expr("sha2(string(large), 256)")
    )
    members = materialize(members, "baskets")
    top_members = top_n_per_key(
        members, ["class"], [asc("baskets"), asc("part")], count + 1
    )
    classes = top_members.filter("place = 1").select(
        "class", explode("large").alias("basket")
    )
    others = top_members.selectExpr(
        "part AS other", "baskets AS other_baskets", "explode(large) AS basket"
    )
    counts = (
        classes.join(others, "basket")
        .groupBy("class", "other", "other_baskets")
        .count()
    )
    top_pairs = _select_top_pairs(
        counts.withColumnRenamed("count", "together"), "class", count + 1
    )
    join_sizes = (
        top_members.select("place", explode("large").alias("basket"))
        .groupBy("basket")
        .agg(expr("count_if(place = 1) * count(*) AS rows"))
    )
    with scoped_parallelism(
        items.sparkSession, join_sizes.agg(F.sum("rows")).first()[0], task_rows
    ):
        top_pairs = materialize(top_pairs, "baskets")

    new_pairs = members.join(top_pairs, "class").filter("part != other")
    candidates = (
        pairs.unionByName(new_pairs.selectExpr(*_PAIR_COLUMNS, "0L AS together"))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )
    shared_count_expr = "zeroifnull(array_size(array_intersect(large, other_large)))"
    return (
        candidates.join(members.select("part", "large"), "part", "left")
        .join(
            members.selectExpr("part AS other", "large AS other_large"), "other", "left"
        )
        .selectExpr(*_PAIR_COLUMNS, f"together + {shared_count_expr} AS together")
    )
