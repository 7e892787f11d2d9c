"""Exact set similarity join between sets that are not already in the same group.

Each input row has a unique ``node``, its current ``group``, and its distinct ``shingles``. The join
uses prefix filtering: two sets with enough overlap must share one of the rarest shingles of each
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), so boilerplate
shared by thousands of sets does not make them candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lousa.operators.joins import lookup


def filter_by_overlap_bound(sets: DataFrame, percent: int) -> DataFrame:
    """Drop sets with too many unshared shingles to reach the threshold (usually most sets)."""
    pruned_nodes = (
        _explode_shingles(sets)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_sets"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("n_sets = 1")
        .groupBy("node", "size")
        .count()
        .filter(f"100 * (size - count) < {percent} * size")
    )
    return sets.join(pruned_nodes, "node", "left_anti")


def compute_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: its rarest shingles among those shared with another group.

    ``n_contested`` is the set's number of cross-group shingles. ``n_left`` counts them from the
    current shingle onward, which bounds the overlap with a set that has none of the rarer ones.
    ``is_main`` flags the group with the most sets containing the shingle.
    """
    exploded = _explode_shingles(sets)
    cross_group_shingles = (
        exploded.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("n_sets"),
            F.count("*").alias("n_groups"),
            F.max(F.struct("count", "group"))["group"].alias("main"),
        )
        .filter("n_groups > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_sets"), "shingle")
    return (
        lookup(exploded, cross_group_shingles, ["shingle"])
        .withColumn("n_left", F.row_number().over(frequency_window).cast("bigint"))
        .filter(f"100 * n_left >= {percent} * size")
        .withColumn("n_contested", F.max("n_left").over(Window.partitionBy("node")))
        .withColumn("is_main", F.col("group") == F.col("main"))
        .drop("n_sets", "n_groups", "main")
    )


def pairs_with_hubs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs of each node ``a`` and the hub ``b`` of each of its prefix shingles.

    A shingle's hub is the set with the highest potential overlap for its size, typically the least
    edited copy in a near-duplicate cluster. Linking unmatched nodes to the hub first avoids
    comparing them with the whole cluster.
    """
    hub_score = F.expr(f"{100 + percent} * n_left - {percent} * size")
    hub = F.max(F.struct(hub_score, "n_contested", "node", "group", "size", "n_left"))
    members = prefixes.select("shingle", F.struct("*").alias("a"))
    hubs = prefixes.groupBy("shingle").agg(hub.alias("b"))
    return _apply_positional_filter(lookup(members, hubs, ["shingle"]), percent)


def pairs_across_groups(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return cross-group candidates ``a``, ``b``, including all that meet the Jaccard threshold."""
    # One group often holds most sets with a given shingle. Avoid joining that group to itself.
    larger = prefixes.withColumn(
        "is_main", F.explode(F.expr("IF(is_main, array(false), array(false, true))"))
    )
    smaller = prefixes.filter(f"{100 + percent} * n_left >= {2 * percent} * size")
    candidates = smaller.alias("a").join(larger.alias("b"), ["shingle", "is_main"])
    return _apply_positional_filter(
        candidates.filter("(a.size, a.node) < (b.size, b.node)"), percent
    )


def _apply_positional_filter(candidates: DataFrame, percent: int) -> DataFrame:
    return (
        candidates.filter("a.group <> b.group")
        .filter(
            f"{100 + percent} * least(a.n_left, b.n_left) >= {percent} * (a.size + b.size)"
        )
        .selectExpr("a.node AS a", "b.node AS b")
        .distinct()
    )


def _explode_shingles(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "node", "group", "bigint(size(shingles)) AS size", "shingles"
    ).select("node", "group", "size", F.explode("shingles").alias("shingle"))
