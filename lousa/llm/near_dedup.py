"""Near-duplicate detection: cluster documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one *node*. LSH banding of a circulant MinHash
signature assigns nodes to buckets, and every candidate pair is verified on the full sets. Buckets
are never expanded into all pairs or truncated:

1. Compare each node with its most frequent *pivot*, where a pivot is a bucket's smallest set.
2. Compare it with any of its other pivots that are not yet in its cluster.
3. If a bucket's other members still span several clusters, use ``set_join`` to connect them:
   first through the most likely pairs, then exhaustively across the remaining clusters.

Any two similar documents that share a bucket therefore end up in the same cluster. With the default
bands, the false negative rate is one in two million at 80% similarity and one in seven billion at
85%.
"""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lousa.llm import set_join
from lousa.llm.batches import rowwise_arrow_udf
from lousa.llm.documents import DOCUMENT_KEY, document_key, unnest_rows, utf8, nest_rows
from lousa.llm.minhash import CirculantMinHash, shingle_set
from lousa.llm.staging import Stage, staging, materialize
from lousa.operators.graph import connected_components
from lousa.operators.joins import lookup
from lousa.operators.ordering import first
from lousa.session import create_metadata_df


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, Jaccard similarity threshold (``percent``) and LSH banding settings.

    A lower ``percent`` needs more or narrower bands for the same ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 48
    band_width: int = 6

    def __post_init__(self):
        if min(self.shingle_words, self.n_bands, self.band_width) < 1:
            raise ValueError("shingles and bands cannot be empty")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def miss_chance(self) -> float:
        """Return the probability that two sets exactly at the threshold share no LSH bucket."""
        return (1 - (self.percent / 100) ** self.band_width) ** self.n_bands


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Null ids sort last. A text without words has no shingles and never
    matches another document.
    """
    return _with_canonical_keys(documents, config).selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` cluster, choosing the smallest id.

    Rows without words are deduplicated only when both id and text are identical.
    """
    keep_flags = _with_canonical_keys(documents, config).selectExpr(
        *DOCUMENT_KEY,
        "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash AS stays",
    )
    rows = nest_rows(documents, *document_key())
    deduplicated = lookup(
        rows, keep_flags.filter("NOT stays"), DOCUMENT_KEY, "left_anti"
    )
    if (
        not keep_flags.filter("stays")
        .groupBy(*DOCUMENT_KEY)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        deduplicated = first(deduplicated, DOCUMENT_KEY, DOCUMENT_KEY)
    return unnest_rows(deduplicated)


def _with_canonical_keys(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles`` and its cluster's canonical key (``keeper``)."""
    with staging(documents.sparkSession, "near-copies") as stage:
        rows = stage(_assign_node_ids(stage(_compute_signatures(documents, config))))
        buckets = stage(_find_candidate_buckets(rows.filter("bands IS NOT NULL")))
        candidates = rows.filter("bands IS NOT NULL").join(buckets, "node", "left_semi")
        sets = stage(_shingle_sets(documents, candidates, config.shingle_words))
        components = _cluster_candidates(buckets, sets, config.percent, stage)

        clustered = _with_group(rows.drop("bands"), components)
        sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
        canonical_keys = clustered.groupBy("group").agg(F.min(sort_key).alias("keeper"))
        return materialize(
            lookup(clustered, canonical_keys, ["group"]).drop("node", "group"),
            "near-copy-groups",
        )


def _compute_signatures(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    minhash = CirculantMinHash(config.n_bands, config.band_width)

    def compute_signature(text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        shingles = shingle_set(text, config.shingle_words)
        if not len(shingles):
            return 0, None, None
        return len(shingles), xxhash.xxh3_128_digest(shingles), minhash.bands(shingles)

    signature = rowwise_arrow_udf(
        compute_signature, "n_shingles bigint, digest binary, bands array<bigint>"
    )(utf8("text"))
    return documents.select(
        *document_key(),
        F.monotonically_increasing_id().alias("row_no"),
        signature.alias("signed"),
    ).select(*DOCUMENT_KEY, "row_no", "signed.*")


def _assign_node_ids(signatures: DataFrame) -> DataFrame:
    """Assign one ``node`` per distinct non-empty set. Only one row per node keeps its ``bands``."""
    duplicate_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row_no").alias("first_no"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return lookup(signatures, duplicate_sets, ["digest"], "left").selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "nvl(first_no, row_no) AS node",
        "IF(first_no < row_no, NULL, bands) AS bands",
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``node`` and ``size`` of every member of each ``bucket`` with multiple members."""
    members = nodes.selectExpr("node", "n_shingles AS size", "explode(bands) AS bucket")
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return lookup(members, shared_buckets, ["bucket"])


def _shingle_sets(documents: DataFrame, nodes: DataFrame, n_words: int) -> DataFrame:
    """Compute ``shingles`` for candidate nodes only, as all sets would be larger than the texts."""

    def compute_shingles(text: bytes) -> np.ndarray:
        return shingle_set(text, n_words).view(np.int64)

    texts = documents.select(*document_key(), "text")
    return (
        lookup(texts, nodes.select(*DOCUMENT_KEY, "node"), DOCUMENT_KEY)
        .dropDuplicates(["node"])
        .select(
            "node",
            rowwise_arrow_udf(compute_shingles, "array<bigint>")(utf8("text")).alias(
                "shingles"
            ),
        )
    )


def _cluster_candidates(
    buckets: DataFrame, sets: DataFrame, percent: int, stage: Stage
) -> DataFrame:
    """Return the ``component`` of every ``node`` transitively connected to a smaller node id."""

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = stage(_verify_pairs(pairs, sets, percent))
        if not (n_edges := edges.count()):
            return components
        return stage(
            connected_components(edges.union(components), n_edges + components.count())
        )

    pivots = buckets.groupBy("bucket").agg(
        F.min(F.struct("size", "node")).alias("pivot")
    )
    members = stage(lookup(buckets, pivots, ["bucket"]).filter("node <> pivot.node"))
    pivot_rank_window = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    candidate_pairs = stage(
        members.filter(f"100 * pivot.size >= {percent} * size")
        .groupBy(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
        .count()
        .select("a", "b", F.row_number().over(pivot_rank_window).alias("choice"))
    )
    components = create_metadata_df(
        buckets.sparkSession, [], "node bigint, component bigint"
    )
    components = merge_components(components, candidate_pairs.filter("choice = 1"))

    remaining_pairs = _with_group(
        candidate_pairs.filter("choice > 1"), components, "a", "group_a"
    )
    components = merge_components(
        components,
        _with_group(remaining_pairs, components, "b", "group_b").filter(
            "group_a <> group_b"
        ),
    )

    clustered = _with_group(members.select("bucket", "node"), components)
    is_split = F.min("group") < F.max("group")
    split_buckets = (
        clustered.groupBy("bucket").agg(is_split.alias("is_split")).filter("is_split")
    )
    unresolved_nodes = (
        lookup(clustered, split_buckets, ["bucket"]).select("node", "group").distinct()
    )
    unresolved_sets = stage(
        set_join.filter_by_overlap_bound(
            stage(sets.join(unresolved_nodes, "node")), percent
        )
    )
    for find_pairs in (set_join.pairs_with_hubs, set_join.pairs_across_groups):
        prefixes = stage(
            set_join.compute_prefixes(
                _with_group(unresolved_sets.drop("group"), components), percent
            )
        )
        components = merge_components(components, find_pairs(prefixes, percent))
    return components


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose exact Jaccard similarity meets the threshold."""
    pairs_with_sets = lookup(pairs.select("a", "b"), sets.toDF("a", "set_a"), ["a"])
    pairs_with_sets = lookup(pairs_with_sets, sets.toDF("b", "set_b"), ["b"])
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
    total_size = F.size("set_a").cast("bigint") + F.size("set_b")
    return pairs_with_sets.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("a", "b")


def _with_group(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "node",
    group_col: str = "group",
) -> DataFrame:
    labelled = lookup(df, components.toDF(node_col, group_col), [node_col], "left")
    return labelled.withColumn(group_col, F.coalesce(group_col, node_col))
