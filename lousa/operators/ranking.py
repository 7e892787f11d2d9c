"""Exact top-k search by word overlap for a batch of queries, each within its own scope.

A plain inverted index would pair a query with every document that has one of its common words.
Here each posting list keeps only the ``k`` smallest ids among documents guaranteed to tie:

* In a large scope, a document is indexed under every subset of its words. For a query that
  shares just that subset with it, the subset's first ``k`` documents by id score at least as high.
* Small scopes, and names with too many subsets, are indexed by single words. Documents that match
  on a word and all more frequent ones tie for any query that shares no rarer word with them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.operators.joins import lookup
from lousa.operators.ordering import top_k_per_group
from lousa.session import checkpoint

# Single words are selective enough for scopes with at most this many documents.
SMALL_SCOPE_THRESHOLD = 500

_MAX_SUBSET_WORDS = 10
_SCORE_DECIMALS = 6
# A subset's key is the XOR of its word hashes, so each word doubles the list of keys.
_SUBSET_KEYS = """aggregate(
    transform(words, word -> xxhash64(word)),
    CAST(array() AS ARRAY<BIGINT>),
    (keys, word) -> concat(keys, array(word), transform(keys, key -> key ^ word))
)"""


def rank_by_word_overlap(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    discounts: DataFrame | None = None,
    few_items: int = SMALL_SCOPE_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` documents in each query's scope by IDF-weighted word overlap.

    ``queries`` has a unique ``query`` and ``documents`` a unique ``item``; both have a ``scope``
    and distinct ``words``, and ``documents`` is read more than once. A word's weight is
    ln(document count / document frequency), times its non-negative ``factor`` if ``discounts``
    lists that ``word``.

    Returns ``query``, ``item``, ``n_shared``, ``score`` and ``hit_rank``. Scores are compared to
    six decimals, and ties go to the smallest item.
    """
    scope_sizes = documents.groupBy("scope").agg(
        F.expr(f"count(*) > {few_items} AS is_large")
    )

    def with_index_strategy(df: DataFrame) -> DataFrame:
        by_subsets = F.expr(f"is_large AND size(words) <= {_MAX_SUBSET_WORDS}")
        return lookup(df, scope_sizes, ["scope"]).withColumn("by_subsets", by_subsets)

    items = checkpoint(with_index_strategy(_with_weights(documents, discounts)))
    probes = checkpoint(with_index_strategy(queries.select("scope", "query", "words")))
    # Size estimates ignore the exploded entries, so force a sort-merge join to prevent a broadcast.
    index = top_k_per_group(
        _build_inverted_index(items), ["key", "tail", "scope"], ["item"], k, "_rank"
    ).hint("merge")
    candidates = (
        lookup(_build_probe_keys(probes), index, ["key", "scope"])
        .select("query", "item")
        .distinct()
    )

    shared_weights_sql = (
        "filter(weights, (weight, i) -> array_contains(asked_words, words[i]))"
    )
    scored = (
        lookup(candidates, items, ["item"])
        .join(probes.selectExpr("query", "words AS asked_words"), "query")
        .withColumn("shared", F.expr(shared_weights_sql))
        .selectExpr(
            "query",
            "item",
            "size(shared) AS n_shared",
            "aggregate(shared, 0D, (total, weight) -> total + weight) AS score",
        )
    )
    order_by = [F.round("score", _SCORE_DECIMALS).desc(), "item"]
    return top_k_per_group(scored, ["query"], order_by, k, "hit_rank")


def _with_weights(documents: DataFrame, discounts: DataFrame | None) -> DataFrame:
    """Return non-empty documents with ``words`` sorted rarest first and their IDF ``weights``."""
    occurrences = documents.selectExpr("scope", "item", "explode(words) AS word")
    n_documents = documents.agg(F.count("*")).scalar()
    vocabulary = occurrences.groupBy("word").count()
    weight = F.ln(n_documents / F.col("count"))
    if discounts is not None:
        vocabulary = vocabulary.join(discounts, "word", "left")
        weight *= F.nvl("factor", F.lit(1))
    return (
        lookup(occurrences, vocabulary.withColumn("weight", weight), ["word"], "left")
        .groupBy("item", "scope")
        .agg(F.expr("sort_array(collect_list(struct(count, word, weight))) AS entries"))
        .selectExpr(
            "scope", "item", "entries.word AS words", "entries.weight AS weights"
        )
    )


def _build_inverted_index(items: DataFrame) -> DataFrame:
    """Build the index. Single-word keys also encode whether the document is indexed by subsets."""
    single_words = items.selectExpr(
        "*", "posexplode(words) AS (place, word)"
    ).selectExpr(
        "scope",
        "item",
        "xxhash64(by_subsets, word) AS key",
        "xxhash64(slice(words, place + 1, size(words))) AS tail",
    )
    return single_words.union(
        _explode_subset_keys(items, "scope", "item").withColumn("tail", F.lit(0))
    )


def _build_probe_keys(probes: DataFrame) -> DataFrame:
    """Build the lookup keys. A query and a document join on subset keys only if both use them."""
    single_words = (
        probes.selectExpr(
            "*", "explode(IF(by_subsets, array(false), array(false, true))) AS filed"
        )
        .selectExpr("*", "explode(words) AS word")
        .selectExpr("scope", "query", "xxhash64(filed, word) AS key")
    )
    return single_words.union(_explode_subset_keys(probes, "scope", "query"))


def _explode_subset_keys(df: DataFrame, *columns: str) -> DataFrame:
    return df.filter("by_subsets").selectExpr(
        *columns, f"explode({_SUBSET_KEYS}) AS key"
    )
