"""Match searched names to schools, using confirmed searches as training data.

Training has two steps. The first estimates each word's reliability, to downweight abbreviations
that appear in queries but rarely in the confirmed schools' names. Every candidate then gets an
exact score based on the rarity and reliability of the words it shares with the query. The second
fits a confidence model that predicts whether the top candidate is correct, given its word overlap
and its score margin over the runner-up.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.census import ACTIVE_STATUS
from lousa.functions.text import fold
from lousa.functions.times import utc_timestamp
from lousa.learning.classifier import (
    predict_probability,
    aggregate_examples,
    categorical_features,
)
from lousa.operators.joins import lookup
from lousa.operators.ranking import rank_by_word_overlap
from lousa.operators.records import get_current_records
from lousa.session import checkpoint

_NUMERIC_FEATURES = ["share_of_wanted", "share_of_name", "lead"]


def match_searches(
    searches: DataFrame, schools: DataFrame, year: int, since: date
) -> DataFrame:
    """Match each search requested on or after ``since`` to a school, training on earlier searches.

    Candidates are the current records for ``year`` in the search's municipality, including all
    their historical names. A query with no word overlap falls back to the lowest school code with
    ``confidence`` 0. Labels of the searches being scored are never used.
    """
    searches = searches.withColumnRenamed("co_municipio", "scope")
    aliases = checkpoint(_build_aliases(schools, year))
    is_new = F.col("requested_at") >= utc_timestamp(since)
    queries = checkpoint(
        searches.dropna(subset=["scope", "wanted_name"])
        .filter(is_new | F.col("confirmed_entidade").isNotNull())
        .select(
            F.col("search_id").alias("query"),
            "scope",
            _anagram_keys(fold("wanted_name")).alias("words"),
            F.when(~is_new, F.col("confirmed_entidade")).alias("confirmed"),
        )
    )
    top_two = rank_by_word_overlap(
        queries, aliases, 2, _compute_word_reliability(queries, aliases)
    )
    top_matches = checkpoint(_build_top_match_features(top_two, queries, aliases))
    predictions = predict_probability(
        aggregate_examples(top_matches.filter("label IS NOT NULL"), _NUMERIC_FEATURES),
        top_matches.filter("label IS NULL"),
        _NUMERIC_FEATURES,
    ).selectExpr("query AS search_id", "co_entidade", "probability")

    municipality_stats = aliases.groupBy("scope").agg(
        F.count_distinct("co_entidade").alias("n_candidates"),
        F.min("co_entidade").alias("any_code"),
    )
    is_matchable = "any_code IS NOT NULL AND wanted_name IS NOT NULL"
    return (
        lookup(searches.filter(is_new), municipality_stats, ["scope"], "left")
        .join(predictions, "search_id", "left")
        .selectExpr(
            "search_id",
            "zeroifnull(n_candidates) AS n_candidates",
            f"IF({is_matchable}, nvl(co_entidade, any_code), NULL) AS co_entidade",
            f"IF({is_matchable}, nvl(probability, 0), NULL) AS confidence",
        )
    )


def _anagram_keys(normalized_name: Column) -> Column:
    """Sort the letters of each word in a name, so that words with transposed letters match."""
    words = F.array_remove(F.split(normalized_name, " "), "")
    return F.array_distinct(
        F.transform(
            words, lambda word: F.array_join(F.sort_array(F.split(word, "")), "")
        )
    )


def _build_aliases(schools: DataFrame, year: int) -> DataFrame:
    """Build one row per school in ``year`` and normalized name in its history, including null.

    ``item`` ids are ordered to break score ties by shortest name, then most recent name.
    """
    candidates = (
        get_current_records(schools, year)
        .filter("co_municipio IS NOT NULL")
        .withColumn("is_active", F.col("tp_situacao").eqNullSafe(ACTIVE_STATUS))
        .selectExpr("co_entidade", "co_municipio AS scope", "is_active")
    )
    return (
        schools.groupBy("co_entidade", "no_entidade")
        .agg(F.max("nu_ano_censo").alias("last_year"))
        .join(candidates, "co_entidade")
        .groupBy(*candidates.columns, fold("no_entidade").alias("name"))
        .agg(F.expr(f"max(last_year) >= {year} AS is_current"))
        .orderBy(
            F.length("name"),
            F.desc("is_current"),
            F.desc("is_active"),
            "co_entidade",
            "name",
        )
        .withColumn("item", F.monotonically_increasing_id())
        .withColumn("words", _anagram_keys(F.col("name")))
        .drop("name")
    )


def _compute_word_reliability(queries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the smoothed rate at which each query word occurs in the confirmed school's names."""
    alias_words = aliases.selectExpr(
        "co_entidade AS confirmed", "explode(words) AS word"
    ).distinct()
    query_words = queries.filter("confirmed IS NOT NULL").selectExpr(
        "confirmed", "explode(words) AS word"
    )
    return (
        lookup(
            query_words,
            alias_words.withColumn("is_borne", F.lit(True)),
            alias_words.columns,
            "left",
        )
        .groupBy("word")
        .agg(F.expr("(count(is_borne) + 3) / (count(*) + 3) AS factor"))
    )


def _build_top_match_features(
    top_two: DataFrame, queries: DataFrame, aliases: DataFrame
) -> DataFrame:
    rank_window = "OVER (PARTITION BY query ORDER BY hit_rank)"
    return (
        lookup(top_two, aliases, ["item"])
        .join(
            queries.selectExpr("query", "confirmed", "size(words) AS n_wanted"), "query"
        )
        .withColumn("next_score", F.expr(f"lead(score, 1, 0) {rank_window}"))
        .withColumn(
            "has_rival", F.expr(f"lead(co_entidade) {rank_window} <> co_entidade")
        )
        .filter("hit_rank = 1")
        .select(
            "query",
            "co_entidade",
            F.expr("n_shared / n_wanted AS share_of_wanted"),
            F.expr("n_shared / size(words) AS share_of_name"),
            F.expr("IF(has_rival, tanh((score - next_score) / 4), 1) AS lead"),
            categorical_features(
                "is_current", "is_active", "has_rival", "least(int(score / 3), 4)"
            ).alias("traits"),
            F.expr("co_entidade = confirmed AS label"),
        )
    )
