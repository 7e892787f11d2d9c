"""School name search: pattern matching, former names, word overlap and fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import LISTING_COLUMNS
from lousa.functions.text import fold, fold_case, words
from lousa.operators import explore
from lousa.operators.joins import lookup
from lousa.operators.ordering import first, top_k_per_group
from lousa.operators.ranking import rank_by_word_overlap
from lousa.operators.records import get_current_records
from lousa.operators.similarity import closest_spellings
from lousa.operators.substrings import count_containing
from lousa.session import checkpoint

# Non-empty terms of letters, digits and spaces, joined by "|".
TERMS_PATTERN = r"\A[\p{L}0-9 ]++(?:\|[\p{L}0-9 ]++)*+\z"

_MUNICIPALITY_KEY = ["co_municipio"]
_SCOPE_COLUMN_MAPPING = {"co_municipio": "scope"}


def search_names(
    schools: DataFrame, year: int, municipality: int, pattern: str
) -> DataFrame:
    """Return a municipality's records for ``year`` whose name contains ``pattern``, ignoring case."""
    return explore.search(
        schools,
        "no_entidade",
        pattern,
        LISTING_COLUMNS,
        nu_ano_censo=year,
        co_municipio=municipality,
    )


def resolve_patterns(searches: DataFrame, schools: DataFrame, year: int) -> DataFrame:
    """Match each search's ``name_pattern`` against the current records in its municipality.

    ``status`` is ``none``, ``unique`` or ``ambiguous`` depending on how many names contain any of
    the terms, or ``invalid`` if the pattern does not match ``TERMS_PATTERN``.
    """
    names = checkpoint(
        get_current_records(schools, year)
        .dropna(subset=_MUNICIPALITY_KEY)
        .groupBy(*_MUNICIPALITY_KEY, fold_case("no_entidade").alias("text"))
        .agg(F.count("*").alias("weight"), F.min("co_entidade").alias("item")),
        spread=True,
    )
    is_valid = F.col("name_pattern").rlike(TERMS_PATTERN)
    patterns = searches.filter(is_valid).select(
        *_MUNICIPALITY_KEY,
        F.col("search_id").alias("pattern"),
        F.array_distinct(F.split(fold_case("name_pattern"), r"\|")).alias("terms"),
    )
    matches = count_containing(
        patterns.withColumnsRenamed(_SCOPE_COLUMN_MAPPING),
        names.withColumnsRenamed(_SCOPE_COLUMN_MAPPING),
    ).withColumnRenamed("pattern", "search_id")
    candidate_counts = names.groupBy(*_MUNICIPALITY_KEY).agg(
        F.sum("weight").alias("n_candidates")
    )
    status = (
        F.when(F.col("n_matches").isNull(), "invalid")
        .when(F.col("n_matches") == 0, "none")
        .when(F.col("n_matches") == 1, "unique")
        .otherwise("ambiguous")
    )
    return (
        lookup(searches, candidate_counts, _MUNICIPALITY_KEY, "left")
        .join(matches, "search_id", "left")
        .withColumn("n_matches", F.when(is_valid, F.zeroifnull("n_matches")))
        .select(
            "search_id",
            status.alias("status"),
            F.zeroifnull("n_candidates").alias("n_candidates"),
            "n_matches",
            F.expr("IF(n_matches = 1, item, NULL) AS co_entidade"),
        )
    )


def search_former_names(schools: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Find schools whose name contained any of ``terms`` in any year, ignoring case and accents."""
    terms_regex = F.concat_ws("|", *(fold(F.lit(term)) for term in terms))
    return (
        get_current_records(schools)
        .withColumn(
            "is_match",
            F.nvl(F.regexp_like(fold("no_entidade"), terms_regex), F.lit(False)),
        )
        .groupBy("co_entidade")
        .agg(
            F.expr("min(IF(is_match, nu_ano_censo, NULL)) AS first_match_year"),
            F.expr(
                "max(IF(is_match, struct(nu_ano_censo, no_entidade), NULL)) AS matched"
            ),
            F.expr(
                "max(struct(nu_ano_censo, no_entidade, co_municipio, is_match)) AS latest"
            ),
        )
        .filter("matched IS NOT NULL")
        .selectExpr(
            "co_entidade",
            "first_match_year",
            "matched.nu_ano_censo AS last_match_year",
            "matched.no_entidade AS matched_name",
            "latest.nu_ano_censo AS latest_year",
            "latest.no_entidade AS latest_name",
            "latest.co_municipio",
            "latest.is_match AS still_matches",
        )
    )


def find_distinctive_terms(
    schools: DataFrame, year: int, n_terms: int = 3
) -> DataFrame:
    """Return each school name's nationally rarest terms, with their frequency in the municipality."""
    names = checkpoint(
        get_current_records(schools, year).select(
            "co_entidade", *_MUNICIPALITY_KEY, words("no_entidade").alias("words")
        )
    )
    occurrences = names.selectExpr(
        "co_entidade", *_MUNICIPALITY_KEY, "explode(words) AS term"
    )
    municipality_counts = occurrences.groupBy(*_MUNICIPALITY_KEY, "term").agg(
        F.count("*").alias("n_local")
    )
    national_counts = municipality_counts.groupBy("term").agg(
        F.sum("n_local").alias("n_national")
    )
    rarest_terms = top_k_per_group(
        lookup(occurrences, national_counts, ["term"]),
        ["co_entidade"],
        ["n_national", "term"],
        n_terms,
        "term_rank",
    )
    return lookup(
        rarest_terms, municipality_counts, [*_MUNICIPALITY_KEY, "term"]
    ).selectExpr(
        "co_entidade",
        "term_rank",
        "term",
        "n_national",
        "IF(co_municipio IS NULL, NULL, n_local) AS n_local",
    )


def rank_by_words(
    searches: DataFrame, schools: DataFrame, year: int, n_hits: int = 3
) -> DataFrame:
    """For each ``wanted_name``, rank its municipality's schools by rarity-weighted word overlap."""
    documents = checkpoint(
        get_current_records(schools, year).select(
            *_MUNICIPALITY_KEY,
            F.col("co_entidade").alias("item"),
            words("no_entidade").alias("words"),
        )
    )
    queries = searches.dropna(subset=_MUNICIPALITY_KEY).select(
        *_MUNICIPALITY_KEY,
        F.col("search_id").alias("query"),
        words("wanted_name").alias("words"),
    )
    hits = rank_by_word_overlap(
        queries.withColumnsRenamed(_SCOPE_COLUMN_MAPPING),
        documents.withColumnsRenamed(_SCOPE_COLUMN_MAPPING),
        n_hits,
    )
    return hits.selectExpr(
        "query AS search_id", "hit_rank", "item AS co_entidade", "n_shared", "score"
    )


def fuzzy_match_names(
    searches: DataFrame, schools: DataFrame, year: int, max_distance: int = 3
) -> DataFrame:
    """Match each ``wanted_name`` to the closest normalized school name in its municipality.

    ``distance`` is the Levenshtein distance and ``n_tied`` is the number of schools at that
    distance. Ties are broken by lowest school code. Searches with no match within ``max_distance``
    get a null code and distance, and an ``n_tied`` of 0.
    """
    name_keys = ["name", *_MUNICIPALITY_KEY]
    queries = searches.select(
        "search_id", *_MUNICIPALITY_KEY, fold("wanted_name").alias("name")
    )
    school_names = get_current_records(schools, year).select(
        "co_entidade", *_MUNICIPALITY_KEY, fold("no_entidade").alias("name")
    )
    names = checkpoint(
        school_names.unionByName(queries, allowMissingColumns=True)
        .groupBy(*name_keys)
        .agg(
            F.min("co_entidade").alias("co_entidade"),
            F.count("co_entidade").alias("n_schools"),
        )
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "is_known": F.expr("n_schools > 0"),
            }
        )
    ).filter("co_municipio IS NOT NULL AND name <> ''")

    exact_matches = names.filter("is_known").selectExpr(
        "item", "item AS other_item", "0 AS distance"
    )
    scoped_names = names.withColumnsRenamed(_SCOPE_COLUMN_MAPPING)
    candidate_pairs = exact_matches.union(
        closest_spellings(scoped_names, max_distance, with_unrelated=False)
    )
    matches_by_distance = (
        lookup(
            candidate_pairs,
            names.withColumnRenamed("item", "other_item"),
            ["other_item"],
        )
        .select("item", "distance", "co_entidade", "n_schools")
        .union(_match_short_names(names, max_distance))
        .groupBy("item", "distance")
        .agg(
            F.min("co_entidade").alias("co_entidade"),
            F.sum("n_schools").alias("n_tied"),
        )
    )
    best_matches = first(matches_by_distance, ["item"], ["distance"])
    matches_by_name = best_matches.join(names.select("item", *name_keys), "item")
    return lookup(queries, matches_by_name, name_keys, "left").selectExpr(
        "search_id", "co_entidade", "distance", "zeroifnull(n_tied) AS n_tied"
    )


def _match_short_names(names: DataFrame, max_distance: int) -> DataFrame:
    """Match each short query to all short school names in its municipality, grouped by length.

    The length of the longer name is used as an upper bound on the edit distance. A school that is
    closer than this bound is also matched separately, and that closer match takes precedence.
    """
    short_names = names.withColumn("length", F.length("name")).filter(
        F.col("length") <= max_distance
    )
    schools_by_length = (
        short_names.filter("is_known")
        .groupBy(*_MUNICIPALITY_KEY, F.col("length").alias("known_length"))
        .agg(
            F.min("co_entidade").alias("co_entidade"),
            F.sum("n_schools").alias("n_schools"),
        )
    )
    queries = short_names.filter("NOT is_known").select(
        "item", "length", *_MUNICIPALITY_KEY
    )
    return lookup(queries, schools_by_length, _MUNICIPALITY_KEY).select(
        "item", F.greatest("length", "known_length"), "co_entidade", "n_schools"
    )
