"""Test that each indexed name join strategy matches a brute-force all-pairs comparison."""

import math
from collections import Counter
from random import Random
from string import ascii_uppercase

import pytest
from lousa.operators.ranking import rank_by_word_overlap
from lousa.operators.short_names import join_by_edit_pattern
from lousa.plans.search import fuzzy_match_names
from lousa.session import checkpoint
from tests.support.builders import make_df, schools, table
from tests.support.compare import assert_same_rows
from tests.support.plain_tables import levenshtein

pytestmark = pytest.mark.usefixtures("like_a_cluster")

# These thresholds give each scope a different signature length.
SCOPE_SIZES = (12, 40, 80, 160)
SCOPE_STEPS = (20**2, 60**2, 120**2)
WORDS = [
    "ESCOLA",
    "ESCOLA",
    "MUNICIPAL",
    "SAO",
    "JOSE",
    "DO",
    "CAMPO",
    "AAAA",
    "AB",
    "2",
    "RIO",
]


def misspell(rng: Random, name: str) -> str:
    for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4])):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "X", "A", "7"])
            + name[pos + rng.randint(0, 1) :]
        )
    return name or "A"


def generate_scoped_names(seed: int, longest: int) -> list[tuple[int, int, str]]:
    """Generate (scope, item, name) rows of near-duplicate names, from one letter to many words."""
    rng, rows = Random(seed), []
    for scope, size in enumerate(SCOPE_SIZES):
        base_names = [
            " ".join(rng.choices(WORDS, k=1 + n % 5)) for n in range(size // 4)
        ]
        base_names += [
            " ".join(f"W{n * n}" for n in range(count)) for count in (10, 20, longest)
        ]
        for _ in range(size):
            rows.append((scope, len(rows), misspell(rng, rng.choice(base_names))))
    return rows


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total shuffle records written by its plan's exchanges."""

    def sum_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_records_written(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())


def test_edit_pattern_join_prunes_candidates_and_avoids_key_skew(spark):
    rng = Random(4)
    rows = [
        (n, "".join(rng.choices(ascii_uppercase, k=3 + n % 5))) for n in range(8000)
    ]
    names = make_df(spark, "item bigint, name string", rows)
    names = names.selectExpr("*", "0 AS scope", "length(name) AS length")
    joined = join_by_edit_pattern(
        names.filter("item < 4000"), names.filter("item >= 4000"), 7, 3, False
    )
    key_counts = joined.groupBy("pattern").count()
    n_pairs, max_pairs_per_key = key_counts.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert n_pairs < 4000 * 4000 / 8 and max_pairs_per_key < n_pairs / 100


def test_fuzzy_match_counts_all_ties_for_short_and_repetitive_names(spark):
    rng = Random(5)

    def generate_row() -> tuple[int, str]:
        name = "".join(rng.choices("ABCDEF", k=rng.choice([1, 2, 3, 3, 4, 5, 7, 8])))
        return rng.randrange(40), name * rng.choice([1, 1, 1, 5])

    school_rows, search_rows = ([generate_row() for _ in range(n)] for n in (200, 400))
    expected = []
    for search_id, (municipality, name) in enumerate(search_rows):
        distances = {
            code: levenshtein(name, n)
            for code, (m, n) in enumerate(school_rows)
            if m == municipality
        }
        tied = [
            code
            for code, distance in distances.items()
            if distance == min(3, *distances.values())
        ]
        best_match = min(tied, default=None)
        expected.append((search_id, best_match, distances.get(best_match), len(tied)))

    census = (
        dict(co_entidade=n, co_municipio=m, no_entidade=s)
        for n, (m, s) in enumerate(school_rows)
    )
    searches = (
        dict(search_id=n, co_municipio=m, wanted_name=s)
        for n, (m, s) in enumerate(search_rows)
    )
    result = fuzzy_match_names(
        table(spark, "name_searches", searches), schools(spark, *census), 2025
    )
    assert_same_rows(result, expected)


def test_word_overlap_ranking_matches_brute_force(spark):
    rows = [
        (scope, item, sorted(set(name.split())))
        for scope, item, name in generate_scoped_names(seed=2, longest=11)
    ]
    queries = rows[::3]
    documents = [*rows[1::3], *rows[2::3], (0, -1, [])]
    doc_freqs = Counter(word for _, _, words in documents for word in words)
    factors = {"SAO": 0.0, "AB": 0.25}
    weights = {
        w: math.log(len(documents) / n) * factors.get(w, 1)
        for w, n in doc_freqs.items()
    }
    expected = []
    for scope, query, query_words in queries:
        hits = [
            (query, item, len(shared), sum(map(weights.get, shared)))
            for doc_scope, item, words in documents
            if doc_scope == scope and (shared := set(query_words) & set(words))
        ]
        hits.sort(key=lambda hit: (-round(hit[3], 6), hit[1]))
        expected += [(*hit, rank) for rank, hit in enumerate(hits[:3], 1)]

    result = rank_by_word_overlap(
        make_df(spark, "scope int, query bigint, words array<string>", queries),
        make_df(spark, "scope int, item bigint, words array<string>", documents),
        k=3,
        discounts=make_df(spark, "word string, factor double", factors.items()),
        few_items=40,
    )
    assert_same_rows(result, expected)
