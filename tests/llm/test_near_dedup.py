import random
import re
from itertools import combinations

import numpy as np
import pytest

from lousa.llm import near_dedup, set_join
from lousa.llm.minhash import CirculantMinHash
from lousa.llm.near_dedup import SimilarityConfig
from tests.llm import corpus
from tests.support.compare import assert_same_rows

SETS_SCHEMA = "node bigint, group bigint, shingles array<bigint>"


def make_test_rows() -> list[tuple]:
    """Build near-duplicate clusters, a chain, a common passage, and pairs at the threshold."""
    rng = random.Random(0)

    def apply_random_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice("ab")
        return " ".join(words)

    chain_words = corpus.generate_text(50, 400).split()
    threshold_words = corpus.generate_text(51, 11).split()
    texts = [
        *(
            apply_random_edits(corpus.generate_text(n % 3, 40), rng.randrange(5))
            for n in range(200)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 300, 5)),
        *(
            f"{corpus.generate_text(52, 40)} {corpus.generate_text(100 + n, 2 + n % 25)}"
            for n in range(120)
        ),
        *(" ".join(threshold_words[:n_words]) for n_words in (11, 9, 7)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0].upper()), *corpus.make_edge_case_rows()]


def reference_shingles(text: str | None, n: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", corpus.ascii_lower(text))
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n, 0) + 1)
    } - {()}


def is_similar(a: set, b: set) -> bool:
    n_shared = len(a & b)
    return n_shared > 0 and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)


def reference_groups(sets: list[set]) -> list[int]:
    groups = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if groups[a] != groups[b] and is_similar(sets[a], sets[b]):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    return groups


@pytest.mark.parametrize(
    "bands", [(48, 6), (12, 1)], ids=["default bands", "crowded buckets"]
)
def test_near_duplicate_groups_match_brute_force(spark, settings, bands):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = make_test_rows()
    sets = [reference_shingles(text, 2) for _, text in rows]
    groups = reference_groups(sets)
    expected = []
    for (doc_id, _), shingles, group in zip(rows, sets, groups):
        ids = {row[0] for row, row_group in zip(rows, groups) if row_group == group}
        min_id = min(ids - {None}, default=None)
        expected.append((doc_id, len(shingles), min_id, doc_id == min_id))
    result = near_dedup.find_near_duplicates(
        corpus.make_documents_df(spark, rows), SimilarityConfig(2, 80, *bands)
    )
    assert_same_rows(result, expected)


def test_keeps_one_unmodified_row_per_group(spark):
    rows = make_test_rows()
    groups = reference_groups([reference_shingles(text, 5) for _, text in rows])
    representatives = {}
    for row, group in sorted(
        zip(rows, groups), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        representatives.setdefault(group, row)
    deduped = near_dedup.drop_near_duplicates(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    )
    corpus.assert_preserves_columns(deduped)
    assert_same_rows(deduped.select("doc_id", "text"), representatives.values())


def test_minhash_collision_rate_matches_jaccard_similarity():
    minhash = CirculantMinHash(48, 6)
    rng = np.random.default_rng(0)
    hash_match_rates, band_match_rates = [], []
    for _ in range(300):
        shingles = rng.integers(1 << 64, size=500, dtype=np.uint64)
        a, b = shingles[:450], shingles[50:]
        hash_match_rates.append((minhash.signature(a) == minhash.signature(b)).mean())
        band_match_rates.append((minhash.bands(a) == minhash.bands(b)).mean())
    assert np.mean(hash_match_rates) == pytest.approx(0.8, abs=0.01)
    assert (
        np.mean(band_match_rates) == pytest.approx(0.8**6, abs=0.02)
        and min(band_match_rates) > 0
    )
    assert SimilarityConfig().miss_chance() < 1e-6


def test_set_join_finds_all_similar_pairs_and_ignores_common_passage(
    spark, like_a_cluster
):
    rng = random.Random(0)
    dense_sets = [set(rng.sample(range(14), rng.randint(5, 12))) for _ in range(120)]
    boilerplate_sets = [
        {*range(100, 160), *range(1000 * n, 1000 * n + 10)} for n in range(1, 500)
    ]
    rows = [
        (node, node % 5, list(shingles))
        for node, shingles in enumerate(dense_sets + boilerplate_sets)
    ]
    sets = set_join.filter_by_overlap_bound(
        spark.createDataFrame(rows, SETS_SCHEMA), 80
    )
    result = set_join.pairs_across_groups(set_join.compute_prefixes(sets, 80), 80)
    pairs = {frozenset(pair) for pair in result.collect()}
    expected = {
        frozenset((a, b))
        for a, b in combinations(range(len(dense_sets)), 2)
        if a % 5 != b % 5 and is_similar(dense_sets[a], dense_sets[b])
    }
    assert len(expected) > 50 and expected <= pairs
    assert all(a % 5 != b % 5 and max(a, b) < len(dense_sets) for a, b in pairs)


def test_singleton_pairs_only_with_least_edited_group_member(spark):
    group_rows = [
        (n, 0, [*range(n, 100), *range(1000 * n, 1001 * n)]) for n in range(9)
    ]
    sets = spark.createDataFrame([*group_rows, (99, 99, list(range(110)))], SETS_SCHEMA)
    assert_same_rows(
        set_join.pairs_with_hubs(set_join.compute_prefixes(sets, 80), 80), [(99, 0)]
    )
