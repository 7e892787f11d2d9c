import random
from collections import defaultdict

import pytest

from lousa.llm import line_dedup
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def make_test_rows() -> list[tuple]:
    rng = random.Random(0)
    common_lines = ["Menu", " menu\r", "MENU\t", "É", "é", "", " ", "\xa0menu", "ab"]

    def generate_line() -> str:
        is_common = rng.random() < 0.3
        return (
            rng.choice(common_lines)
            if is_common
            else corpus.generate_text(rng.randrange(400), 3)
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(1, 12))))
        for n in range(80)
    ]
    return [
        *rows,
        (80, "only here\n" * 5000),
        (None, "ab\nab"),
        *corpus.make_edge_case_rows(),
    ]


def reference_line_dedup(
    rows, min_documents: int, keep_first: bool, min_key_length: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return corpus.ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    locations_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line_no, line in enumerate((text or "").split("\n")):
            locations_by_key[normalize(line)].add(
                (-1 if doc_id is None else doc_id, text or "", line_no)
            )
    first_locations = {
        key: min(locations)
        for key, locations in locations_by_key.items()
        if len(key) >= min_key_length
        and len({loc[:2] for loc in locations}) >= min_documents
    }
    cleaned = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        sort_id = -1 if doc_id is None else doc_id
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if normalize(line) not in first_locations
            or (
                keep_first
                and first_locations[normalize(line)] == (sort_id, text, line_no)
            )
        ]
        cleaned.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return cleaned


@pytest.mark.parametrize(
    "rule", [(2, True, 1), (3, False, 2)], ids=["first stays", "all go"]
)
@pytest.mark.parametrize(
    "room", [(10**6, 1000), (1, 0)], ids=["room to broadcast", "no room"]
)
def test_line_dedup_matches_reference_with_and_without_broadcast(
    spark, like_a_cluster, rule, room
):
    rows = make_test_rows()
    input_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    result = line_dedup.drop_duplicate_lines(input_df, *rule, *room)
    corpus.assert_preserves_columns(result, "n_lines")
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows, *rule),
    )


def test_prefilter_finds_duplicates_within_and_across_partitions_with_few_false_positives(
    spark,
):
    digest_expr = "CASE WHEN id % 1000 = 0 THEN id % 300000 WHEN id % 1000 = 2 THEN id - 1 ELSE id END"
    lines = spark.range(0, 600_000, numPartitions=4).selectExpr(
        "id", f"{digest_expr} AS digest"
    )
    candidates = line_dedup.find_duplicate_candidates(lines)
    n_duplicates, n_candidates = candidates.selectExpr(
        "count_if(id % 1000 < 3)", "count(*)"
    ).first()
    assert n_duplicates == 1800 and n_candidates < 12_000
