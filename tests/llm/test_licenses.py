import random
import re

import pytest

from lousa.llm import licenses
from lousa.llm.licenses import LicenseNotice
from tests.llm import corpus


def edit_distance(left: str, right: str) -> int:
    prev_costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        costs = [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (a != b),
                )
            )
        prev_costs = costs
    return prev_costs[-1]


def scan_notices(spark, texts, *notices) -> list[list]:
    scanned = licenses.scan_licenses(
        corpus.make_documents_df(spark, enumerate(texts)), *notices
    )
    return [row.notices for row in scanned.orderBy("doc_id").collect()]


def test_span_offsets_refer_to_original_text(spark):
    # The misspellings are synthetic test data.
    text = "Ünïcode 😀 first.\nThe MIT\n  License, the Apahe-Licence; summit license, mit licensees"
    (matches,) = scan_notices(spark, [text])
    assert [
        (m.label, m.first_word, text[m.start : m.end], m.edits) for m in matches
    ] == [
        ("mit", 4, "MIT\n  License", 0),
        ("apache", 7, "Apahe-Licence", 2),
    ]
    assert [m.score for m in matches] == [1, 1 - 2 / 14]


def test_keeps_all_exact_matches_and_drops_overlapping_fuzzy_matches(spark):
    texts = [
        "GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0",
        "mit license " * 3,
    ]
    assert [[m.label for m in matches] for matches in scan_notices(spark, texts)] == [
        ["lgpl", "gpl"],
        ["cc-by-nc"],
        ["mit"] * 3,
    ]


def test_closest_match_agrees_with_brute_force(spark):
    phrase = "general public license"
    rng = random.Random(0)

    def corrupt_phrase() -> str:
        text = phrase
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *"el x"]) + text[pos + rng.randrange(2) :]
            )
        return (
            rng.choice(["", "a ", "the "]) + text + rng.choice(["", " e", " version"])
        )

    def min_edit_distance(words: list[str]) -> int | None:
        spans = (" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b))
        return min(
            (n for span in spans if (n := edit_distance(span, phrase)) <= 3),
            default=None,
        )

    texts = [corrupt_phrase() for _ in range(600)]
    for text, matches in zip(
        texts, scan_notices(spark, texts, [LicenseNotice("gpl", phrase, 3)])
    ):
        assert min((m.edits for m in matches), default=None) == min_edit_distance(
            text.split()
        ), text
        for m in matches:
            assert (
                edit_distance(" ".join(text[m.start : m.end].split()), phrase)
                == m.edits
            )


def test_edge_case_rows_have_word_counts_and_no_notices(spark):
    input_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )
    result = licenses.scan_licenses(input_df)
    corpus.assert_preserves_columns(result, "notices")
    for row in result.collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(row.text)
        )
        assert (row.n_words, row.notices) == (len(words), [])


def test_rejects_notice_too_short_for_max_edits(spark):
    with pytest.raises(ValueError, match="cannot take 3 edits"):
        scan_notices(spark, [], [LicenseNotice("mit", "MIT", 3)])
