import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lousa.llm import passage_dedup
from lousa.llm.batches import per_shard
from lousa.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from lousa.operators.joins import lookup
from tests.llm import corpus
from tests.support.compare import assert_same_rows

repetitive_texts = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"\0", b"ab", b"\xffab\0", b"abc" * 30]),
        st.integers(1, 90),
    ),
    min_size=1,
    max_size=5,
).map(lambda runs: b"".join(unit * n for unit, n in runs)[:1500])


def reference_passage_dedup(rows, min_bytes: int) -> list[tuple]:
    def sliding_windows(text: bytes) -> list[bytes]:
        return [
            text[start : start + min_bytes]
            for start in range(len(text) - min_bytes + 1)
        ]

    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(window for text in texts for window in sliding_windows(text))
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text)):
            if counts[window] > 1:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(repetitive_texts, st.sampled_from([40, 10_000]))
def test_concatenated_buckets_equal_suffix_array(text, bucket_size):
    buckets = SuffixSorter(text).sorted_buckets(np.arange(len(text)), bucket_size)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


def test_bucket_size_is_bounded_when_all_suffixes_share_a_prefix():
    buckets = list(
        SuffixSorter(b"a" * 100_000).sorted_buckets(np.arange(100_000), 5000)
    )
    assert max(map(len, buckets)) < 10_000
    assert np.array_equal(np.concatenate(buckets), np.arange(100_000)[::-1])


@pytest.mark.parametrize("min_bytes", [12, 400])
def test_passage_dedup_matches_brute_force(spark, like_a_cluster, min_bytes):
    rng = random.Random(0)
    passage = corpus.generate_text(0, 200).replace("e", "é")
    excerpts = [
        passage[rng.randrange(700) : rng.randrange(700, 1400)] for _ in range(9)
    ]
    ascii_text = corpus.generate_text(1, 200)
    texts = [
        *(f"<{ascii_text[: min_bytes - 1]}>", f"[{ascii_text[: min_bytes - 1]}]"),
        *(f"<{ascii_text[-min_bytes:]}", f"{ascii_text[-min_bytes:]}]"),
        *(
            ascii_text[500 : 500 + min_bytes // 2],
            ascii_text[500 + min_bytes // 2 : 500 + min_bytes],
        ),
        ascii_text[500 : 500 + min_bytes],
        *(
            "z" * min_bytes,
            "y" * (min_bytes + 1),
            ("1234567" * 99)[: min_bytes + 7],
            "-=" * 20_000,
        ),
        f"{corpus.generate_text(2, 70)} twice {corpus.generate_text(2, 70)}",
        *("".join(rng.choices("01", k=60)) for _ in range(20)),
        *(f"{n} {excerpt} {n}" for n, excerpt in enumerate(excerpts)),
    ]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    input_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    result = passage_dedup.remove_duplicate_passages(
        input_df, min_bytes, shard_bytes=100_000
    )
    corpus.assert_preserves_columns(result, "spans", "kept")
    assert_same_rows(
        result.select("doc_id", "spans", "kept"),
        reference_passage_dedup(rows, min_bytes),
    )


def test_passage_repeated_in_many_contexts_does_not_skew_shards(spark, monkeypatch):
    anchor_counts = []

    def per_shard_spy(segments, *args):
        anchor_counts.extend(
            row["count"] for row in segments.groupBy("anchor").count().collect()
        )
        return per_shard(segments, *args)

    monkeypatch.setattr(passage_dedup, "per_shard", per_shard_spy)
    passage = corpus.generate_text(0, 8)
    rows = [
        (
            n,
            f"{corpus.generate_text(n, 9)} {passage} {corpus.generate_text(n + 999, 9)}",
        )
        for n in range(1, 400)
    ]
    result = passage_dedup.remove_duplicate_passages(
        corpus.make_documents_df(spark, rows), 50, 8000
    )
    assert_same_rows(
        result.select("doc_id", "spans", "kept"), reference_passage_dedup(rows, 50)
    )
    assert max(anchor_counts) <= 40


def test_periodic_text_does_not_produce_one_row_per_repetition(spark, monkeypatch):
    join_row_counts = []

    def lookup_spy(*args):
        joined = lookup(*args)
        if args[2] == ["digest"]:
            join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(passage_dedup, "lookup", lookup_spy)
    # The periodic texts are synthetic. The last contains only one window of the repeated phrase.
    phrase = "round and round. "
    rows = [
        (n, f"{corpus.generate_text(n, 9)} {phrase * (200 + n)}") for n in range(30)
    ]
    rows.append((30, f"<{(phrase * 4)[3:53]}>"))
    result = passage_dedup.remove_duplicate_passages(
        corpus.make_documents_df(spark, rows), 50, 40_000
    )
    assert_same_rows(
        result.select("doc_id", "spans", "kept"), reference_passage_dedup(rows, 50)
    )
    assert 0 < sum(join_row_counts) < 2 * len(phrase) * len(rows)
