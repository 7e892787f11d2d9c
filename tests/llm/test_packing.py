import os
import random
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lousa.llm import bins, packing, tokens
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def best_fit(lengths, capacity):
    return bins.merge_best_fit(
        [[item] for item in range(len(lengths))], lengths, capacity
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    symbols = [*"aAsSéÉßµªÿ'.,;!? \n\t\xa0\x1c09́̈́Σİ日", "'ll", "<|endoftext|>", "the"]
    random_texts = ["".join(rng.choices(symbols, k=60)) for _ in range(300)]
    rows = [
        *enumerate([*random_texts, "".join(map(chr, range(1, 600)))]),
        *corpus.make_edge_case_rows(),
    ]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 32)):
            piece_tokens = np.array(ids[start : start + 32], "<u4")
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert_same_rows(
        tokens.tokenize_and_split(
            corpus.make_documents_df(spark, rows), tokenizer_path, 1, 32
        ),
        expected,
    )
    empty_text_pieces = tokens.tokenize_and_split(
        corpus.make_documents_df(spark, [(1, None), (2, "")]), tokenizer_path, 1, 32
    )
    assert_same_rows(empty_text_pieces.select("doc_id", "length"), [(1, 1), (2, 1)])


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    initial = best_fit(lengths, 10)
    assert (len(initial), len(bins.improve_packing(initial, lengths, 10))) == (3, 2)


@given(st.lists(st.integers(1, 50), max_size=40))
def test_local_search_stops_at_lower_bound_or_local_optimum(lengths):
    initial = best_fit(lengths, 50)
    improved = bins.improve_packing(initial, lengths, 50)
    bin_contents = [[lengths[item] for item in items] for items in improved]
    assert sorted(item for items in improved for item in items) == list(
        range(len(lengths))
    )
    assert len(improved) <= len(initial) and all(
        0 < sum(sizes) <= 50 for sizes in bin_contents
    )
    if len(improved) == -(-sum(lengths) // 50):
        return
    for fuller, emptier in permutations(bin_contents, 2):
        for n_out, n_in in [(0, 1), (1, 1), (2, 1), (1, 2)] * (
            sum(fuller) >= sum(emptier)
        ):
            for swapped_out in combinations(fuller, n_out):
                for swapped_in in combinations(emptier, n_in):
                    assert (
                        not 0 < sum(swapped_in) - sum(swapped_out) <= 50 - sum(fuller)
                    )


def test_sharded_packing_is_near_optimal(spark, like_a_cluster):
    pieces = spark.range(3000).selectExpr(
        "id % 1000 doc_id", "1 + pmod(hash(doc_id), 60) length"
    )
    packed = packing.pack(
        corpus.with_conflicting_columns(pieces), 100, shard_pieces=300
    )
    corpus.assert_preserves_columns(packed, "sequence_id", "offset")
    assert_same_rows(packed.select("doc_id", "length"), pieces)
    sequences = defaultdict(list)
    for row in packed.orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= 100
    assert len(sequences) <= pieces.groupBy().sum("length").first()[0] / 100 + 2


def test_assembled_sequences_contain_every_piece_at_its_offset(spark):
    rows = [(n, 1 + n % 7, bytes([n]) * 4 * (1 + n % 7)) for n in range(40)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, length bigint, ids binary")
    unpacked = [
        (doc_id, length, bytes(sequence.ids[4 * offset : 4 * (offset + length)]))
        for sequence in packing.assemble_sequences(packing.pack(pieces, 16)).collect()
        for doc_id, offset, length in sequence.pieces
    ]
    assert_same_rows(unpacked, rows)


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 10"):
        packing.pack(spark.sql("SELECT explode(array(5, 11, NULL)) AS length"), 10)
