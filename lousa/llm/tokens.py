"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lousa.llm.batches import chunks, concat_ranges, values

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_BYTES = 32 * 1024 * 1024

# Preprocessing steps that identify a word-level tokenizer, whose tokens never span whitespace.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The steps above map each of these letters independently and never split a run of them.
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). Only a document's last piece may be shorter. A null
    or empty text produces only the EOS token. Input rows are not deduplicated.

    ``tokenizer_file`` is any JSON file of the ``tokenizers`` library and is only needed on the
    driver. With a word-level tokenizer, each distinct word in a chunk of documents is tokenized
    once, which produces the same ids several times faster.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode = (
        _encode_by_word if _is_word_level(json.loads(tokenizer_json)) else _encode_whole
    )
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for chunk in chunks(batches, _CHUNK_BYTES):
            tokenizer = tokenizer or _load_tokenizer(broadcast_json.value)
            for doc_ids, ids in zip(
                chunk["doc_id"].chunks, encode(tokenizer, chunk["text"])
            ):
                yield _build_piece_batch(doc_ids, ids, eos_id, max_length)

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return documents.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def _is_word_level(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and all(
            token["content"].startswith("<") and len(token["content"].split()) == 1
            for token in config["added_tokens"]
        )
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> Iterator[pa.LargeListArray]:
    """Yield the token ids of each text, as one list array per chunk of ``texts``."""
    for chunk in texts.chunks:
        yield _to_list_array(
            tokenizer.encode(t, add_special_tokens=False).ids for t in values(chunk)
        )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> Iterator[pa.LargeListArray]:
    """Like ``_encode_whole``, but first deduplicate words, then their stems and punctuation."""
    words, word_indices = _dictionary_encode_words(texts)
    separated = pc.replace_substring_regex(
        words, rf"^([{_LATIN1_LETTERS}]+)([.,;:!?])", r"\1 \2"
    )
    units, (unit_indices,) = _dictionary_encode_words(pa.chunked_array([separated]))
    word_token_ids = _expand_to_token_ids(
        unit_indices, _to_list_array(_encode_units(tokenizer, units))
    )
    return (_expand_to_token_ids(chunk, word_token_ids) for chunk in word_indices)


def _encode_units(tokenizer: Tokenizer, units: pa.Array) -> Iterator[list[int]]:
    """Yield token ids for whitespace-free strings. Plain Latin-1 words go directly to the model."""
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): split(normalize(letter))[0][0] for letter in _LATIN1_LETTERS
    }
    model_tokenize = tokenizer.model.tokenize
    is_latin1_word = pc.match_substring_regex(units, f"^[{_LATIN1_LETTERS}]+$")
    for unit, use_fast_path in zip(values(units), values(is_latin1_word)):
        if use_fast_path:
            yield [
                token.id for token in model_tokenize(unit.translate(translation_table))
            ]
        else:
            yield tokenizer.encode(unit, add_special_tokens=False).ids


def _dictionary_encode_words(
    texts: pa.ChunkedArray,
) -> tuple[pa.Array, list[pa.ListArray]]:
    """Split on whitespace and return the distinct words and each text's dictionary indices."""
    split = pc.ascii_split_whitespace(texts)
    encoded = pc.list_flatten(split).dictionary_encode()
    return encoded.chunk(0).dictionary, [
        pa.ListArray.from_arrays(word_lists.offsets, encoded_chunk.indices)
        for word_lists, encoded_chunk in zip(split.chunks, encoded.chunks, strict=True)
    ]


def _expand_to_token_ids(
    indices: pa.ListArray, ids: pa.LargeListArray
) -> pa.LargeListArray:
    """Replace every dictionary index in each list with its token ids from ``ids``."""
    gathered = ids.take(indices.flatten())
    return pa.LargeListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    lengths = [0]

    def record_length(ids: list[int]) -> list[int]:
        lengths.append(len(ids))
        return ids

    ids = np.fromiter(chain.from_iterable(map(record_length, id_lists)), TOKEN_ID_DTYPE)
    return pa.LargeListArray.from_arrays(np.cumsum(lengths), ids)


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.LargeListArray, eos_id: int, max_length: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_id)
    n_ids = np.diff(offsets) + 1
    n_pieces = -(-n_ids // max_length)
    doc_index = np.repeat(np.arange(len(n_ids)), n_pieces)
    piece = concat_ranges(0, n_pieces)
    length = np.minimum(n_ids[doc_index] - piece * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece.astype(np.int32),
            "start": piece * max_length,
            "length": length,
            "ids": [
                part.tobytes() for part in np.split(ids_with_eos, length.cumsum()[:-1])
            ],
        }
    )
