"""Deduplicate lines across documents to remove boilerplate such as menus and footers.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. Most keys are unique,
and two Bloom filters keep them out of the shuffle. One tracks bits set at least once, the other
bits set at least twice. Each task builds both for its own lines, the partial filters are merged,
and only lines whose bits are all in the seen-twice filter are counted exactly, by the SHA-256 of
their key. The filters have no false negatives, so their size affects only performance.

If the confirmed duplicate keys are few enough to broadcast, texts are cleaned without a shuffle.
Otherwise, each document is joined with its duplicate line numbers.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.llm.batches import chunks, rowwise_arrow_udf, find_run_starts
from lousa.llm.documents import DOCUMENT_KEY, document_key, unnest_rows, utf8, nest_rows
from lousa.llm.staging import staging, materialize
from lousa.operators.joins import lookup

MAX_FILTER_BYTES = 128 * 1024 * 1024
MAX_BROADCAST_KEYS = 500_000

_BITS_PER_LINE = 32
_N_PROBES = 2
# Filters are merged in segments, each by a single task, so they can scale to any size.
_SEGMENT_BITS = 1 << 23
# The seen-twice filter is sparse, so it is OR-folded by at least this factor before broadcasting.
_MIN_FOLD = 8
_CHUNK_BYTES = 16 * 1024 * 1024


def drop_duplicate_lines(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_key_length: int = 1,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Remove lines from ``text`` whose key appears in at least ``min_documents`` documents.

    With ``keep_first``, the first occurrence in the document with the smallest ``doc_id`` is kept
    (nulls first). Lines with keys shorter than ``min_key_length`` code points are always kept. Adds
    ``n_lines``, the line count before deduplication, and ``n_dropped``.

    Text is split on LF. Null or empty text counts as one empty line and is returned as an empty
    string. Rows with the same id and text count as one document and get the same result.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least 2 documents")
    with staging(documents.sparkSession, "repeated-lines") as stage:
        lines = stage(_line_digests(documents, min_key_length))
        candidates = stage(find_duplicate_candidates(lines, max_filter_bytes))
        occurrence_to_keep = F.when(
            F.lit(keep_first), F.min(F.struct(*DOCUMENT_KEY, "line_no"))
        )
        duplicate_keys = stage(
            candidates.groupBy("digest", *DOCUMENT_KEY)
            .agg(F.min("line_no").alias("line_no"))
            .groupBy("digest")
            .agg(F.count("*").alias("n_documents"), occurrence_to_keep.alias("spared"))
            .filter(F.col("n_documents") >= min_documents)
            .select("digest", "spared")
        )
        if duplicate_keys.count() <= max_broadcast_keys:
            marked = _mark_by_broadcast(documents, duplicate_keys, min_key_length)
        else:
            marked = _mark_by_shuffle_join(documents, duplicate_keys, candidates)

    retained_indices_sql = (
        "array_except(sequence(0, size(lines) - 1), nvl(dropped, array()))"
    )
    return unnest_rows(
        marked.withColumn("lines", F.split(F.coalesce("row.text", F.lit("")), "\n")),
        text=F.array_join(
            F.expr(f"transform({retained_indices_sql}, line_no -> lines[line_no])"),
            "\n",
        ),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.zeroifnull(F.array_size("dropped")).cast("bigint"),
    )


def find_duplicate_candidates(
    lines: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return all rows of a materialized table with a duplicate ``digest``, plus some false positives.

    The broadcast filter uses half a byte per row, up to ``max_filter_bytes``. Beyond that it is
    folded further, which raises the false positive rate.
    """
    n_segments = min(
        1 + lines.count() * _BITS_PER_LINE // _SEGMENT_BITS, max_filter_bytes
    )
    max_folded_bits = 8 << int(math.log2(max_filter_bytes / n_segments))
    n_folded_bits = min(max_folded_bits, _SEGMENT_BITS // _MIN_FOLD)
    probes = [
        F.pmod(F.xxhash64(F.lit(n), "digest"), F.lit(n_segments * _SEGMENT_BITS)).alias(
            f"bit_{n}"
        )
        for n in range(_N_PROBES)
    ]
    seen_twice = np.zeros((n_segments, n_folded_bits // 8), np.uint8)
    for segment, bits in _merge_filters(
        _build_partial_filters(lines.select(*probes)), n_folded_bits
    ).collect():
        seen_twice[segment] = np.frombuffer(bits, np.uint8)
    broadcast_filter = lines.sparkSession.sparkContext.broadcast(seen_twice)

    @F.arrow_udf("boolean")
    def is_seen_twice(*bit_indices: pa.Array) -> pa.Array:
        segment, offset = np.divmod(np.stack(bit_indices), _SEGMENT_BITS)
        byte, bit = np.divmod(offset % n_folded_bits, 8)
        return pa.array((broadcast_filter.value[segment, byte] >> bit & 1).all(axis=0))

    return lines.filter(is_seen_twice(*probes))


def _mark_by_broadcast(
    documents: DataFrame, duplicate_keys: DataFrame, min_key_length: int
) -> DataFrame:
    """Return each ``row`` with its ``dropped`` line numbers, using a broadcast key lookup."""
    retained_by_digest = {
        digest: location and tuple(location)
        for digest, location in duplicate_keys.collect()
    }
    broadcast_keys = documents.sparkSession.sparkContext.broadcast(retained_by_digest)

    def find_lines_to_drop(text: bytes, *doc_key: int | None) -> list[int]:
        return [
            line_no
            for line_no, digest in _hash_lines(min_key_length, text)
            if digest in broadcast_keys.value
            and broadcast_keys.value[digest] != (*doc_key, line_no)
        ]

    lines_to_drop = rowwise_arrow_udf(find_lines_to_drop, "array<int>")(
        utf8("text"), *document_key()
    )
    return nest_rows(documents, lines_to_drop.alias("dropped"))


def _mark_by_shuffle_join(
    documents: DataFrame, duplicate_keys: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Like ``_mark_by_broadcast``, but shuffles the texts to support any number of keys."""
    lines_to_drop = (
        lookup(candidates, duplicate_keys, ["digest"])
        .filter(~F.struct(*DOCUMENT_KEY, "line_no").eqNullSafe(F.col("spared")))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    rows = nest_rows(documents, *document_key())
    return lookup(
        rows, materialize(lines_to_drop, "dropped-lines"), DOCUMENT_KEY, "left"
    )


def _hash_lines(min_key_length: int, text: bytes) -> list[tuple[int, bytes]]:
    return [
        (line_no, hashlib.sha256(key).digest())
        for line_no, key in enumerate(map(bytes.strip, text.lower().split(b"\n")))
        if len(key.decode(errors="replace")) >= min_key_length
    ]


def _line_digests(documents: DataFrame, min_key_length: int) -> DataFrame:
    hash_lines = partial(_hash_lines, min_key_length)
    digests = rowwise_arrow_udf(
        hash_lines, "array<struct<line_no: int, digest: binary>>"
    )(utf8("text"))
    return documents.select(*document_key(), digests.alias("lines")).select(
        *DOCUMENT_KEY, F.inline("lines")
    )


def _build_partial_filters(probes: DataFrame) -> DataFrame:
    """Build both Bloom filters for each chunk of lines, as lists of set-bit offsets per ``segment``."""

    def build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            bit_indices, counts = np.unique(
                np.concatenate(chunk.columns), return_counts=True
            )
            segments, offsets = np.divmod(bit_indices, _SEGMENT_BITS)
            starts = find_run_starts(segments)
            segment_offsets = np.split(offsets.astype("<u4"), starts[1:])
            duplicate_masks = np.split(counts > 1, starts[1:])
            yield pa.record_batch(
                {
                    "segment": segments[starts],
                    "once": [part.tobytes() for part in segment_offsets],
                    "twice": [
                        part[mask].tobytes()
                        for part, mask in zip(segment_offsets, duplicate_masks)
                    ],
                }
            )

    return probes.mapInArrow(build_filters, "segment bigint, once binary, twice binary")


def _merge_filters(filters: DataFrame, n_folded_bits: int) -> DataFrame:
    """Merge partial filters into seen-twice ``bits`` per ``segment``, folded to ``n_folded_bits``."""

    def merge_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, _SEGMENT_BITS), bool)
        for batch in batches:
            for parts in zip(batch["once"], batch["twice"]):
                once_offsets, twice_offsets = (
                    np.frombuffer(part.as_buffer(), "<u4") for part in parts
                )
                seen_twice[twice_offsets] = True
                seen_twice[once_offsets[seen_once[once_offsets]]] = True
                seen_once[once_offsets] = True
        folded = np.packbits(
            seen_twice.reshape(-1, n_folded_bits).any(axis=0), bitorder="little"
        )
        yield pa.record_batch({"segment": [key[0].as_py()], "bits": [folded.tobytes()]})

    return filters.groupBy("segment").applyInArrow(
        merge_segment, "segment bigint, bits binary"
    )
