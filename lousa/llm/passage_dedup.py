"""Exact substring deduplication: remove repeated passages from a corpus using suffix arrays.

A *window* is a ``min_bytes``-byte substring of a text. Identical windows are adjacent in a suffix
array, so they can be detected as long as they land in the same shard. Windows are therefore
partitioned by their *anchor* (minimizer): the smallest hash among their substrings of a fixed
shorter length. Consecutive windows usually share an anchor and are shuffled as one *segment*.

1. Segments with a unique anchor cannot contain a duplicate and are filtered out before the shuffle.
2. Segments with a skewed anchor that would overload a shard are split again using longer anchors.
3. Segments are deduplicated, and each shard sorts its windows blockwise (see ``suffix_array``).

Periodic text produces the same few segments many times. These are deduplicated on extraction, so
the row count does not grow with the length of the repetition.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.llm.batches import (
    rowwise_arrow_udf,
    per_shard,
    concat_ranges,
    find_run_starts,
    values,
)
from lousa.llm.documents import DOCUMENT_KEY, document_key, unnest_rows, utf8, nest_rows
from lousa.llm.staging import Stage, staging, materialize
from lousa.llm.suffix_array import SuffixSorter
from lousa.operators.joins import lookup

SHARD_BYTES = 4 * 1024 * 1024

_SEGMENT_BOUNDS_SCHEMA = "start array<bigint>, size array<bigint>, anchor array<bigint>, recurs array<boolean>"
_SEGMENTS_TYPE = (
    "array<struct<offset: bigint, size: bigint, anchor: bigint, bytes: binary>>"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_WINDOWS_PER_BATCH = 16_384
_ANCHORS_PER_SHARD = 4
_REFINEMENT_FACTOR = 4
# Fibonacci hashing: 2**64 / golden ratio, an odd factor that mixes every bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_passages(
    documents: DataFrame, min_bytes: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a window that also occurs at another position, in any row.

    All occurrences are removed, including overlapping ones, and duplicates are detected on the
    original input. Adds ``spans``, the maximal removed ranges ``[start, end)``, and ``kept``, the
    remaining bytes. ``kept`` is binary because a span may end inside a multi-byte character.

    Text is encoded as UTF-8 and null is treated as empty. Every window of a duplicate row counts
    as a duplicate.
    """
    if min_bytes < 1:
        raise ValueError("a passage has at least one byte")
    with staging(documents.sparkSession, "repeated-passages") as stage:
        anchor_bytes = 1 + min_bytes // 2
        segments = stage(
            _find_candidate_segments(documents, min_bytes, anchor_bytes, stage)
        )
        segments = _split_skewed_anchors(
            segments, min_bytes, anchor_bytes, shard_bytes, stage
        )
        segments, known_repeats = _separate_known_repeats(segments)
        distinct_segments = stage(
            segments.groupBy("anchor", "digest", "bytes").agg(
                F.count("*").alias("n_copies")
            )
        )
        (n_bytes,) = distinct_segments.agg(
            F.zeroifnull(F.sum(F.length("bytes")))
        ).first()
        find_spans = partial(_find_duplicate_spans, min_bytes)
        schema = "digest binary, first bigint, last bigint"
        repeats = stage(
            per_shard(
                distinct_segments,
                "anchor",
                1 + n_bytes // shard_bytes,
                find_spans,
                schema,
            )
        )
        span_exprs = ("start + first AS start", f"start + last + {min_bytes} AS end")
        duplicate_spans = (
            lookup(
                segments.select(*DOCUMENT_KEY, "start", "digest"), repeats, ["digest"]
            )
            .selectExpr(*DOCUMENT_KEY, *span_exprs)
            .unionByName(
                known_repeats.selectExpr(*DOCUMENT_KEY, "start", "start + size AS end")
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))
        )
        duplicate_spans = materialize(duplicate_spans, "repeated-spans")

    remove_udf = rowwise_arrow_udf(_remove_spans, f"spans {_SPANS_TYPE}, kept binary")
    with_spans = lookup(
        nest_rows(documents, *document_key()), duplicate_spans, DOCUMENT_KEY, "left"
    )
    cleaned = with_spans.withColumn(
        "cut", remove_udf(utf8("row.text"), "found.start", "found.end")
    )
    return unnest_rows(cleaned, spans=F.col("cut.spans"), kept=F.col("cut.kept"))


def _find_candidate_segments(
    documents: DataFrame, min_bytes: int, anchor_bytes: int, stage: Stage
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. The others are never extracted."""
    texts = documents.select(
        *document_key(), F.lit(0).alias("start"), utf8("text").alias("bytes")
    )
    texts = texts.filter(F.length("bytes") >= min_bytes)
    bounds = _with_segment_bounds(texts, min_bytes, anchor_bytes)
    bounds = stage(bounds.select(*DOCUMENT_KEY, F.inline("places")))
    is_repeated = (F.count("*") > 1) | F.bool_or("recurs")
    repeated_anchors = (
        bounds.groupBy("anchor")
        .agg(is_repeated.alias("is_repeated"))
        .filter("is_repeated")
    )
    candidate_bounds = (
        lookup(bounds, repeated_anchors, ["anchor"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "size", "anchor"))).alias(
                "places"
            )
        )
    )
    return _extract_segments(lookup(texts, stage(candidate_bounds), DOCUMENT_KEY))


def _split_skewed_anchors(
    segments: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    shard_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Re-segment the same windows so that no anchor's distinct segments dominate a shard.

    A passage quoted in a million different contexts produces that many segments for one anchor.
    Longer anchors separate them. In the limit, an anchor covers a whole window and all its
    segments are identical.
    """
    parts = []
    while anchor_bytes < min_bytes:
        segments, known_repeats = _separate_known_repeats(segments)
        parts.append(known_repeats)
        sizes = (
            segments.select("anchor", "digest", "size")
            .distinct()
            .groupBy("anchor")
            .sum("size")
        )
        skewed_anchors = sizes.filter(
            F.col("sum(size)") > shard_bytes // _ANCHORS_PER_SHARD
        )
        skewed_anchors = stage(skewed_anchors.select("anchor"))
        if skewed_anchors.isEmpty():
            break
        parts.append(lookup(segments, skewed_anchors, ["anchor"], "left_anti"))
        anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // _REFINEMENT_FACTOR
        refined = _with_segment_bounds(
            lookup(segments, skewed_anchors, ["anchor"]), min_bytes, anchor_bytes
        )
        segments = stage(_extract_segments(refined))
    return reduce(DataFrame.unionByName, parts, segments)


def _with_segment_bounds(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Add a ``places`` column with the segment bounds of each row's ``bytes``."""
    split_udf = rowwise_arrow_udf(
        partial(_split_at_anchors, min_bytes, anchor_bytes), _SEGMENT_BOUNDS_SCHEMA
    )
    bounds = F.arrays_zip("cut.start", "cut.size", "cut.anchor", "cut.recurs")
    return (
        texts.withColumn("cut", split_udf("bytes"))
        .withColumn("places", bounds)
        .drop("cut")
    )


def _extract_segments(texts: DataFrame) -> DataFrame:
    """Extract segments and known repeats from ``bytes`` at the bounds in ``places``.

    The input's ``start`` is the offset of ``bytes`` in the original text.
    """
    deduplicate_udf = rowwise_arrow_udf(_deduplicate_segments, _SEGMENTS_TYPE)
    return (
        texts.withColumn(
            "parts",
            deduplicate_udf("bytes", "places.start", "places.size", "places.anchor"),
        )
        .select(*DOCUMENT_KEY, "start", F.inline("parts"))
        .selectExpr(
            *DOCUMENT_KEY,
            "start + offset AS start",
            "size",
            "anchor",
            "bytes",
            "unhex(sha2(bytes, 256)) AS digest",
        )
    )


def _separate_known_repeats(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into segments that still need suffix sorting and spans known to repeat."""
    return segments.filter("anchor IS NOT NULL"), segments.filter("anchor IS NULL")


def _deduplicate_segments(
    text: bytes, starts: list[int], sizes: list[int], anchors: list[int]
) -> list[tuple]:
    """Return a text's distinct segments and its *known repeats*, matching ``_SEGMENTS_TYPE``.

    A known repeat is a span covered by segments that occur more than once in the text. Its anchor
    and bytes are null. One copy of each such segment is still emitted, so that other texts can
    match its windows.
    """
    segments, first_starts = {}, []
    for start, size, anchor in zip(starts, sizes, anchors):
        segment = text[start : start + size]
        first_starts.append(
            segments.setdefault(segment, (start, size, anchor, segment))[0]
        )
    n_copies, repeats = Counter(first_starts), []
    for start, size, first_start in zip(starts, sizes, first_starts):
        if n_copies[first_start] > 1:
            span_start = (
                repeats.pop()[0] if repeats and start <= repeats[-1][1] else start
            )
            repeats.append((span_start, start + size))
    return [
        *segments.values(),
        *((start, end - start, None, None) for start, end in repeats),
    ]


def _split_at_anchors(
    min_bytes: int, anchor_bytes: int, text: bytes
) -> tuple[np.ndarray, ...]:
    """Compute the ``_SEGMENT_BOUNDS_SCHEMA`` fields for a text with at least one window.

    An anchor ``recurs`` within its segment if it leaves the sliding window but the minimum hash
    stays the same. Only then can the segment contain the same window twice.
    """
    batch_bounds = []
    for offset in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = text[offset : offset + _WINDOWS_PER_BATCH + min_bytes - 1]
        hashes = np.frombuffer(chunk, np.uint8).astype(np.uint64)
        for step in _doubling_steps(anchor_bytes):
            mixed = hashes[:-step] * _HASH_MULTIPLIER
            hashes = (mixed ^ mixed >> 29) + hashes[step:]
        anchors = hashes = hashes * _HASH_MULTIPLIER
        for step in _doubling_steps(min_bytes - anchor_bytes + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        starts = find_run_starts(anchors)
        ends = np.append(starts[1:], len(anchors))
        leaves_window = hashes[: len(anchors)] == anchors
        leaves_window[ends - 1] = False
        recurs = np.logical_or.reduceat(leaves_window, starts)
        sizes = ends - starts + min_bytes - 1
        batch_bounds.append(
            (offset + starts, sizes, anchors[starts].view(np.int64), recurs)
        )
    return tuple(map(np.concatenate, zip(*batch_bounds)))


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the increments that grow a span from 1 to ``length``, at most doubling it each step."""
    current_length = 1
    while current_length < length:
        yield (step := min(current_length, length - current_length))
        current_length += step


def _find_duplicate_spans(min_bytes: int, shard: pa.Table) -> pa.Table:
    """Return the ``first`` and ``last`` offset of each run of duplicate windows, per segment."""
    text = b"".join(values(shard["bytes"]))
    sizes = pc.binary_length(shard["bytes"]).to_numpy()
    starts = sizes.cumsum() - sizes
    n_windows = sizes - min_bytes + 1
    in_duplicate_segment = np.repeat(shard["n_copies"].to_numpy() > 1, sizes)
    windows = np.ndarray(len(text) - min_bytes + 1, f"S{min_bytes}", text, strides=1)
    is_duplicate = np.zeros(len(text), bool)
    order = np.empty(0, np.int64)
    for bucket in SuffixSorter(text).sorted_buckets(concat_ranges(starts, n_windows)):
        order = np.append(order[-1:], bucket)
        run_sizes = np.diff(find_run_starts(windows[order]), append=len(order))
        is_duplicate[order] |= (
            np.repeat(run_sizes > 1, run_sizes) | in_duplicate_segment[order]
        )

    positions = is_duplicate.nonzero()[0]
    segment_indices = starts.searchsorted(positions, "right") - 1
    run_starts = find_run_starts(
        positions + segment_indices - np.arange(len(positions))
    )
    first = positions[run_starts] - starts[segment_indices[run_starts]]
    last = first + np.diff(run_starts, append=len(positions)) - 1
    return pa.table(
        {
            "digest": shard["digest"].take(segment_indices[run_starts]),
            "first": first,
            "last": last,
        }
    )


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge spans that are sorted by start, and return them along with the remaining bytes."""
    spans, kept_chunks, max_end = [], [], 0
    for start, end in zip(starts or (), ends or ()):
        if spans and start <= max_end:
            start = spans.pop()[0]
        else:
            kept_chunks.append(text[max_end:start])
        max_end = max(max_end, end)
        spans.append((start, max_end))
    return spans, b"".join([*kept_chunks, text[max_end:]])
