"""Skew-aware exact deduplication that keeps the most frequent texts out of the shuffle.

Two texts are duplicates if they match after lowercasing A-Z; null is treated as empty. Rows are
compared by the SHA-256 of the normalized text. A Misra-Gries summary finds every digest that occurs
in more than one in ``n_counters`` rows. These heavy hitters are counted exactly and the IDs of
their retained rows are broadcast, so they are resolved without a shuffle. The remaining digests
are shuffled, and none is frequent enough to overload a task.

Exactly one row is kept per duplicate group: the one with the largest ``doc_id``, with nulls
sorting lowest. Ties are broken arbitrarily.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lousa.llm.batches import rowwise_arrow_udf
from lousa.llm.documents import unnest_rows, utf8, nest_rows
from lousa.llm.staging import staging, materialize
from lousa.operators.ordering import latest_per_group

N_COUNTERS = 10_000


def find_exact_duplicates(
    documents: DataFrame, n_counters: int = N_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    ``keep_id`` is the ID of the retained row, and ``group_size`` is the duplicate group's row count.
    """
    digests_df = materialize(_compute_digests(documents), "digests")
    joined_df = digests_df.join(
        F.broadcast(_resolve_frequent_digests(digests_df, n_counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    frequent_df = joined_df.filter("group_size IS NOT NULL")
    infrequent_df = joined_df.filter("group_size IS NULL").withColumns(
        {
            "winner": F.max("place").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return frequent_df.unionByName(infrequent_df).selectExpr(
        "place.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "place = winner AS kept",
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, n_counters: int = N_COUNTERS
) -> DataFrame:
    """Keep one unmodified row per text, dropping duplicates of frequent texts before the shuffle."""
    with staging(documents.sparkSession, "exact-copies") as stage:
        frequent_digests_df = _resolve_frequent_digests(
            stage(_compute_digests(documents)), n_counters
        )
    candidates_df = (
        nest_rows(documents, _digest())
        .join(F.broadcast(frequent_digests_df), "digest", "left")
        .filter("group_size IS NULL OR row.doc_id <=> winner.doc_id")
        .select("row", "digest")
    )
    return unnest_rows(latest_per_group(candidates_df, ["digest"], ["row.doc_id"]))


def find_heavy_hitters(df: DataFrame, column: str, n_counters: int) -> DataFrame:
    """Return up to ``n_counters`` values, including all with frequency above 1 / (n_counters + 1).

    Each task builds a Misra-Gries summary. Summing these and keeping the largest counters gives
    a global summary (Agarwal et al., "Mergeable Summaries", 2012).
    """

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = Counter()
        for batch in batches:
            counters.update(batch[column].to_pylist())
            if len(counters) > n_counters:
                threshold = sorted(counters.values(), reverse=True)[n_counters]
                counters = Counter(
                    {
                        value: n - threshold
                        for value, n in counters.items()
                        if n > threshold
                    }
                )
        if counters:
            yield pa.record_batch(
                [list(counters), list(counters.values())], schema=batch.schema
            )

    weighted_df = df.select(column, F.lit(1).cast("bigint").alias("weight"))
    merged_df = (
        weighted_df.mapInArrow(summarize_partition, weighted_df.schema)
        .groupBy(column)
        .sum("weight")
    )
    return (
        merged_df.orderBy(F.desc("sum(weight)"), column)
        .limit(n_counters)
        .select(column)
    )


def _resolve_frequent_digests(digests_df: DataFrame, n_counters: int) -> DataFrame:
    """Compute the exact ``winner`` and ``group_size`` for up to ``n_counters`` frequent digests."""
    frequent_digests_df = (
        digests_df.join(
            F.broadcast(find_heavy_hitters(digests_df, "digest", n_counters)), "digest"
        )
        .groupBy("digest")
        .agg(F.max("place").alias("winner"), F.count("*").alias("group_size"))
    )
    return materialize(frequent_digests_df.filter("group_size > 1"), "frequent-digests")


def _compute_digests(documents: DataFrame) -> DataFrame:
    row_key = F.struct("doc_id", F.monotonically_increasing_id().alias("row_no"))
    return documents.select(_digest(), row_key.alias("place"))


def _digest() -> Column:
    def digest(text: bytes) -> bytes:
        return hashlib.sha256(text.lower()).digest()

    return rowwise_arrow_udf(digest, "binary")(utf8("text")).alias("digest")
