import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lousa.llm import mixing
from tests.llm import corpus
from tests.support.compare import assert_same_rows, executed_plan


@pytest.fixture(scope="module")
def sources(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'ten bytes.' AS text",
        "array('a', 'b', NULL)[int(id % 3)] AS source",
    )


def test_sampling_rates_yield_target_byte_share_per_source(spark):
    rows = [
        (1, "12345678", "", "a"),
        (2, "é", "", "b"),
        (3, None, "", "c"),
        (4, "ab", "", None),
    ]
    weights = {"a": 1, "b": 2, "c": 9, "absent": 9}
    rates = mixing.compute_sampling_rates(
        corpus.make_documents_df(spark, rows), weights, 1, volume=2
    )
    assert_same_rows(
        rates.select("source", "n_bytes", "share", "rate"),
        [
            ("a", 8, 0.25, 0.75),
            ("b", 2, 0.5, 6.0),
            ("c", 0, 0.0, 0.0),
            (None, 2, 0.25, 3.0),
        ],
    )


def test_copy_counts_follow_poisson_distribution_per_source(sources):
    mixed = mixing.mix_sources(
        sources, {"a": 0.5, "b": 2.5}, copy_column="copy"
    ).collect()
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)
    assert {row.source for row in mixed} == {"a", "b"}
    for source, rate in [("a", 0.5), ("b", 2.5)]:
        histogram = Counter(
            Counter(row.doc_id for row in mixed if row.source == source).values()
        )
        for count in range(1, 7):
            expected = 10_000 * math.exp(-rate) * rate**count / math.factorial(count)
            assert abs(histogram[count] - expected) < 4 * math.sqrt(expected) + 1


def test_upsamples_small_source_to_target_share(spark, sources):
    small_source = spark.sql("SELECT -1L, 'ten bytes.', 'tiny'")
    mixed = mixing.mix_sources(
        sources.union(small_source), {"tiny": 1, "a": 1}, copy_column="copy"
    )
    copies = sorted(row.copy for row in mixed.where("source = 'tiny'").collect())
    assert copies == list(range(len(copies))) and abs(len(copies) - 15_000) < 500


def test_output_order_is_random_and_depends_only_on_seed(sources, settings):
    def collect_doc_ids(df, seed: int) -> list[int]:
        return [
            row.doc_id for row in mixing.mix_sources(df, {}, 1, seed=seed).collect()
        ]

    baseline = collect_doc_ids(sources, 0)
    settings({"spark.sql.shuffle.partitions": "7"})
    assert (
        baseline
        == collect_doc_ids(sources.repartition(5), 0)
        != collect_doc_ids(sources, 1)
    )
    assert (
        abs(sum(a < b for a, b in zip(baseline, baseline[1:])) / len(baseline) - 0.5)
        < 0.02
    )
    assert sum(a == b for a, b in zip(baseline, baseline[1:])) < 10


def test_heavily_duplicated_row_reaches_target_share_without_partition_skew(
    sources, like_a_cluster
):
    def mix_with_partition_ids(df) -> list[tuple]:
        mixed = mixing.mix_sources(df, {"a": 2}, other_weight=1)
        return mixed.select("doc_id", F.spark_partition_id()).collect()

    skewed_df = sources.withColumn("doc_id", F.expr("IF(source = 'a', NULL, doc_id)"))
    mixed = mix_with_partition_ids(skewed_df)
    partition_counts = Counter(
        partition_id for doc_id, partition_id in mixed if doc_id is None
    )
    assert abs(partition_counts.total() - 15_000) < 500
    assert len(partition_counts) == 7 and max(partition_counts.values()) < 1.2 * min(
        partition_counts.values()
    )
    assert mixed == mix_with_partition_ids(skewed_df.repartition(5))


def test_mixing_preserves_edge_case_rows_with_one_shuffle_and_no_udfs(spark, tmp_path):
    corpus.make_documents_df(spark, corpus.make_edge_case_rows()).write.parquet(
        str(tmp_path / "odd")
    )
    input_df = corpus.with_conflicting_columns(
        spark.read.parquet(str(tmp_path / "odd"))
    )
    mixed = mixing.mix_sources(input_df, {}, other_weight=1, volume=12)
    corpus.assert_preserves_columns(mixed)
    assert {(row.doc_id, row.text) for row in mixed.collect()} == set(
        corpus.make_edge_case_rows()
    )
    plan = executed_plan(mixed)
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and plan.count("ShuffleQueryStage") == 1
    )


def test_rejects_negative_weights(sources):
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(sources, {"a": -1})
