import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from lousa.operators import ordering
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, executed_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")

_random = Random(0)
# Sorted by time. Keys are heavily skewed towards one group, and most values are null.
ROWS = [
    (
        _random.choice([0] * 20 + [None, 1, 2, time]),
        time,
        _random.choice([None] * 30 + [1, 1, 2, 5, time]),
    )
    for time in range(700)
]


@pytest.fixture
def rows(spark):
    return make_df(spark, "key bigint, time bigint, value bigint", ROWS)


def test_latest_per_group_applies_group_limit_before_shuffle(rows):
    result = ordering.latest_per_group(rows, ["key"], ["time"])
    assert_same_rows(result, {row[0]: row for row in ROWS}.values())
    assert "row_number(), 1, Partial" in executed_plan(result)


def test_cumulative_weight_continues_across_partitions(rows):
    result = ordering.with_cumulative_weight(
        rows, ["key"], ["time"], weight=F.col("time")
    )
    running_totals, expected = Counter(), []
    for key, time, value in ROWS:
        expected.append((key, time, value, running_totals[key]))
        running_totals[key] += time
    assert_same_rows(
        result.select(*rows.columns, "n_before", "n_group"),
        [(*row, running_totals[row[0]]) for row in expected],
    )


def test_skewed_group_is_sorted_across_multiple_partitions(rows):
    result = ordering.with_cumulative_weight(
        rows.withColumn("key", F.lit(0)), ["key"], ["time"]
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in result.select(
            F.spark_partition_id(), "n_before"
        ).collect()
    )
    assert max(partition_sizes.values()) < len(ROWS) / 2


def test_previous_value_is_forward_filled_across_nulls_and_partitions(rows):
    last_non_null, expected = {}, []
    for key, time, value in ROWS:
        expected.append((key, time, value, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value
    assert_same_rows(
        ordering.with_previous_value(rows, ["key"], ["time"], "value"), expected
    )


def test_medians_are_exact(rows):
    groups = defaultdict(list)
    for _, time, value in ROWS:
        if value is not None:
            groups[time % 20].append(value)
    non_null_df = rows.dropna(subset="value").withColumn("key", F.col("time") % 20)
    medians = ordering.median(
        ordering.cumulative_distribution(non_null_df, ["key"], "value"),
        ["key"],
        "value",
    )
    assert_same_rows(
        medians, [(key, float(statistics.median(v))) for key, v in groups.items()]
    )
