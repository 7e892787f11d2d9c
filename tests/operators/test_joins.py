from collections import Counter

import pytest
from pyspark.sql import functions as F

from lousa.operators.joins import lookup
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, executed_plan


def test_lookup_join_is_null_safe(spark):
    df = make_df(spark, "key int, name string", [(1, "a"), (None, "b"), (2, "c")])
    lookup_df = make_df(spark, "key int, label string", [(1, "one"), (None, "none")])
    assert_same_rows(
        lookup(df, lookup_df, ["key"], "left"),
        [(1, "a", "one"), (None, "b", "none"), (2, "c", None)],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_splits_skewed_key_when_joining_to_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 > 0, 0, id) AS key"
    )
    joined = lookup(df, df.groupBy("key").count(), ["key"])
    joined = joined.withColumn("task", F.spark_partition_id())
    assert "skew=true" in executed_plan(joined)
    assert max(Counter(row.task for row in joined.collect()).values()) < 10_000
