"""Order-dependent operators that scale to groups of any size.

A plain window sorts each group in one task. The operators here either limit groups before the
shuffle, or range-partition the rows into evenly sized slices, process each slice separately and
then combine the results using one summary row per group and slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lousa.operators.joins import lookup
from lousa.session import checkpoint

_SLICE_COLUMN = "_slice"


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit on both sides of the shuffle, so a group shuffles at most ``k`` rows
    per input task, regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest ``order_by`` values; nulls count as smallest."""
    return first(df, keys, [F.desc(name) for name in order_by])


def with_cumulative_weight(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column | int = 1,
) -> DataFrame:
    """Add ``n_before`` (weight of the group's preceding rows) and ``n_group`` (group total)."""
    sliced = _assign_range_slices(
        df.withColumn("_weight", F.lit(weight)), keys, order_by
    )
    offsets = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            _SLICE_COLUMN,
            F.sum("_weight")
            .over(_preceding_rows_window(keys, [_SLICE_COLUMN]))
            .alias("_offset"),
            F.sum("_weight").over(Window.partitionBy(*keys)).alias("n_group"),
        )
    )
    return (
        lookup(
            sliced.withColumn(
                "_within",
                F.sum("_weight").over(
                    _preceding_rows_window([*keys, _SLICE_COLUMN], order_by)
                ),
            ),
            offsets,
            [*keys, _SLICE_COLUMN],
        )
        .withColumn("n_before", F.zeroifnull("_offset") + F.zeroifnull("_within"))
        .drop(_SLICE_COLUMN, "_weight", "_offset", "_within")
    )


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return distinct values per group with ``n_before`` (smaller), ``n_equal`` and ``n_group``."""
    counts = df.groupBy(*keys, value_col).agg(F.sum(F.lit(weight)).alias("n_equal"))
    return with_cumulative_weight(counts, keys, [value_col], F.col("n_equal"))


def median(distribution: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median`` from a ``cumulative_distribution`` of non-null values."""
    half = F.col("n_group") / 2
    return (
        distribution.filter(
            half.between(F.col("n_before"), F.col("n_before") + F.col("n_equal"))
        )
        .groupBy(*keys)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``: the last non-null ``value_col`` in the group's preceding rows, if any."""
    sliced = _assign_range_slices(df, keys, order_by)
    last_value = F.last(value_col, ignorenulls=True)
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    prior_slice_values = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.max_by(value_col, sort_key).alias(value_col))
        .select(
            *keys,
            _SLICE_COLUMN,
            last_value.over(_preceding_rows_window(keys, [_SLICE_COLUMN])).alias(
                "_carried"
            ),
        )
        .filter(F.col("_carried").isNotNull())
    )
    within_slice = sliced.withColumn(
        "previous",
        last_value.over(_preceding_rows_window([*keys, _SLICE_COLUMN], order_by)),
    )
    return (
        lookup(within_slice, prior_slice_values, [*keys, _SLICE_COLUMN], "left")
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop(_SLICE_COLUMN, "_carried")
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add range partition ids. Spark samples the boundaries, so checkpoint to keep them stable."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
