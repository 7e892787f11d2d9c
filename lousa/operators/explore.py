"""Data exploration helpers to filter, count, preview and search any table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.functions.numbers import format_count
from lousa.functions.text import contains_pattern, quoted


def filter_equals(df: DataFrame, **filters: object) -> DataFrame:
    """Return the rows whose named columns equal the given values. Nulls never match."""
    for name, value in filters.items():
        df = df.filter(F.col(name) == F.lit(value))
    return df


def search(
    df: DataFrame,
    text_col: str,
    pattern: str,
    columns: Sequence[str],
    **filters: object,
) -> DataFrame:
    """Select ``columns`` from rows that match ``filters`` and contain ``pattern`` in ``text_col``.

    The filters and the projection are pushed down to the scan, and there is no shuffle.
    """
    return (
        filter_equals(df, **filters)
        .filter(contains_pattern(text_col, pattern))
        .select(*columns)
    )


def count_summary(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return one row of ``n_total``, optional ``n_subset`` and ``n_total_text``, in one scan."""
    subset_aggs = [] if condition is None else [F.count_if(condition).alias("n_subset")]
    counts = df.agg(F.count("*").alias("n_total"), *subset_aggs)
    return counts.withColumn("n_total_text", format_count("n_total"))


def column_preview(df: DataFrame, n_columns: int = 30) -> DataFrame:
    """List the first ``n_columns`` columns in schema order, with their non-null counts."""
    column_stats = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.expr(f"count({quoted(name)}) AS n_present"),
        )
        for ordinal, name in enumerate(df.columns[:n_columns], start=1)
    ]
    summary = df.agg(
        F.array(*column_stats).alias("described"), F.count("*").alias("n_rows")
    )
    return summary.select(F.inline("described"), "n_rows")
