"""Numeric formatting and aggregation helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MIB = 1024 * 1024


def size_mib(n_bytes: Column) -> Column:
    """Convert bytes to MiB, rounded half to even to one decimal place."""
    return F.bround(n_bytes / BYTES_PER_MIB, 1)


def format_count(count: Column | str) -> Column:
    """Format an integer with commas as thousands separators, such as 12,345."""
    return F.format_number(count, 0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
