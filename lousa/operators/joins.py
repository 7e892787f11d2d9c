"""Skew-resistant joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 2_000_000


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough.

    This avoids shuffling file contents when it is joined to a table of whole files.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``join_keys`` using null-safe equality.

    Spark broadcasts ``lookup_df`` if it is small. Otherwise adaptive query execution splits skewed
    partitions across tasks, but only for a join that reads directly from two shuffles of its own.
    A plain join against a per-key aggregate reuses the aggregate's shuffle and is therefore never
    split. Null-safe keys hash differently, which forces a separate shuffle for this join.

    The result contains each join key once, taken from ``df``.
    """
    aliases = {key: f"_looked_up_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
