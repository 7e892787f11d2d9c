"""Helpers for processing Arrow batches in Python by row, size-bounded chunk or shard."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_BATCH = 256


def rowwise_arrow_udf(
    function: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Wrap a row-level function as a UDF that operates on Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(function, *map(values, columns))), arrow_type)

    apply.__name__ = getattr(function, "func", function).__name__
    # Mark as nondeterministic so Spark does not re-evaluate the UDF when filtering on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def per_shard(
    df: DataFrame,
    key: str,
    n_shards: int,
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition rows by ``key`` and apply ``function`` to each shard in its own task."""

    # Spark infers from the type hints that it should pass the whole group as one table.
    def apply(group: pa.Table) -> pa.Table:
        return function(group)

    shard_id = F.pmod(F.xxhash64(key), F.lit(n_shards)).cast("int")
    sharded_df = df.withColumn("shard", shard_id).repartitionById(n_shards, "shard")
    return sharded_df.groupBy("shard").applyInArrow(apply, schema)


def values(column: pa.Array) -> Iterator[Any]:
    """Yield a column's values as Python objects, converting small slices to limit memory use."""
    for start in range(0, len(column), _ROWS_PER_BATCH):
        yield from column.slice(start, _ROWS_PER_BATCH).to_pylist()


def chunks(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``target_bytes``, each made of small batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            buffer.append(batch.slice(start, _ROWS_PER_BATCH))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_run_starts(items: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal items."""
    is_start = np.ones(len(items), bool)
    is_start[1:] = items[1:] != items[:-1]
    return is_start.nonzero()[0]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )
