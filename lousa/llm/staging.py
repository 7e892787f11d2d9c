"""Staging tables for the intermediate results of multi-pass operators."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lousa.session import SKEW_JOIN_SETTINGS, new_work_folder, session_settings
from lousa.sources.folders import Folder

Stage = Callable[[DataFrame], DataFrame]

_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# The tables hold mostly hashes and text, which do not benefit from dictionary encoding.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 1024 * 1024,
}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    Unlike a checkpoint, the table is compressed and columnar, and Spark knows its size when
    deciding whether to broadcast it.
    """
    return _write(df, new_work_folder(df.sparkSession, purpose))


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with Folder.temporary(spark, purpose) as folder:
        yield lambda df: _write(df, f"{folder.path}/{next(table_ids)}")


def _write(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
