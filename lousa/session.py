"""Spark session helpers and shared storage for intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Split skewed join partitions even if that adds a downstream shuffle.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Limit Arrow batches to a few files. A Python worker needs several times the batch size in memory.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **SKEW_JOIN_SETTINGS,
    # Recording the Python call site of every column operation makes building plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class MetadataLimitError(ValueError):
    """Raised when metadata collected to build a query plan exceeds the row limit."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("lousa")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lousa-")
    if not checkpoint_dir or urlsplit(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, spread: bool = False) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss.

    Spark sizes partitions by bytes. Set ``spread`` when the next step is expensive relative to
    the data size; the result then has at least one partition per core.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if spread and checkpointed_df.rdd.getNumPartitions() < n_cores:
        return checkpointed_df.repartition(n_cores).checkpoint()
    return checkpointed_df


def collect_metadata(
    rows: DataFrame, description: str, at_most: int = 10_000
) -> list[Row]:
    """Collect metadata, such as column names, to the driver; raise if over ``at_most`` rows."""
    collected_rows = rows.limit(at_most + 1).collect()
    if len(collected_rows) > at_most:
        raise MetadataLimitError(f"more than {at_most} {description}")
    return collected_rows


def create_metadata_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a list of dates, whose size is known to the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], threads: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
