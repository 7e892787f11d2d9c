"""Streaming jobs replayed from stored tables in three batches, with a restart before the third."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lousa.queries.parameters import NAME_PATTERN, YEAR
from lousa.sources.tables import read_table
from lousa.sources.warehouse import Warehouse
from lousa.streaming import archives, edits
from lousa.streaming.replay import split_by_time, replay

_BATCH_STARTS = (date(2026, 6, 20), date(2026, 6, 30))


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives as a stream and count records by download and municipality."""
    downloads = read_table(spark, data_dir, "census_archives")
    warehouse = _replay_stream(archives.ingest_archives, downloads, "fetched_at")
    return archives.count_ingested(warehouse, NAME_PATTERN)


def stream_daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed edits by day and municipality."""
    return _run_edit_stream(
        spark, data_dir, edits.count_daily_updates, "daily_update_counts"
    )


def stream_school_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed edits and return the current state of each edited school."""
    return _run_edit_stream(spark, data_dir, edits.upsert_schools, "live_schools")


def stream_name_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each school whose name newly matches the search pattern."""
    schools = read_table(spark, data_dir, "schools")
    job = partial(edits.watch_names, schools=schools, year=YEAR, pattern=NAME_PATTERN)
    return _run_edit_stream(spark, data_dir, job, "name_alerts")


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each school's edits into sessions."""
    return _run_edit_stream(spark, data_dir, edits.group_sessions, "edit_sessions")


def _run_edit_stream(
    spark: SparkSession, data_dir: str, job: Callable, table: str
) -> DataFrame:
    warehouse = _replay_stream(
        job, read_table(spark, data_dir, "school_updates"), "received_at"
    )
    return warehouse.table(table).read()


def _replay_stream(job: Callable, df: DataFrame, arrival_column: str) -> Warehouse:
    warehouse = Warehouse.scratch(df.sparkSession, "stream")
    *pre_restart_batches, post_restart_batch = split_by_time(
        df, arrival_column, _BATCH_STARTS
    )
    replay(
        lambda source: job(source, warehouse), pre_restart_batches, [post_restart_batch]
    )
    return warehouse
