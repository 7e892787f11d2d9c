"""Replay historical data through a streaming job in arrival order, for backfills and test runs."""

import math
from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lousa.functions.times import utc_timestamp
from lousa.session import new_work_folder
from lousa.sources.folders import Folder
from lousa.streaming.feeds import Feed, await_all


def split_by_time(
    df: DataFrame, time_column: str, boundaries: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` into ``[start, end)`` time ranges at midnight UTC on each boundary date."""
    timestamp = F.col(time_column)
    splits = []
    for start, end in pairwise([None, *boundaries, None]):
        split_df = df.filter(timestamp >= utc_timestamp(start)) if start else df
        splits.append(
            split_df.filter(timestamp < utc_timestamp(end)) if end else split_df
        )
    return splits


def replay(
    start_job: Callable[[Feed], list[StreamingQuery]], *runs: Sequence[DataFrame]
) -> None:
    """For each run, write its DataFrames to a landing folder and run the job to completion.

    Each DataFrame becomes roughly one micro-batch. The job stops between runs, so every run after
    the first resumes from the checkpoint.
    """
    spark = runs[0][0].sparkSession
    landing = Folder(spark, new_work_folder(spark, "landing"))
    n_processed = 0
    for batches in runs:
        for batch_df in batches:
            batch_df.write.mode("append").parquet(landing.path)
        n_files = sum(name.endswith(".parquet") for name in landing.names())
        feed = Feed(
            landing.path,
            files_per_batch=max(1, math.ceil((n_files - n_processed) / len(batches))),
            state_partitions=spark.sparkContext.defaultParallelism,
        )
        await_all(start_job(feed))
        n_processed = n_files
