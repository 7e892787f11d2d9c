"""Streaming jobs that maintain tables from the school update feed.

Updates can be duplicated or arrive out of order, and late data must not be dropped, so these jobs
use no watermark. Spark's state store handles deduplication and running aggregates; each batch
writes only the changed rows. These hold absolute values rather than deltas, so replaying a batch
is idempotent. Each late or invalid update to be quarantined gets its own group, so one pass over
the feed populates all of a job's tables. Every job returns the queries it started.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lousa.census import EDITABLE_FIELDS
from lousa.functions.text import contains_pattern
from lousa.operators.records import (
    EDIT_ORDER,
    get_current_records,
    derive_edit_states,
    is_valid_update,
)
from lousa.session import checkpoint, run_concurrently
from lousa.sources.warehouse import Warehouse
from lousa.streaming.feeds import Feed


def count_daily_updates(
    feed: Feed, warehouse: Warehouse, max_delay: timedelta = timedelta(hours=72)
) -> list[StreamingQuery]:
    """Maintain ``daily_update_counts``: counts by UTC change date, municipality and operation.

    Updates received more than ``max_delay`` after the change are counted separately and written to
    ``too_late_updates``.
    """
    updates = feed.read(warehouse.spark, "school_updates")
    updates = updates.dropna(subset=["changed_at", "co_municipio"])
    is_too_late = F.col("received_at") > F.col("changed_at") + max_delay
    category = (
        F.when(is_too_late, "too_late")
        .when(F.col("op") == "U", "upserts")
        .when(F.col("op") == "D", "deletes")
        .otherwise("other")
    )
    categories = ("upserts", "deletes", "other", "too_late")
    late_group_key = F.expr(
        "explode(IF(kind = 'too_late', array(NULL, update_id), array(NULL)))"
    )
    aggregated_df = (
        updates.select("update_id", category.alias("kind"), F.struct("*").alias("edit"))
        .transform(_deduplicate_updates)
        .withColumn("late_id", late_group_key)
        .groupBy(F.expr("date(edit.changed_at) AS day"), "edit.co_municipio", "late_id")
        .agg(
            *(F.expr(f"count_if(kind = '{name}') AS n_{name}") for name in categories),
            F.max_by("edit", "late_id").alias("edit"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        counts_df = batch_df.filter("late_id IS NULL").drop("late_id", "edit")
        late_df = batch_df.filter("late_id IS NOT NULL").select("edit.*")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("daily_update_counts").upsert(
                counts_df, ["day", "co_municipio"]
            ),
            lambda: warehouse.table("too_late_updates").upsert(late_df, ["update_id"]),
        )

    return [feed.start(aggregated_df, "daily_update_counts", warehouse, write_batch)]


def upsert_schools(feed: Feed, warehouse: Warehouse) -> list[StreamingQuery]:
    """Maintain ``live_schools``: the latest state and ``n_updates`` of each updated school.

    Invalid updates are quarantined in ``invalid_updates``.
    """
    updates = feed.read(warehouse.spark, "school_updates")
    latest_update = F.max_by(F.struct(*updates.columns), F.struct(*EDIT_ORDER))
    aggregated_df = (
        _deduplicate_updates(updates)
        .groupBy(
            "co_entidade",
            F.when(~is_valid_update(), F.col("update_id")).alias("invalid_id"),
        )
        .agg(latest_update.alias("winner"), F.count("*").alias("n_updates"))
        .select("winner.*", "n_updates")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        states_df = derive_edit_states(batch_df, keep=["n_updates"])
        invalid_df = batch_df.filter(~is_valid_update()).drop("n_updates")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("live_schools").upsert(states_df, ["co_entidade"]),
            lambda: warehouse.table("invalid_updates").upsert(
                invalid_df, ["update_id"]
            ),
        )

    return [feed.start(aggregated_df, "live_schools", warehouse, write_batch)]


def watch_names(
    feed: Feed, warehouse: Warehouse, schools: DataFrame, year: int, pattern: str
) -> list[StreamingQuery]:
    """Maintain ``name_alerts``: each school's earliest update with a name matching ``pattern``.

    Schools whose name already matches in the ``year`` census are excluded.
    """
    census_names_df = warehouse.table("census_names").replace(
        get_current_records(schools, year).selectExpr(
            "co_entidade", "no_entidade AS census_name"
        )
    )
    update_struct = F.struct("update_id", "changed_at", "co_municipio", "no_entidade")
    earliest_matches_df = (
        derive_edit_states(feed.read(warehouse.spark, "school_updates"))
        .filter(contains_pattern("no_entidade", pattern))
        .groupBy("co_entidade")
        .agg(F.min_by(update_struct, F.struct(*EDIT_ORDER)).alias("edit"))
        .select("co_entidade", "edit.*")
    )
    alerts = warehouse.table("name_alerts")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        joined_df = batch_df.join(census_names_df, "co_entidade", "left")
        alerts.upsert(
            joined_df.filter(~contains_pattern("census_name", pattern)), ["co_entidade"]
        )

    return [feed.start(earliest_matches_df, "name_alerts", warehouse, write_batch)]


def group_sessions(
    feed: Feed, warehouse: Warehouse, max_gap: timedelta = timedelta(minutes=30)
) -> list[StreamingQuery]:
    """Maintain ``edit_sessions``: per-school sessions of updates at most ``max_gap`` apart.

    Each batch is merged with the stored sessions of the affected schools, so a late update can
    extend or merge sessions of any age.
    """
    updates = (
        derive_edit_states(feed.read(warehouse.spark, "school_updates"))
        .select("co_entidade", *EDIT_ORDER)
        .transform(_deduplicate_updates)
    )
    sessions = warehouse.table("edit_sessions")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = checkpoint(_aggregate_time_slots(batch_df, max_gap))
        if sessions.label() == str(batch_id):
            return
        if sessions.exists():
            spans_df = spans_df.unionByName(
                sessions.read().join(spans_df, "co_entidade", "left_semi")
            )
        sessions.upsert(
            _sessionize_spans(spans_df, max_gap), ["co_entidade"], label=str(batch_id)
        )

    return [feed.start(updates, "edit_sessions", warehouse, write_batch)]


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id`` across the entire stream history.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that holds the state for its
    ID. Deduplicating each Arrow batch first avoids skew when one update is redelivered many times.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["update_id"], return_index=True)[1])

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def _aggregate_time_slots(updates: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate updates into time buckets so high-volume schools have fewer spans to sort."""
    spans_df = updates.selectExpr(
        "co_entidade",
        "changed_at AS started_at",
        "changed_at AS ended_at",
        "1L AS n_updates",
        "update_id AS last_update_id",
    )
    bucket = F.call_function(
        "div", F.expr("started_at - TIMESTAMP_NTZ '0001-01-01'"), F.lit(max_gap)
    )
    return _aggregate_spans(spans_df.withColumn("part", bucket))


def _sessionize_spans(spans_df: DataFrame, max_gap: timedelta) -> DataFrame:
    window = Window.partitionBy("co_entidade").orderBy("started_at", "last_update_id")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "is_apart", F.col("started_at") > prev_max_end + max_gap
    )
    return _aggregate_spans(
        flagged_df.withColumn("part", F.count_if("is_apart").over(window))
    )


def _aggregate_spans(spans_df: DataFrame) -> DataFrame:
    return (
        spans_df.groupBy("co_entidade", "part")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(n_updates) AS n_updates"),
            F.expr(
                "max(struct(ended_at, last_update_id)).last_update_id AS last_update_id"
            ),
        )
        .drop("part")
    )
