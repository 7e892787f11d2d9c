"""Publish the edit feed as three tables in the Spark catalog for SQL clients to query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.functions.text import quoted
from lousa.operators.ordering import latest_per_group
from lousa.operators.records import EDIT_ORDER, is_valid_update
from lousa.session import collect_metadata, run_concurrently
from lousa.sources.warehouse import Table, Warehouse

TABLES = ("edit_log", "edits_by_day", "school_state")


def load_and_publish(
    updates: DataFrame, batch_id: str, warehouse: Warehouse, database: str
) -> None:
    """Load a batch of edits into ``TABLES`` and publish each table in an existing ``database``.

    ``edit_log`` holds every row received. ``edits_by_day`` holds deduplicated, timestamped edits,
    partitioned by the UTC ``day`` of the change. ``school_state`` holds each school's latest valid
    edit, unless it is a delete. Readers see a table's previous rows until its write completes, and
    a failed load can be retried with the same ``batch_id``.
    """
    log_table, daily_table, state_table = map(warehouse.table, TABLES)
    log_name, daily_name, state_name = (f"{quoted(database)}.{name}" for name in TABLES)
    if log_table.label() != batch_id:
        log_table.append(updates, label=batch_id)
    run_concurrently(
        warehouse.spark,
        lambda: _reload_day_partitions(updates, daily_table),
        lambda: _upsert_latest_edits(updates, state_table),
    )
    log_table.publish_as(log_name)
    daily_table.publish_as(daily_name)
    # Keep deletes as tombstones so that a late-arriving older edit cannot restore the school.
    state_table.publish_as(state_name, where="op = 'U'")


def _reload_day_partitions(updates: DataFrame, table: Table) -> None:
    edits = updates.filter("changed_at IS NOT NULL").withColumn(
        "day", F.expr("date(changed_at)")
    )
    days = [
        day
        for (day,) in collect_metadata(edits.select("day").distinct(), "days", 100_000)
    ]
    if table.exists():
        edits = edits.unionByName(table.read().filter(F.col("day").isin(days)))
    table.replace_partitions(edits.distinct().hint("rebalance", "day"), "day", days)


def _upsert_latest_edits(updates: DataFrame, table: Table) -> None:
    edits = updates.filter(is_valid_update())
    if table.exists():
        affected_keys = edits.select("co_entidade").distinct()
        edits = edits.unionByName(
            table.read().join(affected_keys, "co_entidade", "left_semi")
        )
    table.upsert(latest_per_group(edits, ["co_entidade"], EDIT_ORDER), ["co_entidade"])
