"""Batch queries over the edit feed.

Several rerun or interrupt a step to demonstrate idempotency and recovery.
"""

import uuid
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lousa.functions.times import ONE_DAY, utc_timestamp
from lousa.plans import daily, edits, published_edits
from lousa.queries.parameters import YEAR
from lousa.sources.tables import read_table
from lousa.sources.warehouse import Warehouse

TOTALS_BY_NAME_SQL = """
SELECT :batch_no AS batch_no, :name AS table_name, co_municipio, count(*) AS n_rows,
       coalesce(sum(qt_mat_total), 0) AS n_enrolled, max(update_id) AS max_update_id
FROM IDENTIFIER(:database || '.' || :name)
GROUP BY co_municipio
"""


def daily_interval_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily partitions for 6 to 8 July, reload 8 July and return the table."""
    updates = _read_updates(spark, data_dir)
    first_day = date(2026, 7, 6)
    last_day = date(2026, 7, 8)
    table = Warehouse.scratch(spark, "days").table(daily.DAY_TABLE)
    daily.load_daily_partitions(updates, table, first_day, last_day)
    daily.load_daily_partitions(updates, table, last_day, last_day)
    return table.read().select("day", "update_id", "co_entidade", "op", "changed_at")


def daily_catchup_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill interrupted while loading 24 June and return each due day's status."""
    updates = _read_updates(spark, data_dir)
    now = datetime(2026, 7, 9, 18, 22)
    interrupted_day = date(2026, 6, 24)
    loader = daily.DailyLoader(
        Warehouse.scratch(spark, "catch-up"), first_day=date(2026, 6, 10)
    )
    loader.catch_up(updates, now, through=interrupted_day - ONE_DAY)
    received_updates = updates.filter(F.col("received_at") <= utc_timestamp(now))
    daily.load_daily_partitions(
        received_updates, loader.table, interrupted_day, interrupted_day
    )
    loader.catch_up(updates, now)
    return loader.status()


def daily_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving edits missed by each midnight load, and when to reload that day."""
    return daily.summarize_late_arrivals(_read_updates(spark, data_dir))


def school_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge edits into the target year's schools: June's batch, the rest, then June's again."""
    updates = _read_updates(spark, data_dir)
    is_before_cutoff = F.col("received_at") < utc_timestamp(date(2026, 7, 1))
    table = edits.SchoolTable(Warehouse.scratch(spark, "merge"))
    table.start(read_table(spark, data_dir, "schools"), YEAR)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, is_before_cutoff):
        table.merge(updates.filter(batch_filter))
    return table.read()


def school_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with the old and new value of every field changed by an edit."""
    schools = read_table(spark, data_dir, "schools")
    return edits.build_audit_trail(schools, _read_updates(spark, data_dir), YEAR)


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh municipal totals incrementally and return the daily changes.

    Processes all but the last day, then the last day twice.
    """
    updates = _read_updates(spark, data_dir)
    last_day = updates.agg(F.expr("date(max(received_at))")).first()[0] or date.today()
    mart = edits.MunicipalTotals(Warehouse.scratch(spark, "totals"))
    mart.start(read_table(spark, data_dir, "schools"), YEAR)
    for day in (last_day - ONE_DAY, last_day, last_day):
        mart.refresh(updates, through=day)
    return mart.changes.read()


def warehouse_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query three published tables with SQL after loading June's edits, and after all edits."""
    updates = _read_updates(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "published")
    database = f"edits_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{path}}",
        path=warehouse.folder("catalog"),
    )
    is_before_cutoff = F.col("received_at") < utc_timestamp(date(2026, 7, 1))
    totals = []
    for batch_no, batch_filter in enumerate([is_before_cutoff, ~is_before_cutoff], 1):
        published_edits.load_and_publish(
            updates.filter(batch_filter), str(batch_no), warehouse, database
        )
        totals += [
            spark.sql(
                TOTALS_BY_NAME_SQL,
                {"batch_no": batch_no, "database": database, "name": name},
            )
            for name in published_edits.TABLES
        ]
    return reduce(DataFrame.union, totals)


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "school_updates")
