"""Load the edit feed into daily UTC partitions and measure late-arriving data."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.functions.times import ONE_DAY, date_range, utc_timestamp, utc_day
from lousa.session import collect_metadata, create_metadata_df
from lousa.sources.warehouse import Table, Warehouse

DAY_TABLE = "updates_by_day"

_FINISHED_DAYS_SCHEMA = "day date, attempt int"


def load_daily_partitions(
    df: DataFrame,
    table: Table,
    first_day: date,
    last_day: date,
    time_column: str = "changed_at",
) -> None:
    """Overwrite the table's ``day`` partitions from ``first_day`` through ``last_day``.

    A day runs from midnight (inclusive) to the next midnight (exclusive). Days in the range with
    no rows are cleared and other partitions are untouched, so rerunning any range is idempotent.
    """
    if last_day < first_day:
        raise ValueError(f"the range {first_day} to {last_day} is empty")
    _overwrite_day_partitions(df, table, date_range(first_day, last_day), time_column)


class DailyLoader:
    """Loads ``updates_by_day`` and tracks completed days in ``finished_days``."""

    def __init__(self, warehouse: Warehouse, first_day: date, days_per_write: int = 31):
        self.table = warehouse.table(DAY_TABLE)
        self._finished = warehouse.table("finished_days")
        self._first_day = first_day
        self._days_per_write = days_per_write

    def catch_up(
        self, updates: DataFrame, now: datetime, through: date = date.max
    ) -> list[date]:
        """Backfill every pending day that has ended by ``now`` (UTC) and return those days.

        Only rows received by ``now`` are loaded. A day is marked complete after its rows are
        written, so an interrupted day is rewritten by the next run.
        """
        completed = collect_metadata(
            self._finished.read_or_empty(_FINISHED_DAYS_SCHEMA),
            "finished days",
            at_most=100_000,
        )
        attempt = max((row.attempt for row in completed), default=0) + 1
        due_days = date_range(self._first_day, min(utc_day(now) - ONE_DAY, through))
        pending_days = sorted(set(due_days) - {row.day for row in completed})
        received = updates.filter(F.col("received_at") <= utc_timestamp(now))
        for start in range(0, len(pending_days), self._days_per_write):
            days = pending_days[start : start + self._days_per_write]
            _overwrite_day_partitions(received, self.table, days, "changed_at")
            entries = [(day, attempt) for day in days]
            self._finished.append(
                create_metadata_df(updates.sparkSession, entries, _FINISHED_DAYS_SCHEMA)
            )
        return pending_days

    def status(self) -> DataFrame:
        """Return each completed day's due time, successful attempt, and row and update counts."""
        by_day = self.table.read().groupBy("day")
        counts = by_day.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("update_id").alias("n_updates"),
        )
        return (
            self._finished.read()
            .selectExpr("day", "CAST(day + 1 AS TIMESTAMP_NTZ) AS run_after", "attempt")
            .join(counts, "day", "left")
            .fillna(0)
        )


def summarize_late_arrivals(updates: DataFrame) -> DataFrame:
    """Count the edits that miss each change date's midnight load, and list when to reload it."""
    return (
        updates.filter("changed_at IS NOT NULL")
        .selectExpr(
            "update_id", "co_entidade", "received_at", "date(changed_at) AS day"
        )
        .distinct()
        .withColumn("is_late", F.expr("date(received_at) > day"))
        .groupBy("day")
        .agg(
            F.expr("count(*) AS n_updates"),
            F.expr("count_if(is_late) AS n_late"),
            F.expr("count_if(is_late) / count(*) AS late_share"),
            F.expr("count(DISTINCT IF(is_late, co_entidade, NULL)) AS n_late_schools"),
            F.expr(
                "sort_array(collect_set(IF(is_late, date(received_at), NULL))) AS reload_days"
            ),
            F.expr("max(received_at) AS complete_at"),
        )
    )


def _overwrite_day_partitions(
    df: DataFrame, table: Table, days: Sequence[date], time_column: str
) -> None:
    timestamp = F.col(time_column)
    in_range = df.filter(
        (timestamp >= utc_timestamp(days[0]))
        & (timestamp < utc_timestamp(days[-1] + ONE_DAY))
    )
    with_day = in_range.withColumn("day", timestamp.cast("date"))
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    table.replace_partitions(with_day.filter(f"day IN ({date_literals})"), "day", days)
