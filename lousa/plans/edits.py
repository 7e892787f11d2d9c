"""Apply the edit feed to a census year: the school table, an audit trail and running totals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lousa.census import EDITABLE_FIELDS
from lousa.functions.numbers import sum_or_zero
from lousa.functions.times import ONE_DAY, utc_timestamp
from lousa.operators.ordering import latest_per_group, with_previous_value
from lousa.operators.records import (
    EDIT_ORDER,
    get_current_records,
    derive_edit_states,
    is_valid_update,
)
from lousa.session import checkpoint, run_concurrently
from lousa.sources.warehouse import Warehouse


def get_baseline_records(schools: DataFrame, year: int) -> DataFrame:
    """Return a year's current records in the ``derive_edit_states`` schema.

    Their ordering columns are null, so they sort before every edit.
    """
    return get_current_records(schools, year).selectExpr(
        "co_entidade",
        "CAST(NULL AS BIGINT) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "false AS is_deleted",
        *EDITABLE_FIELDS,
    )


class SchoolTable:
    """Maintains ``edited_schools``: one census year with batches of edits merged in.

    Each row tracks the last edit applied to it, and deleted schools remain as tombstones. An edit
    only overwrites an older one, so batches can safely arrive out of order or be replayed.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._table = warehouse.table("edited_schools")
        self._invalid = warehouse.table("unmerged_updates")

    def start(self, schools: DataFrame, year: int) -> None:
        """Reset the table to the year's current records."""
        self._table.replace(
            get_baseline_records(schools, year).withColumn("in_census", F.lit(True))
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert only the schools that a batch changes. Invalid edits go to ``unmerged_updates``."""
        edit_order = F.struct(*EDIT_ORDER)
        stored = self._table.read().select(
            "co_entidade", "in_census", edit_order.alias("stored_edit")
        )
        newer_edits = (
            latest_per_group(derive_edit_states(updates), ["co_entidade"], EDIT_ORDER)
            .join(stored, "co_entidade", "left")
            .filter(F.col("stored_edit").isNull() | (edit_order > F.col("stored_edit")))
            .drop("stored_edit")
            .fillna({"in_census": False})
        )
        invalid_edits = updates.filter(~is_valid_update()).distinct()
        run_concurrently(
            self._spark,
            lambda: self._table.upsert(newer_edits, ["co_entidade"]),
            lambda: self._invalid.upsert(invalid_edits, ["update_id"]),
        )

    def read(self) -> DataFrame:
        """Return non-deleted schools with their ``origin`` and last applied ``update_id``."""
        origin = (
            F.when(F.col("update_id").isNull(), "census")
            .when(F.col("in_census"), "updated")
            .otherwise("inserted")
        )
        active = self._table.read().filter("NOT is_deleted")
        return active.select(
            "co_entidade", *EDITABLE_FIELDS, origin.alias("origin"), "update_id"
        )


def build_audit_trail(schools: DataFrame, updates: DataFrame, year: int) -> DataFrame:
    """Return one row per edit and changed field, with the old and new values as strings.

    Edits are applied in event-time order, starting from the school's record for ``year``.
    """
    string_values = F.array(*(F.col(name).cast("string") for name in EDITABLE_FIELDS))
    states = (
        derive_edit_states(updates)
        .distinct()
        .unionByName(get_baseline_records(schools, year))
        .select("co_entidade", *EDIT_ORDER, string_values.alias("state"))
    )
    return (
        with_previous_value(states, ["co_entidade"], EDIT_ORDER, "state")
        .filter("update_id IS NOT NULL")
        .select("*", F.posexplode(F.lit(list(EDITABLE_FIELDS))).alias("index", "field"))
        .selectExpr(
            "update_id",
            "field",
            "co_entidade",
            "changed_at",
            "previous[index] AS old_value",
            "state[index] AS new_value",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


class MunicipalTotals:
    """Incrementally maintains school and enrollment totals per municipality from daily edits.

    ``totals`` holds the latest totals, and ``changes`` has one row per day and municipality whose
    totals changed. A refresh processes only the edited schools and never recounts the others.
    """

    def __init__(self, warehouse: Warehouse):
        self.totals = warehouse.table("municipal_totals")
        self.changes = warehouse.table("municipal_changes")
        self._states = warehouse.table("counted_schools")

    def start(self, schools: DataFrame, year: int) -> None:
        """Initialize the totals from the year's current records, unless already initialized."""
        if self.totals.exists():
            return
        states = self._states.replace(
            _to_state_structs(get_baseline_records(schools, year))
        )
        self.totals.replace(
            states.filter("state.co_municipio IS NOT NULL")
            .groupBy("state.co_municipio")
            .agg(
                F.count("*").alias("n_schools"),
                sum_or_zero("state.qt_mat_total").alias("n_enrolled"),
            )
        )

    def refresh(self, updates: DataFrame, through: date) -> None:
        """Apply edits received up to the end of ``through``, computing daily changes in one pass.

        Days already applied are skipped. Writing the school states commits the days as applied,
        and the totals are derived from the stored changes, so the next call recovers from a
        failure at any point.
        """
        self._post_changes()
        last_applied_day = self._states.label()
        if last_applied_day and through <= date.fromisoformat(last_applied_day):
            return
        received = updates.filter(
            F.col("received_at") < utc_timestamp(through + ONE_DAY)
        )
        if last_applied_day:
            first_day = date.fromisoformat(last_applied_day) + ONE_DAY
            received = received.filter(F.col("received_at") >= utc_timestamp(first_day))

        transitions = checkpoint(
            _get_daily_state_transitions(self._states.read(), received)
        )
        self.changes.upsert(
            _aggregate_daily_changes(transitions, self.totals.read()), ["day"]
        )
        final_states = transitions.groupBy("co_entidade").agg(
            F.max("state").alias("state")
        )
        self._states.upsert(final_states, ["co_entidade"], label=through.isoformat())
        self._post_changes()

    def _post_changes(self) -> None:
        last_merged_day = self.totals.label()
        last_applied_day = self._states.label()
        if last_merged_day == last_applied_day:
            return
        pending_changes = self.changes.read().filter(
            f"day > '{last_merged_day or date.min}' AND day <= '{last_applied_day}'"
        )
        key = ["co_municipio"]
        latest_totals = latest_per_group(pending_changes, key, ["day"]).select(
            *key, "n_schools", "n_enrolled"
        )
        self.totals.upsert(latest_totals, key, label=last_applied_day)


def _to_state_structs(edit_states: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack each school's municipality and enrollment into a struct that sorts in edit order."""
    state = F.struct(*EDIT_ORDER, "co_municipio", "qt_mat_total")
    return edit_states.select("co_entidade", state.alias("state"), *extra_columns)


def _get_daily_state_transitions(states: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each school's ``previous`` and new ``state`` on days when its latest edit changes."""
    edit_states = derive_edit_states(
        updates.withColumn("day", F.expr("date(received_at)")), ["day"]
    )
    daily_states = _to_state_structs(
        latest_per_group(edit_states, ["co_entidade", "day"], EDIT_ORDER), "day"
    )
    prior_days_window = (
        Window.partitionBy("co_entidade")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_states.join(
            states.withColumnRenamed("state", "stored"), "co_entidade", "left"
        )
        .withColumn(
            "previous", F.greatest(F.max("state").over(prior_days_window), "stored")
        )
        .filter("previous IS NULL OR state > previous")
        .drop("stored")
    )


def _aggregate_daily_changes(
    transitions: DataFrame, opening_totals: DataFrame
) -> DataFrame:
    cumulative_window = "OVER (PARTITION BY co_municipio ORDER BY day)"
    additions = transitions.selectExpr(
        "day", "state.co_municipio", "1", "state.qt_mat_total"
    )
    retractions = transitions.selectExpr(
        "day", "previous.co_municipio", "-1", "-previous.qt_mat_total"
    )
    return (
        additions.union(retractions)
        .toDF("day", "co_municipio", "schools", "pupils")
        .filter("co_municipio IS NOT NULL")
        .groupBy("day", "co_municipio")
        .agg(
            F.sum("schools").alias("schools_change"),
            sum_or_zero("pupils").alias("enrolled_change"),
        )
        .filter("schools_change <> 0 OR enrolled_change <> 0")
        .join(opening_totals, "co_municipio", "left")
        .selectExpr(
            "day",
            "co_municipio",
            f"zeroifnull(n_schools) + sum(schools_change) {cumulative_window} AS n_schools",
            f"zeroifnull(n_enrolled) + sum(enrolled_change) {cumulative_window} AS n_enrolled",
            "schools_change",
            "enrolled_change",
        )
    )
