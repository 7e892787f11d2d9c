"""Deduplication of census records and validation of edits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.census import EDITABLE_FIELDS
from lousa.operators.ordering import latest_per_group

# Sort order for last-write-wins resolution of edits to the same school.
EDIT_ORDER = ("changed_at", "update_id")


def get_current_records(schools: DataFrame, year: int | None = None) -> DataFrame:
    """Return the record with the greatest ``record_id`` for each school code and year.

    This resolves replayed loads and corrections. Rows without a school code are dropped. Filter
    on other columns only afterwards, or a superseded record could be selected as the current one.
    """
    filtered = schools.filter("co_entidade IS NOT NULL")
    if year is not None:
        filtered = filtered.filter(F.col("nu_ano_censo") == year)
    return latest_per_group(filtered, ["co_entidade", "nu_ano_censo"], ["record_id"])


def value_at_year_offset(column: str, offset: int) -> Column:
    """Return the school's value exactly ``offset`` years later, or null if that year is missing.

    Apply this to current records only.
    """
    return F.expr(
        f"first({column}) OVER (PARTITION BY co_entidade ORDER BY nu_ano_censo "
        f"RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING)"
    )


def is_valid_update() -> Column:
    """Return whether an edit is a ``U`` or ``D`` with a school code and timestamp. Never null."""
    return F.expr(
        "coalesce(op IN ('U', 'D'), false) AND co_entidade IS NOT NULL AND changed_at IS NOT NULL"
    )


def derive_edit_states(updates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the school's state after each valid edit. Redelivered edits are not deduplicated.

    ``U`` sets all editable fields, nulls included. ``D`` sets ``is_deleted`` and nulls the fields.
    """
    return updates.filter(is_valid_update()).selectExpr(
        "co_entidade",
        "update_id",
        "changed_at",
        "op = 'D' AS is_deleted",
        *(f"CASE WHEN op = 'U' THEN {name} END AS {name}" for name in EDITABLE_FIELDS),
        *keep,
    )
