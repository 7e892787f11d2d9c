"""Tests that daily loads and edit feed merges handle reruns, out-of-order batches and failures."""

from datetime import date, datetime

import pytest

from lousa.plans import daily, edits
from tests.support.builders import make_edit, schools, table
from tests.support.compare import collect_sorted_rows
from tests.support.failures import with_failing_rows, stopped_before_commit_of

DAY = 24 * 60


def june_date(day: int) -> date:
    return date(2026, 6, day)


@pytest.fixture
def feed(spark):
    return lambda *rows: table(spark, "school_updates", rows)


def test_load_overwrites_only_requested_partitions_and_clears_empty_days(
    feed, warehouse
):
    target = warehouse.table("days")
    minute_offsets = [-0.01, 0, DAY - 0.01, DAY, 2 * DAY, 3 * DAY]
    updates = feed(
        *(make_edit(n, 1, offset) for n, offset in enumerate(minute_offsets))
    )
    daily.load_daily_partitions(updates, target, june_date(10), june_date(12))
    loaded = target.read().selectExpr("update_id", "day(day)")
    assert collect_sorted_rows(loaded) == [(1, 10), (2, 10), (3, 11), (4, 12)]

    daily.load_daily_partitions(
        feed(make_edit(7, 1, 0), *[make_edit(8, 1, 2 * DAY)] * 2),
        target,
        june_date(11),
        june_date(12),
    )
    assert collect_sorted_rows(target.read().select("update_id")) == [
        (1,),
        (2,),
        (8,),
        (8,),
    ]


def test_interrupted_catch_up_resumes_from_unfinished_days(feed, warehouse):
    updates = feed(make_edit(1, 1, 0), make_edit(2, 1, DAY), make_edit(3, 1, 3 * DAY))
    loader = daily.DailyLoader(warehouse, june_date(10), days_per_write=1)
    assert loader.catch_up(updates, datetime(2026, 6, 10, 23, 59)) == []
    assert loader.catch_up(updates, datetime(2026, 6, 11)) == [june_date(10)]
    with stopped_before_commit_of("finished_days"):
        loader.catch_up(updates, datetime(2026, 6, 13, 12))

    assert loader.catch_up(updates, datetime(2026, 6, 13, 12)) == [
        june_date(11),
        june_date(12),
    ]
    status = loader.status().select("day", "attempt", "n_rows")
    assert collect_sorted_rows(status) == [
        (june_date(10), 1, 1),
        (june_date(11), 2, 1),
        (june_date(12), 2, 0),
    ]


def test_merge_ignores_stale_edits_and_quarantines_invalid_edits(
    spark, feed, warehouse
):
    target = edits.SchoolTable(warehouse)
    target.start(schools(spark, {"co_entidade": 1}, {"co_entidade": 2}), 2025)
    newer_batch = feed(
        make_edit(1, 1, 10, op="D"),
        make_edit(2, 3, 10),
        make_edit(3, None, 10),
        make_edit(4, 2, 10, op="u"),
    )
    for batch in (
        newer_batch,
        feed(make_edit(5, 1, 5), make_edit(6, 3, 5)),
        newer_batch,
    ):
        target.merge(batch)
    with pytest.raises(Exception, match="cannot be computed"):
        target.merge(with_failing_rows(feed(make_edit(7, 2, 20))))

    merged = target.read().select("co_entidade", "origin", "update_id")
    assert collect_sorted_rows(merged) == [(2, "census", None), (3, "inserted", 2)]
    assert collect_sorted_rows(
        warehouse.table("unmerged_updates").read().select("update_id")
    ) == [(3,), (4,)]


@pytest.mark.parametrize(
    "unwritten", ["municipal_changes", "counted_schools", "municipal_totals"]
)
def test_totals_recover_from_failure_at_any_write(spark, feed, warehouse, unwritten):
    mart = edits.MunicipalTotals(warehouse)
    census = ({"co_entidade": n, "co_municipio": 1, "qt_mat_total": 10} for n in (1, 2))
    mart.start(schools(spark, *census), 2025)
    updates = feed(
        make_edit(1, 1, 0, co_municipio=2, qt_mat_total=15),
        make_edit(2, 2, DAY, op="D"),
    )
    with stopped_before_commit_of(unwritten):
        mart.refresh(updates, june_date(10))
    mart.refresh(updates, june_date(11))

    assert collect_sorted_rows(mart.totals.read()) == [(1, 0, 0), (2, 1, 15)]
    assert collect_sorted_rows(mart.changes.read()) == [
        (june_date(10), 1, 1, 10, -1, -10),
        (june_date(10), 2, 1, 15, 1, 15),
        (june_date(11), 1, 0, 0, -1, -10),
    ]
