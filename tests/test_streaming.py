"""Test streaming jobs against mid-batch failures, duplicate deliveries and late-arriving data."""

from datetime import timedelta
from functools import partial

import pytest

from lousa.streaming import archives, edits
from lousa.streaming.feeds import Feed, await_all
from tests.support.batches import N_DOWNLOADS, make_large_downloads, only_small_batches
from tests.support.builders import JUNE_10, make_download, make_edit, schools, table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.failures import stopped_after_commit_of, stopped_before_commit_of


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a helper that writes rows to the feed and runs a job on all available data."""
    feed = Feed(str(tmp_path / "landing"), state_partitions=2)

    def write_and_run(job, *rows, source="school_updates"):
        if rows:
            table(spark, source, rows).write.mode("append").parquet(feed.folder)
        await_all(job(feed, warehouse))

    return write_and_run


def test_daily_counts_deduplicate_edits(run, warehouse):
    at_cutoff = make_edit(1, 7, 0, received_at=JUNE_10 + timedelta(hours=72))
    past_cutoff = make_edit(
        2, 7, 0, received_at=JUNE_10 + timedelta(hours=72, microseconds=1)
    )
    with stopped_after_commit_of("daily_update_counts"):
        run(edits.count_daily_updates, at_cutoff, past_cutoff, past_cutoff)
    run(edits.count_daily_updates, at_cutoff, past_cutoff, make_edit(3, 7, 1, op=None))

    counts_df = warehouse.table("daily_update_counts").read()
    assert collect_sorted_rows(counts_df) == [(JUNE_10.date(), 1, 1, 0, 1, 1)]
    assert collect_sorted_rows(
        warehouse.table("too_late_updates").read().select("update_id")
    ) == [(2,)]


def test_upsert_does_not_overwrite_newer_edit_with_older(run, warehouse):
    delete_edit = make_edit(1, 7, 10, op="D")
    invalid_edit = make_edit(2, 7, 20, op="X")
    with stopped_before_commit_of("live_schools"):
        run(edits.upsert_schools, delete_edit, invalid_edit)
    run(edits.upsert_schools, delete_edit, invalid_edit, make_edit(3, 7, -500_000))

    live_df = warehouse.table("live_schools").read()
    actual_df = live_df.select("update_id", "is_deleted", "co_municipio", "n_updates")
    assert collect_sorted_rows(actual_df) == [(1, True, None, 2)]
    assert collect_sorted_rows(
        warehouse.table("invalid_updates").read().select("update_id")
    ) == [(2,)]


def test_name_alerts_keep_earliest_match_per_school(spark, run, warehouse):
    census_df = schools(spark, {"co_entidade": 8, "no_entidade": "Lagoa"})
    job = partial(edits.watch_names, schools=census_df, year=2025, pattern="LAGOA")
    run(
        job,
        make_edit(1, 7, 10, no_entidade="lagoa 1"),
        make_edit(2, 8, 10, no_entidade="lagoa 2"),
    )
    run(job, make_edit(3, 7, 5, no_entidade="lagoa 3"), make_edit(4, 7, 20, op="D"))

    alerts_df = warehouse.table("name_alerts").read()
    assert collect_sorted_rows(
        alerts_df.select("co_entidade", "update_id", "census_name")
    ) == [(7, 3, None)]


def test_late_edit_merges_two_sessions(run, warehouse):
    run(
        edits.group_sessions,
        make_edit(1, 7, 0),
        make_edit(2, 7, 60),
        make_edit(3, 7, 90.01),
    )
    with stopped_after_commit_of("edit_sessions"):
        run(edits.group_sessions, make_edit(4, 7, 30))
    run(edits.group_sessions, make_edit(4, 7, 30), make_edit(1, 7, 0))

    sessions_df = warehouse.table("edit_sessions").read()
    assert collect_sorted_rows(sessions_df.select("last_update_id", "n_updates")) == [
        (2, 3),
        (3, 1),
    ]


@pytest.mark.parametrize("stopped", [stopped_before_commit_of, stopped_after_commit_of])
def test_each_archive_is_ingested_exactly_once(run, warehouse, stopped):
    ingest = partial(run, archives.ingest_archives, source="census_archives")
    with stopped("ingested_records"):
        ingest(make_download(1, b"CODE\na\na"), make_download(2, b""))
    ingest(make_download(3, b"CODE\nb"))

    records_df = (
        warehouse.table("ingested_records").read().select("archive_id", "record.CODE")
    )
    assert collect_sorted_rows(records_df) == [(1, "a"), (1, "a"), (3, "b")]
    invalid_df = (
        warehouse.table("unsound_downloads").read().select("archive_id", "verdict")
    )
    assert collect_sorted_rows(invalid_df) == [(2, "csv_unreadable")]


def test_stream_extracts_archives_in_small_batches(spark, warehouse, tmp_path):
    feed = Feed(str(tmp_path / "landing"))
    make_large_downloads(spark).write.parquet(feed.folder)
    with only_small_batches(spark):
        await_all(archives.ingest_archives(feed, warehouse))

    records_df = (
        warehouse.table("ingested_records")
        .read()
        .select("archive_id", "record.QT_ALUNOS")
    )
    assert_same_rows(
        records_df, [(archive_id, "10") for archive_id in range(N_DOWNLOADS)]
    )
