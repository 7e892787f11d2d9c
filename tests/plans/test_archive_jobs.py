"""Tests for the output tables and failure recovery of the archive jobs."""

from datetime import date

import pytest

from lousa.census import CENSUS_MEMBER
from lousa.plans import extract, landing, nightly
from lousa.plans.archive_load import ArchiveLoader
from lousa.sources import archives
from lousa.sources.dictionary import ColumnRule, Dictionary
from tests.support.batches import N_DOWNLOADS, make_large_downloads, only_small_batches
from tests.support.builders import JUNE_10, make_download, table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.failures import stopped_before_commit_of

OTHER_URL = "https://example.org/other.zip"
DICTIONARY = Dictionary(
    [
        ColumnRule("CO_ENTIDADE", "bigint"),
        ColumnRule("QT_MAT_TOTAL", "bigint", max_value=10, former_names=("QT_ALUNOS",)),
    ]
)


@pytest.fixture
def downloads(spark):
    return lambda *rows: table(spark, "census_archives", rows)


def test_explore_stores_all_municipality_columns_with_inferred_types(
    downloads, warehouse
):
    downloads_df = downloads(
        make_download(1, b"CO_MUNICIPIO;NO_ENTIDADE;VL_SALDO\n7;Lagoa;1\n8;Lagoa;2"),
        make_download(
            2, b"co_municipio;NO_ENTIDADE;VL_SALDO;ARCHIVE_ID\n7;NA;2,5;true"
        ),
        make_download(3, b"", http_status=404),
    )
    result = extract.explore_archives(
        downloads_df, CENSUS_MEMBER, 7, "LAGOA", warehouse
    )

    stored = warehouse.table("municipality_records").read()
    assert stored.columns[1:] == [
        "co_municipio",
        "no_entidade",
        "vl_saldo",
        "archive_id_",
    ]
    assert collect_sorted_rows(stored) == [
        (1, 7, "Lagoa", 1.0, None),
        (2, 7, None, 2.5, True),
    ]
    assert collect_sorted_rows(result.schools.select("archive_id", "is_match")) == [
        (1, True),
        (2, False),
    ]
    counts = result.report.select(
        "archive_id", "n_total", "n_municipality", "n_matches"
    )
    assert collect_sorted_rows(counts) == [(1, 2, 1, 1), (2, 1, 1, 0)]
    assert collect_sorted_rows(result.errors.select("archive_id", "error")) == [
        (3, "HTTP status 404")
    ]
    assert warehouse.table("landed_archives").read().filter("size_mib = 0").count() == 3


def test_landing_quarantines_type_errors_and_overwrites_table(downloads, warehouse):
    landing.load_typed_census(
        downloads(make_download(9, b"CO_ENTIDADE\n9")), DICTIONARY, warehouse
    )
    downloads_df = downloads(
        make_download(1, b"CO_ENTIDADE\n0"),
        make_download(2, b"QT_ALUNOS;UNKNOWN;CO_ENTIDADE\n500;x;1\n12F;x;2"),
        make_download(3, b'"unclosed'),
    )
    landed = landing.load_typed_census(downloads_df, DICTIONARY, warehouse)

    assert collect_sorted_rows(landed) == [(2, 2025, 1, 500)]
    assert all("/census_year=2025/" in path for path in landed.inputFiles())
    quarantine = warehouse.table("census_quarantine").read()
    findings = quarantine.selectExpr("archive_id", "inline(findings)")
    assert collect_sorted_rows(findings) == [(2, "bad_type", "QT_MAT_TOTAL", "12F")]


def test_refresh_reuses_staged_data_until_inputs_change(spark, downloads, warehouse):
    municipalities = table(
        spark, "municipalities", [{"co_municipio": 7, "no_municipio": "Vila"}]
    )
    header = b"CO_ENTIDADE;CO_MUNICIPIO;TP_DEPENDENCIA;QT_ALUNOS\n"
    first_download = make_download(
        1, header + b"1;7;3;10\n1;7;3;10\n;7;3;1\n2;8;3;1\n3;7;9;1"
    )
    with stopped_before_commit_of("network_summary"):
        landing.refresh_summary(downloads(first_download), municipalities, warehouse)

    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(archives, "check")
        summary = landing.refresh_summary(
            downloads(first_download), municipalities, warehouse
        )
    assert collect_sorted_rows(summary) == [(2025, 7, 3, "Vila", 2, 1, 0, 20)]
    reasons = sorted(
        row.reason for row in warehouse.table("rejected_census").read().collect()
    )
    assert reasons == ["no_school_code", "unknown_municipality", "unknown_network"]

    with_empty_revision = downloads(first_download, make_download(2, header))
    assert landing.refresh_summary(
        with_empty_revision, municipalities, warehouse
    ).isEmpty()


def test_loader_replaces_only_changed_urls_and_recovers_from_failure(
    downloads, warehouse
):
    loader = ArchiveLoader(warehouse)

    def collect_loaded_rows():
        return collect_sorted_rows(loader.records().select("archive_id", "record.CODE"))

    rows = [
        make_download(10, b"CODE\na\nb"),
        make_download(11, b"CODE\nc", url=OTHER_URL),
    ]
    loader.run(downloads(*rows))
    rows += [
        make_download(12, b"CODE\nd\nd"),
        make_download(13, b"CODE\ne;surplus", url=OTHER_URL),
    ]
    with stopped_before_commit_of("download_ledger"):
        loader.run(downloads(*rows))
    loader.run(downloads(*rows))
    assert collect_loaded_rows() == [(11, "c"), (12, "d"), (12, "d")]

    stale_download = make_download(1, b"CODE\nz")
    empty_download = make_download(14, b"CODE", url=OTHER_URL)
    loader.run(downloads(*rows, stale_download, empty_download))
    assert collect_loaded_rows() == [(12, "d"), (12, "d")]
    assert loader.ledger().count() == 6


def test_nightly_run_loads_available_downloads_and_is_idempotent(
    downloads, warehouse, tmp_path
):
    (tmp_path / "models").mkdir()
    (tmp_path / "models" / "ids.sql").write_text(
        "select distinct record_id from schools"
    )
    downloads_df = downloads(
        make_download(1, b"CO_ENTIDADE\n1\n2\nx"),
        make_download(2, b"", http_status=None),
        make_download(24, b"CO_ENTIDADE\n3", url=OTHER_URL),
    )
    for day in (10, 11, 11):
        models_dir = str(tmp_path / "models")
        log = nightly.run_day(
            date(2026, 6, day), downloads_df, DICTIONARY, models_dir, {}, warehouse
        )

    def make_log_entries(day, n_valid, n_loaded):
        return [
            (date(2026, 6, day), "extract", "sound", "loaded", n_valid),
            (date(2026, 6, day), "extract", "no_response", "rejected", 1),
            (date(2026, 6, day), "load", "2025", "loaded", n_loaded),
            (date(2026, 6, day), "load", "2025", "quarantined", 1),
            (date(2026, 6, day), "transform", "ids", "built", n_loaded),
        ]

    assert_same_rows(log, make_log_entries(10, 1, 2) + make_log_entries(11, 2, 3))


@pytest.mark.parametrize("wide_records", [b"", b"7;Lagoa"])
def test_explore_handles_archive_with_very_wide_schema(
    downloads, warehouse, wide_records
):
    header = b"CO_MUNICIPIO;NO_ENTIDADE"
    wide_csv = (
        header + b"".join(b";C%d" % n for n in range(10_001)) + b"\n" + wide_records
    )
    downloads_df = downloads(
        make_download(1, header + b"\n7;Lagoa"), make_download(2, wide_csv)
    )
    result = extract.explore_archives(
        downloads_df, CENSUS_MEMBER, 7, "LAGOA", warehouse
    )
    assert result.report.count() == 2
    assert result.schools.count() == result.records.count() == 1 + bool(wide_records)


@pytest.mark.parametrize("n_partitions", ["3", "7"])
def test_record_ids_follow_download_and_line_order(
    downloads, warehouse, tmp_path, like_a_cluster, settings, n_partitions
):
    def make_sequential_csv(first: int, last: int) -> bytes:
        lines = (b"%d;%s\n" % (n, b"x" * 500) for n in range(first, last + 1))
        return b"CO_ENTIDADE;FILLER\n" + b"".join(lines)

    settings({"spark.sql.shuffle.partitions": n_partitions})
    first_download = make_download(
        9, make_sequential_csv(1, 4000), fetched_at=JUNE_10, url=OTHER_URL
    )
    downloads_df = downloads(
        make_download(1, make_sequential_csv(4001, 8000)), first_download
    )
    nightly.run_day(
        date(2026, 6, 10), downloads_df, DICTIONARY, str(tmp_path), {}, warehouse
    )
    assert (
        ArchiveLoader(warehouse).records().filter("record_id = co_entidade").count()
        == 8000
    )


def test_refresh_extracts_archives_in_small_batches(spark, warehouse):
    municipalities = table(
        spark, "municipalities", [{"co_municipio": 7, "no_municipio": "Vila"}]
    )
    with only_small_batches(spark):
        summary = landing.refresh_summary(
            make_large_downloads(spark), municipalities, warehouse
        )
    assert collect_sorted_rows(summary) == [
        (2025, 7, 3, "Vila", N_DOWNLOADS, 1, 0, 10 * N_DOWNLOADS)
    ]


def test_report_extracts_archives_in_small_batches(spark, warehouse):
    with only_small_batches(spark):
        report = extract.summarize_archives(
            make_large_downloads(spark), CENSUS_MEMBER, 7, "LAGOA", warehouse
        )
    counts = report.select("archive_id", "n_total", "n_municipality")
    assert_same_rows(counts, [(n, 1, 1) for n in range(N_DOWNLOADS)])


def test_nightly_run_extracts_archives_in_small_batches(spark, warehouse):
    day = date(2026, 7, 9)
    empty_models = table(spark, "sql_models", [])
    with only_small_batches(spark):
        log = nightly.run_day(
            day, make_large_downloads(spark), DICTIONARY, empty_models, {}, warehouse
        )
    tasks = [("extract", "sound"), ("load", "2025")]
    assert_same_rows(log, [(day, *task, "loaded", N_DOWNLOADS) for task in tasks])
