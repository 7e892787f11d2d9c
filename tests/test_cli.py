import shutil
from datetime import UTC, datetime, timedelta

import pytest

from lousa.cli import main
from lousa.queries.catalog import QUERIES
from lousa.sources.tables import table_path
from tests.support.builders import make_download
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def lousa(spark, small_data_dir, warehouse, tmp_path):
    """Return a CLI runner that expands {data}, {warehouse} and {tmp} to the test directories."""
    paths = {"data": small_data_dir, "warehouse": warehouse.path, "tmp": tmp_path}
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_list_prints_every_query_with_description(lousa, capsys):
    assert lousa("list") == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert dict(entries).keys() == QUERIES.keys()


def test_search_matches_equivalent_catalog_query(spark, lousa, tmp_path):
    lousa("query --name search_names --data {data} --output {tmp}/ready")
    lousa(
        "search --data {data} --year 2025 --municipality 2932408 --pattern integra|lagoa"
        " --output {tmp}/asked"
    )
    expected, actual = (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name in ("ready", "asked")
    )
    assert actual == expected != []


def test_explore_prints_matching_schools_and_fails_on_bad_url(lousa, tmp_path, capsys):
    census_csv = "CO_MUNICIPIO;NO_ENTIDADE\n7;Escola Integração\n8;Elsewhere".encode(
        "latin-1"
    )
    archive = tmp_path / "census.zip"
    archive.write_bytes(make_download(1, census_csv)["content"])
    (tmp_path / "urls.txt").write_text(
        f"{archive.as_uri()}\n\n{archive.as_uri()}.missing\n"
    )

    exit_code = lousa(
        "explore --urls {tmp}/urls.txt --year 2025 --municipality 7 --pattern INTEGRA"
        " --header User-Agent:lousa --warehouse {warehouse}"
    )
    stdout = capsys.readouterr().out
    assert exit_code == 1
    assert "Escola Integração" in stdout
    assert "census.zip.missing" in stdout
    assert "Elsewhere" not in stdout


def test_fetch_downloads_urls(lousa, warehouse, tmp_path):
    (tmp_path / "urls.txt").write_text((tmp_path / "urls.txt").as_uri())
    assert lousa("fetch --urls {tmp}/urls.txt --warehouse {warehouse} --timeout 5") == 0
    assert warehouse.table("fetch_manifest").read().first().status == "landed"


def test_exported_files_can_be_validated(spark, lousa, warehouse, tmp_path):
    lousa("export --data {data} --year 2025 --warehouse {warehouse}")
    files_df = warehouse.table("exported_files").read()
    export_dir = files_df.first().path.rpartition("/")[0]
    lousa(
        f"validate --files {export_dir} --year 2025"
        " --data {data} --warehouse {warehouse} --output {tmp}/counts"
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert (
        counts_df.filter("n_records > 0 AND n_overlong + n_bad_type = 0").count()
        == files_df.count()
    )


def test_nightly_fails_when_model_fails(lousa, tmp_path):
    (tmp_path / "models").mkdir()
    (tmp_path / "models" / "broken.sql").write_text("select nothing from schools")
    command = "nightly --day 2026-06-20 --models {tmp}/models --data {data} --warehouse {warehouse}"
    assert lousa(command) == 1


def test_load_days_loads_requested_date_range(lousa, warehouse):
    date_args = "--first-day 2026-07-06 --last-day 2026-07-08"
    assert lousa("load-days --data {data} --warehouse {warehouse} " + date_args) == 0
    bounds_df = (
        warehouse.table("updates_by_day")
        .read()
        .selectExpr("min(day(day))", "max(day(day))")
    )
    assert collect_sorted_rows(bounds_df) == [(6, 8)]


def test_catch_up_loads_each_completed_day_once(lousa, capsys):
    first_day = datetime.now(UTC).date() - timedelta(days=2)
    for _ in range(2):
        lousa(
            "catch-up --data {data} --warehouse {warehouse} --first-day "
            + str(first_day)
        )
    assert capsys.readouterr().out.splitlines() == ["loaded 2 days", "loaded 0 days"]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream --job schools", "live_schools"),
        ("watch --data {data} --year 2025 --pattern LAGOA", "name_alerts"),
    ],
)
def test_stream_stops_after_processing_available_data(
    lousa, small_data_dir, warehouse, tmp_path, command, table
):
    (tmp_path / "landing").mkdir()
    shutil.copy(table_path(small_data_dir, "school_updates"), tmp_path / "landing")
    assert lousa(command + " --landing {tmp}/landing --warehouse {warehouse}") == 0
    assert not warehouse.table(table).read().isEmpty()
