import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from lousa.session import build_session, session_settings
from lousa.sources.warehouse import Warehouse
from tests.support import awkward_tables

DEFAULT_TABLES = "mixed"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_TABLES,
        help="what to run whole queries on, joined by commas: folders under TEST_DATA_DIR, "
        "'empty', 'awkward' or 'awkward-SEED' (odd rows), 'mixed' (those and the smallest folder)",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", DEFAULT_TABLES).split(",")
        datasets = list(
            dict.fromkeys([*datasets, *getattr(metafunc.module, "ALSO_ON", [])])
        )
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with task retries enabled, as on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, spark, data_root, small_data_dir, tmp_path_factory) -> str:
    """Return a directory containing all input tables for the requested dataset."""
    dataset, _, seed = request.param.partition("-")
    if dataset not in ("mixed", "awkward", "empty"):
        return str(data_root / request.param)
    tables = {} if dataset == "empty" else awkward_tables.make_tables(int(seed or 0))
    if dataset == "mixed":
        tables = awkward_tables.merge_with_stored_tables(tables, small_data_dir)
    output_dir = tmp_path_factory.mktemp(dataset)
    awkward_tables.write_tables(output_dir, tables)
    return str(output_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session configuration for the rest of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def like_a_cluster(settings):
    """Simulate large-table plans by disabling partition coalescing and auto broadcast joins."""
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
