"""The main job: extract one municipality's schools from downloaded census archives."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import COLUMN_TYPES, LISTING_COLUMNS
from lousa.functions.numbers import format_count, size_mib
from lousa.functions.text import contains_pattern
from lousa.session import MetadataLimitError, checkpoint, run_concurrently
from lousa.sources import archives, census_csv
from lousa.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_COLUMNS = 30


@dataclass(frozen=True)
class ExplorationResult:
    """The result of ``explore_archives``.

    ``schools`` lists the municipality's records with ``is_match``; ``records`` has them with all
    columns; ``report`` summarizes each valid archive; and ``errors`` lists the invalid downloads.
    """

    schools: DataFrame
    records: DataFrame
    report: DataFrame
    errors: DataFrame


def explore_archives(
    downloads: DataFrame,
    member: str,
    municipality: int,
    pattern: str,
    warehouse: Warehouse,
) -> ExplorationResult:
    """Land and extract archives, filter to one municipality, and flag names matching ``pattern``.

    Writes ``archive_report`` and ``municipality_records``. The latter has every column of the
    archives that contain the municipality, with types inferred from all of the municipality's
    values. If there are too many columns for a table, each record is stored as a string map.
    """
    landed = (
        archives.land(downloads, warehouse)
        if "content" in downloads.columns
        else downloads
    )
    validated = archives.check(landed, member, warehouse)
    municipality_blocks = checkpoint(
        census_csv.filter_records_by_code(
            validated.blocks(), "co_municipio", municipality
        )
    )
    schools = _list_schools(municipality_blocks, pattern)
    records_table = warehouse.table("municipality_records")
    records, report = run_concurrently(
        warehouse.spark,
        lambda: records_table.replace(
            _read_all_columns(municipality_blocks.filter("size(records) > 0"))
        ),
        lambda: warehouse.table("archive_report").replace(
            _build_archive_report(validated.sound(), schools)
        ),
    )
    return ExplorationResult(schools, records, report, validated.errors())


def summarize_archives(
    downloads: DataFrame,
    member: str,
    municipality: int,
    pattern: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Return only the ``explore_archives`` report: size, CSV members, counts and first columns."""
    validated = archives.check(downloads, member, warehouse)
    municipality_blocks = census_csv.filter_records_by_code(
        validated.blocks(), "co_municipio", municipality
    )
    return _build_archive_report(
        validated.sound(), _list_schools(municipality_blocks, pattern)
    )


def _read_all_columns(blocks: DataFrame) -> DataFrame:
    try:
        return census_csv.read_all_columns(blocks, ["archive_id"])
    except MetadataLimitError as error:
        log.warning("%s; the municipality's records are kept as maps", error)
        return census_csv.read_maps(blocks, ["archive_id"])


def _list_schools(blocks: DataFrame, pattern: str) -> DataFrame:
    types = {name: COLUMN_TYPES[name] for name in LISTING_COLUMNS}
    schools = census_csv.read_columns(blocks, types, ["archive_id"])
    return schools.withColumn("is_match", contains_pattern("no_entidade", pattern))


def _build_archive_report(valid_archives: DataFrame, schools: DataFrame) -> DataFrame:
    counts = schools.groupBy("archive_id").agg(
        F.count("*").alias("n_municipality"), F.count_if("is_match").alias("n_matches")
    )
    return valid_archives.join(counts, "archive_id", "left").select(
        "archive_id",
        "n_bytes",
        size_mib(F.col("n_bytes")).alias("size_mib"),
        F.filter("members", archives.is_csv).alias("csv_members"),
        F.col("n_records").alias("n_total"),
        format_count("n_records").alias("n_total_text"),
        F.zeroifnull("n_municipality").alias("n_municipality"),
        F.zeroifnull("n_matches").alias("n_matches"),
        F.slice("header", 1, PREVIEW_COLUMNS).alias("first_columns"),
    )
