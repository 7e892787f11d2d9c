"""Queries over the downloaded census archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lousa.census import CENSUS_MEMBER, COURSE_MEMBER, COURSE_TYPES
from lousa.functions import numbers
from lousa.plans import archive_audit, courses, extract, landing
from lousa.plans.archive_load import ArchiveLoader
from lousa.queries.parameters import MUNICIPALITY, NAME_PATTERN, YEAR
from lousa.sources import archives, census_csv, files
from lousa.sources.dictionary import read_dictionary
from lousa.sources.tables import read_table
from lousa.sources.warehouse import Warehouse


def census_extract_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract schools for the target municipality and year, flagging name matches."""
    downloads = _read_downloads(spark, data_dir).filter(F.col("census_year") == YEAR)
    warehouse = Warehouse.scratch(spark, "explore")
    return extract.explore_archives(
        downloads, CENSUS_MEMBER, MUNICIPALITY, NAME_PATTERN, warehouse
    ).schools


def census_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, CSV members, first columns, record counts and name matches per valid archive."""
    downloads = _read_downloads(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "report")
    return extract.summarize_archives(
        downloads, CENSUS_MEMBER, MUNICIPALITY, NAME_PATTERN, warehouse
    )


def census_land_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all census years into one typed table and return its main columns."""
    census_df = landing.load_typed_census(
        _read_downloads(spark, data_dir),
        read_dictionary(spark, data_dir),
        Warehouse.scratch(spark, "land"),
    )
    return census_df.select(
        "archive_id",
        "census_year",
        "co_entidade",
        "no_entidade",
        "co_municipio",
        "tp_dependencia",
        "tp_localizacao",
        "nu_latitude",
        "vl_saldo",
        "qt_salas",
        "qt_mat_total",
    )


def census_elt_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw archives into a staging table and aggregate by municipality and network."""
    return landing.refresh_summary(
        _read_downloads(spark, data_dir),
        read_table(spark, data_dir, "municipalities"),
        Warehouse.scratch(spark, "refresh"),
    )


def zip_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every archive, flagging CSV files."""
    return archives.list_members(
        _read_downloads(spark, data_dir), Warehouse.scratch(spark, "members")
    )


def suffix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive members whose path ends in ``.csv``."""
    return (
        zip_list_members(spark, data_dir)
        .filter("is_csv")
        .select("archive_id", "member")
    )


def size_mib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each download in MiB, or null if it has no response body."""
    sizes = files.compute_file_sizes(
        _read_downloads(spark, data_dir).select("archive_id", "content", "path")
    )
    return sizes.select(
        "archive_id", numbers.size_mib(F.col("n_bytes")).alias("size_mib")
    )


def zip_read_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the course files from all archives into one DataFrame."""
    checked_downloads = archives.check(
        _read_downloads(spark, data_dir),
        COURSE_MEMBER,
        Warehouse.scratch(spark, "courses"),
    )
    return census_csv.read_columns(
        checked_downloads.blocks(), COURSE_TYPES, ["archive_id", "census_year"]
    )


def course_offer_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize course offerings and enrolment by year, municipality and network."""
    return courses.summarize_course_offerings(
        _read_downloads(spark, data_dir), Warehouse.scratch(spark, "offer")
    )


def archive_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every download and flag the URLs to retry."""
    return archive_audit.check_archive_integrity(_read_downloads(spark, data_dir))


def archive_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load downloads fetched before 25 June, then all downloads twice, and return the ledger."""
    downloads = _read_downloads(spark, data_dir)
    loader = ArchiveLoader(Warehouse.scratch(spark, "load"))
    loader.run(downloads.filter("fetched_at < TIMESTAMP_NTZ '2026-06-25'"))
    loader.run(downloads)
    loader.run(downloads)
    return loader.ledger().select("archive_id", "run_no", "action", "n_records_after")


def archive_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that changed between published revisions of an archive."""
    warehouse = Warehouse.scratch(spark, "revisions")
    return archive_audit.diff_revisions(_read_downloads(spark, data_dir), warehouse)


def archive_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target year's loaded census with its source archives, by school."""
    return archive_audit.reconcile_archives(
        _read_downloads(spark, data_dir),
        read_table(spark, data_dir, "schools"),
        YEAR,
        Warehouse.scratch(spark, "reconcile"),
    )


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_archives")
