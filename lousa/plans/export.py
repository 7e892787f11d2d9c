"""Export the census as one CSV file per municipality, for local users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import COLUMN_TYPES
from lousa.operators.records import get_current_records
from lousa.sources import census_csv, csv_writer
from lousa.sources.folders import Folder
from lousa.sources.warehouse import Warehouse


def export_municipalities(
    schools: DataFrame, year: int, warehouse: Warehouse
) -> DataFrame:
    """Write a year's current records to one census CSV per municipality, sorted by school code.

    A municipality's file is always ``exports/YEAR/MUNICIPALITY.csv``, and each run replaces it
    atomically. If a municipality no longer has records, its file is truncated to the header. The
    manifest of files with records is written to ``exported_files`` and returned.
    """
    records = (
        get_current_records(schools, year)
        .filter("co_municipio IS NOT NULL")
        .select(*COLUMN_TYPES)
    )
    folder = f"{warehouse.folder('exports')}/{year}"
    with Folder.temporary(warehouse.spark, "export") as staging_dir:
        written = csv_writer.write_files(
            records, folder, staging_dir.path, "co_municipio", ["co_entidade"]
        )
        manifest = warehouse.table("exported_files").replace(written)
    csv_writer.truncate_stale_files(
        folder, manifest, csv_writer.format_header(records.columns)
    )
    return manifest


def read_export(exported_files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read census columns from exported files, with each record's ``record_no`` in its file."""
    types = {name: COLUMN_TYPES[name] for name in columns}
    return census_csv.read_numbered_records(exported_files.select("path"), types, [])
