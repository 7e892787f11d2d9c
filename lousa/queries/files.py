"""Queries that read or write standalone census CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lousa.census import COLUMN_TYPES
from lousa.functions.csv_text import Dialect
from lousa.plans import conversion, export, incoming
from lousa.queries.parameters import YEAR
from lousa.sources import census_csv
from lousa.sources.dictionary import read_dictionary
from lousa.sources.tables import read_table
from lousa.sources.warehouse import Warehouse

TEXT_COLUMNS = ("no_entidade", "ds_endereco", "ds_observacao")
DECIMAL_COLUMNS = ("nu_latitude", "nu_longitude", "vl_saldo")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read school code, name, address and note from every file as strings."""
    columns = ["co_entidade", *TEXT_COLUMNS]
    return incoming.scan(
        _read_csv_extracts(spark, data_dir), columns, Warehouse.scratch(spark, "scan")
    )


def csv_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school names with non-ASCII characters, which are sensitive to the file encoding."""
    blocks = census_csv.read_blocks(_read_csv_extracts(spark, data_dir))
    column_types = {"co_entidade": "bigint", "no_entidade": "string"}
    names = census_csv.read_columns(blocks, column_types, ["file_id"])
    return names.filter(F.col("no_entidade").rlike(r"[^\x00-\x7F]"))


def csv_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse coordinates and balances as decimals and report malformed values."""
    return incoming.read_decimals(_read_csv_extracts(spark, data_dir), DECIMAL_COLUMNS)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all of its values."""
    return incoming.infer_file_types(_read_csv_extracts(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null tokens used in each column."""
    return incoming.count_null_tokens(_read_csv_extracts(spark, data_dir))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each file's header and the data dictionary."""
    return incoming.detect_schema_drift(
        _read_csv_extracts(spark, data_dir), read_dictionary(spark, data_dir)
    )


def csv_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot counts and indicators from all files into one table, using current column names."""
    return incoming.store_measures(
        _read_csv_extracts(spark, data_dir),
        read_dictionary(spark, data_dir),
        Warehouse.scratch(spark, "measures"),
    )


def csv_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, quarantine invalid ones and return both counts per file."""
    return incoming.validate_files(
        _read_csv_extracts(spark, data_dir),
        read_dictionary(spark, data_dir),
        Warehouse.scratch(spark, "validate"),
    )


def csv_transcode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode each file to UTF-8 and return its source encoding, output size and checksum."""
    output_files = incoming.transcode_to_utf8(
        _read_csv_extracts(spark, data_dir), Warehouse.scratch(spark, "utf8")
    )
    return output_files.select(
        "file_id", "encoding", "n_non_ascii", "n_bytes", "sha256"
    )


def csv_dialect_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each file to comma-delimited UTF-8 with decimal points and read the output back."""
    source_dialect = Dialect(encoding=None)
    target_dialect = Dialect(",", "utf-8", ".")
    files = _read_csv_extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "convert")
    output_files = conversion.convert_csv_dialect(
        files, source_dialect, target_dialect, DECIMAL_COLUMNS, warehouse
    )
    column_types = {
        name: COLUMN_TYPES[name]
        for name in ("co_entidade", *TEXT_COLUMNS, *DECIMAL_COLUMNS)
    }
    return census_csv.read_numbered_records(
        output_files, column_types, ["file_id"], target_dialect
    )


def municipality_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the target year as one CSV file per municipality and read the files back."""
    exported_files = export.export_municipalities(
        read_table(spark, data_dir, "schools"), YEAR, Warehouse.scratch(spark, "export")
    )
    key_columns = ["co_entidade", "co_municipio"]
    value_columns = ["no_entidade", "vl_saldo", "ds_observacao"]
    return export.read_export(exported_files, key_columns + value_columns).select(
        *key_columns, "record_no", *value_columns
    )


def _read_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_extracts")
