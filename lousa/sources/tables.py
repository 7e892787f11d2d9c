"""Input table schemas and readers. Each table is a file or directory named ``NAME.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lousa.census import COLUMN_TYPES, EDITABLE_FIELDS


def _build_schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


SCHEMAS = {
    "census_archives": (
        "archive_id bigint, url string, census_year bigint, fetched_at timestamp_ntz, "
        "http_status int, content binary, path string"
    ),
    "csv_extracts": (
        "file_id bigint, file_name string, census_year bigint, arrived_at timestamp_ntz, "
        "content binary"
    ),
    "schools": f"record_id bigint, {_build_schema_ddl(COLUMN_TYPES)}, loaded_at timestamp_ntz",
    "school_updates": (
        "update_id bigint, co_entidade bigint, op string, changed_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_build_schema_ddl(EDITABLE_FIELDS)}"
    ),
    "name_searches": (
        "search_id bigint, requested_at timestamp_ntz, co_municipio bigint, wanted_name string, "
        "name_pattern string, confirmed_entidade bigint"
    ),
    "municipalities": (
        "co_municipio bigint, no_municipio string, co_uf bigint, no_uf string, no_regiao string, "
        "qt_habitantes bigint"
    ),
    "data_dictionary": (
        "column_name string, data_type string, is_required boolean, min_value double, "
        "max_value double, former_names array<string>, "
        "codes array<struct<code: bigint, label: string>>"
    ),
    "sql_models": "model_name string, sql_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_loose_files(spark: SparkSession, folder: str, census_year: int) -> DataFrame:
    """List one census year's files as ``csv_extracts`` rows, with ``path`` replacing ``content``."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        f"bigint({census_year}) AS census_year",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND"
        " AS arrived_at",
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
    )
