"""Read, profile and validate standalone census CSV files submitted by local offices.

Every job takes a DataFrame of files with a unique ``file_id`` and their ``content`` or ``path``.
"""

import codecs
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.functions import csv_text
from lousa.functions.csv_text import CENSUS_DIALECT, Dialect
from lousa.functions.text import text_array
from lousa.operators.joins import broadcast_if_small
from lousa.session import (
    ARROW_BATCH_SETTINGS,
    checkpoint,
    run_concurrently,
    session_settings,
)
from lousa.sources import census_csv
from lousa.sources import files as storage
from lousa.sources.dictionary import FAULTS, Dictionary
from lousa.sources.warehouse import Warehouse

MEASURE_PATTERN = r"\A(?:QT|IN)_"


def scan(files: DataFrame, columns: Sequence[str], warehouse: Warehouse) -> DataFrame:
    """Read the given columns as strings from all readable files.

    Unreadable files and records with extra fields are skipped and reported in ``scan_errors``.
    """
    raw_blocks = checkpoint(census_csv.open_files(files))
    warehouse.report(
        "scan_errors", find_read_errors(raw_blocks), "files or records cannot be read"
    )
    types = dict.fromkeys(columns, "string")
    return census_csv.read_columns(
        census_csv.filter_readable_blocks(raw_blocks), types, ["file_id"]
    )


def find_read_errors(
    raw_blocks: DataFrame, dialect: Dialect = CENSUS_DIALECT
) -> DataFrame:
    """Return an ``error`` for each unreadable file and each ``record`` with extra fields.

    ``raw_blocks`` is the output of ``open_files``.
    """
    overlong_records = F.when(
        F.col("fault").isNull(), census_csv.find_overlong_records(dialect)
    )
    return raw_blocks.withColumn("overlong", overlong_records).selectExpr(
        "file_id",
        "nvl(fault, 'overlong_record') AS error",
        "explode(nvl(overlong, array(NULL))) AS record",
    )


def read_decimals(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read each record's school code and decimal ``columns``; invalid values go to ``rejected``."""
    types = {"co_entidade": "bigint", **dict.fromkeys(columns, "string")}
    raw_records = census_csv.read_columns(
        census_csv.read_blocks(files), types, ["file_id"]
    )
    rejected = F.filter(
        F.array(*columns),
        lambda text: text.isNotNull() & csv_text.parse_decimal(text).isNull(),
    )
    return raw_records.select(
        "file_id",
        "co_entidade",
        *(csv_text.parse_decimal(F.col(name)).alias(name) for name in columns),
        rejected.alias("rejected"),
    )


def infer_file_types(files: DataFrame) -> DataFrame:
    """Infer each file's column types from all values, and count the non-null values per column."""
    return (
        census_csv.explode_cells(census_csv.read_blocks(files), ["file_id"])
        .withColumn("possible", csv_text.compatible_type_mask(F.col("field")))
        .groupBy("file_id", "ordinal", "column_name")
        .agg(
            csv_text.inferred_type("possible").alias("inferred_type"),
            F.count("possible").alias("n_present"),
        )
    )


def count_null_tokens(files: DataFrame) -> DataFrame:
    """Count occurrences and distinct files for each column and null token."""
    return (
        census_csv.explode_cells(census_csv.read_blocks(files), ["file_id"])
        .filter(csv_text.is_null_token(F.col("field")))
        .groupBy(
            F.upper("column_name").alias("column_name"), F.col("field").alias("token")
        )
        .agg(
            F.count("*").alias("n_fields"), F.count_distinct("file_id").alias("n_files")
        )
    )


def detect_schema_drift(files: DataFrame, dictionary: Dictionary) -> DataFrame:
    """List each readable file's missing, unknown and renamed columns relative to the dictionary."""
    known = text_array(dictionary.names)
    required = text_array(rule.name for rule in dictionary.rules if rule.is_required)
    renames = F.zip_with(
        csv_text.uppercase_header("header"),
        "present_names",
        lambda old, new: F.when(old != new, F.concat_ws(">", old, new)),
    )
    missing = F.array_except(known, "present_names")
    return (
        census_csv.read_headers(files)
        .filter("fault IS NULL")
        .withColumn("present_names", F.transform("header", dictionary.present_name))
        .select(
            "file_id",
            "census_year",
            F.size("header").alias("n_columns"),
            F.sort_array(missing).alias("missing_columns"),
            F.sort_array(F.array_except("present_names", known)).alias(
                "unknown_columns"
            ),
            F.sort_array(F.array_compact(renames)).alias("renamed_columns"),
            F.arrays_overlap(missing, required).alias("lacks_required"),
        )
    )


def store_measures(
    files: DataFrame, dictionary: Dictionary, warehouse: Warehouse
) -> DataFrame:
    """Unpivot count and indicator columns into the ``measures`` table, partitioned by year.

    The long format supports files of any width and year. Legacy column names are mapped to current
    ones, and ``QT_`` and ``IN_`` columns that are not in the dictionary are also kept.
    """
    keys = ["file_id", "census_year"]
    measure_names = F.transform(
        F.transform("header", dictionary.present_name),
        lambda name: F.when(name.rlike(MEASURE_PATTERN), name),
    )
    blocks = census_csv.with_lookup_names(census_csv.read_blocks(files)).withColumns(
        {
            "measures": measure_names,
            "code_place": census_csv.get_column_positions(["co_entidade"])[0],
        }
    )
    school_code = csv_text.parse_integer(census_csv.field_at(F.col("code_place")))
    amounts = (
        census_csv.records(blocks)
        .withColumn("co_entidade", census_csv.evaluate_once(school_code))
        .filter("NOT is_overlong AND co_entidade IS NOT NULL")
        .select(
            *keys,
            "co_entidade",
            "fields",
            F.posexplode("measures").alias("index", "measure"),
        )
        .filter("measure IS NOT NULL")
        .withColumn(
            "amount",
            census_csv.evaluate_once(csv_text.parse_integer(F.get("fields", "index"))),
        )
        .filter("amount IS NOT NULL")
        .select(*keys, "co_entidade", "measure", "amount")
    )
    return warehouse.table("measures").replace(amounts, partition_by="census_year")


def validate_files(
    files: DataFrame, dictionary: Dictionary, warehouse: Warehouse
) -> DataFrame:
    """Load the records that pass the dictionary's rules, and return error counts per file.

    Writes ``accepted_records`` (typed), ``quarantined_records`` (with their most severe error, all
    findings and the original fields) and ``quarantined_files`` (entire unreadable files, as their
    ``original`` content or as the ``path`` of a copy in the ``quarantine`` folder).
    """
    raw_blocks = checkpoint(census_csv.open_files(files))
    records = checkpoint(
        dictionary.read(
            census_csv.filter_readable_blocks(raw_blocks), ["file_id"], strict=True
        )
    )

    valid_records = records.filter("fault IS NULL").select(
        "file_id", *dictionary.columns
    )
    invalid_records = records.filter("fault IS NOT NULL").select(
        "file_id", "fault", "findings", "original.*"
    )
    unreadable = raw_blocks.filter("fault IS NOT NULL").select("file_id", "fault")
    _, _, quarantined_files = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("accepted_records").replace(valid_records),
        lambda: warehouse.table("quarantined_records").replace(invalid_records),
        lambda: _quarantine_files(
            files.join(broadcast_if_small(unreadable), "file_id"), warehouse
        ),
    )

    counts = records.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        *(F.expr(f"count_if(fault = '{fault}') AS n_{fault}") for fault in FAULTS),
        F.expr("count_if(fault IS NULL) AS n_accepted"),
    )
    return (
        files.select("file_id")
        .join(quarantined_files, "file_id", "left")
        .selectExpr("file_id", "fault IS NULL AS is_readable")
        .join(counts, "file_id", "left")
        .fillna(0)
    )


def transcode_to_utf8(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write every file to ``utf8/FILE_ID.csv``, transcoding only those that are not already UTF-8.

    Latin-1 text with accents is almost never valid UTF-8, so a validity check detects the encoding.
    The output manifest, with each file's original ``encoding``, is written to ``utf8_files``.
    """
    body_columns = storage.get_body_columns(files)
    targets = files.select(
        "file_id", "file_name", *body_columns, _build_target_path(warehouse, "utf8")
    )
    schema = f"encoding string, n_non_ascii bigint, {storage.WRITTEN_SCHEMA}"
    repartitioned = storage.repartition_if_needed(targets)
    written = storage.for_each_file(
        repartitioned, _transcode_file, [*body_columns, "target"], schema
    )
    with session_settings(warehouse.spark, ARROW_BATCH_SETTINGS):
        return warehouse.table("utf8_files").replace(written)


def _quarantine_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    def copy_file(path: str | None, target: str) -> Iterator[storage.Values]:
        with storage.open_file(path) as stream:
            yield (
                storage.write_file(target, storage.read_chunks(stream)) if path else {}
            )

    if "path" in files.columns:
        targets = files.select("*", _build_target_path(warehouse, "quarantine"))
        files = storage.for_each_file(
            targets, copy_file, ["path", "target"], storage.WRITTEN_SCHEMA
        )
    quarantined = files.withColumnRenamed("content", "original")
    return warehouse.table("quarantined_files").replace(quarantined)


def _transcode_file(target: str, **body) -> Iterator[storage.Values]:
    n_non_ascii = 0

    def encode_utf8(text: str) -> bytes:
        nonlocal n_non_ascii
        n_non_ascii += len(text) - len(text.encode("ascii", "ignore"))
        return text.encode()

    with storage.open_file(**body) as stream:
        encoding = "utf8" if storage.is_utf8(stream) else "latin1"
        decoded_chunks = codecs.iterdecode(storage.read_chunks(stream), encoding)
        written = storage.write_file(target, map(encode_utf8, decoded_chunks))
    yield {
        "encoding": encoding if n_non_ascii else "ascii",
        "n_non_ascii": n_non_ascii,
        **written,
    }


def _build_target_path(warehouse: Warehouse, folder: str) -> Column:
    return F.format_string(
        "%s/%d.csv", F.lit(warehouse.folder(folder)), "file_id"
    ).alias("target")
