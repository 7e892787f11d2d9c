"""Convert standalone census files to another CSV dialect, for tools that expect standard CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.functions import csv_text
from lousa.functions.csv_text import Dialect
from lousa.plans.incoming import find_read_errors
from lousa.session import checkpoint
from lousa.sources import census_csv, csv_writer
from lousa.sources.folders import Folder
from lousa.sources.warehouse import Warehouse


def convert_csv_dialect(
    files: DataFrame,
    source: Dialect,
    target: Dialect,
    decimal_columns: Sequence[str],
    warehouse: Warehouse,
) -> DataFrame:
    """Write each readable file to ``converted/FILE_ID.csv``, keeping its header and record order.

    Null tokens and missing fields are written as empty. In ``decimal_columns`` the decimal
    separator is converted, and invalid decimals are rejected and also written as empty. Other text
    is unchanged. Unreadable files, records with extra fields and rejected values are reported in
    ``conversion_errors``.

    The output manifest is written to ``converted_files`` and returned. Stale files from earlier
    runs are truncated.
    """
    raw_blocks = checkpoint(census_csv.open_files(files, dialect=source))
    blocks = census_csv.with_lookup_names(census_csv.filter_readable_blocks(raw_blocks))
    decimal_positions = F.array_compact(
        census_csv.get_column_positions(decimal_columns)
    )
    records = census_csv.records(
        blocks.withColumn("decimals", decimal_positions), source
    )
    records = records.filter("NOT is_overlong")

    def is_decimal(field: Column) -> Column:
        return csv_text.parse_decimal(field, source).isNotNull()

    def convert_field(position: Column) -> Column:
        field = census_csv.field_at(position)
        number = F.replace(
            field, F.lit(source.decimal_mark), F.lit(target.decimal_mark)
        )
        is_text = ~F.array_contains("decimals", position)
        return F.when(is_text, csv_text.without_null_token(field)).when(
            is_decimal(field), number
        )

    rejected = (
        records.select(
            "file_id", F.explode(F.transform("decimals", census_csv.field_at))
        )
        .filter(~csv_text.is_null_token(F.col("col")) & ~is_decimal(F.col("col")))
        .select("file_id", F.lit("rejected_value"), "col")
    )
    errors = (
        find_read_errors(raw_blocks, source)
        .union(rejected)
        .toDF("file_id", "error", "text")
    )
    warehouse.report(
        "conversion_errors", errors, "files, records or values were not converted"
    )

    record_key = ["file_id", "block_no", "record_index"]
    values = F.transform(F.sequence(F.lit(1), "n_columns"), convert_field).alias(
        "values"
    )
    headers = blocks.filter("block_no = 0").select(
        "file_id", "block_no", F.lit(-1), "header"
    )
    fields = F.transform(
        "values", lambda value: csv_text.format_field(value, "string", target)
    )
    lines = records.select(*record_key, values).union(headers)
    lines = checkpoint(
        lines.select(
            *record_key, csv_writer.format_record(fields, target).alias("line")
        )
    )

    folder = warehouse.folder("converted")
    with Folder.temporary(warehouse.spark, "conversion") as staging_dir:
        writer = csv_writer.Writer(folder, staging_dir.path, target.encoding)
        written = csv_writer.write_texts(
            lines, F.col("line"), writer, "file_id", record_key[1:]
        )
        manifest = warehouse.table("converted_files").replace(written)
    csv_writer.truncate_stale_files(folder, manifest)
    return manifest
