"""Read multiple census CSV files, each with its own header, into one DataFrame.

Spark's CSV source applies one schema to all files by position, and cannot split a file whose quoted
fields contain line breaks. This module splits each file on record boundaries into *blocks*: rows
with the file's identifying columns, a zero-based ``block_no``, the ``header`` (original column
names) and ``records`` (a batch of raw records). Blocks are distributed across the cluster, so many
tasks can parse one large file in parallel.

A *files* DataFrame holds each file's bytes as ``content``, or the ``path`` to stream them from.
"""

import codecs
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lousa.functions import csv_text
from lousa.functions.csv_text import CENSUS_DIALECT, Dialect
from lousa.functions.text import quoted, text_array
from lousa.session import checkpoint, collect_metadata
from lousa.sources.csv_stream import (
    BLOCK_BYTES,
    RAW_BLOCK_SCHEMA,
    split_into_blocks,
    quotes_are_closed,
)
from lousa.sources.files import (
    Values,
    get_body_columns,
    for_each_file,
    is_utf8,
    open_file,
    repartition_across_cores,
)


def open_files(
    files_df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    dialect: Dialect = CENSUS_DIALECT,
) -> DataFrame:
    """Split readable files of any size into blocks, and emit one ``fault`` row per unreadable file.

    ``fault`` is ``unclosed_quote``, ``no_header`` or ``repeated_header_name``, or null for a block.
    """
    return _parse_blocks_with_faults(
        _split_files(files_df, block_bytes, dialect).hint("rebalance"), dialect
    )


def read_headers(files_df: DataFrame, dialect: Dialect = CENSUS_DIALECT) -> DataFrame:
    """Read each file's ``header`` and ``fault`` (see ``open_files``) without splitting records."""
    return _parse_blocks_with_faults(
        _split_files(files_df, None, dialect), dialect
    ).drop("block_no", "records")


def filter_readable_blocks(blocks_with_faults: DataFrame) -> DataFrame:
    """Drop fault rows from ``open_files`` output. Every readable file has at least one block."""
    return blocks_with_faults.filter("fault IS NULL").drop("fault")


def read_blocks(
    files_df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    dialect: Dialect = CENSUS_DIALECT,
) -> DataFrame:
    """Read files into blocks, skipping unreadable files."""
    return filter_readable_blocks(open_files(files_df, block_bytes, dialect))


def read_stored_blocks(
    files_df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    dialect: Dialect = CENSUS_DIALECT,
) -> DataFrame:
    """Read files stored at distinct paths into blocks, failing the job on any unreadable file.

    ``n_before`` is the number of records in earlier blocks of the same file.
    """
    blocks_with_faults = open_files(
        files_df.withColumn("file", F.col("path")), block_bytes, dialect
    )
    blocks = checkpoint(
        blocks_with_faults.filter(
            "fault IS NULL OR raise_error(concat(fault, ' in ', file))"
        )
    )
    running_count = F.sum(F.size("records")).over(
        Window.partitionBy("file").orderBy("block_no")
    )
    offsets_df = blocks.select(
        "file", "block_no", (running_count - F.size("records")).alias("n_before")
    )
    return blocks.join(offsets_df, ["file", "block_no"], "left").drop("file", "fault")


def parse_raw_blocks(
    raw_blocks: DataFrame, dialect: Dialect = CENSUS_DIALECT
) -> DataFrame:
    """Parse rows of ``RAW_BLOCK_SCHEMA`` into blocks."""
    return (
        raw_blocks.withColumn(
            "header", evaluate_once(csv_text.split_fields(F.col("header"), dialect))
        )
        .withColumn("records", csv_text.split_records("text", dialect))
        .drop("text")
    )


def with_lookup_names(
    blocks: DataFrame, normalize_name: Callable[[Column], Column] = F.upper
) -> DataFrame:
    """Add ``names``, the normalized header names used for column lookup (upper case by default)."""
    return blocks.withColumn(
        "names", evaluate_once(F.transform("header", lambda name: normalize_name(name)))
    )


def get_column_positions(columns: Sequence[str]) -> Column:
    """Return each column's first one-based position in a block's ``names``, or null if missing."""
    lookup_names = text_array(column.upper() for column in columns)
    return F.transform(
        lookup_names,
        lambda name: F.nullifzero(F.array_position("names", name)).cast("int"),
    )


def field_at(position: Column) -> Column:
    """Return a record's field at a position from ``get_column_positions``, or null if missing."""
    return F.try_element_at("fields", position)


def records(blocks: DataFrame, dialect: Dialect = CENSUS_DIALECT) -> DataFrame:
    """Explode blocks into one row per record, keeping the other columns (computed once per block).

    ``record_index`` is the record's zero-based index in its block, ``fields`` holds its unquoted
    fields, and ``is_overlong`` flags a non-empty field beyond the last header column.
    """
    return (
        blocks.withColumn("n_columns", F.size("header"))
        .selectExpr("*", "posexplode(records) AS (record_index, record)")
        .withColumn(
            "fields", evaluate_once(csv_text.split_fields(F.col("record"), dialect))
        )
        .withColumn(
            "is_overlong", csv_text.is_overlong(F.col("fields"), F.col("n_columns"))
        )
        .drop("records", "record")
    )


def prepare_typed_records(
    named_blocks: DataFrame,
    column_types: Mapping[str, str],
    fallbacks: Mapping[str, str] | None = None,
    dialect: Dialect = CENSUS_DIALECT,
) -> tuple[DataFrame, dict[str, str]]:
    """Return the exploded records and a SQL expression for each requested column's typed value.

    Expects blocks from ``with_lookup_names``. ``fallbacks`` maps a column to the name to read in
    files that lack it. Fields that fail to parse are null, and ``ill_typed`` lists their positions.

    Columns of the same type are parsed in one loop. This stays fast for hundreds of columns,
    whereas one expression per column generates a method too large for the JVM to compile.
    """
    columns_by_type: dict[str, list[str]] = {}
    value_exprs = {}
    for name, data_type in column_types.items():
        same_type_columns = columns_by_type.setdefault(data_type, [])
        value_exprs[name] = f"{data_type}_values[{len(same_type_columns)}]"
        same_type_columns.append(name)

    def resolve_positions(names: list[str]) -> Column:
        if not fallbacks:
            return get_column_positions(names)
        fallback_positions = get_column_positions(
            [fallbacks.get(name, name) for name in names]
        )
        return F.zip_with(
            get_column_positions(names),
            fallback_positions,
            lambda pos, fallback: F.coalesce(pos, fallback),
        )

    def extract_raw_values(data_type: str) -> Column:
        selected_fields = F.transform(f"{data_type}_places", field_at)
        return F.transform(selected_fields, csv_text.without_null_token).alias(
            f"{data_type}_texts"
        )

    def parse_values(data_type: str) -> Column:
        values = F.col(f"{data_type}_texts")
        if data_type == "bigint":
            values = csv_text.parse_integers(values)
        elif data_type != "string":
            values = F.transform(
                values, lambda text: csv_text.parse_field(text, data_type, dialect)
            )
        return values.alias(f"{data_type}_values")

    def find_invalid_positions(data_type: str) -> Column:
        is_invalid = f"{data_type}_values[index] IS NULL AND {data_type}_texts[index] IS NOT NULL"
        return F.expr(f"filter({data_type}_places, (at, index) -> {is_invalid})")

    blocks_with_positions = named_blocks.withColumns(
        {
            f"{t}_places": resolve_positions(names)
            for t, names in columns_by_type.items()
        }
    )
    records_df = records(blocks_with_positions, dialect)
    for step in (extract_raw_values, parse_values):
        records_df = records_df.select(
            "*", F.inline(F.array(F.struct(*map(step, columns_by_type))))
        )
    invalid_positions = [
        find_invalid_positions(data_type)
        for data_type in columns_by_type
        if data_type != "string"
    ]
    return (
        records_df.withColumn(
            "ill_typed", F.concat(F.array().cast("array<int>"), *invalid_positions)
        ),
        value_exprs,
    )


def read_columns(
    blocks: DataFrame,
    column_types: Mapping[str, str],
    keep: Sequence[str],
    fallbacks: Mapping[str, str] | None = None,
    dialect: Dialect = CENSUS_DIALECT,
) -> DataFrame:
    """Read the ``keep`` columns and requested typed columns, skipping records with extra fields.

    Columns are matched case-insensitively to each file's header; see ``prepare_typed_records``.
    """
    records_df, value_exprs = prepare_typed_records(
        with_lookup_names(blocks), column_types, fallbacks, dialect
    )
    select_exprs = (f"{expr} AS {quoted(name)}" for name, expr in value_exprs.items())
    return records_df.filter("NOT is_overlong").selectExpr(*keep, *select_exprs)


def read_numbered_records(
    files_df: DataFrame,
    column_types: Mapping[str, str],
    keep: Sequence[str],
    dialect: Dialect = CENSUS_DIALECT,
) -> DataFrame:
    """Apply ``read_columns`` to ``read_stored_blocks``, adding a one-based ``record_no`` per file."""
    blocks = read_stored_blocks(files_df, dialect=dialect)
    records_df = read_columns(
        blocks, column_types, [*keep, "n_before", "record_index"], dialect=dialect
    )
    return records_df.selectExpr(
        *keep, "n_before + record_index + 1 AS record_no", *map(quoted, column_types)
    )


def read_all_columns(
    blocks: DataFrame, keep: Sequence[str] = (), dialect: Dialect = CENSUS_DIALECT
) -> DataFrame:
    """Read the ``keep`` columns and every column found in any block, typed by ``infer_types``.

    Header names are lowercased, and name collisions are resolved with trailing underscores.
    """
    column_types = infer_types(blocks, dialect)
    output_names = list(keep)
    for header_name in column_types:
        name = header_name.lower() or "unnamed"
        while name in output_names:
            name += "_"
        output_names.append(name)
    return read_columns(blocks, column_types, keep, dialect=dialect).toDF(*output_names)


def read_maps(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Read each ``record`` as a map from upper-case header name to string, regardless of schema."""
    values = F.transform(
        "names", lambda _, index: csv_text.parse_field(F.get("fields", index), "string")
    )
    records_df = records(with_lookup_names(blocks)).filter("NOT is_overlong")
    return records_df.select(*keep, F.map_from_arrays("names", values).alias("record"))


def filter_records_by_code(blocks: DataFrame, column: str, code: int) -> DataFrame:
    """Filter each block to the records whose ``column``, parsed as an integer, equals ``code``.

    Records that do not contain the code's digits are dropped without being split into fields.
    """

    def has_code(record: Column) -> Column:
        field = F.try_element_at(csv_text.split_fields(record), F.col("position"))
        contains_digits = F.replace(record, F.lit('"')).contains(str(abs(code)))
        return contains_digits & (csv_text.parse_integer(field) == code)

    return (
        with_lookup_names(blocks)
        .withColumn("position", F.explode(get_column_positions([column])))
        .withColumn("records", evaluate_once(F.filter("records", has_code)))
        .drop("names", "position")
    )


def explode_cells(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot any schema to one row per record and column, skipping records with extra fields.

    ``ordinal`` is one-based, ``column_name`` is the original header name, and ``field`` is the
    unquoted text, or null if the record is too short. Each block also emits its columns once with
    null fields, so that files without records still appear in the output.
    """
    fields = F.col("fields")
    return (
        blocks.select(
            *keep, "header", F.explode(F.array_append("records", F.lit(None)))
        )
        .withColumn("fields", evaluate_once(csv_text.split_fields(F.col("col"))))
        .filter(fields.isNull() | ~csv_text.is_overlong(fields, F.size("header")))
        .select(*keep, "fields", F.posexplode("header").alias("index", "column_name"))
        .select(
            *keep,
            (F.col("index") + 1).alias("ordinal"),
            "column_name",
            F.get(fields, "index").alias("field"),
        )
    )


def infer_types(blocks: DataFrame, dialect: Dialect = CENSUS_DIALECT) -> dict[str, str]:
    """Infer one type per upper-case column name from its values across all blocks.

    Each block is transposed into columns, which are reduced to the fields that affect inference.
    """

    def transpose(rows: Column) -> Column:
        return F.transform(
            "header", lambda _, index: F.transform(rows, lambda row: F.get(row, index))
        )

    sample_records = csv_text.representative_records("records", dialect)
    field_arrays = F.transform(
        sample_records, lambda record: csv_text.split_fields(record, dialect)
    )
    rows = F.filter(
        field_arrays, lambda fields: ~csv_text.is_overlong(fields, F.size("header"))
    )
    # Pass the rows as a lambda argument so they are split once, rather than once per column.
    columns = F.transform(F.array(rows), transpose)[0]
    sample_fields = F.transform(columns, csv_text.telling_fields).alias("fields")
    type_mask = csv_text.compatible_type_mask(F.col("field"), dialect)
    column_types_df = (
        blocks.select(F.posexplode(F.arrays_zip("header", sample_fields)))
        .select("pos", "col.header", F.explode_outer("col.fields").alias("field"))
        .groupBy(F.upper("header").alias("name"))
        .agg(
            csv_text.inferred_type(type_mask).alias("data_type"),
            F.min("pos").alias("ordinal"),
        )
    )
    inferred_columns = sorted(
        collect_metadata(column_types_df, "column names"),
        key=lambda c: (c.ordinal, c.name),
    )
    return {column.name: column.data_type for column in inferred_columns}


def find_overlong_records(dialect: Dialect = CENSUS_DIALECT) -> Column:
    """Return the ``records`` with non-empty extra fields, splitting only those with extra separators."""
    n_columns = F.size("header")

    def is_overlong(record: Column) -> Column:
        prefix = F.call_function(
            "substring_index", record, F.lit(dialect.separator), n_columns
        )
        return (F.octet_length(prefix) < F.octet_length(record)) & csv_text.is_overlong(
            csv_text.split_fields(record, dialect), n_columns
        )

    return F.filter("records", is_overlong)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(expr))


def _split_files(
    files_df: DataFrame, block_bytes: int | None, dialect: Dialect
) -> DataFrame:
    body_columns = get_body_columns(files_df)
    split_file = partial(_split_file, block_bytes, dialect)
    partitioned_df = (
        files_df if "content" in body_columns else repartition_across_cores(files_df)
    )
    return for_each_file(
        partitioned_df, split_file, body_columns, f"{RAW_BLOCK_SCHEMA}, fault string"
    )


def _split_file(block_bytes: int | None, dialect: Dialect, **body) -> Iterator[Values]:
    """Yield a file's raw blocks, or only its header if ``block_bytes`` is not set.

    An unclosed quote can only be detected at the end of the file, after its blocks would have been
    emitted. Scanning the file first is much cheaper than buffering blocks until it is validated.
    """
    with open_file(**body) as stream:
        encoding = dialect.encoding or (
            "utf-8-sig" if is_utf8(stream) else CENSUS_DIALECT.encoding
        )
        start_offset = 0
        if codecs.lookup(encoding).name == "utf-8-sig":
            encoding, bom = "utf-8", codecs.BOM_UTF8
            start_offset = stream.seek(len(bom) if stream.read(len(bom)) == bom else 0)
        if not quotes_are_closed(stream, dialect):
            yield {"block_no": 0, "fault": "unclosed_quote"}
            return
        stream.seek(start_offset)
        blocks = split_into_blocks(stream, block_bytes or BLOCK_BYTES, dialect)
        if not (first_block := next(blocks, None)):
            yield {"block_no": 0, "fault": "no_header"}
        elif block_bytes:
            yield first_block.decoded(encoding)
            yield from (block.decoded(encoding) for block in blocks)
        else:
            yield first_block._replace(text=b"").decoded(encoding)


def _parse_blocks_with_faults(raw_blocks: DataFrame, dialect: Dialect) -> DataFrame:
    duplicate_header_fault = F.when(
        ~csv_text.is_valid_header(F.col("header")), "repeated_header_name"
    )
    return (
        parse_raw_blocks(raw_blocks, dialect)
        .withColumn("fault", evaluate_once(F.coalesce("fault", duplicate_header_fault)))
        .filter("fault IS NULL OR block_no = 0")
    )
