"""Builders for small input tables, so tests only specify the values they need."""

import io
import zipfile
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lousa.census import CENSUS_MEMBER
from lousa.session import create_metadata_df
from lousa.sources.tables import SCHEMAS

JUNE_10 = datetime(2026, 6, 10)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def schools(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a schools DataFrame, defaulting to census year 2025 and sequential record IDs."""
    rows_with_defaults = (
        {"record_id": n, "nu_ano_censo": 2025, **row} for n, row in enumerate(rows, 1)
    )
    return table(spark, "schools", rows_with_defaults)


def make_edit(
    update_id: int, school_code: int | None, minutes: float, **overrides
) -> dict:
    """Build an update (``U``) event ``minutes`` after ``JUNE_10``, with no arrival delay."""
    timestamp = JUNE_10 + timedelta(minutes=minutes)
    defaults = {
        "op": "U",
        "changed_at": timestamp,
        "received_at": timestamp,
        "co_municipio": 1,
    }
    return {"update_id": update_id, "co_entidade": school_code, **defaults, **overrides}


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def make_download(archive_id: int, census_csv: bytes, **overrides) -> dict:
    """Build a successful 2025 download record with ``census_csv`` as its census member."""
    return {
        "archive_id": archive_id,
        "url": "https://example.org/census.zip",
        "census_year": 2025,
        "fetched_at": JUNE_10 + timedelta(hours=archive_id),
        "http_status": 200,
        "content": make_zip({CENSUS_MEMBER.format(year=2025): census_csv}),
        **overrides,
    }


def make_csv_files(spark: SparkSession, *contents: bytes) -> DataFrame:
    """Build a DataFrame of standalone CSV files, with file IDs starting at 0."""
    rows = (
        {"file_id": n, "census_year": 2025, "content": c}
        for n, c in enumerate(contents)
    )
    return table(spark, "csv_extracts", rows)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the given rows spread across multiple partitions."""
    return create_metadata_df(spark, rows, schema).repartition(3)


def apply_column_function(
    spark: SparkSession, func: Callable, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_metadata_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(func(F.col("value"))).collect()]
