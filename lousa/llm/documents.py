"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IDs may be null or duplicated, so the key for joining results back also includes the text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def utf8(column_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).cast("binary")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions for a documents DataFrame."""
    return [F.col("doc_id"), F.xxhash64(utf8("text")).alias("text_hash")]


def nest_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with the added ``columns``."""
    return df.select(F.struct("*").alias("row"), *columns)


def unnest_rows(nested_df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing columns of the same name."""
    replaced_names = {name.lower() for name in result_columns}
    passthrough_names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in result_columns.items()),
    )
