"""Exploratory queries over the loaded census."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lousa.census import LISTING_COLUMNS
from lousa.functions.text import contains_pattern
from lousa.operators import explore
from lousa.queries.parameters import MUNICIPALITY
from lousa.sources.tables import read_table, table_path


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the census to the target municipality, keeping all columns."""
    return explore.filter_equals(
        read_table(spark, data_dir, "schools"), co_municipio=MUNICIPALITY
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select school code, name, network and location without deduplicating."""
    return read_table(spark, data_dir, "schools").select(*LISTING_COLUMNS)


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all census rows (not distinct schools)."""
    return explore.count_summary(read_table(spark, data_dir, "schools")).select(
        "n_total"
    )


def count_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count census rows in total and for the target municipality."""
    in_municipality = F.col("co_municipio") == MUNICIPALITY
    counts = explore.count_summary(
        read_table(spark, data_dir, "schools"), in_municipality
    )
    return counts.select("n_total", "n_subset")


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the census row count with commas as thousands separators."""
    return explore.count_summary(read_table(spark, data_dir, "schools")).select(
        "n_total_text"
    )


def column_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 30 columns of the stored census with their completeness."""
    return explore.column_preview(spark.read.parquet(table_path(data_dir, "schools")))


def regex_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record's school name matches a case-insensitive regex."""
    is_match = contains_pattern("no_entidade", "integração|são josé").alias("is_match")
    return read_table(spark, data_dir, "schools").select(
        "record_id", "co_entidade", is_match
    )
