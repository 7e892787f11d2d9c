"""Streaming ingestion of census archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lousa.census import CENSUS_MEMBER
from lousa.functions.csv_text import parse_integer
from lousa.functions.text import contains_pattern
from lousa.sources import archives, census_csv
from lousa.sources.warehouse import Warehouse
from lousa.streaming.feeds import Feed


def ingest_archives(feed: Feed, warehouse: Warehouse) -> list[StreamingQuery]:
    """Append the census records of every valid download to ``ingested_records``, exactly once.

    Invalid downloads are quarantined in ``unsound_downloads`` with their validation result and
    error. Both tables store their last committed batch ID so that replayed batches are skipped.
    """
    records = warehouse.table("ingested_records")
    quarantine = warehouse.table("unsound_downloads")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = str(batch_id)
        if records.label() == label:
            return
        validated = archives.check(batch_df, CENSUS_MEMBER, warehouse)
        if quarantine.label() != label:
            quarantine.append(validated.errors(), label)
        parsed_df = census_csv.read_maps(
            validated.blocks(), ["archive_id", "census_year"]
        )
        records.append(parsed_df, label)

    downloads_df = feed.read(warehouse.spark, "census_archives")
    return [feed.start(downloads_df, "ingested_records", warehouse, write_batch)]


def count_ingested(warehouse: Warehouse, pattern: str) -> DataFrame:
    """Count ingested records and names matching ``pattern`` per archive and municipality."""
    municipality = parse_integer(F.col("record.CO_MUNICIPIO")).alias("co_municipio")
    is_match = contains_pattern("record.NO_ENTIDADE", pattern)
    return (
        warehouse.table("ingested_records")
        .read()
        .groupBy("archive_id", "census_year", municipality)
        .agg(F.count("*").alias("n_records"), F.count_if(is_match).alias("n_matches"))
    )
