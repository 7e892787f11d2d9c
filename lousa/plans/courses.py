"""School course offerings, built from the census and course members of each archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import CENSUS_MEMBER, COURSE_MEMBER, COURSE_TYPES
from lousa.functions.numbers import sum_or_zero
from lousa.operators.joins import broadcast_if_small, lookup
from lousa.operators.ordering import latest_per_group
from lousa.session import checkpoint
from lousa.sources import archives, census_csv
from lousa.sources.warehouse import Warehouse


def summarize_course_offerings(downloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count records, schools and enrollments by year, municipality, network and course.

    Only the latest valid download of each URL is used. Each course is joined to its school's last
    record in the same download; unmatched courses get a null municipality and network. Invalid
    course members are skipped, with validation results in the warehouse's ``courses`` section.
    """
    census = archives.check(downloads, CENSUS_MEMBER, warehouse)
    latest_ids = checkpoint(census.latest_sound().select("archive_id"))
    latest_downloads = downloads.join(
        broadcast_if_small(latest_ids), "archive_id", "left_semi"
    )
    courses = archives.check(
        latest_downloads, COURSE_MEMBER, warehouse.section("courses")
    )

    school_key = ["archive_id", "co_entidade"]
    order_columns = ["block_no", "record_index"]
    types = dict.fromkeys(["co_entidade", "co_municipio", "tp_dependencia"], "bigint")
    records = census_csv.read_columns(
        census.blocks(latest_ids), types, ["archive_id", *order_columns]
    )
    schools = latest_per_group(
        records.filter("co_entidade IS NOT NULL"), school_key, order_columns
    )
    offerings = census_csv.read_columns(
        courses.blocks(), COURSE_TYPES, ["archive_id", "census_year"]
    )
    return (
        lookup(offerings, schools, school_key, "left")
        .groupBy("census_year", "co_municipio", "tp_dependencia", "no_curso")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("co_entidade").alias("n_schools"),
            sum_or_zero("qt_mat_curso").alias("n_enrolled"),
        )
    )
