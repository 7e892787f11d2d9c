"""Dashboard tables, data quality reports and summaries of the loaded census."""

from pyspark.sql import DataFrame, SparkSession

from lousa.census import COLUMN_TYPES
from lousa.plans import quality, reports, summaries
from lousa.queries.parameters import YEAR
from lousa.sources.dictionary import read_dictionary
from lousa.sources.tables import read_table
from lousa.sources.warehouse import Warehouse


def municipality_school_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools by municipality and year, alongside the national total."""
    return reports.count_schools_by_municipality(
        _read_schools(spark, data_dir), _read_municipalities(spark, data_dir)
    )


def geography_network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up schools, pupils and teachers from municipality to nation, by network and location."""
    return reports.compute_network_totals(
        _read_schools(spark, data_dir), _read_municipalities(spark, data_dir)
    )


def facility_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each municipality's facilities against state and national figures."""
    return reports.benchmark_facilities(
        _read_schools(spark, data_dir), _read_municipalities(spark, data_dir), YEAR
    )


def enrolment_stage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year enrolment trends by municipality and education stage."""
    return reports.compute_stage_trend(_read_schools(spark, data_dir))


def school_openings_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count school openings, reopenings, moves and closures by municipality and year since 2020."""
    return reports.count_openings_and_closures(
        _read_schools(spark, data_dir), 2020, YEAR
    )


def largest_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest schools per municipality and year."""
    return reports.get_largest_schools(_read_schools(spark, data_dir))


def pupil_teacher_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's pupil-teacher ratio and its percentile among peers nationwide."""
    return reports.compute_pupil_teacher_percentiles(_read_schools(spark, data_dir))


def nearest_secondary_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rural primary school's distance to the nearest public secondary school."""
    return reports.find_nearest_secondary_school(_read_schools(spark, data_dir), YEAR)


def schools_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the census against the data dictionary, its key and the municipalities table."""
    return quality.run_data_tests(
        _read_schools(spark, data_dir),
        read_dictionary(spark, data_dir),
        _read_municipalities(spark, data_dir),
    )


def column_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each census column by year: nulls, distinct values, min, max and mode."""
    columns = [name for name in COLUMN_TYPES if name != "nu_ano_censo"]
    return quality.profile_by_year(_read_schools(spark, data_dir), columns)


def enrolment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible changes in reported enrolment."""
    return quality.find_enrolment_outliers(_read_schools(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted 5 percent sample of schools for audit."""
    return quality.draw_audit_sample(_read_schools(spark, data_dir), YEAR)


def approx_distinct_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of school codes and names by state and year, with totals."""
    warehouse = Warehouse.scratch(spark, "sketches")
    sketches = summaries.store_distinct_sketches(
        _read_schools(spark, data_dir), warehouse
    )
    return summaries.estimate_distinct(sketches)


def approx_enrolment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate school enrolment quantiles by state and year."""
    return summaries.estimate_enrolment_quantiles(_read_schools(spark, data_dir))


def approx_frequent_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that are too frequent in school names to be useful search terms."""
    frequent_words = summaries.find_frequent_words(_read_schools(spark, data_dir))
    return frequent_words.withColumnRenamed("n_with_word", "approx_count")


def _read_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schools")


def _read_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipalities")
