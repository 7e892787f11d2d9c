"""Machine learning queries. Forecasts target the latest census year so they can be backtested."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lousa.learning import anomalies, name_match, peers, schools
from lousa.queries.parameters import YEAR
from lousa.sources.tables import read_table


def name_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match searches since 1 July to schools, training on earlier confirmed matches."""
    searches = read_table(spark, data_dir, "name_searches")
    return name_match.match_searches(
        searches, _read_schools(spark, data_dir), YEAR, date(2026, 7, 1)
    )


def location_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each school's probability of being rural and impute missing locations."""
    return schools.impute_location(_read_schools(spark, data_dir), YEAR)


def closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active school's risk of closing before the latest census, and the outcome."""
    return schools.closure_risk(_read_schools(spark, data_dir), YEAR - 1)


def enrolment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's forecast and actual enrolment for the latest census."""
    return schools.forecast_enrolment(_read_schools(spark, data_dir), YEAR - 1)


def school_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schools into eight peer groups by size and facilities."""
    return peers.cluster_schools(_read_schools(spark, data_dir), YEAR)


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current records by multivariate anomaly score."""
    return anomalies.score_records(_read_schools(spark, data_dir))


def _read_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schools")
