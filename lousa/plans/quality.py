"""Census data quality checks: data tests, column profiling, outlier detection and audit sampling."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import ACTIVE_STATUS, STAGE_ENROLMENT_COLUMNS
from lousa.functions.text import quoted
from lousa.operators.joins import lookup
from lousa.operators.ordering import (
    cumulative_distribution,
    median,
    with_cumulative_weight,
)
from lousa.operators.records import get_current_records, value_at_year_offset
from lousa.session import checkpoint, create_metadata_df
from lousa.sources.dictionary import Dictionary

STRATUM_COLUMNS = ("co_uf", "tp_dependencia", "tp_localizacao")

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_OF_NORMAL = 0.6745
_TESTS_SCHEMA = "test int, test_name string, column_name string"


def run_data_tests(
    schools: DataFrame, dictionary: Dictionary, municipalities: DataFrame
) -> DataFrame:
    """Return the failure count and first failing record ID for each data test.

    The ``not_null``, ``in_range`` and ``accepted_values`` tests come from the data dictionary and
    run in a single scan with ``stage_sum``. ``unique`` checks the (school, year) key and
    ``relationship`` checks the municipality foreign key.
    """
    row_tests = list(_generate_row_tests(dictionary, schools.columns))
    failed_ids_sql = ", ".join(
        f"IF({condition}, {test_id}, NULL)"
        for test_id, (_, _, condition) in enumerate(row_tests)
    )
    unique_test_id = len(row_tests)
    relationship_test_id = len(row_tests) + 1
    tests = [
        *(
            (test_id, test_name, column)
            for test_id, (test_name, column, _) in enumerate(row_tests)
        ),
        (unique_test_id, "unique", "CO_ENTIDADE"),
        (relationship_test_id, "relationship", "CO_MUNICIPIO"),
    ]

    def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
        agg_exprs = F.count("*").alias("n"), F.min("record_id").alias("record_id")
        return df.dropna(subset=keys).groupBy(*keys).agg(*agg_exprs)

    row_failures = count_by_key(
        schools.selectExpr("record_id", f"explode(array({failed_ids_sql})) AS test"),
        "test",
    )
    duplicate_keys = count_by_key(schools, "co_entidade", "nu_ano_censo").filter(
        "n > 1"
    )
    unmatched_keys = count_by_key(schools, "co_municipio").join(
        municipalities, "co_municipio", "left_anti"
    )
    failures = (
        row_failures.union(
            duplicate_keys.select(F.lit(unique_test_id), "n", "record_id")
        )
        .union(unmatched_keys.select(F.lit(relationship_test_id), "n", "record_id"))
        .groupBy("test")
        .agg(F.sum("n").alias("n"), F.min("record_id").alias("first_record_id"))
    )
    return (
        create_metadata_df(schools.sparkSession, tests, _TESTS_SCHEMA)
        .join(failures, "test", "left")
        .selectExpr(
            "test_name",
            "column_name",
            "zeroifnull(n) AS n_failures",
            "first_record_id",
            "n IS NULL AS passed",
        )
    )


def profile_by_year(schools: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact null count, distinct count, min, max and mode per year and column.

    For string columns, min and max refer to length. Columns of the same type are unpivoted
    together and aggregated into value counts, from which all statistics are derived.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in schools.select(*columns).dtypes:
        columns_by_type.setdefault(data_type, []).append(name)
    profiles = [
        _profile_columns(schools, names, data_type)
        for data_type, names in columns_by_type.items()
    ]
    return reduce(DataFrame.union, profiles)


def find_enrolment_outliers(schools: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find schools whose year-over-year enrolment change is an outlier.

    The score is the modified z-score of the log change. It uses the year's exact median and
    median absolute deviation (MAD), both of which are robust to outliers.
    """
    year_key = ["nu_ano_censo"]
    changes = checkpoint(
        get_current_records(schools)
        .withColumn("previous_total", value_at_year_offset("qt_mat_total", -1))
        .filter("qt_mat_total > 0 AND previous_total > 0")
        .select(*year_key, "co_entidade", "qt_mat_total", "previous_total")
    ).withColumn("change", F.expr("ln(qt_mat_total / previous_total)"))
    distribution = cumulative_distribution(changes, year_key, "change")
    medians = median(distribution, year_key, "change").withColumnRenamed(
        "median", "centre"
    )
    deviations = lookup(distribution, medians, year_key).withColumn(
        "gap", F.expr("abs(change - centre)")
    )
    mad_keys = [*year_key, "centre"]
    mad_by_year = median(
        cumulative_distribution(deviations, mad_keys, "gap", F.col("n_equal")),
        mad_keys,
        "gap",
    )
    return (
        lookup(changes, mad_by_year, year_key)
        .withColumn(
            "score",
            F.expr(f"try_divide({_MAD_OF_NORMAL}D * (change - centre), median)"),
        )
        .filter(F.abs("score") > threshold)
        .select(*year_key, "co_entidade", "qt_mat_total", "previous_total", "score")
    )


def draw_audit_sample(
    schools: DataFrame, year: int, percent: int = 5, seed: str = "audit"
) -> DataFrame:
    """Draw a stratified sample of ``percent`` percent of active schools, at least one per stratum.

    Strata are defined by ``STRATUM_COLUMNS``. Schools with the lowest SHA-256 of ``seed:CODE`` are
    selected, so the sample is reproducible. ``weight`` is the number of schools that each sampled
    school represents.
    """
    candidates = (
        get_current_records(schools, year)
        .filter(F.col("tp_situacao") == ACTIVE_STATUS)
        .select("co_entidade", *STRATUM_COLUMNS)
        .withColumn(
            "lot", F.unhex(F.sha2(F.concat_ws(":", F.lit(seed), "co_entidade"), 256))
        )
    )
    return (
        with_cumulative_weight(candidates, STRATUM_COLUMNS, ["lot"])
        .withColumn("n_sampled", F.expr(f"(n_group * {percent} + 99) DIV 100"))
        .filter("n_before < n_sampled")
        .selectExpr(
            "co_entidade",
            *STRATUM_COLUMNS,
            "n_group AS n_stratum",
            "n_sampled",
            "n_group / n_sampled AS weight",
        )
    )


def _generate_row_tests(
    dictionary: Dictionary, columns: Sequence[str]
) -> Iterator[tuple[str, str, str]]:
    """Yield the name, column and SQL failure condition of each row-level test."""
    available_columns = {name.upper() for name in columns}
    for rule in dictionary.rules:
        value_sql = quoted(rule.name) if rule.name in available_columns else "NULL"
        for test_name, condition in rule.tests(value_sql):
            yield test_name, rule.name, condition
    stage_sum = " + ".join(
        f"CAST({column} AS DECIMAL(20))" for column in STAGE_ENROLMENT_COLUMNS.values()
    )
    yield "stage_sum", "QT_MAT_TOTAL", f"qt_mat_total <> {stage_sum}"


def _profile_columns(
    schools: DataFrame, columns: list[str], data_type: str
) -> DataFrame:
    measure_sql = (
        "length(value)" if data_type == "string" else "nanvl(double(value), NULL)"
    )
    mode_sql = "min_by(value, IF(value IS NULL, NULL, struct(-count, value)))"
    return (
        schools.unpivot("nu_ano_censo", columns, "column_name", "value")
        .groupBy("nu_ano_censo", "column_name", "value")
        .count()
        .groupBy("nu_ano_censo", "column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr(f"double(min({measure_sql})) AS min_value"),
            F.expr(f"double(max({measure_sql})) AS max_value"),
            F.expr("max(IF(value IS NULL, 0, count)) AS top_count"),
            F.expr(
                f"{mode_sql if data_type == 'bigint' else 'bigint(NULL)'} AS top_value"
            ),
        )
    )
