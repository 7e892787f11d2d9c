"""Test the models for target leakage and detection of injected anomalies."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from lousa.learning import anomalies, name_match
from lousa.learning.schools import closure_risk, forecast_enrolment, impute_location
from lousa.sources.tables import read_table
from tests.support.builders import schools


def assert_same_estimates(expected_df, actual_df, key_col, estimate_col):
    expected = dict(expected_df.select(key_col, estimate_col).collect())
    assert dict(actual_df.select(key_col, estimate_col).collect()) == pytest.approx(
        expected, rel=1e-6
    )


@pytest.fixture
def census(spark, small_data_dir):
    return read_table(spark, small_data_dir, "schools")


@pytest.mark.parametrize(
    ("model", "estimate"), [(closure_risk, "risk"), (forecast_enrolment, "forecast")]
)
def test_future_census_does_not_leak_into_predictions(census, model, estimate):
    history_df = census.filter("nu_ano_censo <= 2024")
    assert_same_estimates(
        model(census, 2024), model(history_df, 2024), "co_entidade", estimate
    )


def test_reported_location_does_not_leak_into_imputation(census):
    flipped_location = F.expr(
        "IF(nu_ano_censo = 2025, 3 - tp_localizacao, tp_localizacao)"
    )
    imputed_df = impute_location(
        census.withColumn("tp_localizacao", flipped_location), 2025
    )
    assert_same_estimates(
        impute_location(census, 2025), imputed_df, "co_entidade", "p_rural"
    )


def test_confirmed_match_does_not_leak_into_its_prediction(
    spark, census, small_data_dir
):
    searches_df = read_table(spark, small_data_dir, "name_searches")
    masked_label = F.expr("IF(requested_at < '2026-07-01', confirmed_entidade, NULL)")
    match_dfs = (
        name_match.match_searches(df, census, 2025, date(2026, 7, 1)).dropna()
        for df in (
            searches_df,
            searches_df.withColumn("confirmed_entidade", masked_label),
        )
    )
    assert_same_estimates(
        *match_dfs, F.struct("search_id", "co_entidade"), "confidence"
    )


def test_multivariate_outlier_ranks_first(spark):
    rng = Random(0)

    def make_school(code, n_pupils, **overrides):
        defaults = {"qt_docentes": n_pupils // 15, "qt_turmas": n_pupils // 25}
        return {"co_entidade": code, "qt_mat_total": n_pupils, **defaults, **overrides}

    inliers = [make_school(code, rng.randint(100, 2000)) for code in range(500)]
    overstaffed = make_school(1000, 100, qt_docentes=120)
    blank = {"co_entidade": 1001}
    scored_df = anomalies.score_records(schools(spark, *inliers, overstaffed, blank))

    first, *_, last = scored_df.orderBy("review_rank").collect()
    assert (first.co_entidade, first.most_unusual) == (1000, "qt_docentes")
    assert (last.co_entidade, last.score, last.most_unusual) == (1001, 0, None)
