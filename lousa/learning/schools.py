"""School-level models: location imputation, closure risk and enrolment forecasting."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import (
    ACTIVE_STATUS,
    FACILITY_COLUMNS,
    LOCATIONS,
    PRIVATE,
    RURAL,
    STAGE_ENROLMENT_COLUMNS,
    URBAN,
)
from lousa.functions.text import words
from lousa.learning.classifier import (
    predict_probability,
    aggregate_examples,
    categorical_features,
)
from lousa.operators.records import get_current_records, value_at_year_offset
from lousa.session import checkpoint

# Log-scaled enrolment, centred on 100 pupils. Missing values default to 0.
_SIZE_EXPR = "nvl(log10(qt_mat_total) - 2, 0)"
# Size, facilities and stages offered. Flags are encoded as 0.5 (yes), -0.5 (no) or 0 (unknown).
_PROFILE_FEATURES = {
    "size": _SIZE_EXPR,
    **{name: f"IF({name} IN (0, 1), {name} - 0.5D, 0)" for name in FACILITY_COLUMNS},
    **{
        stage: f"nvl(int({column} > 0) - 0.5D, 0)"
        for stage, column in STAGE_ENROLMENT_COLUMNS.items()
    },
}
# Enrolment that more than doubles or halves in a year is treated as a reporting error.
_MAX_LOG_CHANGE = math.log(2)


def impute_location(schools: DataFrame, year: int) -> DataFrame:
    """Predict whether each school in ``year`` is rural and impute missing location codes.

    The model is trained on earlier years, using name and address tokens, school network, size and
    facilities. ``reported`` is the school's own valid code, which ``filled`` never overrides.
    """
    categorical_columns = ["no_entidade", "ds_endereco", "tp_dependencia"]
    # Lowercase address tokens to distinguish them from the same tokens in the name.
    address_tokens = F.transform(
        words(F.nvl("ds_endereco", F.lit(""))), lambda token: F.lower(token)
    )
    feature_tokens = F.concat(
        categorical_features("tp_dependencia"),
        words(F.nvl("no_entidade", F.lit(""))),
        address_tokens,
    )

    def select_features(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "co_entidade",
            f"IF(tp_localizacao IN {LOCATIONS}, tp_localizacao, NULL) AS reported",
            *categorical_columns,
            *(
                f"{expression} AS {name}"
                for name, expression in _PROFILE_FEATURES.items()
            ),
        )

    # Names and addresses repeat across years, so aggregate before tokenizing.
    training_df = (
        select_features(
            get_current_records(schools.filter(F.col("nu_ano_censo") < year))
        )
        .filter("reported IS NOT NULL")
        .groupBy(*categorical_columns, (F.col("reported") == RURAL).alias("label"))
        .agg(
            F.count("*").alias("weight"),
            *(F.avg(name).alias(name) for name in _PROFILE_FEATURES),
        )
        .withColumn("traits", feature_tokens)
    )
    scoring_df = select_features(get_current_records(schools, year)).withColumn(
        "traits", feature_tokens
    )
    return predict_probability(
        training_df, scoring_df, list(_PROFILE_FEATURES), n_slots=4096
    ).selectExpr(
        "co_entidade",
        "reported",
        "probability AS p_rural",
        f"nvl(reported, IF(probability >= 0.5, {RURAL}, {URBAN})) AS filled",
    )


def closure_risk(schools: DataFrame, year: int) -> DataFrame:
    """Estimate the risk that each school active in ``year`` is not active in the next census.

    The model is trained on status transitions up to ``year``. Later records are used only for
    ``stopped``, the observed outcome for evaluation.
    """
    numeric_columns = ["size", "size_squared", "growth"]
    features_df = (
        get_current_records(schools.filter(F.col("nu_ano_censo") <= year))
        .withColumns(
            {
                "situation_before": value_at_year_offset("tp_situacao", -1),
                "total_before": value_at_year_offset("qt_mat_total", -1),
                "situation_after": value_at_year_offset("tp_situacao", 1),
            }
        )
        .filter(f"tp_situacao = {ACTIVE_STATUS}")
        .select(
            "co_entidade",
            "nu_ano_censo",
            F.expr(f"situation_after IS DISTINCT FROM {ACTIVE_STATUS} AS label"),
            F.expr(f"{_SIZE_EXPR} AS size"),
            F.expr(f"power({_SIZE_EXPR}, 2) AS size_squared"),
            F.expr("nvl(tanh(5 * (ln(qt_mat_total) - ln(total_before))), 0) AS growth"),
            categorical_features(
                "tp_dependencia",
                "tp_localizacao",
                f"nvl(situation_before, {ACTIVE_STATUS})",
                "co_entidade_anterior IS NULL",
                "qt_mat_total > 0",
            ).alias("traits"),
        )
        .transform(checkpoint)
    )
    predictions_df = predict_probability(
        aggregate_examples(
            features_df.filter(F.col("nu_ano_censo") < year), numeric_columns
        ),
        features_df.filter(F.col("nu_ano_censo") == year).drop("label"),
        numeric_columns,
    )
    next_census_df = get_current_records(schools, year + 1).select(
        "co_entidade", "tp_situacao"
    )
    return predictions_df.join(next_census_df, "co_entidade", "left").selectExpr(
        "co_entidade",
        "probability AS risk",
        f"tp_situacao IS DISTINCT FROM {ACTIVE_STATUS} AS stopped",
    )


def forecast_enrolment(schools: DataFrame, year: int) -> DataFrame:
    """Forecast enrolment in the next census for each school with pupils in ``year``.

    A school's growth rate tends to persist. A regression over all earlier years weights that
    trend by history length and learns a baseline for schools with no history. If the latest total
    is an order of magnitude off the school's median, it is rescaled first. Later records are used
    only for ``actual``.
    """
    features_df = checkpoint(
        _build_growth_features(schools.filter(F.col("nu_ano_censo") <= year))
    )
    training_df = features_df.filter(f"abs(label) < {_MAX_LOG_CHANGE}")
    scoring_df = features_df.filter(F.col("nu_ano_censo") == year)
    label_mean, label_stddev = training_df.agg(
        F.avg("label"), F.stddev("label")
    ).first()
    if label_stddev:
        scoring_df = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )
    else:
        scoring_df = scoring_df.withColumn("prediction", F.lit(label_mean or 0.0))
    actuals_df = get_current_records(schools, year + 1).selectExpr(
        "co_entidade", "qt_mat_total AS actual"
    )
    return scoring_df.join(actuals_df, "co_entidade", "left").selectExpr(
        "co_entidade",
        "qt_mat_total AS last_total",
        "exp(level + greatest(-1, least(prediction, 1))) AS forecast",
        "actual",
    )


def _build_growth_features(schools: DataFrame) -> DataFrame:
    """Compute log enrolment (``level``), growth features and next year's change per school and year."""
    history_window = "OVER (PARTITION BY co_entidade ORDER BY nu_ano_censo)"
    intermediate_exprs = {
        "totals": f"sort_array(collect_list(qt_mat_total) {history_window})",
        "usual": "IF(size(totals) < 3, qt_mat_total, totals[int(size(totals) / 2)])",
        "level": "ln(qt_mat_total) - ln(10) * rint(log10(qt_mat_total / usual))",
        "rate": f"(level - lag(level) {history_window}) / (nu_ano_censo - lag(nu_ano_censo) {history_window})",
        "change": f"IF(abs(rate) < {_MAX_LOG_CHANGE}, rate, NULL)",
        "trend": f"avg(change) {history_window}",
        "n_changes": f"count(change) {history_window}",
    }
    feature_exprs = {
        "short_trend": "IF(n_changes = 1, trend, 0)",
        "medium_trend": "IF(n_changes = 2, trend, 0)",
        "long_trend": "IF(n_changes > 2, trend, 0)",
        "last_surprise": "nvl(change - trend, 0)",
        "novelty": "1 / (1 + n_changes)",
        "new_and_rural": f"IF(tp_localizacao = {RURAL}, novelty, 0)",
        "new_and_private": f"IF(tp_dependencia = {PRIVATE}, novelty, 0)",
    }
    df = get_current_records(schools).filter("qt_mat_total > 0")
    for name, expression in (intermediate_exprs | feature_exprs).items():
        df = df.withColumn(name, F.expr(expression))
    df = df.withColumn("label", value_at_year_offset("level", 1) - F.col("level"))
    return (
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
        .transform(df)
        .select(
            "co_entidade", "nu_ano_censo", "qt_mat_total", "level", "features", "label"
        )
    )
