"""Anomaly detection for census records with inconsistent feature values.

Log-scaled counts, facilities and location are modelled as a multivariate Gaussian. This gives
each feature's expected value conditional on the record's other features: thirty teachers is
typical, but not for twenty students. The model is a mean vector and a covariance matrix,
estimated from per-partition sums.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import FACILITY_COLUMNS, LOCATIONS, RURAL, STAGE_ENROLMENT_COLUMNS
from lousa.operators.ordering import with_cumulative_weight
from lousa.operators.records import get_current_records
from lousa.session import checkpoint, collect_metadata

# SQL expression for each feature. asinh is log-like but also accepts zero and negative values.
FEATURES = {
    **{
        name: f"asinh({name})"
        for name in ("qt_salas", "qt_docentes", "qt_turmas", "qt_mat_total")
    },
    "sum_of_stages": f"asinh({' + '.join(f'double({name})' for name in STAGE_ENROLMENT_COLUMNS.values())})",
    **{name: f"IF({name} IN (0, 1), {name}, NULL)" for name in FACILITY_COLUMNS},
    "tp_localizacao": f"IF(tp_localizacao IN {LOCATIONS}, int(tp_localizacao = {RURAL}), NULL)",
}

_KEY_COLUMNS = ["nu_ano_censo", "co_entidade", "record_id"]
# Variance floor: assume at least about ten percent uncertainty in every feature.
_MIN_VARIANCE = 0.01
# Records that score above this under the initial fit are excluded from the refit.
_OUTLIER_THRESHOLD = 8.0


@dataclass(frozen=True)
class _GaussianModel:
    mean: np.ndarray
    covariance: np.ndarray

    def surprises(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's absolute z-score, conditional on the row's other features."""
        z_scores = np.zeros_like(features)
        is_observed = ~np.isnan(features)
        null_patterns = is_observed @ (1 << np.arange(features.shape[1]))
        for pattern, row_index in zip(*np.unique(null_patterns, return_index=True)):
            observed = is_observed[row_index]
            indices = np.ix_(null_patterns == pattern, observed)
            precision = np.linalg.inv(self.covariance[np.ix_(observed, observed)])
            residuals = (features[indices] - self.mean[observed]) @ precision
            z_scores[indices] = np.abs(residuals) / np.sqrt(precision.diagonal())
        return z_scores


def score_records(schools: DataFrame) -> DataFrame:
    """Rank all current records for review by descending anomaly score.

    ``score`` is the record's largest absolute conditional z-score, and ``most_unusual`` names the
    corresponding feature. Missing features neither inflate nor suppress the score.
    """
    features = checkpoint(
        get_current_records(schools).selectExpr(
            *_KEY_COLUMNS,
            *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
        )
    )
    model = _fit_gaussian(features, screen=_fit_gaussian(features))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z_scores = model.surprises(_to_feature_matrix(batch))
            top_features = np.array(list(FEATURES))[z_scores.argmax(axis=1)]
            scores = z_scores.max(axis=1).round(6)
            yield (
                batch.select(_KEY_COLUMNS)
                .append_column("score", pa.array(scores))
                .append_column("most_unusual", pa.array(top_features, mask=scores == 0))
            )

    schema = f"{', '.join(f'{key} bigint' for key in _KEY_COLUMNS)}, score double, most_unusual string"
    scored = features.mapInArrow(score_batches, schema).withColumn(
        "descending", -F.col("score")
    )
    return with_cumulative_weight(scored, [], ["descending", "record_id"]).selectExpr(
        *_KEY_COLUMNS, "score", "most_unusual", "n_before + 1 AS review_rank"
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in FEATURES]
    )


def _fit_gaussian(
    features: DataFrame, screen: _GaussianModel | None = None
) -> _GaussianModel:
    """Fit a Gaussian from pairwise-complete rows, excluding outliers under the ``screen`` model."""

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2 * len(FEATURES),) * 2)
        for matrix in map(_to_feature_matrix, batches):
            if screen:
                matrix = matrix[
                    screen.surprises(matrix).max(axis=1) <= _OUTLIER_THRESHOLD
                ]
            mask_and_values = np.hstack([~np.isnan(matrix), np.nan_to_num(matrix)])
            totals += mask_and_values.T @ mask_and_values
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    n_features = len(FEATURES)
    sums = (
        features.mapInArrow(accumulate_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.zeros((2 * n_features, 2 * n_features))
    for flat_index, total in collect_metadata(sums, "moments"):
        totals.flat[flat_index] = total
    pair_counts = np.maximum(totals[:n_features, :n_features], 1)
    means = totals[n_features:, :n_features] / pair_counts
    # A pairwise covariance matrix may not be positive definite; the eigenvalue floor fixes that too.
    eigvals, eigvecs = np.linalg.eigh(
        totals[n_features:, n_features:] / pair_counts - means * means.T
    )
    return _GaussianModel(
        means.diagonal(), eigvecs * np.maximum(eigvals, _MIN_VARIANCE) @ eigvecs.T
    )
