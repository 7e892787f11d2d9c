"""Check that models score every school and, given enough data, perform well on held-out labels."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from lousa.census import FACILITY_COLUMNS
from lousa.queries import predictions
from tests.support.compare import assert_same_rows, read_stored_rows
from tests.support.plain_tables import get_current_records

# The smallest dataset with enough held-out labels to evaluate the models.
ALSO_ON = ["sf0.01"]


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    n_positive = sum(labels)
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum / n_positive - (n_positive + 1) / 2) / (len(labels) - n_positive)


def get_records_by_code(data_dir: str, year: int) -> dict[int, dict]:
    return {row["co_entidade"]: row for row in get_current_records(data_dir, year)}


def test_location_imputation(spark, data_dir):
    rows = predictions.location_imputation(spark, data_dir).collect()
    reported = {
        code: row["tp_localizacao"]
        for code, row in get_records_by_code(data_dir, 2025).items()
    }
    assert_same_rows(
        [(row.co_entidade, row.reported) for row in rows],
        [
            (code, value if value in (1, 2) else None)
            for code, value in reported.items()
        ],
    )
    assert all(0 <= row.p_rural <= 1 for row in rows)
    assert all(row.filled == (row.reported or 1 + (row.p_rural >= 0.5)) for row in rows)
    if len(labelled := [row for row in rows if row.reported]) >= 1000:
        assert (
            area_under_curve(
                [r.p_rural for r in labelled], [r.reported == 2 for r in labelled]
            )
            > 0.95
        )


def test_closure_risk(spark, data_dir):
    def get_active_codes(year):
        return {
            code
            for code, row in get_records_by_code(data_dir, year).items()
            if row["tp_situacao"] == 1
        }

    rows = predictions.closure_risk(spark, data_dir).collect()
    still_active = get_active_codes(2025)
    assert_same_rows(
        [(row.co_entidade, row.stopped) for row in rows],
        [(code, code not in still_active) for code in get_active_codes(2024)],
    )
    risks = [row.risk for row in rows]
    labels = [row.stopped for row in rows]
    assert all(0 <= risk <= 1 for risk in risks)
    if len(rows) >= 1000:
        assert np.mean(risks) == pytest.approx(np.mean(labels), abs=0.03)
        assert area_under_curve(risks, labels) > 0.6


def test_enrolment_forecast(spark, data_dir):
    rows = predictions.enrolment_forecast(spark, data_dir).collect()
    actual_totals = {
        code: row["qt_mat_total"]
        for code, row in get_records_by_code(data_dir, 2025).items()
    }
    previous_totals = {
        code: row["qt_mat_total"] or 0
        for code, row in get_records_by_code(data_dir, 2024).items()
    }
    assert_same_rows(
        [(row.co_entidade, row.last_total, row.actual) for row in rows],
        [
            (code, total, actual_totals.get(code))
            for code, total in previous_totals.items()
            if total > 0
        ],
    )
    assert all(0 < row.forecast < np.inf for row in rows)
    if len(labelled := [row for row in rows if (row.actual or 0) > 0]) >= 1000:
        ratios = [
            (row.forecast / row.actual, row.last_total / row.actual) for row in labelled
        ]
        model_error, baseline_error = np.median(np.abs(np.log(ratios)), axis=0)
        assert model_error < 0.8 * baseline_error


def test_peer_groups(spark, data_dir):
    features = {
        code: np.array(
            [
                np.log10(row["qt_mat_total"]),
                *(row[name] == 1 for name in FACILITY_COLUMNS),
            ]
        )
        for code, row in get_records_by_code(data_dir, 2025).items()
        if row["tp_situacao"] == 1 and (row["qt_mat_total"] or 0) > 0
    }
    rows = predictions.school_peer_groups(spark, data_dir).collect()
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.group_id].append(features[row.co_entidade])
    centroids = {
        cluster_id: np.mean(members, axis=0) for cluster_id, members in clusters.items()
    }

    assert sorted(row.co_entidade for row in rows) == sorted(features)
    assert set(clusters) <= set(range(8))
    for code, cluster_id, size, distance in rows:
        assert size == len(clusters[cluster_id])
        assert distance == pytest.approx(
            np.linalg.norm(features[code] - centroids[cluster_id])
        )
    if len(rows) >= 1000:
        total_variance = np.var(list(features.values()), axis=0).sum()
        assert np.mean([row.distance**2 for row in rows]) < 0.55 * total_variance


def test_name_match(spark, data_dir):
    candidates_by_municipality = defaultdict(set)
    for code, row in get_records_by_code(data_dir, 2025).items():
        if row["co_municipio"] is not None:
            candidates_by_municipality[row["co_municipio"]].add(code)
    searches = {
        search["search_id"]: search
        for search in read_stored_rows(data_dir, "name_searches")
        if search["requested_at"] >= datetime(2026, 7, 1)
    }
    rows = predictions.name_match_model(spark, data_dir).collect()

    assert sorted(row.search_id for row in rows) == sorted(searches)
    eval_results = []
    for search_id, n_candidates, code, confidence in rows:
        search = searches[search_id]
        candidates = candidates_by_municipality[search["co_municipio"]]
        assert n_candidates == len(candidates)
        if not candidates or search["wanted_name"] is None:
            assert (code, confidence) == (None, None)
            continue
        assert code in candidates
        assert 0 <= confidence <= 1
        if search["confirmed_entidade"] in candidates:
            eval_results.append((code == search["confirmed_entidade"], confidence))
    if len(eval_results) >= 80:
        accuracy, mean_confidence = np.mean(eval_results, axis=0)
        assert accuracy > 0.9
        assert mean_confidence == pytest.approx(accuracy, abs=0.1)


def test_every_record_is_ranked_by_anomaly_score(spark, data_dir):
    ranked = predictions.record_anomaly_scores(spark, data_dir).collect()
    ranked.sort(key=lambda row: (-row.score, row.record_id))
    assert {row.record_id for row in ranked} == {
        r["record_id"] for r in get_current_records(data_dir)
    }
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
