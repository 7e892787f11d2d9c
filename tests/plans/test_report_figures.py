"""Compare the reports for a few schools against hand-calculated values."""

import math

import pytest

from lousa.plans import reports
from tests.support.builders import schools, table
from tests.support.compare import assert_same_rows


def make_school(code: int, place: int = 1, year: int = 2025, **overrides) -> dict:
    defaults = {"tp_situacao": 1, "tp_dependencia": 3, "tp_localizacao": 1}
    return {
        "co_entidade": code,
        "co_municipio": place,
        "nu_ano_censo": year,
        **defaults,
        **overrides,
    }


@pytest.fixture
def register(spark):
    state_by_municipality = {1: 11, 2: 11, 3: 12}
    rows = [
        {"co_municipio": m, "co_uf": uf, "no_regiao": "Norte"}
        for m, uf in state_by_municipality.items()
    ]
    return table(spark, "municipalities", rows)


def test_counts_include_duplicates_and_municipalities_without_schools(spark, register):
    census = schools(
        spark,
        make_school(1),
        make_school(1),
        make_school(2, place=2),
        make_school(3, place=99),
    )
    counts = reports.count_schools_by_municipality(census, register)
    assert_same_rows(
        counts.select("co_municipio", "n_records", "n_schools", "n_national", "share"),
        [(1, 2, 1, 4, 0.5), (2, 1, 1, 4, 0.25), (3, 0, 0, 4, 0.0)],
    )


def test_totals_use_current_active_records_and_include_unknown_categories(
    spark, register
):
    census = schools(
        spark,
        make_school(1, qt_mat_total=999),
        make_school(1, qt_mat_total=10),
        make_school(2, place=2, qt_mat_total=20, tp_dependencia=9),
        make_school(3, place=99, qt_mat_total=40),
        make_school(4, qt_mat_total=80, tp_situacao=3),
    )
    totals = reports.compute_network_totals(census, register).filter("location = 'all'")
    assert_same_rows(
        totals.filter("area_level = 'state'").select(
            "area", "network", "n_schools", "n_enrolled"
        ),
        [
            ("11", "3", 1, 10),
            ("11", "unknown", 1, 20),
            ("11", "all", 2, 30),
            ("unknown", "3", 1, 40),
            ("unknown", "all", 1, 40),
        ],
    )


def test_facility_shares_are_weighted_by_school_count(spark, register):
    responses = [(1, 1), (1, 0), (1, 0), (1, 9), (2, 1), (3, 0)]
    census = schools(
        spark,
        *(make_school(n, m, in_agua=value) for n, (m, value) in enumerate(responses))
    )
    assert_same_rows(
        reports.benchmark_facilities(census, register, 2025).drop("facility", "co_uf"),
        [
            (1, 3, 1 / 3, 0.5, 0.4, 2),
            (2, 1, 1.0, 0.5, 0.4, 1),
            (3, 1, 0.0, 0.0, 0.4, 1),
        ],
    )


def test_missing_year_yields_null_growth_and_is_excluded_from_moving_average(spark):
    enrolment_by_year = {2021: 10, 2022: 15, 2024: 45}
    census = schools(
        spark,
        *(make_school(1, year=y, qt_mat_medio=n) for y, n in enrolment_by_year.items())
    )
    trend = reports.compute_stage_trend(census).filter("stage = 'medio'")
    assert_same_rows(
        trend.select("nu_ano_censo", "growth", "mean_3_years"),
        [(2021, None, 10.0), (2022, 0.5, 12.5), (2024, None, 30.0)],
    )


def test_counts_school_opening_relocation_closure_and_reopening(spark):
    census = schools(
        spark, make_school(1, 1, 2021), make_school(1, 2, 2022), make_school(1, 2, 2024)
    )
    assert_same_rows(
        reports.count_openings_and_closures(census, 2020, 2024),
        [
            (1, 2021, 1, 1, 0, 0, 0, 0),
            (1, 2022, 0, 0, 0, 0, 1, 0),
            (2, 2022, 1, 0, 0, 1, 0, 0),
            (2, 2023, 0, 0, 0, 0, 0, 1),
            (2, 2024, 1, 0, 1, 0, 0, 0),
        ],
    )


def test_size_ties_rank_by_lowest_code_and_share_percentile(spark):
    enrolment_by_school = {1: 10, 2: 20, 3: 50, 4: 20}
    census = schools(
        spark,
        *(
            make_school(n, qt_mat_total=total, qt_docentes=2)
            for n, total in enrolment_by_school.items()
        )
    )
    assert_same_rows(
        reports.get_largest_schools(census).select(
            "size_rank", "co_entidade", "cumulative_share"
        ),
        [(1, 3, 0.5), (2, 2, 0.7), (3, 4, 0.9)],
    )
    percentiles = reports.compute_pupil_teacher_percentiles(census)
    assert_same_rows(
        percentiles.select("co_entidade", "percentile", "peer_median"),
        [(1, 0.0, 10.0), (2, 1 / 3, 10.0), (3, 1.0, 10.0), (4, 1 / 3, 10.0)],
    )


def test_nearest_secondary_school_excludes_private_schools(spark):
    def make_coordinates(longitude: float) -> dict:
        return {"nu_latitude": 0.0, "nu_longitude": longitude}

    census = schools(
        spark,
        make_school(
            1, tp_localizacao=2, qt_mat_fundamental=5, **make_coordinates(-50.0)
        ),
        make_school(2, qt_mat_medio=5, tp_dependencia=4, **make_coordinates(-50.1)),
        make_school(3, qt_mat_medio=5, **make_coordinates(-51.0)),
        make_school(4, qt_mat_medio=5, **make_coordinates(-48.0)),
    )
    ((origin, nearest, distance_km),) = reports.find_nearest_secondary_school(
        census, 2025
    ).collect()
    assert (origin, nearest) == (1, 3)
    assert distance_km == pytest.approx(math.radians(1) * 6371, rel=1e-4)
