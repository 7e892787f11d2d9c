"""Check reports and estimates that have no SQL equivalent against plain-Python references."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from lousa.census import COLUMN_TYPES, STAGE_ENROLMENT_COLUMNS
from lousa.queries import reports
from tests.support.compare import assert_same_rows, read_stored_rows
from tests.support.plain_tables import fold


def test_data_tests_match_reference(spark, data_dir):
    rows = read_stored_rows(data_dir, "schools")
    municipality_codes = {
        row["co_municipio"] for row in read_stored_rows(data_dir, "municipalities")
    }
    key_counts = Counter((row["co_entidade"], row["nu_ano_censo"]) for row in rows)
    expected = []

    def add_expected(test_name, column, is_valid):
        tested_rows = [
            r for r in rows if test_name == "not_null" or r[column.lower()] is not None
        ]
        failed_ids = [
            row["record_id"]
            for row in tested_rows
            if not is_valid(row[column.lower()], row)
        ]
        expected.append(
            (
                test_name,
                column,
                len(failed_ids),
                min(failed_ids, default=None),
                not failed_ids,
            )
        )

    def add_expected_for_rule(
        column_name, is_required, min_value, max_value, codes, **_
    ):
        low = -math.inf if min_value is None else min_value
        high = math.inf if max_value is None else max_value
        if is_required:
            add_expected("not_null", column_name, lambda value, _: value is not None)
        if (min_value, max_value) != (None, None):
            add_expected("in_range", column_name, lambda value, _: low <= value <= high)
        if codes is not None:
            accepted_codes = {entry["code"] for entry in codes}
            add_expected(
                "accepted_values", column_name, lambda value, _: value in accepted_codes
            )

    def matches_stage_sum(total, row):
        stage_enrolments = [row[column] for column in STAGE_ENROLMENT_COLUMNS.values()]
        return None in stage_enrolments or sum(stage_enrolments) == total

    for rule in read_stored_rows(data_dir, "data_dictionary"):
        add_expected_for_rule(**rule)
    add_expected(
        "relationship", "CO_MUNICIPIO", lambda code, _: code in municipality_codes
    )
    add_expected(
        "unique",
        "CO_ENTIDADE",
        lambda code, row: key_counts[code, row["nu_ano_censo"]] == 1,
    )
    add_expected("stage_sum", "QT_MAT_TOTAL", matches_stage_sum)
    assert_same_rows(reports.schools_data_tests(spark, data_dir), expected)


def test_column_profile_matches_reference(spark, data_dir):
    value_counts = defaultdict(Counter)
    for row in read_stored_rows(data_dir, "schools"):
        for name in list(COLUMN_TYPES)[1:]:
            is_nan = isinstance(row[name], float) and math.isnan(row[name])
            value_counts[row["nu_ano_censo"], name][
                math.nan if is_nan else row[name]
            ] += 1
    expected = []
    for (year, name), counts in value_counts.items():
        n_null = counts.pop(None, 0)
        sizes = [
            float(len(v) if isinstance(v, str) else v)
            for v in counts
            if v is not math.nan
        ]
        top_count = max(counts.values(), default=0)
        modes = [v for v, n in counts.items() if n == top_count and isinstance(v, int)]
        min_max = min(sizes, default=None), max(sizes, default=None)
        expected.append(
            (
                year,
                name,
                n_null,
                len(counts),
                *min_max,
                top_count,
                min(modes, default=None),
            )
        )
    assert_same_rows(reports.column_profile_by_year(spark, data_dir), expected)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_stored_rows(data_dir, "schools"):
        for state in ("all", "unknown" if row["co_uf"] is None else str(row["co_uf"])):
            for period in ("all", str(row["nu_ano_censo"])):
                groups[state, period].append(row)
    estimates = reports.approx_distinct_schools(spark, data_dir).collect()

    assert sorted((row.state, row.period) for row in estimates) == sorted(groups)
    for state, period, n_rows, *approx_counts in estimates:
        rows = groups[state, period]
        exact_counts = [
            len({r[name] for r in rows} - {None})
            for name in ("co_entidade", "no_entidade")
        ]
        assert n_rows == len(rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_stored_rows(data_dir, "schools"):
        if None not in (row["co_uf"], row["qt_mat_total"]) and row["qt_mat_total"] >= 0:
            groups[row["nu_ano_censo"], row["co_uf"]].append(row["qt_mat_total"])
    quantiles = reports.approx_enrolment_quantiles(spark, data_dir).collect()

    assert len(quantiles) == 6 * len(groups)
    for year, state, percentile, n_rows, enrolment in quantiles:
        enrolments = groups[year, state]
        assert n_rows == len(enrolments)
        assert enrolment in enrolments
        assert sum(value < enrolment for value in enrolments) <= math.ceil(
            (percentile + 1) * n_rows / 100
        )
        assert (
            sum(value <= enrolment for value in enrolments)
            >= (percentile - 1) * n_rows // 100
        )
