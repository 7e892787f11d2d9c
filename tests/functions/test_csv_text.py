import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas._libs.parsers import STR_NA_VALUES

from lousa.functions import csv_text
from tests.support import plain_csv
from tests.support.awkward_tables import EDGE_CASE_FIELDS
from tests.support.builders import apply_column_function


def test_null_tokens_match_pandas():
    assert set(csv_text.NULL_TOKENS) == STR_NA_VALUES


def test_split_fields_unquotes_and_preserves_content(spark):
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"CRECHE ""SOL""; ANEXO";7': ['CRECHE "SOL"; ANEXO', "7"],
        '"two\r\nlines";""': ["two\r\nlines", ""],
        ' "a;b" ': [' "a', 'b" '],
        r'5" disk;back\;slash': ['5" disk', "back\\", "slash"],
    }
    assert apply_column_function(spark, csv_text.split_fields, expected) == list(
        expected.values()
    )


def test_split_fields_handles_multi_megabyte_field(spark):
    text = 'a ""b"";\n' * 300_000
    (fields,) = apply_column_function(spark, csv_text.split_fields, [f'1;"{text}";2'])
    assert fields == ["1", text.replace('""', '"'), "2"]


@pytest.mark.parametrize("data_type", plain_csv.PARSERS)
def test_parse_field_accepts_only_valid_values_for_type(spark, data_type):
    fields = [
        *EDGE_CASE_FIELDS,
        "7\n",
        "9223372036854775807",
        "9223372036854775808",
        "+",
        "1,",
        None,
    ]
    parsed = apply_column_function(
        spark, lambda field: csv_text.parse_field(field, data_type), fields
    )
    assert parsed == [
        plain_csv.PARSERS[data_type](plain_csv.text(field)) for field in fields
    ]


def test_parse_boolean_accepts_only_true_or_false_ignoring_case(spark):
    parsed = apply_column_function(
        spark, csv_text.parse_boolean, ["True", "FALSE", "t", "1", "yes", " true"]
    )
    assert parsed == [True, False, None, None, None, None]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.floats(), min_size=100, max_size=100))
def test_finite_doubles_round_trip_exactly(spark, numbers):
    def round_trip(value):
        return csv_text.parse_decimal(csv_text.format_field(value, "double"))

    expected = [number if math.isfinite(number) else None for number in numbers]
    assert apply_column_function(spark, round_trip, numbers, "double") == expected


def test_format_field_quotes_minimally_and_replaces_non_latin1(spark):
    expected = {
        None: "",
        " São ": " São ",
        "a;b": '"a;b"',
        '5"': '"5"""',
        "– 🏫": "? ?",
    }
    formatted = apply_column_function(
        spark, lambda value: csv_text.format_field(value, "string"), expected
    )
    assert formatted == list(expected.values())
