"""Compare the standalone file queries against a pure-Python reference that parses each file."""

import hashlib
import math
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby
from operator import itemgetter

from lousa.queries import files
from tests.support import plain_csv
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.support.plain_csv import PARSERS, decimal, integer
from tests.support.plain_tables import get_current_records, former_names


@cache
def opened(data_dir):
    return [
        (row, plain_csv.read(row["content"]))
        for row in read_stored_rows(data_dir, "csv_extracts")
    ]


def get_readable_files(data_dir):
    return [(row, parsed_csv) for row, parsed_csv in opened(data_dir) if parsed_csv]


def all_records(data_dir):
    return [
        (row["file_id"], r)
        for row, parsed_csv in get_readable_files(data_dir)
        for r in parsed_csv.texts()
    ]


def test_scan(spark, data_dir):
    columns = ("CO_ENTIDADE", "NO_ENTIDADE", "DS_ENDERECO", "DS_OBSERVACAO")
    expected = [
        (file_id, *map(record.get, columns))
        for file_id, record in all_records(data_dir)
    ]
    assert_same_rows(files.csv_scan(spark, data_dir), expected)


def test_accented_names(spark, data_dir):
    expected = [
        (file_id, integer(record.get("CO_ENTIDADE")), record["NO_ENTIDADE"])
        for file_id, record in all_records(data_dir)
        if not (record.get("NO_ENTIDADE") or "").isascii()
    ]
    assert_same_rows(files.csv_latin1(spark, data_dir), expected)


def test_decimals(spark, data_dir):
    expected = []
    for file_id, record in all_records(data_dir):
        raw_values = [
            record.get(name) for name in ("NU_LATITUDE", "NU_LONGITUDE", "VL_SALDO")
        ]
        rejected = [
            text for text in raw_values if text is not None and decimal(text) is None
        ]
        code = integer(record.get("CO_ENTIDADE"))
        expected.append((file_id, code, *map(decimal, raw_values), rejected))
    assert_same_rows(files.csv_decimal_comma(spark, data_dir), expected)


def test_inferred_types(spark, data_dir):
    type_checks = {
        "bigint": lambda text: integer(text) is not None,
        "double": lambda text: decimal(text) is not None,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    expected = []
    for row, parsed_csv in get_readable_files(data_dir):
        records = parsed_csv.texts()
        for ordinal, name in enumerate(parsed_csv.header, 1):
            values = [r[name.upper()] for r in records if r[name.upper()] is not None]
            types = [
                type_
                for type_, check in type_checks.items()
                if values and all(map(check, values))
            ]
            expected.append(
                (row["file_id"], ordinal, name, [*types, "string"][0], len(values))
            )
    assert_same_rows(files.csv_infer_types(spark, data_dir), expected)


def test_null_tokens(spark, data_dir):
    file_ids_by_token = defaultdict(list)
    for row, parsed_csv in get_readable_files(data_dir):
        for fields in parsed_csv.records:
            for name, field in zip(parsed_csv.names, fields):
                if plain_csv.text(field) is None:
                    file_ids_by_token[name, field].append(row["file_id"])
    expected = [
        (*key, len(ids), len(set(ids))) for key, ids in file_ids_by_token.items()
    ]
    assert_same_rows(files.csv_null_tokens(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    rules = read_stored_rows(data_dir, "data_dictionary")
    required = {rule["column_name"]: rule["is_required"] for rule in rules}
    rename_map = former_names(data_dir)
    expected = []
    for row, parsed_csv in get_readable_files(data_dir):
        present = {rename_map.get(name, name) for name in parsed_csv.names}
        missing = sorted(required.keys() - present)
        expected.append(
            (
                row["file_id"],
                row["census_year"],
                len(parsed_csv.header),
                missing,
                sorted(present - required.keys()),
                sorted(
                    f"{name}>{rename_map[name]}"
                    for name in parsed_csv.names
                    if name in rename_map
                ),
                any(required[name] for name in missing),
            )
        )
    assert_same_rows(files.csv_schema_drift(spark, data_dir), expected)


def test_measures(spark, data_dir):
    rename_map = former_names(data_dir)
    expected = [
        (row["file_id"], row["census_year"], code, measure, integer(text))
        for row, parsed_csv in get_readable_files(data_dir)
        for record in parsed_csv.texts()
        if (code := integer(record.get("CO_ENTIDADE"))) is not None
        for name, text in record.items()
        if (measure := rename_map.get(name, name)).startswith(("QT_", "IN_"))
        and integer(text) is not None
    ]
    assert_same_rows(files.csv_measures_long(spark, data_dir), expected)


def test_validation(spark, data_dir):
    rules = read_stored_rows(data_dir, "data_dictionary")
    outcomes = ("bad_type", "missing", "out_of_domain", "accepted")

    def validate_field(rule, text):
        if text is None:
            return "missing" if rule["is_required"] else "accepted"
        if (value := PARSERS[rule["data_type"]](text)) is None:
            return "bad_type"
        is_out_of_domain = rule["data_type"] != "string" and (
            (rule["min_value"] is not None and value < rule["min_value"])
            or (rule["max_value"] is not None and value > rule["max_value"])
            or (
                rule["codes"] is not None
                and value not in [c["code"] for c in rule["codes"]]
            )
        )
        return "out_of_domain" if is_out_of_domain else "accepted"

    rename_map, expected = former_names(data_dir), []
    for row, parsed_csv in opened(data_dir):
        if parsed_csv is None:
            expected.append((row["file_id"], False, 0, 0, 0, 0, 0, 0))
            continue
        counts = Counter(
            min(
                (validate_field(r, record.get(r["column_name"])) for r in rules),
                key=outcomes.index,
            )
            for record in parsed_csv.texts(rename_map)
        )
        n_records = len(parsed_csv.all_records)
        n_overlong = n_records - len(parsed_csv.records)
        outcome_counts = [counts[outcome] for outcome in outcomes]
        expected.append((row["file_id"], True, n_records, n_overlong, *outcome_counts))
    assert_same_rows(files.csv_validate_quarantine(spark, data_dir), expected)


def test_transcoding(spark, data_dir):
    expected = []
    for row in read_stored_rows(data_dir, "csv_extracts"):
        try:
            text, encoding = row["content"].decode("utf-8"), "utf8"
        except UnicodeDecodeError:
            text, encoding = row["content"].decode("latin-1"), "latin1"
        expected.append(
            (
                row["file_id"],
                "ascii" if text.isascii() else encoding,
                sum(not char.isascii() for char in text),
                len(text.encode()),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(files.csv_transcode_utf8(spark, data_dir), expected)


def test_export_round_trips_values_exactly(spark, data_dir):
    def to_latin1(text):
        return plain_csv.text(
            (text or "").encode("latin-1", "replace").decode("latin-1")
        )

    records = [
        row
        for row in get_current_records(data_dir, 2025)
        if row["co_municipio"] is not None
    ]
    records.sort(key=itemgetter("co_municipio", "co_entidade"))
    expected = [
        (
            row["co_entidade"],
            municipality,
            record_no,
            to_latin1(row["no_entidade"]),
            row["vl_saldo"] if math.isfinite(row["vl_saldo"] or 0) else None,
            to_latin1(row["ds_observacao"]),
        )
        for municipality, rows in groupby(records, itemgetter("co_municipio"))
        for record_no, row in enumerate(rows, 1)
    ]
    assert collect_sorted_rows(
        files.municipality_csv_export(spark, data_dir)
    ) == collect_sorted_rows(expected)


def test_conversion_preserves_values_and_normalizes_encoding(spark, data_dir):
    expected = []
    for row in read_stored_rows(data_dir, "csv_extracts"):
        try:
            content = row["content"].decode("utf-8-sig").encode()
        except UnicodeDecodeError:
            content = row["content"].decode("latin-1").encode()
        parsed_csv = plain_csv.read(content)
        for record_no, record in enumerate(parsed_csv.texts() if parsed_csv else [], 1):
            text_values = (record.get(name.upper()) for name in files.TEXT_COLUMNS)
            expected.append(
                (
                    row["file_id"],
                    record_no,
                    integer(record.get("CO_ENTIDADE")),
                    *(text and text.encode("latin-1").decode() for text in text_values),
                    *(
                        decimal(record.get(name.upper()))
                        for name in files.DECIMAL_COLUMNS
                    ),
                )
            )
    assert_same_rows(files.csv_dialect_convert(spark, data_dir), expected)
