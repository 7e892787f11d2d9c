import io
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lousa.functions.csv_text import Dialect
from lousa.sources import census_csv, csv_writer
from tests.support import plain_csv
from tests.support.builders import make_csv_files, make_df
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.failures import with_each_task_failing_once

# Synthetic test data; these are not real schools.
CENSUS = """\
CO_ENTIDADE;NO_ENTIDADE;CO_MUNICIPIO;VL_SALDO;QT_SALAS;DT_INICIO;IN_ATIVA
101;COLÉGIO INTEGRAÇÃO DO VALE;7001;12,5;8;2025-01-02;True
102;"Escola lagoa\nAzul";7001;0,25;;2025-02-03;false

104;;7001;;002;;TRUE
105;NA;7001;NULL;5;N/A;False
106;"CRECHE ""SOL""; ANEXO";;-7;+1;2025-01-02;true
""".encode("latin-1")


def test_read_all_columns_matches_pandas(spark):
    expected = pd.read_csv(io.BytesIO(CENSUS), sep=";", encoding="latin-1", decimal=",")
    result_df = census_csv.read_all_columns(
        census_csv.read_blocks(make_csv_files(spark, CENSUS))
    )
    assert result_df.columns == list(expected.columns.str.lower())
    assert_same_rows(
        result_df,
        expected.convert_dtypes()
        .astype(object)
        .where(expected.notna(), None)
        .values.tolist(),
    )


def test_type_inference_uses_all_values_in_all_files(spark):
    columns = {
        "GAPS": ("bigint", "", "007"),
        "LAST_IS_DECIMAL": ("double", "1", "2,5"),
        "THOUSANDS": ("string", "1,5", "1.234,5"),
        "SUFFIX": ("string", "12", "12F"),
        "HUGE": ("string", "1", "99999999999999999999"),
        "FLAG": ("boolean", "True", "NA"),
        "FLAG_OR_NUMBER": ("string", "true", "1"),
        "TWO_NUMBERS": ("string", "1", '"2;3"'),
        "LARGEST": ("bigint", "1", "9223372036854775807"),
        "EMPTY": ("string", "", "null"),
        "TOKEN_WITH_DIGIT": ("bigint", "-1.#IND", "25"),
        "LONGEST_TOKEN": ("bigint", "#N/A N/A", "25"),
        "PROSE": ("string", '"false start; ""NULL"" and void"', "25"),
        "NEARLY_A_TOKEN": ("string", "25", "2.#IND"),
    }
    expected_types, repeated_row, last_row = (
        list(values) for values in zip(*columns.values(), strict=True)
    )
    large_csv = "\n".join(map(";".join, [columns, *[repeated_row] * 2500]))
    single_row_csv = "\n".join(map(";".join, [reversed(columns), reversed(last_row)]))
    blocks_df = census_csv.read_blocks(
        make_csv_files(spark, large_csv.encode(), single_row_csv.encode())
    )
    assert census_csv.infer_types(blocks_df) == dict(
        zip(columns, expected_types, strict=True)
    )


def test_validation_and_parsing_match_reference_on_random_bytes(spark):
    rng = Random(0)
    contents = [bytes(rng.choices(b';;""\n\n\rabA\xe7', k=n % 30)) for n in range(3000)]
    parsed_files = dict(enumerate(map(plain_csv.read, contents)))
    opened_df = census_csv.open_files(make_csv_files(spark, *contents), block_bytes=5)

    readable_df = (
        opened_df.where("fault IS NULL").select("file_id", "header").distinct()
    )
    assert_same_rows(
        readable_df,
        [(n, parsed.header) for n, parsed in parsed_files.items() if parsed],
    )
    unreadable_df = opened_df.where("fault IS NOT NULL").select("file_id")
    assert_same_rows(
        unreadable_df, [(n,) for n, parsed in parsed_files.items() if not parsed]
    )
    overlong_df = census_csv.filter_readable_blocks(opened_df).select(
        F.explode(census_csv.find_overlong_records())
    )
    n_overlong = sum(
        len(parsed.all_records) - len(parsed.records)
        for parsed in parsed_files.values()
        if parsed
    )
    assert overlong_df.count() == n_overlong
    records_df = census_csv.records(census_csv.filter_readable_blocks(opened_df))
    assert_same_rows(
        records_df.select("file_id", "fields", "is_overlong"),
        [
            (n, fields, fields not in parsed.records)
            for n, parsed in parsed_files.items()
            if parsed
            for fields in parsed.all_records
        ],
    )


def test_columns_are_resolved_per_file_header(spark):
    files_df = make_csv_files(
        spark, b"A;b\n1;2\n3\n4;5;6\n7;8;;", b'B;"OLD_A"\n1;2', b"old_a;a\n1;"
    )
    result_df = census_csv.read_columns(
        census_csv.read_blocks(files_df),
        {"a": "bigint", "b": "string"},
        ["file_id"],
        {"a": "old_a"},
    )
    assert_same_rows(
        result_df,
        [(0, 1, "2"), (0, 3, None), (0, 7, "8"), (1, 2, "1"), (2, None, None)],
    )


def test_integer_parsing_is_independent_of_other_fields(spark):
    fields = [
        "7",
        "-7",
        "+7",
        "+",
        "-",
        "--7",
        "7-",
        "1+1",
        "9" * 19,
        " 7",
        "7.0",
        "NA",
        "",
    ]
    content = "\n".join(["A;B", *(f"{a};{b}" for a in fields for b in fields)]).encode()
    blocks_df = census_csv.read_blocks(make_csv_files(spark, content))
    assert_same_rows(
        census_csv.read_columns(blocks_df, {"a": "bigint", "b": "bigint"}, []),
        [(plain_csv.integer(a), plain_csv.integer(b)) for a in fields for b in fields],
    )


@pytest.mark.parametrize(
    "dialect", [Dialect(",", "utf-8", "."), Dialect("|", "cp1252", "|")]
)
def test_custom_dialect_round_trips(spark, tmp_path, dialect):
    rows = [(1, 1, 'São; "José", a|b €', -2.5), (1, 2, "two\nlines", None)]
    df = make_df(spark, "place bigint, code bigint, name string, area double", rows)
    folders = str(tmp_path), str(tmp_path / "pieces")
    written_df = csv_writer.write_files(df, *folders, "place", ["code"], dialect)
    blocks_df = census_csv.read_stored_blocks(written_df, dialect=dialect)
    assert_same_rows(census_csv.read_all_columns(blocks_df, dialect=dialect), rows)
    pandas_df = pd.read_csv(
        tmp_path / "1.csv", sep=dialect.separator, encoding=dialect.encoding
    )
    assert list(pandas_df.NAME) == [name for _, _, name, _ in rows]


def test_filter_by_code_compares_parsed_values_not_raw_text(spark):
    content = b'ID;CODE\n1;70\n2;+070\n3;"70"\n4;"7"0\n70;7\n6;700\n7; 70\n70\n'
    filtered_df = census_csv.filter_records_by_code(
        census_csv.read_blocks(make_csv_files(spark, content)), "code", 70
    )
    assert collect_sorted_rows(
        census_csv.read_columns(filtered_df, {"id": "bigint"}, [])
    ) == [(1,), (2,), (3,), (4,)]


def test_wide_file_preserves_column_order(spark):
    names = [f"C{n}" for n in range(400)]
    content = "\n".join(map(";".join, [names, map(str, range(400))])).encode()
    result_df = census_csv.read_all_columns(
        census_csv.read_blocks(make_csv_files(spark, content))
    )
    assert result_df.first().asDict() == {f"c{n}": n for n in range(400)}
    assert result_df.columns == [name.lower() for name in names]


@pytest.mark.usefixtures("like_a_cluster")
def test_large_file_is_parsed_in_parallel(spark):
    blocks_df = census_csv.read_blocks(
        make_csv_files(spark, b"A" * 1999 + b"\n" + b"1\n" * 20_000), 2000
    )
    partition_counts_df = (
        census_csv.records(blocks_df).groupBy(F.spark_partition_id()).count()
    )
    assert (
        sorted(row["count"] for row in partition_counts_df.collect())
        == [2000] + [3000] * 6
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_parallel_write_produces_complete_sorted_files(spark, tmp_path):
    rows = [(20 if n % 3 else n % 40, n, f"é;{n}") for n in range(600)]
    df = make_df(spark, "place bigint, code bigint, name string", rows)
    folders = str(tmp_path / "out"), str(tmp_path / "pieces")
    written_df = csv_writer.write_files(df, *folders, "place", ["code"])

    paths = dict(with_each_task_failing_once(written_df).collect())
    assert sorted(paths.values()) == sorted(map(str, (tmp_path / "out").iterdir()))
    for place in {place for place, _, _ in rows}:
        lines = [f'{key};{code};"{name}"\n' for key, code, name in rows if key == place]
        text = (tmp_path / "out" / f"{place}.csv").read_text("latin-1")
        assert text == "".join(["PLACE;CODE;NAME\n", *lines])


def test_stored_file_records_are_numbered_consecutively_across_blocks(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("N;NOTE\n" + "".join(f'{n};"a\nb"\n\n' for n in range(50)))
    blocks_df = census_csv.read_stored_blocks(
        make_df(spark, "path string", [(str(path),)]), 32
    )
    result_df = census_csv.read_columns(
        blocks_df, {"n": "bigint"}, ["n_before", "record_index"]
    )
    assert_same_rows(
        result_df.selectExpr("n_before + record_index", "n"),
        [(n, n) for n in range(50)],
    )
