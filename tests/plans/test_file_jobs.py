"""Tests for the output of the standalone file jobs. The malformed files are synthetic."""

from pathlib import Path

from lousa.census import COLUMN_TYPES
from lousa.functions.csv_text import Dialect
from lousa.plans import conversion, export, incoming
from lousa.sources.dictionary import ColumnRule, Dictionary
from lousa.sources.tables import read_loose_files
from tests.support.builders import make_csv_files, schools
from tests.support.compare import assert_same_rows, collect_sorted_rows

FILES = (b"CODE\n1\nx\n2;surplus", b'CODE\n"open', b"", b"code;CODE\n1;2;3")


def read_file_contents(files_df) -> list[bytes]:
    return [
        Path(path.removeprefix("file:")).read_bytes()
        for (path,) in collect_sorted_rows(files_df[["path"]])
    ]


def test_scan_reports_skipped_records_and_files(spark, warehouse):
    scanned = incoming.scan(make_csv_files(spark, *FILES), ["code"], warehouse)
    assert collect_sorted_rows(scanned) == [(0, "1"), (0, "x")]
    assert collect_sorted_rows(warehouse.table("scan_errors").read()) == [
        (0, "overlong_record", "2;surplus"),
        (1, "unclosed_quote", None),
        (2, "no_header", None),
        (3, "repeated_header_name", None),
    ]


def test_validation_accepts_or_quarantines_every_record_and_file(spark, warehouse):
    dictionary = Dictionary([ColumnRule("CODE", "bigint")])
    incoming.validate_files(make_csv_files(spark, *FILES), dictionary, warehouse)

    assert collect_sorted_rows(warehouse.table("accepted_records").read()) == [(0, 1)]
    assert_same_rows(
        warehouse.table("quarantined_records")
        .read()
        .select("file_id", "fault", "fields"),
        [(0, "bad_type", ["x"]), (0, "overlong", ["2", "surplus"])],
    )
    quarantined_files = (
        warehouse.table("quarantined_files").read().select("file_id", "original")
    )
    assert collect_sorted_rows(quarantined_files) == list(enumerate(FILES))[1:]


def test_transcoding_is_idempotent(spark, warehouse):
    texts = ["AÇÃO\r\n", "\N{BYTE ORDER MARK}AÇÃO", ""]
    inputs = [texts[0].encode("latin-1"), texts[1].encode(), b""]
    outputs = read_file_contents(
        incoming.transcode_to_utf8(make_csv_files(spark, *inputs), warehouse)
    )
    assert outputs == [text.encode() for text in texts]
    assert (
        read_file_contents(
            incoming.transcode_to_utf8(make_csv_files(spark, *outputs), warehouse)
        )
        == outputs
    )


def test_conversion_writes_standard_csv_and_reports_errors(spark, warehouse):
    inputs = [
        '\N{BYTE ORDER MARK}Área;"a,b"\n1,5;É\n1.5;NA\n2\n3;4;5'.encode(),
        b"A\nNA\n\xe9",
        b"",
    ]
    dialects = Dialect(encoding=None), Dialect(",", "utf-8", ".")
    output_files = conversion.convert_csv_dialect(
        make_csv_files(spark, *inputs), *dialects, ["área"], warehouse
    )
    assert read_file_contents(output_files) == [
        'Área,"a,b"\n1.5,É\n,\n2,\n'.encode(),
        'A\n""\né\n'.encode(),
    ]
    assert collect_sorted_rows(warehouse.table("conversion_errors").read()) == [
        (0, "overlong_record", "3;4;5"),
        (0, "rejected_value", "1.5"),
        (2, "no_header", None),
    ]


def test_export_overwrites_previous_export(spark, warehouse, tmp_path):
    for municipality in (8, 7):
        school = {"co_entidade": 1, "co_municipio": municipality, "no_entidade": "É"}
        export.export_municipalities(schools(spark, school), 2025, warehouse)

    (content,) = read_file_contents(warehouse.table("exported_files").read())
    header, record = content.decode("latin-1").splitlines()
    assert header == ";".join(COLUMN_TYPES).upper()
    assert record == "2025;;7;1;É" + ";" * 28
    export_dir = tmp_path / "warehouse" / "exports"
    contents_by_path = {
        path: path.read_bytes() for path in export_dir.rglob("*") if path.is_file()
    }
    header_only = f"{header}\n".encode()
    assert contents_by_path == {
        export_dir / "2025/7.csv": content,
        export_dir / "2025/8.csv": header_only,
    }


def test_directory_files_are_streamed_and_unclosed_quote_rejects_only_its_file(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "sent in"
    input_dir.mkdir()
    multi_block_csv = b"CODE\n" + b"1234567\n" * 100_000
    (input_dir / "ação 100% + 1.csv").write_bytes(multi_block_csv)
    (input_dir / "cut off.csv").write_bytes(multi_block_csv + b'"open')
    files = read_loose_files(spark, str(input_dir), 2025)
    counts = incoming.validate_files(
        files, Dictionary([ColumnRule("CODE", "bigint")]), warehouse
    )

    assert "content" not in files.columns
    assert collect_sorted_rows(counts.select("is_readable", "n_accepted")) == [
        (False, 0),
        (True, 100_000),
    ]
    assert read_file_contents(warehouse.table("quarantined_files").read()) == [
        multi_block_csv + b'"open'
    ]
