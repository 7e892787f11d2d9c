"""Check that block splitting matches the reference parser for any input and block size."""

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lousa.sources import csv_stream
from lousa.sources.csv_stream import (
    RecordTooLargeError,
    UnclosedQuoteError,
    split_into_blocks,
)
from tests.support import plain_csv

bodies = st.text(';;""\n\n\rxç', max_size=40).map(lambda text: text.encode("latin-1"))


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.sampled_from([b"A;B\n", b'\r\n\n"A;\n";B\r\n']), bodies, st.integers(1, 20))
def test_blocks_split_on_record_boundaries(header, body, block_bytes):
    expected = plain_csv.read(header + body)
    blocks = split_into_blocks(io.BytesIO(header + body), block_bytes)
    assert csv_stream.quotes_are_closed(io.BytesIO(header + body)) == (
        expected is not None
    )
    if expected is None:
        with pytest.raises(UnclosedQuoteError):
            list(blocks)
        return

    records = []
    for block_no, block in enumerate(blocks):
        parsed_block = plain_csv.read(block.header + b"\n" + block.text)
        assert (block.block_no, parsed_block.header) == (block_no, expected.header)
        records += parsed_block.all_records
    assert records == expected.all_records


def test_file_with_only_empty_lines_yields_no_blocks():
    assert not list(split_into_blocks(io.BytesIO(b"\n\r\n\n"), 2))


def test_stream_is_read_lazily():
    stream = io.BytesIO(b"A\n" + b"1\n" * 100_000)
    next(split_into_blocks(stream, 1000))
    assert stream.tell() == 1000


def test_unclosed_quote_is_reported_only_at_eof(monkeypatch):
    unclosed_csv = b'A\n"' + b"line\n" * 1000
    assert (
        list(split_into_blocks(io.BytesIO(unclosed_csv + b'"'), 10))[-1].text
        == unclosed_csv[2:] + b'"'
    )

    monkeypatch.setattr(csv_stream, "_LARGEST_VALUE_BYTES", 100)
    with pytest.raises(UnclosedQuoteError):
        list(split_into_blocks(io.BytesIO(unclosed_csv), 10))
    with pytest.raises(RecordTooLargeError):
        list(split_into_blocks(io.BytesIO(unclosed_csv + b'"\n'), 10))
