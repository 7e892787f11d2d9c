"""Split a CSV stream at record boundaries so that Spark can parse it in parallel.

This runs in the single task that reads a file or decompresses an archive member. Each chunk is
scanned once, only to find its last unquoted newline; individual records are never processed.
"""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from lousa.functions.csv_text import CENSUS_DIALECT, Dialect

BLOCK_BYTES = 256 * 1024
RAW_BLOCK_SCHEMA = "block_no int, header string, text string"

# A Spark value must be under 2 GiB, and one input byte may expand to two in UTF-8.
_LARGEST_VALUE_BYTES = 1024**3

# Scanner states at the end of a chunk, encoded as prefixes that restore the state for the next one.
_INSIDE_QUOTES = b'"'
_BEFORE_FIELD = b""
_INSIDE_PLAIN_FIELD = b"x"


class UnclosedQuoteError(Exception):
    """The stream ends inside a quoted field."""


class RecordTooLargeError(Exception):
    """A record is well-formed but exceeds the maximum size of a Spark value."""


class RawBlock(NamedTuple):
    """A file's header line and a batch of complete lines. Blocks are numbered from 0 per file."""

    block_no: int
    header: bytes
    text: bytes

    def decoded(self, encoding: str) -> dict[str, int | str]:
        """Decode the block into a row of ``RAW_BLOCK_SCHEMA``."""
        header = self.header.decode(encoding)
        text = self.text.decode(encoding)
        return {"block_no": self.block_no, "header": header, "text": text}


def split_into_blocks(
    stream: BinaryIO, block_bytes: int = BLOCK_BYTES, dialect: Dialect = CENSUS_DIALECT
) -> Iterator[RawBlock]:
    """Split a stream into blocks at unquoted newlines. A file without a header yields no blocks."""
    header_pattern = re.compile(rf"(?:\r?\n)*+({dialect.record_pattern})".encode())
    chunks = _read_line_aligned_chunks(stream, block_bytes, dialect)
    for chunk in chunks:
        if header_match := header_pattern.match(chunk):
            yield RawBlock(0, header_match[1], chunk[header_match.end() :])
            yield from (
                RawBlock(block_no, header_match[1], text)
                for block_no, text in enumerate(chunks, 1)
            )


def quotes_are_closed(stream: BinaryIO, dialect: Dialect = CENSUS_DIALECT) -> bool:
    """Return whether all quoted fields are closed. Consumes the stream one chunk at a time."""
    try:
        for _ in _scan(stream, BLOCK_BYTES, dialect):
            pass
    except UnclosedQuoteError:
        return False
    return True


def _scan(
    stream: BinaryIO, chunk_bytes: int, dialect: Dialect
) -> Iterator[tuple[bytes, int]]:
    """Yield each chunk with the offset just past its last unquoted newline, or 0 if it has none."""
    complete_lines_pattern = re.compile(
        rf'(?:(?:[^"\n]*+{dialect.quote_pattern})*+[^"]*\n)*+'.encode()
    )
    closed_quotes_pattern = re.compile(
        rf'(?:[^"]++|{dialect.quote_pattern})*+'.encode()
    )
    state = _BEFORE_FIELD
    while chunk := stream.read(chunk_bytes):
        text = state + chunk
        remainder = text[complete_lines_pattern.match(text).end() :]
        yield chunk, max(len(chunk) - len(remainder), 0)
        if not closed_quotes_pattern.fullmatch(remainder):
            state = _INSIDE_QUOTES
        else:
            state = (
                _INSIDE_PLAIN_FIELD
                if closed_quotes_pattern.fullmatch(remainder + b'"')
                else _BEFORE_FIELD
            )
    if state == _INSIDE_QUOTES:
        raise UnclosedQuoteError("a quoted field does not end")


def _read_line_aligned_chunks(
    stream: BinaryIO, block_bytes: int, dialect: Dialect
) -> Iterator[bytes]:
    partial_record = _PartialRecordBuffer(b"")
    for chunk, split_offset in _scan(stream, block_bytes, dialect):
        if split_offset:
            yield partial_record.text() + chunk[:split_offset]
            partial_record = _PartialRecordBuffer(chunk[split_offset:])
        else:
            partial_record.extend(chunk)
    if last_line := partial_record.text():
        yield last_line


class _PartialRecordBuffer:
    """Buffer for an incomplete record.

    It is compressed and capped because an unclosed quote can make it span the rest of the file.
    """

    def __init__(self, start: bytes):
        self._start = start
        self._packed = []
        self._n_bytes = len(start)

    def extend(self, chunk: bytes) -> None:
        self._n_bytes += len(chunk)
        if self._n_bytes < _LARGEST_VALUE_BYTES:
            self._packed.append(zlib.compress(chunk, 1))

    def text(self) -> bytes:
        if self._n_bytes >= _LARGEST_VALUE_BYTES:
            raise RecordTooLargeError(
                f"Spark cannot hold a record of over {self._n_bytes} bytes"
            )
        return b"".join([self._start, *map(zlib.decompress, self._packed)])
