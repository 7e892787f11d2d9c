"""Simple, unoptimised reference readers for census CSVs and archives, used to check Spark jobs."""

import io
import re
import zipfile
import zlib
from dataclasses import dataclass

from pandas._libs.parsers import STR_NA_VALUES

from lousa.census import CENSUS_MEMBER


@dataclass
class ParsedCsv:
    """The header and records of a successfully parsed CSV file."""

    header: list[str]
    all_records: list[list[str]]

    @property
    def names(self) -> list[str]:
        return [name.upper() for name in self.header]

    @property
    def records(self) -> list[list[str]]:
        """The records, excluding those with non-empty fields beyond the last header column."""
        return [
            fields for fields in self.all_records if not any(fields[len(self.header) :])
        ]

    def texts(
        self, column_mapping: dict[str, str] | None = None
    ) -> list[dict[str, str | None]]:
        """Return records as dicts keyed by column name. If names collide, use the leftmost column."""
        names = [(column_mapping or {}).get(name, name) for name in self.names]
        padded = (fields + [""] * len(names) for fields in self.records)
        return [
            dict(reversed([(n, text(f)) for n, f in zip(names, fields)]))
            for fields in padded
        ]


def read(content: bytes) -> ParsedCsv | None:
    """Parse a CSV file character by character. Return ``None`` if it is unreadable."""
    source = content.decode("latin-1")
    records, fields, field = [], [], []
    pos, record_start, field_start = 0, 0, 0
    while pos <= len(source):
        terminator_len = (
            2
            if source.startswith("\r\n", pos)
            else int(source[pos : pos + 1] in ("\n", ""))
        )
        if terminator_len or source[pos] == ";":
            fields.append("".join(field))
            if terminator_len:
                if pos > record_start:
                    records.append(fields)
                fields, record_start = [], pos + terminator_len
            pos += terminator_len or 1
            field, field_start = [], pos
        elif source[pos] == '"' and pos == field_start:
            pos += 1
            while not source.startswith('"', pos) or source.startswith('""', pos):
                if pos >= len(source):
                    return None
                field.append(source[pos])
                pos += 2 if source[pos] == '"' else 1
            pos += 1
        else:
            field.append(source[pos])
            pos += 1
    if not records or len({name.upper() for name in records[0]}) < len(records[0]):
        return None
    return ParsedCsv(records[0], records[1:])


def text(field: str | None) -> str | None:
    return None if field in STR_NA_VALUES else field


def integer(field: str | None) -> int | None:
    if (
        field is not None
        and re.fullmatch("[+-]?[0-9]+", field)
        and -(2**63) <= int(field) < 2**63
    ):
        return int(field)
    return None


def decimal(field: str | None) -> float | None:
    if integer(field) is not None:
        return float(int(field))
    if field is not None and re.fullmatch("[+-]?[0-9]+,[0-9]+", field):
        return float(field.replace(",", "."))
    return None


PARSERS = {"bigint": integer, "double": decimal, "string": lambda field: field}


def open_zip(content: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None


def validate_download(download: dict, member: str = CENSUS_MEMBER) -> dict:
    """Return the download with its ``verdict``, plus ``members``, ``data`` and ``sheet`` if available."""
    if download["http_status"] != 200:
        no_response = download["http_status"] is None
        return {**download, "verdict": "no_response" if no_response else "http_error"}
    if (archive := open_zip(download["content"])) is None:
        return {**download, "verdict": "not_zip"}
    download = {**download, "members": archive.namelist()}
    try:
        data = archive.read(member.format(year=download["census_year"]))
    except KeyError:
        return {**download, "verdict": "member_missing"}
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return {**download, "verdict": "member_corrupt"}
    if (parsed := read(data)) is None:
        return {**download, "verdict": "csv_unreadable"}
    if parsed.records != parsed.all_records:
        return {**download, "verdict": "csv_overlong"}
    return {**download, "verdict": "sound", "data": data, "sheet": parsed}
