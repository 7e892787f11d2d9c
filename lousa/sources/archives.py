"""List, validate and extract census CSV members from downloaded ZIP archives.

A *downloads* table has one row per attempt: ``archive_id``, ``url``, ``census_year``,
``fetched_at``, ``http_status`` and the response body, as binary ``content`` or, if that is absent,
the ``path`` of a landed file. An optional ``sha256`` holds the file's checksum at landing time.

A member can only be decompressed sequentially, and its checksum is verified at the end. Each is
therefore decompressed once, by a single task, and split into blocks that are stored compressed.
Records are then counted and validated in parallel, and the blocks of valid members are parsed
later. Member names are never used as file names, which prevents path traversal (Zip Slip).
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.functions import csv_text
from lousa.functions.numbers import size_mib
from lousa.operators.ordering import latest_per_group, with_cumulative_weight
from lousa.session import ARROW_BATCH_SETTINGS, session_settings
from lousa.sources import census_csv, csv_stream, files
from lousa.sources.files import Values
from lousa.sources.warehouse import Warehouse

DOWNLOAD_COLUMNS = ("archive_id", "url", "census_year", "fetched_at", "http_status")
DOWNLOAD_ORDER = ("fetched_at", "archive_id")

# Exceptions raised by the ZIP reader and its codecs for corrupt, encrypted or unsupported data.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Unpacking an archive yields one row per member block, then a final status row with no block.
_UNPACKED_SCHEMA = (
    f"{csv_stream.RAW_BLOCK_SCHEMA}, "
    "fault string, cause string, n_bytes bigint, members array<string>, sha256 string"
)
# Small row groups let tasks read one member in parallel and limit each reader's memory use.
_UNPACKED_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "64",
    "parquet.enable.dictionary": "false",
}
_BLOCK_KEY = ["archive_id", "block_no"]
_VERDICT_AND_ERROR_SQL = """CASE
    WHEN http_status IS NULL THEN array('no_response', 'the request got no response')
    WHEN http_status <> 200 THEN array('http_error', concat('HTTP status ', http_status))
    WHEN fault IS NOT NULL THEN array(fault, cause)
    WHEN NOT has_header THEN array('csv_unreadable', 'the header is missing or repeats a name')
    WHEN n_overlong > 0 THEN array('csv_overlong', concat('overlong records: ', n_overlong))
    ELSE array('sound', NULL)
END"""


@dataclass(frozen=True)
class CheckedDownloads:
    """Unpacked blocks and validation results for one member per download, returned by ``check``."""

    unpacked: DataFrame
    verdicts: DataFrame

    def sound(self) -> DataFrame:
        """Return the validation results for downloads whose member can be loaded."""
        return self.verdicts.filter("verdict = 'sound'")

    def latest_sound(self) -> DataFrame:
        """Return the validation result for the latest valid download of each URL."""
        return latest_per_group(self.sound(), ["url"], DOWNLOAD_ORDER)

    def errors(self) -> DataFrame:
        """Return the invalid downloads with their ``verdict`` and ``error``."""
        return self.verdicts.filter("verdict <> 'sound'").select(
            *DOWNLOAD_COLUMNS, "verdict", "error"
        )

    def blocks(self, subset: DataFrame | None = None) -> DataFrame:
        """Return the member's CSV blocks from valid downloads, optionally limited to ``subset``."""
        return self._read(self._places(subset), "left_semi")

    def numbered_blocks(self, subset: DataFrame | None = None) -> DataFrame:
        """Return ``blocks`` with ``n_before``, the record count of earlier downloads and blocks."""
        order_by = [*DOWNLOAD_ORDER, "block_no"]
        block_index = with_cumulative_weight(
            self._places(subset), [], order_by, F.col("n_records")
        )
        return self._read(
            block_index.select(*_BLOCK_KEY, "n_before").hint("merge"), "inner"
        )

    def _places(self, subset: DataFrame | None) -> DataFrame:
        valid_df = self.sound()
        if subset is not None:
            valid_df = valid_df.join(
                subset.select("archive_id"), "archive_id", "left_semi"
            )
        block_counts = F.posexplode("records_per_block").alias("block_no", "n_records")
        return valid_df.select(*DOWNLOAD_ORDER, block_counts)

    def _read(self, block_index: DataFrame, how: str) -> DataFrame:
        """Read the indexed blocks, joining by block so a large member does not skew the shuffle."""
        raw_blocks = self.unpacked.select(
            *DOWNLOAD_COLUMNS, "block_no", "header", "text"
        )
        matched_blocks = raw_blocks.join(block_index, _BLOCK_KEY, how)
        is_fully_parallel = files.has_full_scan_parallelism(self.unpacked)
        return census_csv.parse_raw_blocks(
            matched_blocks if is_fully_parallel else matched_blocks.hint("rebalance")
        )


def is_csv(member: Column) -> Column:
    """Return whether a member path ends in ``.csv`` (case-sensitive)."""
    return member.endswith(".csv")


def land(downloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each ``content`` to the ``archives`` directory and store every body's path and size."""
    target = F.concat(
        F.lit(warehouse.folder("archives") + "/"), "archive_id", F.lit(".zip")
    )
    bodies = _distribute_downloads(downloads).withColumn("target", target)
    input_columns = bodies.drop(*DOWNLOAD_COLUMNS).columns
    landed_files = files.for_each_file(
        bodies, _land_body, input_columns, files.WRITTEN_SCHEMA
    )
    with session_settings(warehouse.spark, ARROW_BATCH_SETTINGS):
        return warehouse.table("landed_archives").replace(
            landed_files.withColumn("size_mib", size_mib(F.col("n_bytes")))
        )


def list_members(downloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return one row per directory entry of every archive, without decompressing anything.

    The listing is stored as ``archive_members``. That table also has one row with an ``error``
    for each body that cannot be opened as a ZIP file.
    """
    body_columns = files.get_body_columns(downloads)
    entries = files.for_each_file(
        files.repartition_if_needed(downloads.select("archive_id", *body_columns)),
        _read_zip_directory,
        body_columns,
        "member string, n_bytes bigint, error string",
    )
    with session_settings(warehouse.spark, ARROW_BATCH_SETTINGS):
        members_df = warehouse.report(
            "archive_members", entries, "bodies cannot be opened"
        )
    return members_df.filter("error IS NULL").select(
        "archive_id", "member", "n_bytes", is_csv(F.col("member")).alias("is_csv")
    )


def check(
    downloads: DataFrame,
    member: str,
    warehouse: Warehouse,
    block_bytes: int = csv_stream.BLOCK_BYTES,
) -> CheckedDownloads:
    """Validate ``member`` in every download, replacing ``{year}`` in its path with the census year.

    The ``verdict`` is the first match among ``no_response``, ``http_error``, ``stale_path`` (the
    file no longer matches the download's ``sha256``), ``not_zip``, ``member_missing``,
    ``member_corrupt``, ``csv_unreadable``, ``csv_overlong`` and ``sound``. Results also include an
    ``error`` message, the archive's ``n_bytes`` and ``members``, and the member's ``header``,
    ``n_records`` and ``sha256``. Invalid downloads are logged but do not fail the job.

    Writes the results to ``download_verdicts`` and the member blocks to ``unpacked_members``.
    """
    member_path = F.replace(
        F.lit(member), F.lit("{year}"), F.col("census_year").cast("string")
    )
    input_df = _distribute_downloads(downloads).withColumn(
        "member", F.when(F.col("http_status") == 200, member_path)
    )
    input_columns = input_df.drop(*DOWNLOAD_COLUMNS).columns
    # A streaming micro-batch runs in its own session, so the warehouse's settings do not apply.
    with session_settings(downloads.sparkSession, ARROW_BATCH_SETTINGS):
        unpacked = warehouse.table("unpacked_members", _UNPACKED_WRITE_OPTIONS).replace(
            files.for_each_file(
                input_df,
                partial(_unpack_archive, block_bytes),
                input_columns,
                _UNPACKED_SCHEMA,
            )
        )
    verdicts = warehouse.report(
        "download_verdicts", _compute_verdicts(unpacked), "downloads are unsound"
    )
    return CheckedDownloads(unpacked, verdicts)


def validate_downloads(downloads: DataFrame, member: str) -> DataFrame:
    """Run ``check`` in a scratch warehouse and return only the validation results."""
    return check(
        downloads, member, Warehouse.scratch(downloads.sparkSession, "verdicts")
    ).verdicts


def _distribute_downloads(downloads: DataFrame) -> DataFrame:
    checksum_columns = ["sha256"] if "sha256" in downloads.columns else []
    body_columns = files.get_body_columns(downloads)
    return files.repartition_if_needed(
        downloads.select(*DOWNLOAD_COLUMNS, *body_columns, *checksum_columns)
    )


def _compute_verdicts(unpacked: DataFrame) -> DataFrame:
    counts = (
        census_csv.parse_raw_blocks(unpacked.filter("block_no IS NOT NULL"))
        .select(
            *_BLOCK_KEY,
            F.size("records").alias("n_records"),
            F.size(census_csv.find_overlong_records()).alias("n_overlong"),
        )
        .groupBy("archive_id")
        .agg(
            F.expr("sum(n_records) AS n_records"),
            F.expr("sum(n_overlong) AS n_overlong"),
            F.expr("sort_array(collect_list((block_no, n_records))) AS blocks"),
        )
    )
    return (
        unpacked.filter("block_no IS NULL")
        .join(counts, "archive_id", "left")
        .withColumn("header", csv_text.split_fields(F.col("header")))
        .withColumn("has_header", csv_text.is_valid_header(F.col("header")))
        .withColumn("finding", F.expr(_VERDICT_AND_ERROR_SQL))
        .selectExpr(
            *DOWNLOAD_COLUMNS,
            "finding[0] AS verdict",
            "finding[1] AS error",
            "n_bytes",
            "members",
            "header",
            "IF(finding[0] = 'sound', n_records, NULL) AS n_records",
            "blocks.n_records AS records_per_block",
            "sha256",
        )
    )


def _land_body(
    target: str,
    content: bytes | None = None,
    path: str | None = None,
    sha256: str | None = None,
) -> Iterator[Values]:
    if content is not None:
        yield files.write_file(target, [content])
    elif path is None:
        yield {}
    else:
        with files.open_file(path) as file:
            yield {"path": path, "n_bytes": file.seek(0, io.SEEK_END), "sha256": sha256}


def _read_zip_directory(**body) -> Iterator[Values]:
    with files.open_file(**body) as file:
        try:
            entries = zipfile.ZipFile(file).infolist()
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {"error": str(error)}
            return
    for entry in entries:
        yield {"member": entry.orig_filename, "n_bytes": entry.file_size}


def _unpack_archive(
    block_bytes: int, member: str | None, sha256: str | None = None, **body
) -> Iterator[Values]:
    if member is None:
        yield {}
        return
    with files.open_file(**body) as file:
        if sha256 and _HashingReader(file).finish() != sha256:
            yield {
                "fault": "stale_path",
                "cause": "the file has changed since it was landed",
            }
            return
        try:
            archive = zipfile.ZipFile(file)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {"fault": "not_zip", "cause": str(error)}
            return
        status = yield from _unpack_member(archive, member, block_bytes)
        yield {
            **status,
            "members": [entry.orig_filename for entry in archive.infolist()],
            "n_bytes": file.seek(0, io.SEEK_END),
        }


def _unpack_member(
    archive: zipfile.ZipFile, member: str, block_bytes: int
) -> Generator[Values, None, Values]:
    """Yield a member's blocks until EOF or a read error, then return its status."""
    if member not in archive.namelist():
        return {"fault": "member_missing", "cause": f"no member {member}"}
    entry = archive.getinfo(member)
    if entry.header_offset < 0:
        return {
            "fault": "member_corrupt",
            "cause": "the member starts before the archive does",
        }
    # Storage errors must propagate so the task is retried, but bzip2 also uses OSError for corruption.
    corruption_errors = (
        (*_CORRUPT_ARCHIVE_ERRORS, OSError)
        if entry.compress_type == zipfile.ZIP_BZIP2
        else _CORRUPT_ARCHIVE_ERRORS
    )
    try:
        with archive.open(entry) as member_stream:
            return (
                yield from _split_member(_HashingReader(member_stream), block_bytes)
            )
    except corruption_errors as error:
        return {"fault": "member_corrupt", "cause": str(error)}


class _HashingReader:
    """Stream wrapper that computes a SHA-256 checksum of the bytes read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        chunk = self._stream.read(size)
        self._digest.update(chunk)
        return chunk

    def finish(self) -> str:
        """Consume the remaining bytes and return the SHA-256 hex digest of everything read."""
        for _ in files.read_chunks(self):
            pass
        return self._digest.hexdigest()


def _split_member(
    stream: _HashingReader, block_bytes: int
) -> Generator[Values, None, Values]:
    status = {}
    try:
        for block in csv_stream.split_into_blocks(stream, block_bytes):
            yield (row := block.decoded(csv_text.CENSUS_DIALECT.encoding))
            status["header"] = row["header"]
    except csv_stream.UnclosedQuoteError as error:
        return {"fault": "csv_unreadable", "cause": str(error)}
    return {**status, "sha256": stream.finish()}
