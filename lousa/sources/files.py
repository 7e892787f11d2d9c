"""Read and write whole files from inside Spark tasks.

Spark has no built-in way to extract a ZIP member, download a URL or write a file with a specific
name. These steps run as ``mapInArrow`` tasks over a DataFrame with one row per file, and stream the
bytes in bounded chunks.
"""

import codecs
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1024 * 1024
WRITTEN_SCHEMA = "path string, n_bytes bigint, sha256 string"

_BUFFER_BYTES = 64 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 10_000
_BYTES_PER_CORE = 128 * 1024 * 1024
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

Values = dict[str, Any]


def for_each_file(
    files_df: DataFrame,
    handler: Callable[..., Iterable[Values]],
    input_columns: Sequence[str],
    schema: str,
) -> DataFrame:
    """Call ``handler`` for every row, passing ``input_columns`` as keyword arguments.

    Each dictionary it yields becomes a row with the file's other columns followed by ``schema``.
    Rows are flushed every few megabytes, so a file's output need not fit in memory. If the
    ``input_columns`` hold whole files, compute the result under ``session.ARROW_BATCH_SETTINGS``.
    """
    passthrough_columns = [
        name for name in files_df.columns if name not in input_columns
    ]
    handler_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(handler_schema)

    def build_batch(
        source: pa.RecordBatch, source_indexes: list[int], rows: list[Values]
    ) -> pa.RecordBatch:
        columns = [source[name].take(source_indexes) for name in passthrough_columns]
        columns += pa.RecordBatch.from_pylist(rows, arrow_schema).columns
        return pa.RecordBatch.from_arrays(
            columns, passthrough_columns + arrow_schema.names
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indexes, rows, n_bytes = [], [], 0
            for index in range(batch.num_rows):
                for row in handler(
                    **{name: batch[name][index].as_py() for name in input_columns}
                ):
                    source_indexes.append(index)
                    rows.append(row)
                    n_bytes += sum(
                        len(v) for v in row.values() if isinstance(v, bytes | str)
                    )
                    if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield build_batch(batch, source_indexes, rows)
                        source_indexes, rows, n_bytes = [], [], 0
            if rows:
                yield build_batch(batch, source_indexes, rows)

    return files_df.mapInArrow(
        process_partition,
        StructType(
            [*(files_df.schema[name] for name in passthrough_columns), *handler_schema]
        ),
    )


def repartition_across_cores(files_df: DataFrame) -> DataFrame:
    """Repartition across all cores, since Spark sizes tasks by bytes and path rows are tiny."""
    return files_df.repartition(files_df.sparkSession.sparkContext.defaultParallelism)


def get_body_columns(files_df: DataFrame) -> list[str]:
    """Return which of ``content`` and ``path`` exist. Rows without content fall back to path."""
    return [name for name in ("content", "path") if name in files_df.columns]


def has_full_scan_parallelism(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is large enough for a scan alone to use every core."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        > df.sparkSession.sparkContext.defaultParallelism * _BYTES_PER_CORE
    )


def repartition_if_needed(files_df: DataFrame) -> DataFrame:
    """Repartition across all cores, unless scanning ``content`` already uses them all."""
    return (
        files_df
        if "content" in files_df.columns and has_full_scan_parallelism(files_df)
        else repartition_across_cores(files_df)
    )


def compute_file_sizes(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` and ``path`` with the file size, ``n_bytes`` (null if both are null)."""

    def get_file_size(**body) -> Iterator[Values]:
        with open_file(**body) as stream:
            yield {"n_bytes": stream.seek(0, io.SEEK_END)}

    inline_sizes_df = files_df.where("path IS NULL").selectExpr(
        "*", "bigint(length(content)) AS n_bytes"
    )
    stored_df = files_df.where("path IS NOT NULL")
    stored_sizes_df = for_each_file(
        stored_df, get_file_size, ["content", "path"], "n_bytes bigint"
    )
    return inline_sizes_df.drop("content", "path").unionByName(stored_sizes_df)


def write_contents(files_df: DataFrame) -> DataFrame:
    """Write each row's ``content`` to its ``path``; add the file's ``n_bytes`` and ``sha256``.

    A row without content writes nothing and gets nulls. Writing happens when the result is
    computed, and a retried task overwrites the same files.
    """

    def write(path: str, content: bytes | None) -> Iterator[Values]:
        yield {} if content is None else write_file(path, [content])

    return for_each_file(files_df, write, ["path", "content"], WRITTEN_SCHEMA)


def write_file(path: str, chunks: Iterable[bytes]) -> Values:
    """Write ``chunks`` to a hidden temp file and rename it, so ``path`` is never half-written."""
    filesystem, target_path = _locate(path)
    folder = posixpath.dirname(target_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    digest, n_bytes = hashlib.sha256(), 0
    filesystem.create_dir(folder)
    output = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with output:
            for chunk in chunks:
                output.write(chunk)
                digest.update(chunk)
                n_bytes += len(chunk)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)
    return {"path": path, "n_bytes": n_bytes, "sha256": digest.hexdigest()}


def open_file(path: str | None = None, content: bytes | None = None) -> BinaryIO:
    """Open ``content`` as a seekable input stream, falling back to the file at ``path``."""
    if content is not None or path is None:
        return io.BytesIO(content or b"")
    filesystem, location = _locate(path)
    return filesystem.open_input_file(location)


def is_utf8(stream: BinaryIO) -> bool:
    """Return whether the whole stream is valid UTF-8, and rewind it.

    Latin-1 text with accented characters is almost never valid UTF-8.
    """
    try:
        for _ in codecs.iterdecode(read_chunks(stream), "utf-8"):
            pass
    except UnicodeDecodeError:
        return False
    finally:
        stream.seek(0)
    return True


def read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the rest of a stream in chunks of at most ``CHUNK_BYTES``."""
    while chunk := stream.read(CHUNK_BYTES):
        yield chunk


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a location within it."""
    scheme, authority, location = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", path
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), location
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    filesystem, prefix = fs.FileSystem.from_uri(root_uri)
    return filesystem, prefix.rstrip("/") + location
