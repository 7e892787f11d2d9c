"""Landing a table of addresses in storage, many at a time."""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen
from urllib.response import addinfourl

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.functions.numbers import size_mib
from lousa.functions.times import utc_timestamp
from lousa.sources import files
from lousa.sources.warehouse import Warehouse

DEFAULT_TIMEOUT_SECONDS = 600

_COPY_TYPE = "struct<path: string, sha256: string, fetched_at: timestamp_ntz>"


class _FetchError(Exception):
    """The remote side failed. Failures of our own storage are not caught, so tasks are retried."""

    def __init__(self, cause: object, http_status: int | None = None):
        super().__init__(str(cause))
        self.http_status = http_status


def open_with_urllib(
    url: str, headers: Mapping[str, str], timeout: float
) -> addinfourl:
    """Request an address, following redirects and verifying certificates."""
    return urlopen(Request(url, headers=headers), timeout=timeout)


def fetch(
    addresses: DataFrame,
    warehouse: Warehouse,
    headers: Mapping[str, str] | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    open_url: Callable[..., addinfourl] = open_with_urllib,
) -> DataFrame:
    """Stream the body of every distinct ``url`` into the folder ``landing``.

    A file is named after the hash of its address and appears only when complete, so fetching
    again, or a retried task, leaves one file per address. Pass another ``open_url`` for
    proxies, logins or special TLS settings.

    The manifest is stored as ``fetch_manifest`` and returned. Its ``status`` is ``landed``,
    ``http_error`` or ``no_response``. Landed addresses have ``path``, ``n_bytes``, ``size_mib``
    and ``sha256``, and failed ones an ``error``. A failure writes nothing. If the address had
    landed before, that file stays, and ``last_good`` has its path, hash and time.
    """
    request = partial(open_url, headers=dict(headers or {}), timeout=timeout)
    download = partial(_download, folder=warehouse.folder("landing"), request=request)
    wanted = files.repartition_across_cores(
        addresses.select("url").distinct()
    ).withColumn("address", F.col("url"))
    outcomes = files.for_each_file(
        wanted,
        download,
        ["address"],
        f"http_status int, error string, {files.WRITTEN_SCHEMA}",
    )
    status = (
        F.when(F.col("error").isNull(), "landed")
        .when(F.col("http_status").isNotNull(), "http_error")
        .otherwise("no_response")
    )
    manifest = outcomes.withColumns(
        {
            "status": status,
            "size_mib": size_mib(F.col("n_bytes")),
            "fetched_at": utc_timestamp(datetime.now(UTC)),
        }
    )
    earlier = warehouse.table("fetch_manifest")
    if earlier.exists():
        copy = "IF(error IS NULL, struct(path, sha256, fetched_at), last_good) AS last_good"
        manifest = manifest.join(earlier.read().selectExpr("url", copy), "url", "left")
        last_good = F.when(F.col("error").isNotNull(), F.col("last_good"))
    else:
        last_good = F.lit(None).cast(_COPY_TYPE)
    manifest = manifest.withColumn("last_good", last_good)
    return warehouse.report("fetch_manifest", manifest, "addresses failed")


def manifest_to_downloads(manifest: DataFrame, census_year: int | Column) -> DataFrame:
    """A manifest as the table of downloads that the archive jobs take.

    A later fetch reuses the paths. By ``sha256`` the jobs notice if it brought other bytes.
    """
    return manifest.select(
        F.xxhash64("url", "fetched_at").alias("archive_id"),
        "url",
        F.lit(census_year).cast("bigint").alias("census_year"),
        "fetched_at",
        "http_status",
        "path",
        "sha256",
    )


def _download(address: str, folder: str, request: Callable) -> Iterator[files.Values]:
    path = f"{folder}/{hashlib.sha256(address.encode()).hexdigest()}"
    try:
        yield {
            "http_status": 200,
            **files.write_file(path, _stream_response_body(address, request)),
        }
    except _FetchError as error:
        yield {"http_status": error.http_status, "error": str(error)}


def _stream_response_body(address: str, request: Callable) -> Iterator[bytes]:
    n_bytes = 0
    try:
        with request(address) as response:
            if response.status not in (200, None):
                raise _FetchError(f"HTTP status {response.status}", response.status)
            for chunk in files.read_chunks(response):
                n_bytes += len(chunk)
                yield chunk
            announced = response.headers.get("Content-Length", "")
    except HTTPError as error:
        raise _FetchError(error, error.code) from error
    except (OSError, HTTPException, ValueError) as error:
        raise _FetchError(error) from error
    if announced.isdigit() and n_bytes < int(announced):
        raise _FetchError(f"the connection closed after {n_bytes} of {announced} bytes")
