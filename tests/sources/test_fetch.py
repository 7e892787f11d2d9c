import hashlib
import io
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

from pyspark import TaskContext

from lousa.census import CENSUS_MEMBER
from lousa.sources import archives
from lousa.sources.fetch import manifest_to_downloads, fetch
from tests.support.builders import make_download, make_df


def make_urls_df(spark, *urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def read_landed_bodies(tmp_path) -> list[bytes]:
    return sorted(
        path.read_bytes() for path in (tmp_path / "warehouse" / "landing").iterdir()
    )


def test_refetch_keeps_only_latest_file_per_url(spark, warehouse, tmp_path):
    first, second = (tmp_path / year / "census.zip" for year in ("2024", "2025"))
    for path in (first, second):
        path.parent.mkdir()
        path.write_bytes(path.parent.name.encode())
    urls_df = make_urls_df(spark, first.as_uri(), second.as_uri(), second.as_uri())
    fetch(urls_df, warehouse)
    updated_content = b"revised" * 500_000
    second.write_bytes(updated_content)

    manifest = {row.url: row for row in fetch(urls_df, warehouse).collect()}
    assert read_landed_bodies(tmp_path) == [b"2024", updated_content]
    entry = manifest[second.as_uri()]
    assert (entry.status, entry.n_bytes, entry.size_mib) == (
        "landed",
        len(updated_content),
        3.3,
    )
    assert entry.sha256 == hashlib.sha256(updated_content).hexdigest()
    assert Path(entry.path.removeprefix("file:")).read_bytes() == updated_content


def test_failures_are_reported_and_leave_no_file(spark, warehouse, tmp_path, caplog):
    def open_url(url, headers, timeout):
        if url.endswith("/gone"):
            raise HTTPError(url, 404, "Not Found", {}, None)
        if url.endswith("/slow"):
            raise TimeoutError(f"nothing in {timeout} seconds")
        return addinfourl(io.BytesIO(b"cut off"), {"Content-Length": "1000"}, url, 200)

    urls = [f"https://example.org/{name}" for name in ("cut", "gone", "slow")] + [
        "no address"
    ]
    manifest = (
        fetch(make_urls_df(spark, *urls), warehouse, open_url=open_url)
        .orderBy("url")
        .collect()
    )
    statuses = [row.status for row in manifest]
    assert statuses == ["no_response", "http_error", "no_response", "no_response"]
    assert "7 of 1000 bytes" in manifest[0].error
    assert "600 seconds" in manifest[2].error
    assert "4 addresses failed" in caplog.text
    assert read_landed_bodies(tmp_path) == []


def test_headers_and_timeout_are_passed_to_request(spark, warehouse, tmp_path):
    def echo_request(url, headers, timeout):
        body = f"{headers['User-Agent']} {timeout}".encode()
        return addinfourl(io.BytesIO(body), {}, url, 200)

    fetch(
        make_urls_df(spark, "https://example.org/a"),
        warehouse,
        {"User-Agent": "lousa"},
        5,
        echo_request,
    )
    assert read_landed_bodies(tmp_path) == [b"lousa 5"]


def test_task_failure_mid_download_leaves_no_partial_file(spark, warehouse, tmp_path):
    class FailOnceStream(io.BytesIO):
        def read(self, size):
            if self.tell() and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            return super().read(3)

    def open_url(url, headers, timeout):
        return addinfourl(FailOnceStream(b"the whole body"), {}, url, 200)

    fetch(make_urls_df(spark, "https://example.org/a"), warehouse, open_url=open_url)
    assert read_landed_bodies(tmp_path) == [b"the whole body"]


def test_refetch_preserves_download_history(spark, warehouse, tmp_path):
    source_path = tmp_path / "census.zip"
    urls_df = make_urls_df(spark, source_path.as_uri())
    manifests = []
    for csv_content in (b"CODE\n1", b"CODE\n2"):
        source_path.write_bytes(make_download(1, csv_content)["content"])
        manifests.append(fetch(urls_df, warehouse))
    validated_df = archives.validate_downloads(
        manifest_to_downloads(manifests[0].union(manifests[1]), 2025), CENSUS_MEMBER
    )
    earlier, later = validated_df.orderBy("fetched_at").collect()
    assert (earlier.verdict, later.verdict) == ("stale_path", "sound")

    source_path.unlink()
    for _ in range(2):
        failed_entry = fetch(urls_df, warehouse).first()
        assert (failed_entry.path, failed_entry.last_good.sha256) == (
            None,
            manifests[1].first().sha256,
        )
