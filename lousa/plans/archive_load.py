"""Incremental loading of archives that are new or changed since the last run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import CENSUS_MEMBER
from lousa.operators.joins import broadcast_if_small
from lousa.operators.ordering import with_previous_value
from lousa.session import checkpoint
from lousa.sources import archives, census_csv
from lousa.sources.warehouse import Warehouse

_LEDGER_SCHEMA = (
    "archive_id bigint, url string, fetched_at timestamp_ntz, verdict string, "
    "member struct<sha256: string, n_records: bigint>, run_no int, action string, "
    "n_records_after bigint"
)
_RECORD_KEYS = ("url", "archive_id", "census_year")


class ArchiveLoader:
    """Keeps ``census_records`` in sync with the latest valid download of each URL.

    The ``download_ledger`` table records every processed download and its ``action``:
    ``rejected`` if it is invalid, ``loaded`` if it is the URL's first valid download, ``skipped``
    if its member has the same checksum as the previous valid one, and otherwise ``replaced``.
    ``revised_addresses`` lists the URLs whose records were written by the last run.

    ``read_records`` parses ``numbered_blocks`` into the rows to store, keeping the given columns.
    If ``skips_copies`` is false, even a byte-identical member replaces the existing records.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        read_records: Callable[
            [DataFrame, Sequence[str]], DataFrame
        ] = census_csv.read_maps,
        skips_copies: bool = True,
    ):
        self._skips_copies = skips_copies
        self._warehouse = warehouse
        self._read_records = read_records
        self._ledger = warehouse.table("download_ledger")
        self._records = warehouse.table("census_records")
        self._revised = warehouse.table("revised_addresses")

    def has_run(self) -> bool:
        """Return whether at least one run has completed."""
        return self._ledger.exists()

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per processed download."""
        return self._ledger.read_or_empty(_LEDGER_SCHEMA)

    def records(self) -> DataFrame:
        """Return the loaded records."""
        return self._records.read().filter("archive_id IS NOT NULL")

    def run(self, downloads: DataFrame) -> None:
        """Process the downloads that are not yet in the ledger.

        Records are upserted by URL before the ledger is written, so if a run fails between the
        two writes, the next run safely repeats the upsert.
        """
        ledger = self.ledger()
        if self.has_run():
            new_ids = checkpoint(
                downloads.select("archive_id").join(ledger, "archive_id", "left_anti")
            )
            if new_ids.isEmpty():
                return
            downloads = downloads.join(
                broadcast_if_small(new_ids), "archive_id", "left_semi"
            )
        run_no = int(self._ledger.label() or 0) + 1
        validated = archives.check(downloads, CENSUS_MEMBER, self._warehouse)
        entries = checkpoint(
            _build_ledger_entries(
                ledger, validated.verdicts, run_no, self._skips_copies
            )
        )

        revised = self._revised.replace(_get_revised_downloads(entries, run_no))
        # A URL whose revision is empty needs a tombstone row so the upsert removes its old records.
        tombstones = revised.filter("n_records_after = 0").select("url")
        records = self._read_records(validated.numbered_blocks(revised), _RECORD_KEYS)
        self._records.upsert(
            records.unionByName(tombstones, allowMissingColumns=True), ["url"]
        )
        self._ledger.append(
            entries.filter(F.col("run_no") == run_no), label=str(run_no)
        )


def _build_ledger_entries(
    ledger: DataFrame, verdicts: DataFrame, run_no: int, skips_copies: bool
) -> DataFrame:
    """Build ledger rows for new and earlier valid downloads, assigning actions in fetch order."""
    new_entries = verdicts.selectExpr(
        "archive_id",
        "url",
        "fetched_at",
        "verdict",
        "IF(verdict = 'sound', struct(sha256, n_records), NULL) AS member",
        f"{run_no} AS run_no",
    )
    all_entries = new_entries.union(
        ledger.filter("member IS NOT NULL").select(*new_entries.columns)
    )
    action = (
        F.when(F.col("member").isNull(), "rejected")
        .when(F.col("previous").isNull(), "loaded")
        .when(F.expr("member.sha256 = previous.sha256") & skips_copies, "skipped")
        .otherwise("replaced")
    )
    return with_previous_value(
        all_entries, ["url"], archives.DOWNLOAD_ORDER, "member"
    ).select(
        *new_entries.columns,
        action.alias("action"),
        F.expr("coalesce(member.n_records, previous.n_records, 0) AS n_records_after"),
    )


def _get_revised_downloads(entries: DataFrame, run_no: int) -> DataFrame:
    """Return the latest valid download of each URL whose content changed in this run."""
    return (
        entries.filter("action <> 'rejected'")
        .groupBy("url")
        .agg(
            F.max(
                F.struct(*archives.DOWNLOAD_ORDER, "run_no", "n_records_after")
            ).alias("latest"),
            F.expr(
                f"bool_or(run_no = {run_no} AND action <> 'skipped') AS has_changed"
            ),
        )
        .filter(f"has_changed AND latest.run_no = {run_no}")
        .select("url", "latest.archive_id", "latest.n_records_after")
    )
