"""Named Parquet tables with atomic commits, so a failed or interrupted job cannot corrupt them.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write is
a plain Parquet write to a new folder, ``TABLE/lousa_write=N``, committed by a manifest that lists
the table's current folders. Readers use the latest manifest, so they always see a consistent
snapshot. A pointer file locates that manifest without a directory listing. Files are never
deleted; ``unused_folders`` lists what a retention policy can remove. Concurrent writers to the
same table are not supported.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lousa.functions.text import quoted
from lousa.operators.joins import lookup
from lousa.session import create_metadata_df, new_work_folder
from lousa.sources.folders import Folder

log = logging.getLogger(__name__)

MAX_UPSERTS = 32

_WRITE_NO = "lousa_write"
_MANIFEST_FILE = "_table.json"
_LAST_WRITE_FILE = "_last_write"


@dataclass(frozen=True)
class _TableManifest:
    """Metadata for one table snapshot. ``folders`` are relative to the table root."""

    write_no: int = 0
    folders: Sequence[str] = ()
    schema: dict | None = None
    keys: Sequence[str] = ()
    label: str | None = None


class Table:
    """A Parquet table that supports full overwrite, partition overwrite, upsert and append.

    Every write takes an optional ``label`` that is committed atomically with the data. A restarted
    job reads it to determine where to resume.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._layout = layout or {}
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._marker().schema is not None

    def label(self) -> str | None:
        """Return the label of the last committed write."""
        return self._marker().label

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is not affected by later writes."""
        manifest = self._marker()
        return self._live_rows(manifest, manifest.folders)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read()
            if self.exists()
            else create_metadata_df(self._spark, [], schema)
        )

    def replace(
        self, df: DataFrame, partition_by: str | None = None, label: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        staged = self._write(df, label, partition_by)
        self._commit(staged)
        return self._scan(staged, staged.folders)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` atomically."""
        self._add(df, [], label)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows for each key it contains. This is idempotent.

        Uses merge-on-read: only ``df`` is written, so the cost scales with the batch rather than
        the table. Beyond ``MAX_UPSERTS`` writes, the most recent are compacted into one. Compaction
        starts at the oldest write that is no larger than all later writes combined, falling back
        to the last two writes.
        """
        manifest = self._add(df, list(keys), label)
        if len(manifest.folders) > MAX_UPSERTS:
            sizes = [self._folder.n_bytes(folder) for folder in manifest.folders]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            )
            compacted = self._write(
                self._live_rows(manifest, manifest.folders[start:]), label
            )
            folders = [*manifest.folders[:start], *compacted.folders]
            self._commit(replace(compacted, folders=folders, keys=manifest.keys))

    def replace_partitions(
        self, df: DataFrame, column: str, values: Iterable, label: str | None = None
    ) -> None:
        """Overwrite the given date or integer partitions, clearing any with no rows in ``df``."""
        targets = {f"{column}={value}" for value in values}
        existing = self._marker().folders
        if any(f"/{column}=" not in folder for folder in existing):
            raise ValueError(f"{self._folder.path} is not loaded by {column}")
        staged = self._write(df, label, column)
        (new_dir,) = staged.folders
        written = {
            name
            for name in self._folder.names(new_dir)
            if name.startswith(f"{column}=")
        }
        if not written <= targets:
            raise ValueError(
                f"rows outside the partitions to replace: {sorted(written - targets)}"
            )
        retained = [
            folder for folder in existing if folder.partition("/")[2] not in targets
        ]
        self._commit(
            replace(
                staged,
                folders=retained + [f"{new_dir}/{name}" for name in sorted(written)],
            )
        )

    def publish_as(self, view_name: str, where: str = "true") -> None:
        """Create a catalog view of the current snapshot, filtered by ``where``, for SQL clients."""
        manifest = self._marker()
        schema = self._schema(manifest)
        columns = ", ".join(map(quoted, schema.names))
        source_sql = " UNION ALL ".join(self._selects(manifest.folders, schema))
        if manifest.keys:
            latest = f"max({_WRITE_NO}) OVER (PARTITION BY {', '.join(map(quoted, manifest.keys))})"
            flagged_sql = (
                f"SELECT *, {_WRITE_NO} = {latest} AS lousa_is_live FROM ({source_sql})"
            )
            source_sql = f"SELECT * FROM ({flagged_sql}) WHERE lousa_is_live"
        query = f"SELECT {columns} FROM ({source_sql}) WHERE {where}"
        self._spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by superseded or failed writes."""
        referenced = {folder.partition("/")[0] for folder in self._marker().folders}
        cutoff = self._pointer()
        candidates = [
            f"{_WRITE_NO}={n}" for n in self._all_write_numbers() if n < cutoff
        ]
        return [
            f"{self._folder.path}/{name}"
            for name in candidates
            if name not in referenced
        ]

    def _selects(self, folders: Sequence[str], schema: StructType) -> Iterator[str]:
        """Yield an empty SELECT with ``schema``, then one per write, restricted to ``folders``."""
        types = {quoted(field.name): field.dataType.simpleString() for field in schema}
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        yield f"SELECT {nulls}, 0 AS {_WRITE_NO} WHERE false"
        casts = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        writes = groupby(folders, lambda folder: folder.partition("/")[0])
        for index, (write_dir, paths) in enumerate(writes, 1):
            if all(
                name.startswith(("_", ".")) for name in self._folder.names(write_dir)
            ):
                continue
            partitions = [
                path.partition("/")[2].split("=") for path in paths if "/" in path
            ]
            predicate = " OR ".join(
                f"{quoted(column)} = '{value}'" for column, value in partitions
            )
            source = "parquet." + quoted(f"{self._folder.path}/{write_dir}")
            yield f"SELECT {casts}, {index} AS {_WRITE_NO} FROM {source} WHERE {predicate or True}"

    def _pointer(self) -> int:
        """Return a recent committed write number, or 0. The file is a hint and may be truncated."""
        if not self._folder.has(_LAST_WRITE_FILE):
            return 0
        try:
            return json.loads(self._folder.read_text(_LAST_WRITE_FILE))["write_no"]
        except (Py4JJavaError, ValueError):
            return 0

    def _all_write_numbers(self) -> list[int]:
        parts = (name.partition("=") for name in self._folder.names())
        return sorted(int(number) for key, _, number in parts if key == _WRITE_NO)

    def _recent_write_numbers(self) -> Sequence[int]:
        """Return the write numbers from the last commit onward, possibly including older ones."""
        first = last = self._pointer()
        if not first:
            return self._all_write_numbers()
        while self._folder.has(f"{_WRITE_NO}={last + 1}"):
            last += 1
        return range(first, last + 1)

    def _marker(self) -> _TableManifest:
        for write_no in reversed(self._recent_write_numbers()):
            manifest_path = f"{_WRITE_NO}={write_no}/{_MANIFEST_FILE}"
            if self._folder.has(manifest_path):
                return _TableManifest(
                    **json.loads(self._folder.read_text(manifest_path))
                )
        return _TableManifest()

    def _write(
        self, df: DataFrame, label: str | None, partition_by: str | None = None
    ) -> _TableManifest:
        """Stage ``df`` in a new folder and return an uncommitted manifest for that folder only."""
        write_no = max(self._recent_write_numbers(), default=0) + 1
        folder = f"{_WRITE_NO}={write_no}"
        writer = df.write.options(**self._layout)
        writer.parquet(f"{self._folder.path}/{folder}", partitionBy=partition_by)
        return _TableManifest(write_no, [folder], df.schema.jsonValue(), label=label)

    def _add(self, df: DataFrame, keys: list[str], label: str | None) -> _TableManifest:
        """Write ``df`` and commit a manifest that adds it to the current snapshot."""
        current = self._marker()
        if current.keys and current.keys != keys:
            raise ValueError(
                f"{self._folder.path} only takes upserts by {current.keys}"
            )
        staged = self._write(df, label)
        updated = replace(
            staged, folders=[*current.folders, *staged.folders], keys=keys
        )
        self._commit(updated)
        return updated

    def _commit(self, manifest: _TableManifest) -> None:
        manifest_path = f"{_WRITE_NO}={manifest.write_no}/{_MANIFEST_FILE}"
        self._folder.write_text(manifest_path, json.dumps(asdict(manifest)))
        self._folder.overwrite_text(
            _LAST_WRITE_FILE, json.dumps({"write_no": manifest.write_no})
        )

    def _live_rows(self, manifest: _TableManifest, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, dropping rows superseded by a later upsert within those folders."""
        if not manifest.keys or len(folders) == 1:
            return self._scan(manifest, folders)
        last_writes_df = (
            self._scan(manifest, folders[1:], _WRITE_NO)
            .groupBy(*manifest.keys)
            .agg(F.max(_WRITE_NO).alias("last_write_no"))
        )
        return (
            lookup(
                self._scan(manifest, folders, _WRITE_NO),
                last_writes_df,
                manifest.keys,
                "left",
            )
            .filter(f"{_WRITE_NO} = nvl(last_write_no, {_WRITE_NO})")
            .drop(_WRITE_NO, "last_write_no")
        )

    def _schema(self, manifest: _TableManifest) -> StructType:
        if manifest.schema is None:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return StructType.fromJson(manifest.schema)

    def _scan(
        self, manifest: _TableManifest, folders: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        schema = self._schema(manifest)
        if not folders:
            return self._spark.createDataFrame([], schema)
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
        return df.selectExpr(*map(quoted, [*schema.names, *extra_columns]))


class Warehouse:
    """A folder on shared storage that holds a job's tables and files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).path

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty scratch warehouse in the session's shared folder."""
        return cls(spark, new_work_folder(spark, purpose))

    def folder(self, name: str) -> str:
        """Return the path for ``name``, escaped to prevent path traversal."""
        if not name:
            raise ValueError("a table or folder needs a name")
        return f"{self.path}/{quote(name, safe='').replace('.', '%2E')}"

    def table(self, name: str, layout: Mapping[str, str] | None = None) -> Table:
        """Return the named table, which may not exist yet. ``layout`` holds Parquet options."""
        return Table(self.spark, self.folder(name), layout)

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse with its own table namespace."""
        return Warehouse(self.spark, self.folder(name))

    def report(self, name: str, df: DataFrame, message: str) -> DataFrame:
        """Save ``df`` as a table, log how many rows have an ``error``, and return the saved data."""
        saved_df = self.table(name).replace(df)
        if n_errors := saved_df.filter("error IS NOT NULL").count():
            log.error(
                "%d %s; see the table at %s", n_errors, message, self.folder(name)
            )
        return saved_df
