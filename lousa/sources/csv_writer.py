"""Write one sorted CSV file per key, even when the keys are heavily skewed."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.functions import csv_text
from lousa.functions.csv_text import CENSUS_DIALECT, Dialect
from lousa.sources import files
from lousa.sources.folders import Folder


def format_header(columns: Sequence[str], dialect: Dialect = CENSUS_DIALECT) -> bytes:
    """Return the encoded, uppercase header line for ``columns``."""
    return (dialect.separator.join(columns).upper() + "\n").encode(dialect.encoding)


def format_record(fields: Column, dialect: Dialect = CENSUS_DIALECT) -> Column:
    """Join formatted fields into a CSV line. An empty line is quoted so readers do not skip it."""
    line = F.regexp_replace(F.array_join(fields, dialect.separator), r"\A\z", '""')
    return F.concat(line, F.lit("\n"))


def write_files(
    df: DataFrame,
    folder: str,
    staging_folder: str,
    file_key: str,
    sort_columns: Sequence[str],
    dialect: Dialect = CENSUS_DIALECT,
) -> DataFrame:
    """Write all columns of ``df`` to ``folder/KEY.csv``; see ``write_texts``."""
    fields = [
        csv_text.format_field(F.col(name), data_type, dialect)
        for name, data_type in df.dtypes
    ]
    writer = Writer(
        folder, staging_folder, dialect.encoding, format_header(df.columns, dialect)
    )
    return write_texts(
        df, format_record(F.array(*fields), dialect), writer, file_key, sort_columns
    )


def write_texts(
    df: DataFrame,
    text: Column,
    writer: "Writer",
    file_key: str,
    sort_columns: Sequence[str],
) -> DataFrame:
    """Write each row's ``text`` to one file per integer key, ordered by ``sort_columns``.

    Rows are range-partitioned evenly, so a large file is sorted and formatted by many tasks. These
    write part files, and only the final concatenation runs in a single task. Writing is lazy: it
    happens when the result, which holds each file's key and ``path``, is computed.
    """
    parts_df = (
        df.repartitionByRange(file_key, *sort_columns)
        .sortWithinPartitions(file_key, *sort_columns)
        .select(F.col(file_key).cast("bigint").alias("key"), text.alias("text"))
        .mapInArrow(writer.write_range, "key bigint, piece string")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .withColumn(file_key, F.col("key"))
    )
    repartitioned_df = files.repartition_across_cores(parts_df)
    return files.for_each_file(
        repartitioned_df, writer.join, ["key", "pieces"], "path string"
    )


def truncate_stale_files(
    folder: str, written_df: DataFrame, header: bytes = b""
) -> None:
    """Truncate files from earlier runs to just ``header`` unless listed in ``written_df``."""
    spark = written_df.sparkSession
    if not Folder(spark, folder).has(""):
        return
    file_name = F.substring_index("path", "/", -1).alias("name")
    existing_df = spark.read.format("binaryFile").load(folder).select(file_name)
    stale_df = existing_df.filter(r"name RLIKE r'\A-?[0-9]+\.csv\z'").subtract(
        written_df.select(file_name)
    )
    truncated_df = stale_df.select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path"),
        F.lit(header).alias("content"),
    )
    files.write_contents(truncated_df).write.format("noop").mode("append").save()


@dataclass(frozen=True)
class Writer:
    """Writes one file per key with a given encoding and header, staging part files as needed."""

    folder: str
    pieces_folder: str
    encoding: str
    header: bytes = b""

    def write_range(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write one sorted partition.

        Only a batch's first and last keys can span other batches, so only they need part files.
        """
        partition_id = TaskContext.get().partitionId()
        for batch_no, batch in enumerate(batches):
            keys, offsets = np.unique(batch["key"], return_index=True)
            texts_by_key = pa.ListArray.from_arrays(
                [*offsets, batch.num_rows], batch["text"]
            )
            part_paths = []
            for key, text in zip(keys, pc.binary_join(texts_by_key, "")):
                content = text.as_py().encode(self.encoding, "replace")
                if keys[0] < key < keys[-1]:
                    part_paths.append(None)
                    files.write_file(self._path(key), [self.header, content])
                else:
                    part_paths.append(
                        f"{self.pieces_folder}/{key}-{partition_id:09}-{batch_no:09}"
                    )
                    files.write_file(part_paths[-1], [content])
            yield pa.record_batch({"key": keys, "piece": part_paths})

    def join(self, key: int, pieces: list[str]) -> Iterator[files.Values]:
        """Concatenate a key's part files, if any, into its output file and yield the path."""

        def iter_chunks() -> Iterator[bytes]:
            yield self.header
            for part_path in pieces:
                with files.open_file(part_path) as stream:
                    yield from files.read_chunks(stream)

        if pieces:
            files.write_file(self._path(key), iter_chunks())
        yield {"path": self._path(key)}

    def _path(self, key: int) -> str:
        return f"{self.folder}/{key}.csv"
