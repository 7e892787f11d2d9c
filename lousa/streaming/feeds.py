"""File stream sources over landing folders, and configuration shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lousa.session import session_settings
from lousa.sources.tables import SCHEMAS
from lousa.sources.warehouse import Warehouse

# Duplicates can arrive at any time, so the state retains every ID seen and must be kept on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A landing folder of Parquet files and the options for streaming from it.

    With a trigger ``interval`` such as ``"1 minute"``, jobs run indefinitely; without one they
    process the available files and stop. ``state_partitions`` is fixed on a job's first run and
    defaults to the session's number of shuffle partitions.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the folder as a stream, using the declared schema of the given input table."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def start(
        self,
        stream_df: DataFrame,
        name: str,
        warehouse: Warehouse,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of changed rows to ``write_batch``.

        The query resumes from the checkpoint for ``name``. After a failure, the last batch is
        replayed with the same batch ID.
        """
        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session configuration when it starts.
        with session_settings(spark, settings):
            return (
                stream_df.writeStream.outputMode("update")
                .option("checkpointLocation", warehouse.folder(f"{name}_progress"))
                .trigger(**trigger)
                .foreachBatch(write_batch)
                .start()
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
