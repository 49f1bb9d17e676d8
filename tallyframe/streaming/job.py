"""Base classes for streaming jobs: per-job folders, triggers and exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.session import default_settings
from tallyframe.storage.versioned import KeyedTable

# State grows with customers and invoices, so use RocksDB to keep it on executor disk, off the heap.
# With changelog checkpointing, each batch uploads only the entries that it changed.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in one folder on shared storage.

    Restarting the job with the same folder resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. `5 minutes`), or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(lines_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, lines_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until finished."""
        self.start(lines_df).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last committed batch."""

    @abstractmethod
    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's query and sink."""


class AppendJob(StreamJob):
    """A streaming job that appends rows to a Parquet table.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """

    schema: str

    @abstractmethod
    def rows(self, lines_df: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return (
            self.rows(lines_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/table")
        )


class UpsertJob(StreamJob):
    """A streaming job that materializes an aggregation in a keyed table.

    Each batch upserts its changed rows, using the batch ID as the table version. A batch replayed
    after a restart rewrites the same version, which makes the write idempotent.
    """

    keys: tuple[str, ...]
    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.keys)

    @abstractmethod
    def aggregate(self, lines_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the aggregate rows changed by one batch."""
        self.table.upsert(changes_df, batch_id)

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        # A query captures the session config at startup, so it is safe to restore afterwards.
        with default_settings(
            self.spark, _LARGE_STATE_SETTINGS if self.has_large_state else {}
        ):
            return super().start(lines_df, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(lines_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
