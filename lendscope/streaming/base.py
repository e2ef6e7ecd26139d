"""Base class and helpers that give streaming jobs a common checkpoint and output layout and startup logic."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendscope.session import adjusted
from lendscope.sources.scratch import is_local_mode

# Duplicates can arrive arbitrarily late, so deduplication state is never evicted and must be kept on disk.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost an extra lookup per new id.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session overrides to apply at query startup, when the query copies the session settings."""
    settings = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if is_local_mode(spark):
        # Each shuffle partition opens a state store in every micro-batch, and AQE cannot coalesce these partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def deduplicate_within_batches(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows by ``id_column`` within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side deduplication before its shuffle. Without this step,
    a row delivered millions of times would overload the single task that holds the state for its id.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch.column(id_column).to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, regardless of how often or how late duplicates arrive."""
    return deduplicate_within_batches(stream, id_column).dropDuplicates([id_column])


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep triggering at the interval ``every``, e.g. ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with adjusted(self.spark, _get_stream_settings(self.spark)):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the ``result``."""
        self.start(*streams).awaitTermination()
        return self.result()
