"""Shared streaming job logic: query startup, checkpoint recovery and batch numbering."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voxelmill.functions.batches import force_evaluation
from voxelmill.plans.layout import Output
from voxelmill.session import (
    PARTITIONS_SETTING,
    cached,
    scoped_conf_defaults,
    overridden,
    task_count,
)
from voxelmill.sinks.load_table import LoadTable
from voxelmill.sinks.quarantine import QUARANTINE_SCHEMA

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Timers fire with the next batch of data. Otherwise Spark would run empty batches for them, and never catch up.
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class StreamingJob(ABC):
    """Base class for jobs that consume one stream and own one output folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.output = Output.continued(spark, folder, f"stream-{name}")
        self.quarantine = LoadTable(spark, self.output.quarantine, QUARANTINE_SCHEMA)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self._start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def start(
        self, stream: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start the queries in the background, polling for new data every `interval`."""
        return self._start(stream, processingTime=interval)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Build the job's stream writers without starting them."""

    def _start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        conf_defaults = {
            **_ROCKSDB_STATE_CONF,
            PARTITIONS_SETTING: task_count(self.spark),
        }
        with scoped_conf_defaults(self.spark, conf_defaults), overridden(
            self.spark, _NO_EMPTY_BATCHES_CONF
        ):
            return [
                writer.trigger(**trigger).start() for writer in self._writers(stream)
            ]

    def _each_batch(
        self, stream: DataFrame, name: str, handler: Callable[[int, DataFrame], None]
    ) -> DataStreamWriter:
        """Pass each batch's new or updated rows to `handler`, with a load ID that is stable across retries."""
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output.root}/checkpoints/{name}")
            .foreachBatch(lambda batch, batch_id: handler(batch_id + 1, batch))
        )


@contextmanager
def state_changes(batch: DataFrame) -> Iterator[DataFrame]:
    """Fully evaluate a stateful query's micro-batch and keep it cached within the context.

    Spark updates the state store only as the batch is consumed, so a batch that is replayed after a restart must be
    consumed in full even if its rows are already committed.
    """
    with cached(batch) as changes:
        force_evaluation(changes)
        yield changes
