"""Shared streaming infrastructure: the base job class, query start and resume, and first-seen key detection.

No job sets a watermark. A transaction may be resent or arrive weeks late and must still count exactly once, so
state is retained indefinitely. It is stored on disk in RocksDB, unless the session configures its own state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tillflow.execution import get_parallelism

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Each micro-batch receives only the updated output rows."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since the same batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. ``every`` is a trigger interval like ``"5 minutes"``; omit for ``availableNow``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        state_partition_conf = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with _temporary_conf_defaults(
            self.spark, _STATE_STORE_CONF | state_partition_conf
        ):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()


def aggregate_with_first_seen_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``, with ``first_sight`` true only in the micro-batch where a key first appears.

    ``dropDuplicates`` would send every duplicate of a key to one task, whereas partial aggregation combines them
    before the shuffle. ``batch_time`` is checkpointed with each micro-batch's offsets, so replays are deterministic;
    the aggregates may also reference that column.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    return timestamped.groupBy(*keys).agg(
        *aggregates, expr("min(batch_time) = max(batch_time) AS first_sight")
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys while a query starts and copies them, then restore the session config."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
