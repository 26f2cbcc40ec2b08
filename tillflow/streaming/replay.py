"""Replay a stored table through a streaming job, for backfills or testing.

The table is staged as partitions, which are moved into the job's input folder in ``waves`` batches. The job
starts and stops once per batch, so every batch after the first resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillflow.schemas import RAW_FEED_SCHEMA, HEADERS_SCHEMA, Schema
from tillflow.sources.landing import write_feed_to_landing, stream_deliveries
from tillflow.sources.storage import make_folder, glob_paths, move_into
from tillflow.sources.tables import create_file_stream_reader
from tillflow.streaming.job import StreamJob


def get_input_folder(job_folder: str) -> str:
    """Return the folder the job reads its input from during a replay."""
    return f"{job_folder}/inbox"


def replay_as_csv(feed: DataFrame, job: StreamJob, waves: int = 2) -> None:
    """Replay the feed as complete CSV deliveries in date order, simulating a landing folder."""
    write_feed_to_landing(feed, _get_staging_folder(job))
    _replay_in_batches(
        job, waves, lambda input_folder: stream_deliveries(job.spark, input_folder)
    )


def replay_feed(feed: DataFrame, job: StreamJob, waves: int = 2) -> None:
    """Replay the feed's rows unmodified, as complete deliveries in date order."""
    feed.write.partitionBy("delivery_date").parquet(_get_staging_folder(job))
    _replay_in_batches(job, waves, _make_parquet_stream_factory(job, RAW_FEED_SCHEMA))


def replay_headers(headers: DataFrame, job: StreamJob, waves: int = 2) -> None:
    """Replay typed headers, hash-partitioned evenly into ``waves`` batches."""
    partitioned = headers.withColumn("wave", pmod(F.hash(*HEADERS_SCHEMA), lit(waves)))
    partitioned.write.partitionBy("wave").parquet(_get_staging_folder(job))
    _replay_in_batches(
        job, waves, _make_parquet_stream_factory(job, {**HEADERS_SCHEMA, "wave": "int"})
    )


def _get_staging_folder(job: StreamJob) -> str:
    return f"{job.folder}/waiting"


def _make_parquet_stream_factory(
    job: StreamJob, schema: Schema
) -> Callable[[str], DataFrame]:
    return lambda input_folder: create_file_stream_reader(job.spark, schema).parquet(
        input_folder
    )


def _replay_in_batches(
    job: StreamJob, waves: int, stream_factory: Callable[[str], DataFrame]
) -> None:
    input_folder = get_input_folder(job.folder)
    make_folder(job.spark, input_folder)
    partitions = glob_paths(job.spark, f"{_get_staging_folder(job)}/*=*")
    for batch_index in range(waves):
        batch_partitions = partitions[
            batch_index
            * len(partitions)
            // waves : (batch_index + 1)
            * len(partitions)
            // waves
        ]
        for partition in batch_partitions:
            move_into(job.spark, partition, input_folder)
        if batch_partitions:
            job.catch_up(stream_factory(input_folder))
