"""Entry points that replay a data folder through each streaming job, including a mid-run stop and restart."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.workspace import resolve_output_folder, create_warehouse_copy
from tillflow.sources import tables
from tillflow.streaming import replay
from tillflow.streaming.job import StreamJob
from tillflow.streaming.loading import IncrementalLoad, LatestHeaders
from tillflow.streaming.monitors import AmountAlerts, FeedQuality, LateLines
from tillflow.streaming.reports import HourlyActivity, SalesByStore


def stream_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily load as a stream of CSV deliveries and return the rows appended by each delivery."""
    folder = resolve_output_folder(spark, output)
    job = IncrementalLoad(
        replay.get_input_folder(folder),
        create_warehouse_copy(spark, data_dir, folder),
        folder,
    )
    replay.replay_as_csv(tables.read_feed(spark, data_dir), job)
    return job.result()


def stream_sales_by_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate streaming sales per store, deduplicating resent transactions."""
    return _run_job_on_feed(
        SalesByStore(
            tables.stores(spark, data_dir), resolve_output_folder(spark, output)
        ),
        data_dir,
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count streaming transactions by hour of purchase."""
    return _run_job_on_feed(
        HourlyActivity(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute data quality counts per delivery and quarantine invalid rows as they arrive."""
    return _run_job_on_feed(
        FeedQuality(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_latest_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table with the latest version of each transaction header."""
    return _run_job_on_feed(
        LatestHeaders(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_late_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on line items that arrive after their transaction, which the append-only load would drop."""
    return _run_job_on_feed(
        LateLines(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_amount_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on incoming transactions whose amount is an outlier relative to their store's history."""
    job = AmountAlerts(
        tables.stored_headers(spark, data_dir), resolve_output_folder(spark, output)
    )
    replay.replay_headers(tables.read_staged_headers(spark, data_dir), job)
    return job.result()


def _run_job_on_feed(job: StreamJob, data_dir: str) -> DataFrame:
    replay.replay_feed(tables.read_feed(job.spark, data_dir), job)
    return job.result()
