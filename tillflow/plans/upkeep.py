"""Maintenance and export jobs for the warehouse tables and their derived tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillflow.loads import corrections, exports, retention
from tillflow.loads.derived import DailySummary, HeaderHistory
from tillflow.operators.merges import with_merge_action
from tillflow.operators.records import union_as_records
from tillflow.plans.workspace import resolve_output_folder, create_warehouse_copy
from tillflow.schemas import DETAIL_KEY, HEADER_KEY
from tillflow.sources import tables
from tillflow.sources.csv_tables import read_csv, write_csv
from tillflow.sources.warehouse import Warehouse


def upsert_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the staged batch and return all headers and details with each row's merge action."""
    warehouse = create_warehouse_copy(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    staged_dfs = tables.read_staged_headers(spark, data_dir), tables.staged_details(
        spark, data_dir
    )
    merge_result = corrections.upsert_batch(*staged_dfs, warehouse)
    headers = with_merge_action(
        warehouse.headers.read(), merge_result.headers, HEADER_KEY
    )
    details = with_merge_action(
        warehouse.details.read(), merge_result.details, DETAIL_KEY
    )
    return union_as_records(headers, details, trailing=["merge_action"])


def merge_late_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append staged line items missing from stored transactions due to late arrival or an interrupted load."""
    warehouse = create_warehouse_copy(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    return corrections.append_late_lines(
        tables.staged_details(spark, data_dir), warehouse
    )


def anonymize_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Erase the IDs of customers with no purchase since ``cutoff``, then return all stored and staged headers."""
    folder = f"{resolve_output_folder(spark, output)}/warehouse"
    Warehouse(spark, folder).require_unused()
    for table_name in retention.HEADER_TABLES:
        tables.save(tables.read_table(spark, data_dir, table_name), folder, table_name)
    return retention.read_headers_after_erasure(
        spark, folder, retention.erase_inactive_customers(spark, folder, cutoff)
    )


def transaction_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every version of each header with its validity range in delivery dates (SCD Type 2).

    The history is built from the earlier deliveries, then the latest is merged as a regular daily increment.
    """
    feed = tables.read_feed(spark, data_dir)
    is_latest = col("delivery_date") == lit(feed.agg(F.max("delivery_date")).first()[0])
    history = HeaderHistory(spark, resolve_output_folder(spark, output))
    history.merge(feed.filter(~is_latest))
    history.merge(feed.filter(is_latest))
    return history.read()


def daily_summary_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate stored sales by store and day, then merge only the new transactions from the staged batch."""
    stored_headers = tables.stored_headers(spark, data_dir)
    summary = DailySummary(spark, resolve_output_folder(spark, output))
    summary.create(stored_headers)
    summary.merge(tables.read_staged_headers(spark, data_dir), stored_headers)
    return summary.read()


def monthly_flat_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export denormalized line items partitioned by month and return each partition's control totals."""
    folder = resolve_output_folder(spark, output)
    exports.export_months(
        tables.stored_headers(spark, data_dir),
        tables.stored_details(spark, data_dir),
        folder,
    )
    return exports.control_totals(spark, folder)


def csv_export_typed_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored headers and details to CSV and read them back as typed columns."""
    headers = tables.stored_headers(spark, data_dir)
    details = tables.stored_details(spark, data_dir)
    return union_as_records(
        *exports.export_csv(headers, details, resolve_output_folder(spark, output))
    )


def csv_scan_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the staged line items to CSV and read them back with schema inference."""
    folder = resolve_output_folder(spark, output)
    write_csv(tables.staged_details(spark, data_dir), folder, "staged_details")
    return read_csv(spark, folder, "staged_details")


def compact_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the stored tables, sorted by key so that loads can skip most files, and return all their rows."""
    compacted = Warehouse(spark, data_dir).compact_to(
        f"{resolve_output_folder(spark, output)}/warehouse"
    )
    return union_as_records(compacted.headers.read(), compacted.details.read())
