"""Jobs that load deliveries, batches and archived files into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.execution import run_concurrently
from tillflow.loads import batch, daily, exports, first_load, quarantine, rollback
from tillflow.operators import feed_checks, store_sales
from tillflow.operators.records import union_as_records
from tillflow.plans.workspace import resolve_output_folder, create_warehouse_copy
from tillflow.schemas import HEADER_KEY
from tillflow.sources import tables
from tillflow.sources.landing import write_feed_to_landing, read_deliveries
from tillflow.sources.warehouse import Warehouse


def etl_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily load over all deliveries as landed CSV, and return every row of both final tables."""
    landing_dir, warehouse = _set_up_landing_and_warehouse(spark, data_dir, output)
    daily.load_pending(landing_dir, warehouse)
    return _read_all_records(warehouse)


def etl_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily load and return its run log: each delivery's status, rejection reason and rows added."""
    return _load_warehouse_copy(
        spark, data_dir, resolve_output_folder(spark, output)
    ).run_log.read()


def unloaded_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily load and return the transactions left unloaded by rejections, which need recovery."""
    warehouse = _load_warehouse_copy(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    return feed_checks.find_unloaded_transactions(
        tables.read_feed(spark, data_dir), warehouse.headers.read()
    )


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure between the daily load's two appends, restart it, and count each header's details.

    The first delivery that adds rows is interrupted after its details are written. The restart relies only on
    the landing folder and the warehouse. The result must match that of an uninterrupted run.
    """
    landing_dir, warehouse = _set_up_landing_and_warehouse(spark, data_dir, output)
    for delivery in daily.pending_deliveries(landing_dir, warehouse):
        with daily.staged_load(read_deliveries(spark, [delivery]), warehouse) as load:
            load.append_details()
        if load.loading:
            break

    reopened_warehouse = Warehouse(spark, warehouse.folder)
    daily.load_pending(landing_dir, reopened_warehouse)
    headers_with_counts = reopened_warehouse.headers.read().join(
        reopened_warehouse.details.read().groupBy(HEADER_KEY).count(),
        HEADER_KEY,
        "left",
    )
    return headers_with_counts.selectExpr(
        HEADER_KEY, "loaded_on", "coalesce(count, 0) AS detail_count"
    )


def rollback_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Exercise rollback: load all deliveries, roll back the one that added the most headers, and replay later ones.

    Returns one row per record appended before or after the rollback, with the delivery that added it each time
    and its final amount.
    """
    folder = resolve_output_folder(spark, output)
    landing_dir, warehouse = _set_up_landing_and_warehouse(spark, data_dir, folder)
    join_keys = ["record_type", "record_id"]
    with daily.normalized_once(
        spark, daily.pending_deliveries(landing_dir, warehouse)
    ) as reader:
        outcomes = daily.load_pending(landing_dir, warehouse, reader)
        initial_records = _read_appended_records(warehouse).selectExpr(
            *join_keys, "loaded_on AS loaded_before"
        )
        before_rollback = tables.save(initial_records, folder, "first_loaded")
        if largest_load := max(
            outcomes, key=lambda outcome: outcome.headers_added, default=None
        ):
            rollback.roll_back_delivery(
                largest_load.delivery_date, landing_dir, warehouse, reader
            )
    final_columns = [
        "loaded_on AS loaded_after",
        "coalesce(total_amount, total_price) AS amount",
    ]
    return before_rollback.join(
        _read_appended_records(warehouse).selectExpr(*join_keys, *final_columns),
        join_keys,
        "full",
    )


def feed_to_sales_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all deliveries, then save and return sales per store, sorted by sales descending."""
    folder = resolve_output_folder(spark, output)
    stores = tables.stores(spark, data_dir)
    warehouse = _load_warehouse_copy(spark, data_dir, folder)
    report = store_sales.sales_by_store(
        store_sales.store_totals(warehouse.headers.read()), stores
    )
    return store_sales.sort_by_sales_desc(tables.save(report, folder, "sales_by_store"))


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all deliveries, quarantining invalid transactions, and return one outcome per delivery and transaction."""
    warehouse = create_warehouse_copy(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    return quarantine.load_with_quarantine(tables.read_feed(spark, data_dir), warehouse)


def csv_files_first_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw CSV archive into an empty warehouse, and return every row of both tables."""
    warehouse = Warehouse(spark, f"{resolve_output_folder(spark, output)}/warehouse")
    first_load.load_archive(tables.landed_files(spark, data_dir), warehouse)
    return _read_all_records(warehouse)


def normalize_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each delivery with no invalid rows into typed headers and details, written as CSV and read back."""
    headers, details = exports.export_normalized(
        tables.read_feed(spark, data_dir), resolve_output_folder(spark, output)
    )
    return union_as_records(headers, details, leading=["delivery_date"])


def incremental_delta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the staged batch's transactions that aren't stored yet, with their details."""
    headers = tables.read_staged_headers(spark, data_dir)
    details = tables.staged_details(spark, data_dir)
    stored_headers = Warehouse(spark, data_dir).headers.read()
    return union_as_records(
        *batch.stage_delta(
            headers, details, stored_headers, resolve_output_folder(spark, output)
        )
    )


def load_delta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the staged batch's new transactions if its keys pass validation, and return both final tables."""
    warehouse = create_warehouse_copy(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    batch.load_batch(
        tables.read_staged_headers(spark, data_dir),
        tables.staged_details(spark, data_dir),
        warehouse,
    )
    return _read_all_records(warehouse)


def _load_warehouse_copy(spark: SparkSession, data_dir: str, folder: str) -> Warehouse:
    warehouse = create_warehouse_copy(spark, data_dir, folder)
    daily.load_feed(tables.read_feed(spark, data_dir), warehouse)
    return warehouse


def _set_up_landing_and_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[str, Warehouse]:
    folder = resolve_output_folder(spark, output)
    landing_dir = f"{folder}/landing"
    _, warehouse = run_concurrently(
        spark,
        lambda: write_feed_to_landing(tables.read_feed(spark, data_dir), landing_dir),
        lambda: create_warehouse_copy(spark, data_dir, folder),
    )
    return landing_dir, warehouse


def _read_all_records(warehouse: Warehouse) -> DataFrame:
    return union_as_records(warehouse.headers.read(), warehouse.details.read())


def _read_appended_records(warehouse: Warehouse) -> DataFrame:
    records = union_as_records(
        warehouse.headers.read(), warehouse.details.read(), trailing=["loaded_on"]
    )
    return records.filter("loaded_on IS NOT NULL")
