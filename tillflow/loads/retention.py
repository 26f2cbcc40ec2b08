"""Data retention: erase the ids of inactive customers while preserving all sales records."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, zeroifnull

from tillflow.execution import create_literal_df
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.records import filter_not_null, union_by_name, with_sale_time
from tillflow.schemas import HEADERS_SCHEMA
from tillflow.sources.storage import exists, require_path, scratch_folder
from tillflow.sources.swaps import Swap, collect_file_names, read_files, with_file_name
from tillflow.sources.tables import read_table, save, table_path
from tillflow.sources.warehouse import ERASURE_LOG_SCHEMA, Warehouse

log = logging.getLogger(__name__)

HEADER_TABLES = ("stored_transactions", "staged_transactions")


@dataclass(frozen=True)
class ErasureResult:
    """Result of an erasure run, with counts of the affected ``customers`` and ``rows``. ``erased_files`` maps each table
    to the files that contain exactly those rows. ``folder`` holds the original files that were replaced.
    """

    customers: int
    rows: int
    erased_files: dict[str, list[str]]
    folder: str


def find_inactive_customers(headers: DataFrame, cutoff: date) -> DataFrame:
    """Return the customers with no header dated on or after ``cutoff``, each with their ``header_count``."""
    customers = (
        with_sale_time(filter_not_null(headers, "customer_id"))
        .groupBy("customer_id")
        .agg(F.max("sale_day").alias("last_day"), count("*").alias("header_count"))
    )
    return customers.filter(isnull("last_day") | (col("last_day") < cutoff)).drop(
        "last_day"
    )


def erase_inactive_customers(
    spark: SparkSession, folder: str, cutoff: date
) -> ErasureResult:
    """Set ``customer_id`` to null on all headers of inactive customers, in the stored table and in any staged batch.

    A purchase in either table keeps a customer active. All other data is unchanged, and only files containing an
    inactive customer are rewritten. Both tables and an ``erasure_log`` entry are swapped in together, so an interruption
    loses no rows and a rerun completes the job. Replaced files are moved out of the tables but not deleted.
    """
    warehouse = Warehouse(spark, folder)
    require_path(spark, warehouse.headers.path, "The warehouse's header table")
    warehouse.finish_swaps()
    paths = {
        name: path
        for name in HEADER_TABLES
        if exists(spark, path := table_path(folder, name))
    }
    tables = {
        name: spark.read.option("mergeSchema", "true").parquet(path)
        for name, path in paths.items()
    }
    purchases = union_by_name(
        *(table.select("customer_id", "transaction_date") for table in tables.values())
    )

    swap = Swap.begin(spark, folder)
    # Use a scratch folder instead of a checkpoint so that the customer ids are deleted when the run ends.
    with scratch_folder(spark, "lapsed") as staging_dir:
        inactive_customers = save(
            find_inactive_customers(purchases, cutoff), staging_dir, "customers"
        )
        customer_count, row_count = inactive_customers.agg(
            count("*"), zeroifnull(F.sum("header_count"))
        ).first()
        inactive_ids = Lookup.of_at_most(
            inactive_customers.select("customer_id"), customer_count
        )
        erased_files = {
            name: _stage_table_erasure(swap, paths[name], table, inactive_ids)
            for name, table in tables.items()
        }
    log_entry = {
        "cutoff": cutoff,
        "customers_erased": customer_count,
        "rows_erased": row_count,
    }
    swap.prepare(
        table_path(folder, "erasure_log"),
        create_literal_df(spark, [log_entry], ERASURE_LOG_SCHEMA),
        [],
    )
    backup_dir = swap.switch(list(paths.values()))
    log.info(
        "Erased %d customers from %d rows; the replaced files are in %s",
        customer_count,
        row_count,
        backup_dir,
    )
    return ErasureResult(customer_count, row_count, erased_files, backup_dir)


def read_headers_after_erasure(
    spark: SparkSession, folder: str, erasure: ErasureResult
) -> DataFrame:
    """Return all headers with their ``source`` table and a flag for whether the given run ``erased`` their customer id."""
    return union_by_name(
        *(
            with_file_name(read_table(spark, folder, name, HEADERS_SCHEMA)).select(
                lit(name).alias("source"),
                *HEADERS_SCHEMA,
                col("stored_file").isin(files).alias("erased"),
            )
            for name, files in erasure.erased_files.items()
        )
    )


def _stage_table_erasure(
    swap: Swap, path: str, table: DataFrame, inactive_ids: Lookup
) -> list[str]:
    """Stage the replacement files for one table and return the names of those containing the erased rows."""
    customer_files = with_file_name(filter_not_null(table, "customer_id")).select(
        "customer_id", "stored_file"
    )
    if not (
        file_names := collect_file_names(
            join_lookup(customer_files, inactive_ids, "customer_id", "left_semi")
        )
    ):
        return []
    existing_rows = read_files(swap.spark, path, file_names, dict(table.dtypes))
    unchanged_rows, inactive_rows = (
        join_lookup(existing_rows, inactive_ids, "customer_id", how)
        for how in ("left_anti", "left_semi")
    )
    swap.prepare(path, unchanged_rows.to(table.schema), file_names)
    null_id = lit(None).cast(table.schema["customer_id"].dataType)
    return swap.prepare(
        path, inactive_rows.withColumn("customer_id", null_id).to(table.schema), []
    )
