"""Data integrity checks for the stored tables, the staged batch and the store list."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.dates import midnight_of
from tillflow.operators import activity, refunds, store_sales, table_checks
from tillflow.operators.records import with_sale_time
from tillflow.sources.tables import (
    read_refund_ledger,
    staged_details,
    read_staged_headers,
    stored_details,
    stored_headers,
    stores,
)


def parse_stored_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored header's date string into a timestamp, date and start of day, or null if unparseable."""
    parsed = with_sale_time(stored_headers(spark, data_dir)).withColumnRenamed(
        "sold_at", "parsed_at"
    )
    return parsed.select(
        "transaction_id",
        "parsed_at",
        "sale_day",
        midnight_of("sale_day").alias("day_start"),
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged keys that would violate a primary key: duplicated in the batch, already stored or null."""
    return table_checks.primary_key_violations(
        read_staged_headers(spark, data_dir),
        staged_details(spark, data_dir),
        stored_headers(spark, data_dir),
        stored_details(spark, data_dir),
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored details with no matching stored header."""
    return table_checks.orphan_details(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def ignored_header_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged updates to stored headers, which the append-only load would silently ignore."""
    return table_checks.find_ignored_updates(
        read_staged_headers(spark, data_dir), stored_headers(spark, data_dir)
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored transactions whose details are missing or don't sum to the header total."""
    return table_checks.unreconciled_totals(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def check_line_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored lines whose total differs from quantity times unit price or can't be validated."""
    return table_checks.find_line_price_errors(stored_details(spark, data_dir))


def store_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store list issues that distort the sales reports, with the sales affected by each."""
    totals = store_sales.store_totals(stored_headers(spark, data_dir))
    return store_sales.audit_store_list(totals, stores(spark, data_dir))


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges with different ids, which deduplication by id misses."""
    return table_checks.find_duplicate_charges(stored_headers(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase to find refunds that are unmatched or exceed the purchase."""
    headers = stored_headers(spark, data_dir)
    details = stored_details(spark, data_dir)
    return refunds.match_refunds(headers, details, read_refund_ledger(spark, data_dir))


def store_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store has no transactions, indicating closures or missing data."""
    return activity.silent_days(stored_headers(spark, data_dir))
