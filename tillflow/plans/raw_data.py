"""Jobs that profile and validate raw input before loading: archived CSV files and feed rows."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import drift, feed, feed_changes, feed_checks
from tillflow.plans.workspace import resolve_output_folder
from tillflow.sources import archive, tables


def csv_scan_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read archived records as the feed's twelve string columns, recording rejected files in ``refused_files``."""
    records, rejected_files = archive.split_records_and_rejected_files(
        tables.landed_files(spark, data_dir)
    )
    tables.save(rejected_files, resolve_output_folder(spark, output), "refused_files")
    return records.drop("landed_at")


def csv_duplicate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique name to each column of each archived file to expose schema drift."""
    return archive.deduplicate_column_names(tables.landed_files(spark, data_dir))


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archive for missing columns, ragged records, empty files and duplicate files."""
    return archive.check_files(tables.landed_files(spark, data_dir))


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each date representation in the feed is parsed and which ones fail to parse."""
    return feed_checks.profile_date_formats(tables.read_feed(spark, data_dir))


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row cast to its column types, with its validation error, if any."""
    lines = feed.read_lines(tables.read_feed(spark, data_dir))
    return lines.select(
        "delivery_date", *feed.PARSED_HEADER_COLUMNS, *feed.PARSED_LINE_COLUMNS, "fault"
    )


def distinct_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct headers in each delivery's valid rows, even if the delivery would be rejected."""
    return feed.distinct_headers(
        feed.parse_valid_lines(tables.read_feed(spark, data_dir)), ["delivery_date"]
    )


def check_id_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose two transaction ids don't match; a single mismatch rejects the delivery."""
    return feed_checks.id_mismatches(tables.read_feed(spark, data_dir))


def check_number_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing keys and feed values that can't be cast to their column's numeric type."""
    return feed_checks.find_invalid_numbers(tables.read_feed(spark, data_dir))


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with conflicting header values within a delivery, and the conflicting columns."""
    return feed_checks.header_conflicts(
        tables.read_feed(spark, data_dir), tables.stored_headers(spark, data_dir)
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, unparseable and distinct values and maximum string length per delivery and column."""
    return feed_checks.column_profile(tables.read_feed(spark, data_dir))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions each delivery added, dropped or changed relative to the previous delivery."""
    return feed_changes.delivery_changes(tables.read_feed(spark, data_dir))


def withdrawn_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions deleted at the source, which an append-only load would still count as sales."""
    return feed_changes.find_withdrawn_transactions(tables.read_feed(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of new transactions in days, to determine when a day's data is complete."""
    return feed_checks.arrival_delays(
        tables.read_feed(spark, data_dir), tables.stored_headers(spark, data_dir)
    )


def delivery_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift between each delivery's new amounts and stored amounts, e.g. after a unit change."""
    return drift.amount_drift(
        tables.read_feed(spark, data_dir), tables.stored_headers(spark, data_dir)
    )
