"""Initial load: bulk load an archive of raw CSV files into an empty warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

from tillflow.execution import materialize
from tillflow.functions.values import has_multiple_values_sql
from tillflow.joins import Lookup, join_lookup
from tillflow.loads.batch import BatchOutcome, load_batch
from tillflow.operators.feed import (
    HEADER_VALUE_COLUMNS,
    most_severe_error,
    read_lines,
    with_transaction_date,
)
from tillflow.operators.records import filter_not_null, union_by_name
from tillflow.schemas import DETAIL_KEY, DETAILS_SCHEMA, HEADER_KEY, HEADERS_SCHEMA
from tillflow.sources.archive import scan_with_rejections
from tillflow.sources.storage import scratch_folder
from tillflow.sources.tables import save
from tillflow.sources.warehouse import Warehouse

_SOURCE_KEY = ["file_id", HEADER_KEY]


def load_archive(files: DataFrame, warehouse: Warehouse) -> BatchOutcome:
    """Load each transaction from the first accepted file that contains it, ordered by ``landed_at`` and ``file_id``.

    An invalid layout, invalid row or duplicate key rejects the whole file. Any transactions that still share
    a detail key are all excluded. Both are recorded with a reason, in ``rejected_files`` and
    ``left_out_transactions`` under the warehouse folder. A rerun adds nothing.
    """
    warehouse.create()
    with scratch_folder(warehouse.spark, "staging") as staging_dir:
        lines = save(
            read_lines(scan_with_rejections(files)).drop("raw"),
            staging_dir,
            "normalized_lines",
        )
        rejected_files = Lookup.of_written(
            save(_rejected_files(lines), warehouse.folder, "rejected_files")
        )

        headers = materialize(
            _first_headers(join_lookup(lines, rejected_files, "file_id", "left_anti"))
        )
        source_keys = Lookup.of_written(headers.select(*_SOURCE_KEY))
        first_seen_lines = join_lookup(
            lines.select("file_id", *DETAILS_SCHEMA),
            source_keys,
            _SOURCE_KEY,
            "left_semi",
        )
        details = save(first_seen_lines, staging_dir, "first_details")
        excluded_transactions = Lookup.of_written(
            save(
                _find_detail_key_collisions(details),
                warehouse.folder,
                "left_out_transactions",
            )
        )
        return _write_to_warehouse(
            join_lookup(headers, excluded_transactions, HEADER_KEY, "left_anti").select(
                *HEADERS_SCHEMA
            ),
            join_lookup(details, excluded_transactions, HEADER_KEY, "left_anti").select(
                *DETAILS_SCHEMA
            ),
            warehouse,
        )


def _write_to_warehouse(
    headers: DataFrame, details: DataFrame, warehouse: Warehouse
) -> BatchOutcome:
    """Append the rows. Their keys are already unique, so only a non-empty warehouse needs the batch load checks."""
    if headers.isEmpty():
        return BatchOutcome("nothing_new")
    if not warehouse.is_empty():
        return load_batch(headers, details, warehouse)
    warehouse.append(headers, details)
    return BatchOutcome("loaded")


def _rejected_files(lines: DataFrame) -> DataFrame:
    """Return files rejected by the scan or containing an invalid row, conflicting headers or a duplicate detail key."""
    records = lines.filter("refusal IS NULL")
    header_conflict_expr = f"{has_multiple_values_sql('spelling')} OR {has_multiple_values_sql('sold_at')} AS repeats"
    header_checks = records.groupBy("file_id", HEADER_KEY).agg(
        most_severe_error().alias("fault"), expr(header_conflict_expr)
    )
    detail_checks = records.groupBy("file_id", DETAIL_KEY).agg(
        expr("count(*) > 1 AS repeats")
    )
    return (
        union_by_name(header_checks, detail_checks)
        .filter("fault IS NOT NULL OR repeats")
        .groupBy("file_id")
        .agg(coalesce(most_severe_error(), lit("duplicate_key")).alias("reason"))
        .unionByName(
            filter_not_null(lines, "refusal").selectExpr("file_id", "refusal AS reason")
        )
    )


def _first_headers(accepted_lines: DataFrame) -> DataFrame:
    earliest_header = F.min(struct("landed_at", "file_id", *HEADER_VALUE_COLUMNS))
    first_seen_headers = accepted_lines.groupBy(HEADER_KEY).agg(
        earliest_header.alias("first")
    )
    return with_transaction_date(
        first_seen_headers.select(HEADER_KEY, "first.*")
    ).select("file_id", *HEADERS_SCHEMA)


def _find_detail_key_collisions(details: DataFrame) -> DataFrame:
    duplicate_keys = details.groupBy(DETAIL_KEY).count().filter("count > 1")
    return (
        join_lookup(details, duplicate_keys, DETAIL_KEY, "left_semi")
        .groupBy(HEADER_KEY, "file_id")
        .agg(
            lit("shared_detail_key").alias("reason"),
            F.min(DETAIL_KEY).alias(DETAIL_KEY),
        )
    )
