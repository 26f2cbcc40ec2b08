"""Apply corrections and late-arriving lines to the warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillflow.execution import materialize, materialize_with_metrics, run_concurrently
from tillflow.joins import Lookup, join_null_safe
from tillflow.operators.merges import (
    apply_changes,
    effective_changes,
    find_late_lines,
    validate_details,
    validate_headers,
)
from tillflow.operators.records import union_as_records
from tillflow.schemas import (
    DETAIL_KEY,
    DETAILS_SCHEMA,
    HEADER_KEY,
    HEADERS_SCHEMA,
    Schema,
)
from tillflow.sources.swaps import Swap, collect_file_names, read_files, with_file_name
from tillflow.sources.tables import save
from tillflow.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class MergeResult:
    """Result of a merge: the changed headers and details, each with its ``merge_action``, and the ``folder`` containing
    the ``merge_quarantine`` table and the replaced files."""

    headers: DataFrame
    details: DataFrame
    folder: str


def upsert_batch(
    headers: DataFrame, details: DataFrame, warehouse: Warehouse
) -> MergeResult:
    """Upsert a batch into the warehouse by key, rewriting only the files that contain an updated row.

    Rows from those files and new rows are staged in key order next to the tables and swapped in last, so an
    interruption can't lose a stored row and a rerun completes the merge. Updated rows keep their ``loaded_on``.
    Staged rows flagged ``null_key``, ``conflicting_rows`` or ``no_header`` (after the merge) are quarantined.
    """
    warehouse.create()
    swap = Swap.begin(warehouse.spark, warehouse.folder)
    validated_headers = materialize(validate_headers(headers))
    validated_details = materialize(
        validate_details(details, validated_headers, warehouse.headers.read())
    )
    quarantined_rows = union_as_records(
        _get_quarantined_rows(headers, validated_headers, HEADER_KEY),
        _get_quarantined_rows(details, validated_details, DETAIL_KEY),
        trailing=["reason"],
    )
    changed_headers, changed_details, _ = run_concurrently(
        warehouse.spark,
        lambda: _stage_table_upsert(
            swap, warehouse.headers, validated_headers, HEADER_KEY, HEADERS_SCHEMA
        ),
        lambda: _stage_table_upsert(
            swap, warehouse.details, validated_details, DETAIL_KEY, DETAILS_SCHEMA
        ),
        lambda: save(quarantined_rows, swap.work_folder, "merge_quarantine"),
    )
    return MergeResult(
        changed_headers, changed_details, swap.switch(warehouse.in_writing_order)
    )


def append_late_lines(details: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append and return the staged lines that are missing from stored transactions. A rerun appends nothing."""
    late_lines = materialize(
        find_late_lines(details, warehouse.headers.read(), warehouse.details.read())
    )
    if not late_lines.isEmpty():
        warehouse.details.append(late_lines)
    return late_lines


def _stage_table_upsert(
    swap: Swap, table: Table, validated_rows: DataFrame, key: str, schema: Schema
) -> DataFrame:
    """Stage the new files for one table and return the changed rows."""
    pending_changes = effective_changes(
        validated_rows.filter("reason IS NULL"),
        with_file_name(table.read()),
        key,
        schema,
    )
    changes, metrics = materialize_with_metrics(pending_changes, changed=count("*"))
    if metrics["changed"]:
        file_names = collect_file_names(changes)
        existing_rows = read_files(table.spark, table.path, file_names, table.schema)
        swap.prepare(
            table.path,
            apply_changes(existing_rows, changes, key).orderBy(key),
            file_names,
        )
    return changes.select(*schema, "merge_action")


def _get_quarantined_rows(
    df: DataFrame, validated_rows: DataFrame, key: str
) -> DataFrame:
    return join_null_safe(
        df,
        Lookup.of_written(
            validated_rows.filter("reason IS NOT NULL").select(key, "reason")
        ),
        key,
    )
