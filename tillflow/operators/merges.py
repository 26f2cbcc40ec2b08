"""Upsert operators for the corrections and late-arriving lines that the append-only load ignores."""

from pyspark.sql import DataFrame

from tillflow.execution import materialize
from tillflow.joins import join_lookup
from tillflow.operators.delta import prefilter_by_batch_keys, stored_ids
from tillflow.operators.records import (
    comparison_struct,
    deduplicate_by_key,
    drop_conflicting_keys,
)
from tillflow.schemas import (
    DETAIL_KEY,
    DETAILS_SCHEMA,
    HEADER_KEY,
    HEADERS_SCHEMA,
    Schema,
)


def validate_headers(headers: DataFrame) -> DataFrame:
    """Deduplicate staged headers by id and add a rejection ``reason``, which is null for valid rows."""
    reason_sql = "IF(agreed, NULL, 'conflicting_rows') AS reason"
    return deduplicate_by_key(headers, HEADER_KEY, HEADERS_SCHEMA).selectExpr(
        *HEADERS_SCHEMA, reason_sql
    )


def validate_details(
    details: DataFrame, validated_headers: DataFrame, stored_headers: DataFrame
) -> DataFrame:
    """Deduplicate details by key and add a rejection ``reason``. Each line needs a stored or valid staged header."""
    valid_ids = validated_headers.filter("reason IS NULL").select(HEADER_KEY)
    parent_ids = stored_ids(stored_headers, details).unionByName(valid_ids).distinct()
    flagged = join_lookup(
        details, parent_ids.selectExpr("*", "true AS has_header"), HEADER_KEY, "left"
    )
    reason_sql = f"""CASE WHEN {DETAIL_KEY} IS NULL THEN 'null_key'
                      WHEN NOT agreed THEN 'conflicting_rows'
                      WHEN has_header IS NULL THEN 'no_header' END AS reason"""
    return deduplicate_by_key(
        flagged, DETAIL_KEY, {**DETAILS_SCHEMA, "has_header": "boolean"}
    ).selectExpr(*DETAILS_SCHEMA, reason_sql)


def effective_changes(
    incoming: DataFrame, stored: DataFrame, key: str, schema: Schema
) -> DataFrame:
    """Return the ``incoming`` rows (one per key) that change the table, tagged ``inserted`` or ``updated``.
    Updates preserve the stored values of columns that aren't in ``schema``."""
    extra_columns = [name for name in stored.columns if name not in schema]
    existing = prefilter_by_batch_keys(stored, incoming, key).select(
        key, *extra_columns, comparison_struct(schema).alias("before")
    )
    return (
        incoming.withColumn("after", comparison_struct(schema))
        .join(existing, key, "left")
        .filter("NOT before <=> after")
        .selectExpr(
            *schema,
            *extra_columns,
            "IF(before IS NULL, 'inserted', 'updated') AS merge_action",
        )
    )


def apply_changes(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert the output of ``effective_changes`` into ``stored``, preserving the stored schema."""
    updated_keys = changes.filter("merge_action = 'updated'").select(key)
    return (
        stored.join(updated_keys, key, "left_anti")
        .select(*stored.columns)
        .union(changes.select(*stored.columns))
    )


def with_merge_action(merged: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add ``merge_action`` to each row of a merged table: ``inserted``, ``updated`` or ``kept``."""
    return join_lookup(merged, changes.select(key, "merge_action"), key, "left").fillna(
        {"merge_action": "kept"}
    )


def find_late_lines(
    staged_details: DataFrame, stored_headers: DataFrame, stored_details: DataFrame
) -> DataFrame:
    """Return new, non-conflicting lines of stored transactions, with the stored line count as ``lines_before``."""
    existing_keys = prefilter_by_batch_keys(
        stored_details.select(DETAIL_KEY), staged_details, DETAIL_KEY
    )
    new_lines = drop_conflicting_keys(staged_details, DETAIL_KEY, DETAILS_SCHEMA).join(
        existing_keys, DETAIL_KEY, "left_anti"
    )
    late_lines = materialize(
        join_lookup(
            new_lines,
            stored_ids(stored_headers, staged_details),
            HEADER_KEY,
            "left_semi",
        )
    )
    line_counts = (
        prefilter_by_batch_keys(
            stored_details.select(HEADER_KEY), late_lines, HEADER_KEY
        )
        .groupBy(HEADER_KEY)
        .count()
    )
    return join_lookup(late_lines, line_counts, HEADER_KEY, "left").selectExpr(
        *DETAILS_SCHEMA, "coalesce(count, 0) AS lines_before"
    )
