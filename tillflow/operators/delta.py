"""Identify a batch's new records and validate their primary keys for incremental loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillflow.joins import join_lookup
from tillflow.operators.key_blocks import KeyBlocks
from tillflow.operators.records import comparison_struct
from tillflow.schemas import DETAIL_KEY, DETAILS_SCHEMA, HEADER_KEY


def prefilter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune stored rows that can't match the batch, so a later join doesn't shuffle the full history.

    Every row whose key is in the batch is retained; false positives are possible.
    """
    return KeyBlocks.of(batch, key).inside(stored)


def stored_ids(stored_headers: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored transaction ids that may match the batch, reading only the key column."""
    return prefilter_by_batch_keys(stored_headers.select(HEADER_KEY), batch, HEADER_KEY)


def filter_new_transactions(batch: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Return rows whose transaction has no stored header. Matches on id only, ignoring dates and other values."""
    return join_lookup(
        batch, stored_ids(stored_headers, batch), HEADER_KEY, "left_anti"
    )


def filter_details_by_headers(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the details that match one of ``headers``; duplicate headers don't cause join fan-out."""
    header_ids = headers.select(HEADER_KEY).distinct()
    return join_lookup(details, header_ids, HEADER_KEY, "left_semi").select(
        *details.columns
    )


def compare_with_stored(details: DataFrame, stored_details: DataFrame) -> DataFrame:
    """Add ``same_as_stored``: whether all values match the stored detail, or null if the key isn't stored."""
    stored = prefilter_by_batch_keys(stored_details, details, DETAIL_KEY).select(
        DETAIL_KEY, comparison_struct(DETAILS_SCHEMA).alias("stored")
    )
    same_as_stored = (comparison_struct(DETAILS_SCHEMA) == col("stored")).alias(
        "same_as_stored"
    )
    return join_lookup(details, stored, DETAIL_KEY, "left").select(
        *details.columns, same_as_stored
    )


def find_key_violations(
    new_headers: DataFrame, compared_details: DataFrame
) -> DataFrame:
    """Return one row per key that would violate a primary key constraint, with the reason in ``problem``.

    A detail already stored with identical values is allowed: an earlier load stopped before writing its header.
    """
    header_keys = new_headers.selectExpr(
        "'header' AS record_type", f"{HEADER_KEY} AS record_id", "false AS clash"
    )
    detail_keys = compared_details.selectExpr(
        "'detail' AS record_type",
        f"{DETAIL_KEY} AS record_id",
        "same_as_stored IS FALSE AS clash",
    )
    problem = """CASE WHEN record_id IS NULL THEN 'null_key'
                      WHEN count(*) > 1 THEN 'repeated_key'
                      WHEN any(clash) THEN 'stored_with_other_values' END AS problem"""
    keys = header_keys.unionByName(detail_keys).groupBy("record_type", "record_id")
    return keys.agg(expr(problem)).filter("problem IS NOT NULL")
