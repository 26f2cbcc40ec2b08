"""Data quality checks for typed tables: key constraints that Parquet can't enforce, and amount reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, lit

from tillflow.functions.dates import midnight_of, wall_clock_seconds
from tillflow.functions.money import money_sum_or_null
from tillflow.functions.values import finite_or_null, matching_labels
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.delta import prefilter_by_batch_keys, stored_ids
from tillflow.operators.ordering import with_previous
from tillflow.operators.records import (
    comparison_struct,
    filter_valid_dates,
    filter_valid_amounts,
    with_sale_time,
)
from tillflow.schemas import (
    DETAIL_KEY,
    DETAILS_SCHEMA,
    HEADER_KEY,
    HEADERS_SCHEMA,
    Schema,
)

_HALF_CENT = "0.005D"


def primary_key_violations(
    staged_headers: DataFrame,
    staged_details: DataFrame,
    stored_headers: DataFrame,
    stored_details: DataFrame,
) -> DataFrame:
    """Return staged keys that are duplicated, already stored or null.

    ``versions`` counts a key's distinct rows. ``in_delta`` is true if any of them belongs to a transaction
    that isn't stored yet, meaning a load would attempt to insert it.
    """
    staged_ids = staged_headers.select(HEADER_KEY).unionByName(
        staged_details.select(HEADER_KEY)
    )
    existing_header_ids = Lookup.of(
        stored_ids(stored_headers, staged_ids).withColumn("known", lit(True))
    )
    existing_detail_ids = prefilter_by_batch_keys(
        stored_details, staged_details, DETAIL_KEY
    ).selectExpr(f"{DETAIL_KEY} AS record_id", "true AS taken")
    header_keys = _staged_keys(
        staged_headers, "header", HEADER_KEY, HEADERS_SCHEMA, existing_header_ids
    )
    detail_keys = _staged_keys(
        staged_details, "detail", DETAIL_KEY, DETAILS_SCHEMA, existing_header_ids
    )
    keys = header_keys.selectExpr("*", "NOT in_delta AS taken").unionByName(
        detail_keys.join(existing_detail_ids, "record_id", "left")
    )
    return keys.filter("staged_rows > 1 OR taken OR record_id IS NULL").selectExpr(
        "record_type",
        "record_id",
        "staged_rows",
        "versions",
        "taken IS TRUE AS already_stored",
        "in_delta",
    )


def _staged_keys(
    df: DataFrame,
    record_type: str,
    key: str,
    schema: Schema,
    existing_header_ids: Lookup,
) -> DataFrame:
    return (
        join_lookup(df, existing_header_ids, HEADER_KEY, "left")
        .groupBy(
            col(key).alias("record_id"),
            comparison_struct(schema).alias("version"),
            "known",
        )
        .count()
        .groupBy("record_id")
        .agg(
            lit(record_type).alias("record_type"),
            F.sum("count").alias("staged_rows"),
            count("*").alias("versions"),
            expr("any(known IS NULL) AS in_delta"),
        )
    )


def orphan_details(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return details with no matching header, labeled ``null_key`` or ``no_header``."""
    orphans = join_lookup(
        details, Lookup.of_written(headers.select(HEADER_KEY)), HEADER_KEY, "left_anti"
    )
    problem_expr = f"IF({HEADER_KEY} IS NULL, 'null_key', 'no_header') AS problem"
    return orphans.selectExpr(
        DETAIL_KEY, HEADER_KEY, "product_id", "total_price", problem_expr
    )


def find_ignored_updates(
    staged_headers: DataFrame, stored_headers: DataFrame
) -> DataFrame:
    """Return distinct staged rows that differ from their stored header, with the ``changed_columns``.

    Dates are compared as timestamps at second precision, so a format difference doesn't count as an update.
    """
    distinct_headers = (
        staged_headers.groupBy(comparison_struct(HEADERS_SCHEMA).alias("row"))
        .agg(F.max("total_amount").alias("total_amount"))
        .select(
            *(
                name if name == "total_amount" else f"row.{name}"
                for name in HEADERS_SCHEMA
            )
        )
    )
    stored = _normalize_for_comparison(
        prefilter_by_batch_keys(stored_headers, staged_headers, HEADER_KEY), "stored"
    )
    changed_columns = matching_labels(
        {
            name: f"NOT stored.{name} <=> staged.{name}"
            for name in HEADERS_SCHEMA
            if name != HEADER_KEY
        }
    )
    return (
        _normalize_for_comparison(distinct_headers, "staged")
        .join(stored, HEADER_KEY)
        .filter("stored != staged")
        .select(
            HEADER_KEY,
            array_join(changed_columns, ",").alias("changed_columns"),
            "stored_amount",
            "staged_amount",
        )
    )


def _normalize_for_comparison(headers: DataFrame, side: str) -> DataFrame:
    normalized = with_sale_time(headers).withColumn(
        "transaction_date", wall_clock_seconds("sold_at")
    )
    return normalized.select(
        HEADER_KEY,
        comparison_struct(HEADERS_SCHEMA).alias(side),
        col("total_amount").alias(f"{side}_amount"),
    )


def unreconciled_totals(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return headers that fail reconciliation: ``no_details``, ``no_amount``, ``unpriced_line``, or a total
    that ``differs`` from the sum of its lines by more than half a cent."""
    line_totals = details.groupBy(HEADER_KEY).agg(
        count("*").alias("line_count"),
        count(finite_or_null("total_price")).alias("priced_count"),
        money_sum_or_null("total_price").alias("line_total"),
    )
    problem_expr = f"""CASE WHEN line_count IS NULL THEN 'no_details'
                       WHEN amount IS NULL THEN 'no_amount'
                       WHEN priced_count < line_count THEN 'unpriced_line'
                       WHEN abs(amount - line_total) > {_HALF_CENT} THEN 'differs' END AS problem"""
    return (
        headers.withColumn("amount", finite_or_null("total_amount"))
        .join(line_totals, HEADER_KEY, "left")
        .selectExpr(
            HEADER_KEY,
            problem_expr,
            "total_amount",
            "coalesce(line_count, 0) AS line_count",
            "line_total",
        )
        .filter("problem IS NOT NULL")
    )


def find_line_price_errors(details: DataFrame) -> DataFrame:
    """Return lines that are ``incomplete`` or whose total ``differs`` from quantity times unit price."""
    problem_expr = f"""CASE WHEN expected_price IS NULL OR price IS NULL THEN 'incomplete'
                       WHEN abs(price - expected_price) > {_HALF_CENT} THEN 'differs' END AS problem"""
    return (
        details.withColumn("price", finite_or_null("total_price"))
        .withColumn(
            "expected_price", col("quantity") * finite_or_null("price_at_purchase")
        )
        .selectExpr(
            DETAIL_KEY, HEADER_KEY, problem_expr, "total_price", "expected_price"
        )
        .filter("problem IS NOT NULL")
    )


def find_duplicate_charges(headers: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return headers that follow another with the same store, customer and amount within ``within_seconds``.

    Headers at exactly midnight are excluded because date-only values parse to midnight.
    """
    charge_key = ["store_id", "customer_id", "total_amount"]
    charges = (
        filter_valid_dates(filter_valid_amounts(headers), "store_id", "customer_id")
        .filter(col("sold_at") >= midnight_of("sale_day") + expr("INTERVAL 1 SECOND"))
        .select(
            *charge_key, wall_clock_seconds("sold_at").alias("second_no"), HEADER_KEY
        )
    )
    return (
        with_previous(charges, charge_key, ["second_no", HEADER_KEY])
        .filter(f"second_no - previous.second_no <= {within_seconds}")
        .selectExpr(
            HEADER_KEY,
            f"previous.{HEADER_KEY} AS previous_id",
            *charge_key,
            "int(second_no - previous.second_no) AS gap_seconds",
        )
    )
