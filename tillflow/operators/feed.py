"""Parse the flat, string-typed feed into typed lines, headers and details."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from tillflow.execution import with_column_no_pushdown
from tillflow.functions.dates import format_seconds, read_iso_date
from tillflow.functions.values import is_present_sql, null_if_missing, parse_number
from tillflow.schemas import (
    DETAIL_KEY,
    DETAILS_SCHEMA,
    FEED_NUMERIC_TYPES,
    TYPED_FEED_SCHEMA,
    HEADER_KEY,
    HEADERS_SCHEMA,
    DETAIL_FOREIGN_KEY,
    require_columns,
)

HEADER_NUMERIC_COLUMNS = [name for name in HEADERS_SCHEMA if name in FEED_NUMERIC_TYPES]
PARSED_HEADER_COLUMNS = [*HEADER_NUMERIC_COLUMNS, "sold_at"]
HEADER_VALUE_COLUMNS = [name for name in PARSED_HEADER_COLUMNS if name != HEADER_KEY]
PARSED_LINE_COLUMNS = [name for name in DETAILS_SCHEMA if name != HEADER_KEY]

# Row validation errors, in descending order of severity.
ERROR_TYPES = ("long_record", "id_mismatch", "bad_value")


def delivered_on(delivery_dates: Iterable[date]) -> Column:
    """Return a predicate matching rows delivered on any of the given dates."""
    return col("delivery_date").isin(sorted(delivery_dates))


def ids_match() -> Column:
    """Return whether a raw row's two transaction ids are both present and equal as strings; never null."""
    return coalesce(null_if_missing(HEADER_KEY) == col(DETAIL_FOREIGN_KEY), lit(False))


def read_lines(feed: DataFrame) -> DataFrame:
    """Parse and validate the feed, preserving all rows and any extra columns.

    Numeric columns keep their names and are null if missing or unparseable. The date is parsed into ``sold_at``.
    ``raw`` holds the twelve original strings, and ``spelling`` holds the original text of the header's numbers.
    ``fault`` is null for a valid row, otherwise the first matching error: ``long_record`` (flagged by the optional
    ``over_long`` input column), ``id_mismatch`` (the two ids are missing or differ as strings) or
    ``bad_value`` (a missing detail key or an unparseable number). An invalid date doesn't invalidate the row.
    """
    require_columns(feed, TYPED_FEED_SCHEMA, "The feed")
    # The two ids are checked for string equality, so only one needs to be parsed.
    numeric_types = {
        name: dtype
        for name, dtype in FEED_NUMERIC_TYPES.items()
        if name != DETAIL_FOREIGN_KEY
    }
    parsed = feed.select(
        *(name for name in feed.columns if name not in TYPED_FEED_SCHEMA),
        *(
            parse_number(name, dtype).alias(name)
            for name, dtype in numeric_types.items()
        ),
        read_iso_date("transaction_date").alias("sold_at"),
        struct(*TYPED_FEED_SCHEMA).alias("raw"),
        ids_match().alias("ids_match"),
    )
    is_too_long = "over_long" if "over_long" in feed.columns else "false"
    has_parse_error = " OR ".join(
        f"({name} IS NULL AND {is_present_sql(f'raw.{name}')})"
        for name in numeric_types
    )
    error = f"""CASE WHEN {is_too_long} THEN 'long_record'
                     WHEN NOT ids_match THEN 'id_mismatch'
                     WHEN {DETAIL_KEY} IS NULL OR {has_parse_error} THEN 'bad_value' END"""
    raw_header_numbers = ", ".join(
        f"IF({name} IS NULL, '', raw.{name})" for name in HEADER_NUMERIC_COLUMNS
    )
    return (
        with_column_no_pushdown(parsed, "fault", expr(error))
        .withColumn("spelling", expr(f"concat_ws('|', {raw_header_numbers})"))
        .drop("ids_match", "over_long")
    )


def parse_valid_lines(feed: DataFrame) -> DataFrame:
    """Parse the feed with ``read_lines`` and return only the valid rows."""
    return read_lines(feed).filter("fault IS NULL")


def most_severe_error() -> Column:
    """Aggregate parsed lines to their most severe error, or null if all are valid."""
    return expr(
        "CASE "
        + " ".join(
            f"WHEN any(fault = '{error}') THEN '{error}'" for error in ERROR_TYPES
        )
        + " END"
    )


def summarize_delivery_errors(lines: DataFrame) -> DataFrame:
    """Return each delivery's row count (``feed_rows``) and rejection reason (``fault``, null if valid)."""
    return lines.groupBy("delivery_date").agg(
        count("*").alias("feed_rows"), most_severe_error().alias("fault")
    )


def distinct_headers(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate the headers of valid lines within each ``group_cols`` group, such as a delivery or a file.

    Numbers are compared as raw strings and timestamps as parsed values. Conflicting versions of a transaction are
    all retained so that primary key validation can detect them.
    """
    return with_transaction_date(
        lines.select(*group_cols, *PARSED_HEADER_COLUMNS, "spelling").distinct()
    ).select(*group_cols, *HEADERS_SCHEMA)


def with_transaction_date(lines: DataFrame) -> DataFrame:
    """Add ``transaction_date`` in its storage format: ``sold_at`` as a string with second precision."""
    return lines.withColumn("transaction_date", format_seconds("sold_at"))
