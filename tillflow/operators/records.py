"""Common header and detail transformations shared across jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tillflow.execution import with_column_no_pushdown
from tillflow.functions.dates import day_of, read_stored_date
from tillflow.functions.values import finite_or_null_sql
from tillflow.schemas import (
    DETAIL_KEY,
    DETAILS_SCHEMA,
    HEADER_KEY,
    HEADERS_SCHEMA,
    Schema,
)


def with_sale_time(headers: DataFrame) -> DataFrame:
    """Add ``sold_at`` and ``sale_day``, parsed from the stored date string; both are null if parsing fails."""
    parsed = with_column_no_pushdown(
        headers, "sold_at", read_stored_date("transaction_date")
    )
    return parsed.withColumn("sale_day", day_of("sold_at"))


def filter_valid_dates(headers: DataFrame, *required_columns: str) -> DataFrame:
    """Keep headers with a parseable date and no nulls in ``required_columns``, adding ``sold_at`` and ``sale_day``."""
    return with_sale_time(filter_not_null(headers, *required_columns)).filter(
        "sold_at IS NOT NULL"
    )


def filter_valid_amounts(headers: DataFrame, *required_columns: str) -> DataFrame:
    """Keep headers with a finite amount and no nulls in ``required_columns``."""
    return filter_not_null(headers, *required_columns).filter(
        "abs(total_amount) < double('infinity')"
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return (
        df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        if columns
        else df
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def comparison_struct(schema: Schema) -> Column:
    """Build a struct of the row's values for null-safe comparison or grouping, treating NaN and infinity as null."""
    fields = (
        f"{finite_or_null_sql(name)} AS {name}" if dtype == "double" else name
        for name, dtype in schema.items()
    )
    return expr(f"struct({', '.join(fields)})")


def deduplicate_by_key(df: DataFrame, key: str, schema: Schema) -> DataFrame:
    """Return one row per key, including the null key; ``agreed`` is true if all rows for that key are identical."""
    value_schema = {name: dtype for name, dtype in schema.items() if name != key}
    return (
        df.withColumn("compared", comparison_struct(value_schema))
        .groupBy(key)
        .agg(
            F.min(struct(*value_schema)).alias("chosen"),
            expr("min(compared) = max(compared) AS agreed"),
        )
        .select(key, "chosen.*", "agreed")
    )


def drop_conflicting_keys(df: DataFrame, key: str, schema: Schema) -> DataFrame:
    """Deduplicate by key, dropping null keys and keys with conflicting rows."""
    return (
        deduplicate_by_key(filter_not_null(df, key), key, schema)
        .filter("agreed")
        .select(*schema)
    )


def union_as_records(
    headers: DataFrame,
    details: DataFrame,
    leading: Sequence[str] = (),
    trailing: Sequence[str] = (),
) -> DataFrame:
    """Union headers and details, with each row's source table as ``record_type`` and its key as ``record_id``.

    ``leading`` and ``trailing`` name additional columns of both tables to put first and last.
    """
    extra_columns = [*leading, *trailing]
    tagged_headers = headers.selectExpr(
        "'header' AS record_type",
        f"{HEADER_KEY} AS record_id",
        *HEADERS_SCHEMA,
        *extra_columns,
    )
    tagged_details = details.selectExpr(
        "'detail' AS record_type",
        f"{DETAIL_KEY} AS record_id",
        *DETAILS_SCHEMA,
        *extra_columns,
    )
    records = union_by_name(tagged_headers, tagged_details)
    return records.select(
        *leading,
        "record_type",
        "record_id",
        *{**HEADERS_SCHEMA, **DETAILS_SCHEMA},
        *trailing,
    ).drop(DETAIL_KEY)
