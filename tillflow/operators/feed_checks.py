"""Data quality checks on the raw feed: errors that block a load, and late-arriving or unloaded transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    when,
)

from tillflow.execution import materialize
from tillflow.functions.dates import format_seconds, read_iso_date, strip_space
from tillflow.functions.values import (
    is_missing,
    matching_labels,
    null_if_missing,
    read_amount,
    read_integer,
    has_multiple_values_sql,
)
from tillflow.operators.delta import stored_ids, filter_new_transactions
from tillflow.operators.feed import (
    HEADER_NUMERIC_COLUMNS,
    ids_match,
    read_lines,
    parse_valid_lines,
)
from tillflow.operators.records import filter_not_null
from tillflow.schemas import (
    DETAIL_KEY,
    FEED_KEYS,
    FEED_NUMERIC_TYPES,
    TYPED_FEED_SCHEMA,
    HEADER_KEY,
    HEADERS_SCHEMA,
    DETAIL_FOREIGN_KEY,
    Schema,
)


def profile_date_formats(feed: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count and its stripped, parsed and formatted values."""
    return (
        feed.selectExpr("transaction_date AS date_text")
        .filter("date_text IS NOT NULL")
        .groupBy("date_text")
        .agg(count("*").alias("feed_rows"))
        .withColumns(
            {
                "stripped": strip_space("date_text"),
                "parsed_at": read_iso_date("date_text"),
            }
        )
        .withColumn("formatted", format_seconds("parsed_at"))
    )


def id_mismatches(feed: DataFrame) -> DataFrame:
    """Return rows where either transaction id is ``missing`` or the two are ``different`` as strings."""
    problem = when(
        is_missing(HEADER_KEY) | is_missing(DETAIL_FOREIGN_KEY), "missing"
    ).otherwise("different")
    mismatches = feed.filter(~ids_match())
    return mismatches.select(
        "delivery_date",
        HEADER_KEY,
        DETAIL_FOREIGN_KEY,
        DETAIL_KEY,
        problem.alias("problem"),
    )


def find_invalid_numbers(feed: DataFrame) -> DataFrame:
    """Return one row per value that can't be parsed as its numeric type (``unreadable``) or is a ``missing_key``."""
    id_cols = ["delivery_date", HEADER_KEY, DETAIL_KEY]
    key_names = ", ".join(f"'{name}'" for name in FEED_KEYS)
    invalid_rows = (
        read_lines(feed).filter("fault IS NOT NULL").select("delivery_date", "raw.*")
    )
    return (
        _with_validity_flags(
            _unpivot_columns(invalid_rows, id_cols, FEED_NUMERIC_TYPES)
        )
        .filter(f"unreadable OR (missing AND column_name IN ({key_names}))")
        .selectExpr(
            *id_cols,
            "column_name",
            "raw_value",
            "IF(missing, 'missing_key', 'unreadable') AS problem",
        )
    )


def column_profile(feed: DataFrame) -> DataFrame:
    """Return missing, unparseable and distinct value counts and the maximum length per delivery and column.

    Values are pre-aggregated so that each distinct string is parsed once.
    """
    value_counts = (
        _unpivot_columns(feed, ["delivery_date"], TYPED_FEED_SCHEMA)
        .groupBy("delivery_date", "column_name", "raw_value")
        .count()
    )
    return (
        _with_validity_flags(value_counts)
        .groupBy("delivery_date", "column_name")
        .agg(
            F.sum("count").alias("feed_rows"),
            expr("sum(IF(missing, count, 0)) AS missing_count"),
            expr("sum(IF(unreadable, count, 0)) AS unreadable_count"),
            expr("count_if(NOT missing) AS distinct_count"),
            expr("max(length(raw_value)) FILTER (WHERE NOT missing) AS max_length"),
        )
    )


def header_conflicts(feed: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Return transactions with conflicting headers within a delivery, using the daily load's comparison rules."""
    versions = feed.groupBy(
        "delivery_date",
        read_iso_date("transaction_date").alias("transaction_date"),
        *(null_if_missing(name).alias(name) for name in HEADER_NUMERIC_COLUMNS),
    ).count()
    differing_cols = array_join(
        matching_labels(
            {name: has_multiple_values_sql(name) for name in HEADERS_SCHEMA}
        ),
        ",",
    )
    conflicts = materialize(
        versions.withColumn("id_as_read", read_integer(HEADER_KEY))
        .groupBy("delivery_date", "id_as_read")
        .agg(
            count("*").alias("versions"),
            F.sum("count").alias("feed_rows"),
            differing_cols.alias("differing_columns"),
        )
        .filter("versions > 1 AND id_as_read IS NOT NULL")
        .withColumnRenamed("id_as_read", HEADER_KEY)
    )
    stored = stored_ids(stored_headers, conflicts).withColumn("stored", lit(True))
    return conflicts.join(stored, HEADER_KEY, "left").selectExpr(
        *conflicts.columns, "stored IS TRUE AS already_stored"
    )


def arrival_delays(feed: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Return the distribution of days between sale and first delivery for transactions that aren't stored.

    The cumulative percentage window sees one row per distinct delay, so its size is bounded by the date range.
    """
    first_arrivals = materialize(
        parse_valid_lines(feed)
        .groupBy(HEADER_KEY)
        .agg(expr("min(struct(delivery_date, sold_at IS NULL, sold_at)) AS first"))
        .selectExpr(
            HEADER_KEY,
            "datediff(first.delivery_date, CAST(first.sold_at AS DATE)) AS delay_days",
        )
        .filter("delay_days IS NOT NULL")
    )
    counts = (
        filter_new_transactions(first_arrivals, stored_headers)
        .groupBy("delay_days")
        .agg(count("*").alias("transaction_count"))
    )
    running_total = "sum(transaction_count) OVER (ORDER BY delay_days)"
    return counts.selectExpr(
        "*",
        f"100 * {running_total} / sum(transaction_count) OVER () AS cumulative_percent",
    )


def find_unloaded_transactions(feed: DataFrame, stored_headers: DataFrame) -> DataFrame:
    """Return one row per feed transaction that has a parseable id and is missing from the warehouse.

    The amount (the maximum, if rows conflict) and ``broken`` (whether any of its rows is invalid) come from its last
    delivery. Unless it is ``still_sent`` in the latest delivery, no future load will pick it up.
    """
    transactions = materialize(
        read_lines(feed)
        .groupBy(HEADER_KEY, "delivery_date")
        .agg(
            F.max("total_amount").alias("total_amount"),
            expr("count(fault) > 0 AS broken"),
        )
        .groupBy(HEADER_KEY)
        .agg(
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
            count("*").alias("deliveries"),
            *(
                max_by(name, "delivery_date").alias(name)
                for name in ("total_amount", "broken")
            ),
        )
    )
    unloaded = filter_not_null(transactions, HEADER_KEY).join(
        stored_ids(stored_headers, transactions), HEADER_KEY, "left_anti"
    )
    return unloaded.withColumn(
        "still_sent", col("last_delivery") == feed.agg(F.max("delivery_date")).scalar()
    )


def _unpivot_columns(
    feed: DataFrame, id_cols: list[str], value_cols: Schema
) -> DataFrame:
    return feed.unpivot(id_cols, list(value_cols), "column_name", "raw_value")


def _with_validity_flags(unpivoted: DataFrame) -> DataFrame:
    """Flag whether each ``raw_value`` is ``missing`` or can't be parsed as its column's type (``unreadable``)."""

    def has_type(dtype: str) -> Column:
        return col("column_name").isin(
            [name for name in TYPED_FEED_SCHEMA if TYPED_FEED_SCHEMA[name] == dtype]
        )

    has_parse_error = (
        when(is_missing("raw_value"), False)
        .when(has_type("bigint"), isnull(read_integer("raw_value")))
        .when(has_type("double"), isnull(read_amount("raw_value")))
        .otherwise(isnull(read_iso_date("raw_value")))
    )
    return unpivoted.withColumns(
        {"missing": is_missing("raw_value"), "unreadable": has_parse_error}
    )
