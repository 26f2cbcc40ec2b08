"""Sales aggregations by store and by store name.

Reports aggregate headers by store first, then join the names to that small result. Duplicate rows in the
store list count the store's sales again, and names are matched exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, explode, expr, zeroifnull

from tillflow.functions.money import (
    money_mean,
    money_sum,
    percent_label,
    percent_of_total,
)
from tillflow.functions.values import finite_or_null, matching_labels
from tillflow.joins import Lookup, join_null_safe
from tillflow.operators.records import filter_not_null


def store_totals(headers: DataFrame) -> DataFrame:
    """Return ``transaction_count``, ``amount_count`` and ``total_amount`` per store id, including null."""
    return headers.groupBy("store_id").agg(
        count("*").alias("transaction_count"),
        count(finite_or_null("total_amount")).alias("amount_count"),
        money_sum("total_amount").alias("total_amount"),
    )


def with_store_name(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store names with a null-safe left join: one row per match, and a null name for unlisted stores."""
    store_names = stores.selectExpr("store_id AS listed_id", "store_name")
    return totals.join(store_names, expr("store_id <=> listed_id"), "left").drop(
        "listed_id"
    )


def join_store_names(headers: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store names with a null-safe left join to individual headers, which may be skewed by store."""
    return join_null_safe(headers, Lookup.of_written(stores), "store_id", "left")


def sales_by_store(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the sales total and name for each non-null store id, sorted by sales descending."""
    return sort_by_sales_desc(
        with_store_name(
            filter_not_null(totals, "store_id").select("store_id", "total_amount"),
            stores,
        )
    )


def sort_by_sales_desc(named_totals: DataFrame) -> DataFrame:
    """Sort store totals by sales descending, breaking ties by store id and name."""
    return named_totals.orderBy(desc("total_amount"), "store_id", "store_name")


def mean_total_by_name(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the number of listed stores with sales and their mean total for each store name."""
    return (
        filter_not_null(with_store_name(totals, stores), "store_id", "store_name")
        .groupBy("store_name")
        .agg(
            count("*").alias("store_rows"),
            money_mean("total_amount").alias("mean_total"),
        )
    )


def sales_by_name(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum sales by store name, combining stores that share a name and excluding null names."""
    named_totals = filter_not_null(with_store_name(totals, stores), "store_name")
    return named_totals.groupBy("store_name").agg(
        money_sum("total_amount").alias("total_amount")
    )


def observed_sales_by_name(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum sales by store name, excluding names with no valid amounts."""
    return sales_by_name(totals.filter("amount_count > 0"), stores)


def share_by_name(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each name's sales, percentage of all named stores' sales and percentage label, sorted by name."""
    sales = sales_by_name(totals, stores)
    return (
        sales.withColumn("named_sales", sales.agg(money_sum("total_amount")).scalar())
        .select(
            "store_name",
            "total_amount",
            percent_of_total("total_amount", "named_sales").alias("share_percent"),
        )
        .withColumn("share_label", percent_label("share_percent"))
        .orderBy("store_name")
    )


def audit_store_list(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per store id and data quality issue in the store list, with the affected sales."""
    listed_stores = filter_not_null(stores, "store_id")
    shared_names = (
        listed_stores.filter("store_name != ''")
        .groupBy("store_name")
        .agg(expr("min(store_id) != max(store_id) AS shared"))
    )
    listing_stats = (
        listed_stores.join(shared_names, "store_name", "left")
        .groupBy("store_id")
        .agg(
            count("*").alias("list_rows"),
            expr("any(coalesce(store_name, '') = '') AS nameless"),
            expr("any(shared) AS shared"),
        )
    )
    audit_rules = {
        "unlisted": "list_rows IS NULL",
        "no_sales": "transaction_count IS NULL",
        "repeated_id": "list_rows > 1",
        "no_name": "nameless",
        "shared_name": "shared",
    }
    return listing_stats.join(
        filter_not_null(totals, "store_id"), "store_id", "full"
    ).select(
        "store_id",
        explode(matching_labels(audit_rules)).alias("finding"),
        zeroifnull("transaction_count").alias("transaction_count"),
        zeroifnull("total_amount").alias("total_amount"),
    )
