"""Sales reports by store and time period."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.loads.exports import publish_charts
from tillflow.models import forecast
from tillflow.operators import activity, store_sales
from tillflow.operators.records import union_by_name
from tillflow.plans.workspace import resolve_output_folder
from tillflow.sources.tables import stored_headers, stores

# Chart name -> (label, value) SQL expressions to select from the chart's table.
_CHART_EXPRESSIONS = {
    "per_day": ("string(date(day_start))", "double(transaction_count)"),
    "mean_total": ("store_name", "mean_total"),
    "name_total": ("store_name", "total_amount"),
    "share": ("store_name", "share_percent"),
}


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per store with store names, in descending order of sales."""
    return store_sales.sales_by_store(
        _compute_store_totals(spark, data_dir), stores(spark, data_dir)
    )


def sales_by_store_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts and sales per store, ordered by ID. Does not require the stores table."""
    return (
        _compute_store_totals(spark, data_dir)
        .filter("store_id IS NOT NULL")
        .drop("amount_count")
        .orderBy("store_id")
    )


def sales_by_store_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per store name, ordered by name. Names with no non-null amounts get a total of 0."""
    return store_sales.sales_by_name(
        _compute_store_totals(spark, data_dir), stores(spark, data_dir)
    ).orderBy("store_name")


def mean_store_total_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the per-store totals, grouped by store name."""
    return store_sales.mean_total_by_name(
        _compute_store_totals(spark, data_dir), stores(spark, data_dir)
    )


def sales_by_name_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per store name, for names with at least one non-null amount."""
    return store_sales.observed_sales_by_name(
        _compute_store_totals(spark, data_dir), stores(spark, data_dir)
    )


def sales_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store name's sales, its share of sales across all named stores, and a pie chart label."""
    return store_sales.share_by_name(
        _compute_store_totals(spark, data_dir), stores(spark, data_dir)
    )


def transactions_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored headers joined with their store names."""
    return store_sales.join_store_names(
        stored_headers(spark, data_dir), stores(spark, data_dir)
    )


def sales_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the four sales chart tables and return their data points as ``chart``, ``label`` and ``figure``."""
    charts = publish_charts(spark, data_dir, resolve_output_folder(spark, output))
    chart_dfs = [
        charts[name].selectExpr(
            f"'{name}' AS chart", f"{label_expr} AS label", f"{value_expr} AS figure"
        )
        for name, (label_expr, value_expr) in _CHART_EXPRESSIONS.items()
    ]
    return union_by_name(*chart_dfs)


def transactions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction counts ordered by date, omitting days with no transactions."""
    return activity.transactions_per_day(stored_headers(spark, data_dir))


def activity_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts by day of week and hour, for a heatmap."""
    return activity.weekday_hour_counts(stored_headers(spark, data_dir))


def activity_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts with one row per date and one column per hour, for a heatmap."""
    return activity.date_hour_matrix(stored_headers(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily transaction counts and sales, with a seven-day moving average and a running total."""
    return activity.daily_trend(stored_headers(spark, data_dir))


def store_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, sales and distinct customers by store and month, with subtotals and a grand total."""
    return activity.store_month_totals(stored_headers(spark, data_dir))


def store_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly sales, share and rank."""
    return activity.store_monthly_share(stored_headers(spark, data_dir))


def store_transactions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily transaction counts per store, using the last four weeks as a holdout."""
    return forecast.backtest(stored_headers(spark, data_dir))


def _compute_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_sales.store_totals(stored_headers(spark, data_dir))
