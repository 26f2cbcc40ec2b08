"""Transactions and sales over time. Headers without a valid date are excluded.

Valid dates fall in the years 1678 to 2261, so a table with one row per day stays below 214,000 rows
regardless of the number of headers. Windows over days and the calendar broadcast rely on that bound.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    count_distinct,
    datediff,
    expr,
    lead,
    rank,
    row_number,
    struct,
    try_divide,
    when,
)

from tillflow.execution import materialize
from tillflow.functions.dates import midnight_of, month_of
from tillflow.functions.money import money_sum, percent_of_total
from tillflow.functions.values import finite_or_null
from tillflow.operators.records import filter_valid_dates, union_by_name

_TREND_DAYS = 7


def transactions_per_day(headers: DataFrame) -> DataFrame:
    """Count headers per day, ordered by date. Days without headers are omitted."""
    counts = (
        filter_valid_dates(headers)
        .groupBy("sale_day")
        .agg(count("*").alias("transaction_count"))
    )
    return counts.select(
        midnight_of("sale_day").alias("day_start"), "transaction_count"
    ).orderBy("day_start")


def weekday_hour_counts(headers: DataFrame) -> DataFrame:
    """Count headers per weekday (Monday is 0) and hour for all 168 combinations, including empty ones."""
    sales = filter_valid_dates(headers).selectExpr(
        "weekday(sale_day) AS weekday_no", "hour(sold_at) AS hour_no", "sold_at"
    )
    week_hours = headers.sparkSession.range(7 * 24, numPartitions=1)
    grid = week_hours.selectExpr(
        "int(id DIV 24) AS weekday_no", "int(id % 24) AS hour_no"
    )
    return (
        union_by_name(sales, grid)
        .groupBy("weekday_no", "hour_no")
        .agg(count("sold_at").alias("transaction_count"))
    )


def date_hour_matrix(headers: DataFrame) -> DataFrame:
    """Pivot transaction counts into one row per day with sales and one column per hour, ``h00`` to ``h23``."""
    sale_hours = filter_valid_dates(headers).selectExpr(
        "sale_day", "hour(sold_at) AS hour_no"
    )
    return sale_hours.groupBy("sale_day").agg(
        *(expr(f"count_if(hour_no = {hour}) AS h{hour:02}") for hour in range(24))
    )


def daily_trend(headers: DataFrame) -> DataFrame:
    """Return daily transaction counts and sales, gaps zero-filled, with a seven-day moving average and running total."""
    date_window = Window.orderBy("sale_day")
    rolling_window = date_window.rowsBetween(1 - _TREND_DAYS, 0)
    daily_totals = (
        filter_valid_dates(headers)
        .groupBy("sale_day")
        .agg(
            count("*").alias("transaction_count"),
            money_sum("total_amount").alias("total_amount"),
        )
        .withColumn(
            "days_to_next", datediff(lead("sale_day").over(date_window), "sale_day")
        )
    )
    gap_filled = daily_totals.selectExpr(
        "*", "explode(sequence(0, coalesce(days_to_next, 1) - 1)) AS later"
    ).selectExpr(
        "date_add(sale_day, later) AS sale_day",
        "IF(later = 0, transaction_count, 0) AS transaction_count",
        "IF(later = 0, total_amount, 0) AS total_amount",
    )
    return gap_filled.select(
        "*",
        when(
            count("*").over(rolling_window) == _TREND_DAYS,
            avg("total_amount").over(rolling_window),
        ).alias("mean_7_days"),
        F.sum("total_amount").over(date_window).alias("running_total"),
    )


def silent_days(headers: DataFrame) -> DataFrame:
    """Find the gaps between each store's sale dates, and count the days in each gap on which other stores had sales."""
    store_days = materialize(
        filter_valid_dates(headers, "store_id")
        .select("store_id", "sale_day")
        .distinct()
    )
    calendar = store_days.select("sale_day").distinct()
    numbered_days = calendar.withColumn(
        "active_day_no", row_number().over(Window.orderBy("sale_day"))
    )
    next_active_day = lead(struct("sale_day", "active_day_no")).over(
        Window.partitionBy("store_id").orderBy("sale_day")
    )
    return (
        store_days.join(broadcast(numbered_days), "sale_day")
        .withColumn("reopening", next_active_day)
        .selectExpr(
            "store_id",
            "date_add(sale_day, 1) AS first_day",
            "date_sub(reopening.sale_day, 1) AS last_day",
            "datediff(reopening.sale_day, sale_day) - 1 AS day_count",
            "reopening.active_day_no - active_day_no - 1 AS chain_active_days",
        )
        .filter("day_count > 0")
    )


def with_sale_month(headers: DataFrame, *required_cols: str) -> DataFrame:
    """Keep headers with a valid date, a store and no nulls in ``required_cols``, and add ``sale_month``."""
    return filter_valid_dates(headers, "store_id", *required_cols).withColumn(
        "sale_month", month_of("sale_day")
    )


def grouping_level() -> Column:
    """Label each row's aggregation level in a cube over non-null ``store_id`` and ``sale_month``."""
    return expr("""CASE WHEN store_id IS NULL AND sale_month IS NULL THEN 'all'
                WHEN store_id IS NULL THEN 'month'
                WHEN sale_month IS NULL THEN 'store'
                ELSE 'store_month' END AS total_level""")


def store_month_totals(headers: DataFrame) -> DataFrame:
    """Aggregate transactions, sales and exact distinct customers by store and month, by store, by month and overall."""
    totals = (
        with_sale_month(headers)
        .groupBy("store_id", "sale_month", "customer_id")
        .agg(
            count("*").alias("transaction_count"),
            count(finite_or_null("total_amount")).alias("amount_count"),
            money_sum("total_amount").alias("total_amount"),
        )
        .cube("store_id", "sale_month")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("amount_count").alias("amount_count"),
            money_sum("total_amount").alias("total_amount"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )
    mean_amount = try_divide("total_amount", "amount_count").alias("mean_amount")
    return totals.select(
        grouping_level(),
        "store_id",
        "sale_month",
        "transaction_count",
        "total_amount",
        mean_amount,
        "customer_count",
    )


def store_monthly_share(headers: DataFrame) -> DataFrame:
    """Return each store's monthly sales, its share and rank in that month, and its previous month's sales."""
    month_window = Window.partitionBy("sale_month")
    month_index = expr("year(sale_month) * 12 + month(sale_month)")
    previous_month_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        with_sale_month(headers)
        .groupBy("store_id", "sale_month")
        .agg(money_sum("total_amount").alias("total_amount"))
        .withColumn("month_total", F.sum("total_amount").over(month_window))
        .select(
            "store_id",
            "sale_month",
            "total_amount",
            percent_of_total("total_amount", "month_total").alias("share_percent"),
            rank()
            .over(month_window.orderBy(F.round("total_amount", 2).desc()))
            .alias("sales_rank"),
            F.max("total_amount").over(previous_month_window).alias("previous_total"),
        )
    )
