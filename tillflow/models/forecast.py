"""Forecast each store's daily transaction count.

A forecast is a weekly level times the weekday's share of the week. Store counts are noisier than chain-wide
counts, so each store's level is smoothed over many weeks and then scaled to the chain's recent level. Its
weekday shares are shrunk towards the chain-wide shares, which dominate for stores with few sales.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillflow.execution import materialize
from tillflow.operators.records import filter_valid_dates

# Exponential decay factors: the weight of a week relative to the following week.
_STORE_DECAY = 0.85
_CHAIN_DECAY = 0.5
# Weight of the chain-wide weekday prior, as an equivalent number of store transactions.
_CHAIN_WEIGHT = 500
# A store is treated as closed once its inactivity spans at least this many expected transactions and weeks.
_CLOSED_AFTER_MISSING = 8
_CLOSED_AFTER_WEEKS = 2


def daily_counts(headers: DataFrame) -> DataFrame:
    """Count transactions per store and day as ``sales``. Days without transactions are omitted."""
    return (
        filter_valid_dates(headers, "store_id")
        .groupBy("store_id", "sale_day")
        .agg(count("*").alias("sales"))
    )


def forecast(counts: DataFrame, start_date: date, horizon_days: int = 28) -> DataFrame:
    """Return the ``forecast`` per store and day from ``start_date``, with the store's daily mean over the preceding
    ``horizon_days`` as ``baseline``. Only ``daily_counts`` rows before ``start_date`` are used.
    """
    history = counts.selectExpr(
        "*", f"datediff(DATE '{start_date}', sale_day) - 1 AS age"
    ).filter("age >= 0")
    weekday_sales_sql = ", ".join(
        f"sum(IF(weekday(sale_day) = {weekday}, sales, 0))" for weekday in range(7)
    )
    is_closed_sql = f"silent_weeks >= {_CLOSED_AFTER_WEEKS} AND silent_weeks * level >= {_CLOSED_AFTER_MISSING}"
    store_stats = materialize(
        history.groupBy("store_id")
        .agg(
            expr(f"{_weekly_level(_STORE_DECAY)} AS level"),
            expr(f"{_weekly_level(_CHAIN_DECAY)} AS recent_level"),
            expr("min(age) DIV 7 AS silent_weeks"),
            expr(f"array({weekday_sales_sql}) AS weekday_sales"),
            expr("sum(sales) AS all_sales"),
            expr(
                f"sum(IF(age < {horizon_days}, sales, 0)) / {horizon_days} AS baseline"
            ),
        )
        .selectExpr("*", f"NOT ({is_closed_sql}) AS is_open")
    )
    chain_shares_sql = ", ".join(
        f"(sum(weekday_sales[{weekday}]) + 1) / (sum(all_sales) + 7)"
        for weekday in range(7)
    )
    momentum_sql = "coalesce(try_divide(sum(IF(is_open, recent_level, 0)), sum(IF(is_open, level, 0))), 1)"
    chain_stats = store_stats.selectExpr(
        f"struct(array({chain_shares_sql}) AS shares, {momentum_sql} AS momentum)"
    ).scalar()
    share_sql = f"""(weekday_sales[weekday(sale_day)] + {_CHAIN_WEIGHT} * chain.shares[weekday(sale_day)])
                / (all_sales + {_CHAIN_WEIGHT})"""
    return (
        store_stats.withColumn("chain", chain_stats)
        .selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS day_no")
        .selectExpr("*", f"date_add(DATE '{start_date}', day_no) AS sale_day")
        .selectExpr(
            "*",
            f"IF(is_open, round(level * chain.momentum * {share_sql}, 6), 0) AS forecast",
        )
        .select("store_id", "sale_day", "baseline", "forecast")
    )


def backtest(headers: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast the last ``horizon_days`` days from the earlier history, alongside each day's ``actual_count``."""
    counts = materialize(daily_counts(headers))
    last_day = counts.agg(F.max("sale_day")).first()[0] or date.today()
    return (
        forecast(counts, last_day - timedelta(horizon_days - 1), horizon_days)
        .join(counts, ["store_id", "sale_day"], "left")
        .selectExpr(
            "store_id",
            "sale_day",
            "coalesce(sales, 0) AS actual_count",
            "baseline",
            "forecast",
        )
    )


def _weekly_level(decay: float) -> str:
    """Build SQL for the exponentially weighted mean of a store's weekly sales since its first week, zeros included."""
    total_weight_sql = f"(1 - pow({decay}, max(age) DIV 7 + 1)) / (1 - {decay})"
    return f"sum(sales * pow({decay}, age DIV 7)) / ({total_weight_sql})"
