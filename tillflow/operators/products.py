"""Sales by product and by campaign, and price history. All totals are net of refunds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, expr, lag, lit, row_number

from tillflow.functions.money import money_mean, money_sum, percent_of_total
from tillflow.functions.values import finite_or_null
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.ordering import running_totals
from tillflow.operators.records import filter_valid_dates, filter_not_null


def top_products_per_store(
    headers: DataFrame, details: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's ``top_n`` products by revenue, with their units and transaction count."""
    per_transaction = (
        filter_not_null(details, "product_id")
        .groupBy("transaction_id", "product_id")
        .agg(*_revenue_and_units())
    )
    per_store = (
        per_transaction.join(
            filter_not_null(headers, "store_id").select("transaction_id", "store_id"),
            "transaction_id",
        )
        .groupBy("store_id", "product_id")
        .agg(
            *_revenue_and_units("revenue", "units"),
            count("*").alias("transaction_count"),
        )
    )
    rank = (
        row_number()
        .over(Window.partitionBy("store_id").orderBy(*_revenue_sort_order()))
        .alias("product_rank")
    )
    ranked = per_store.select(
        "store_id", rank, "product_id", "revenue", "units", "transaction_count"
    )
    return ranked.filter(f"product_rank <= {top_n}")


def product_shares(details: DataFrame) -> DataFrame:
    """Rank all products by revenue, with each product's share and cumulative share of the total."""
    products = (
        filter_not_null(details, "product_id")
        .groupBy("product_id")
        .agg(*_revenue_and_units())
    )
    return running_totals(
        products.withColumn("products", lit(1)),
        [],
        _revenue_sort_order(),
        ["products", "revenue"],
    ).select(
        "product_id",
        expr("products_before + 1 AS product_rank"),
        "revenue",
        "units",
        percent_of_total("revenue", "revenue_total").alias("share_percent"),
        percent_of_total("revenue_before + revenue", "revenue_total").alias(
            "cumulative_percent"
        ),
    )


def campaign_results(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return each campaign's sales, first and last sale day, and total discount against normal prices.

    A product's normal price is its mean price outside campaigns. Lines are pre-aggregated by campaign
    and product before joining to that price, so a best-seller doesn't skew the join.
    """
    lines = details.withColumn("price", finite_or_null("price_at_purchase"))
    campaign_lines = filter_not_null(lines, "campaign_id")
    normal_prices = (
        lines.filter("campaign_id IS NULL")
        .groupBy("product_id")
        .agg(money_mean("price").alias("normal"))
    )
    sales = (
        campaign_lines.groupBy("campaign_id", "product_id")
        .agg(
            count("*").alias("line_count"),
            *_revenue_and_units(),
            expr("sum(quantity) FILTER (WHERE price IS NOT NULL) AS priced_units"),
            money_sum("quantity * price").alias("paid"),
        )
        .join(normal_prices, "product_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            *_revenue_and_units("revenue", "units"),
            money_sum("priced_units * normal - paid").alias("discount_total"),
        )
    )
    transaction_stats = (
        filter_not_null(campaign_lines, "transaction_id")
        .select("campaign_id", "transaction_id")
        .distinct()
        .join(_sale_days(headers), "transaction_id", "left")
        .groupBy("campaign_id")
        .agg(
            count("*").alias("purchases"),
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
        )
    )
    return sales.join(transaction_stats, "campaign_id", "left").selectExpr(
        "campaign_id",
        "line_count",
        "coalesce(purchases, 0) AS transaction_count",
        "units",
        "revenue",
        "discount_total",
        "first_day",
        "last_day",
    )


def price_history(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per product and period in which its normal price was unchanged.

    The daily price is the mode over non-campaign lines, with ties broken by the highest price. Days without
    sales don't end a period. The window functions run over one row per product and day.
    """
    lines = details.filter("campaign_id IS NULL").withColumn(
        "price", finite_or_null("price_at_purchase")
    )
    daily_prices = (
        with_sale_day(filter_not_null(lines, "product_id", "price"), headers)
        .groupBy("product_id", "sale_day", "price")
        .agg(count("*").alias("line_count"))
        .groupBy("product_id", "sale_day")
        .agg(expr("max(struct(line_count, price)).price AS unit_price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("sale_day")
    return (
        daily_prices.withColumn("price_before", lag("unit_price").over(product_window))
        .withColumn(
            "period_no",
            F.sum(expr("IF(unit_price != price_before, 1, 0)")).over(product_window),
        )
        .groupBy("product_id", "period_no")
        .agg(
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
            F.min("unit_price").alias("unit_price"),
            expr("int(count(*)) AS day_count"),
        )
        .drop("period_no")
    )


def with_sale_day(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``sale_day``, dropping details without a dated header. Details may be heavily skewed by transaction."""
    return join_lookup(
        details,
        Lookup.of_at_most(_sale_days(headers), headers.count()),
        "transaction_id",
    )


def _revenue_and_units(
    revenue_column: str = "total_price", quantity_column: str = "quantity"
) -> list[Column]:
    return [
        money_sum(revenue_column).alias("revenue"),
        expr(f"coalesce(sum({quantity_column}), 0) AS units"),
    ]


def _revenue_sort_order() -> list[Column]:
    return [F.round("revenue", 2).desc(), asc("product_id")]


def _sale_days(headers: DataFrame) -> DataFrame:
    return filter_valid_dates(headers).select("transaction_id", "sale_day")
