"""Product analytics jobs: sales, pricing, campaigns and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import baskets, effects, products
from tillflow.sources.tables import stored_details, stored_headers


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten products by revenue."""
    return products.top_products_per_store(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def product_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with individual and cumulative revenue shares."""
    return products.product_shares(stored_details(spark, data_dir))


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each campaign's sales, date range and discount relative to regular prices."""
    return products.campaign_results(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's sales uplift over the preceding days, using all other products as the control."""
    return effects.campaign_uplift(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def revenue_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price, product entry and exit, and refund effects."""
    return effects.revenue_changes(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's regular price history from the prices paid."""
    return products.price_history(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together at least three times, with confidence and lift."""
    return baskets.product_pairs(stored_details(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two to four products with at least five baskets and 0.1% support."""
    return baskets.frequent_sets(stored_details(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the graph of strong co-purchase links."""
    return baskets.product_groups(stored_details(spark, data_dir))
