"""Transaction amount jobs: distributions, outliers and correlation with item count."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import anomalies, bootstrap
from tillflow.operators import amounts, basket_sizes, trimming
from tillflow.sources.tables import stored_details, stored_headers


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction amounts with twenty equal-width bins."""
    return amounts.histogram(stored_headers(spark, data_dir))


def amount_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for amounts: exact quartiles, whiskers and outlier count."""
    return amounts.box_plot_stats(stored_headers(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount falls outside the global IQR fences."""
    return amounts.find_outliers(stored_headers(spark, data_dir))


def store_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount falls outside their store's IQR fences."""
    return amounts.find_store_outliers(stored_headers(spark, data_dir))


def trimmed_store_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's typical amount range after iteratively removing outliers until none remain."""
    return trimming.trim_store_amounts(stored_headers(spark, data_dir))


def store_mean_amount_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's mean amount with a 95% bootstrap confidence interval, for comparing stores."""
    return bootstrap.bootstrap_mean_intervals(stored_headers(spark, data_dir))


def items_vs_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's item count and total amount for a scatter plot."""
    transactions = basket_sizes.with_item_count(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )
    return transactions.select("transaction_id", "item_count", "total_amount")


def items_amount_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between item count and amount."""
    return basket_sizes.correlation(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def amount_by_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amounts by basket size so they can be plotted at any data volume."""
    return basket_sizes.amounts_by_item_count(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def items_amount_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 transactions per store for the scatter plot."""
    return basket_sizes.sample_per_store(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def amount_on_items_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of transaction amount on item count for each store."""
    return basket_sizes.fit_store_regressions(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by how anomalous their amount, items and hour are for their store, with the reason."""
    return anomalies.rank_anomalies(
        stored_headers(spark, data_dir), stored_details(spark, data_dir)
    )
