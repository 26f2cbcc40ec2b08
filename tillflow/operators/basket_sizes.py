"""Analyze the relationship between basket size and transaction amount."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number, xxhash64

from tillflow.execution import materialize
from tillflow.functions.money import money_sum
from tillflow.operators.quantiles import quantile, ranked_values, with_rank_stats
from tillflow.operators.records import filter_valid_amounts


def item_counts(details: DataFrame) -> DataFrame:
    """Return each transaction's ``item_count``: the sum of its quantities, not its number of lines."""
    return details.groupBy("transaction_id").agg(
        expr("coalesce(sum(quantity), 0) AS item_count")
    )


def with_item_count(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Add ``item_count`` to the headers, dropping those without details."""
    return headers.join(item_counts(details), "transaction_id")


def correlation(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row with the transaction count and the Pearson and Spearman correlations of item count and amount."""
    observations = materialize(
        with_item_count(filter_valid_amounts(headers), details).select(
            "item_count", "total_amount"
        )
    )
    ranked = with_rank_stats(
        observations, {"items": "item_count", "amount": "total_amount"}
    ).selectExpr(
        "item_count",
        "total_amount",
        "items.below + (items.tied + 1) / 2 AS item_rank",
        "amount.below + (amount.tied + 1) / 2 AS amount_rank",
    )
    return ranked.selectExpr(
        "count(*) AS transaction_count",
        f"{_pearson('item_count', 'total_amount')} AS pearson",
        f"{_pearson('item_rank', 'amount_rank')} AS spearman",
    )


def amounts_by_item_count(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return the transaction count and the mean, exact median, minimum and maximum amount per item count."""
    ranked = ranked_values(
        with_item_count(filter_valid_amounts(headers), details),
        ["item_count"],
        "total_amount",
    )
    return ranked.groupBy("item_count").agg(
        F.sum("copies").alias("transaction_count"),
        (money_sum("value * copies") / F.sum("copies")).alias("mean_amount"),
        quantile(0.5).alias("median_amount"),
        F.min("value").alias("min_amount"),
        F.max("value").alias("max_amount"),
    )


def fit_store_regressions(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Fit a least-squares regression of amount on item count per store; the fit is null if item count is constant."""
    item_count_varies = "min(item_count) < max(item_count)"
    return (
        with_item_count(filter_valid_amounts(headers, "store_id"), details)
        .groupBy("store_id")
        .agg(
            count("*").alias("transaction_count"),
            expr(
                f"IF({item_count_varies}, regr_slope(total_amount, item_count), NULL) AS slope"
            ),
            expr(
                f"IF({item_count_varies}, regr_intercept(total_amount, item_count), NULL) AS intercept"
            ),
            expr(f"pow({_pearson('item_count', 'total_amount')}, 2) AS r_squared"),
        )
    )


def sample_per_store(
    headers: DataFrame, details: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` transactions per store, with inverse-probability weights.

    Transactions with the smallest id hashes are selected, so the sample doesn't depend on row order.
    Spark keeps only each task's top ``sample_size`` rows per store before the shuffle.
    """
    columns = ["transaction_id", "store_id", "item_count", "total_amount"]
    eligible = materialize(
        with_item_count(filter_valid_amounts(headers, "store_id"), details).select(
            *columns
        )
    )
    sample_window = Window.partitionBy("store_id").orderBy(
        xxhash64(lit(seed), "transaction_id"), "transaction_id"
    )
    sampled = eligible.withColumn("draw_no", row_number().over(sample_window)).filter(
        f"draw_no <= {sample_size}"
    )
    weights = eligible.groupBy("store_id").agg(
        expr(f"count(*) / least(count(*), {sample_size}) AS sample_weight")
    )
    return sampled.join(weights, "store_id").select(*columns, "sample_weight")


def _pearson(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation. It is null for a constant column, where ``corr`` would divide by zero."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {coefficient}, NULL)"
