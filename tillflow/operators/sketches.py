"""Approximate aggregations using bounded-size sketches, for when the exact jobs are too expensive.

Each scan task builds its own sketches. They are merged in two stages, first within a bucket of partitions and then
across buckets, so that no single task has to merge every task's sketches.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from tillflow.operators.activity import with_sale_month, grouping_level
from tillflow.operators.records import filter_not_null, filter_valid_amounts

_QUANTILES = {"q1": 0.25, "median_amount": 0.5, "q3": 0.75, "p99": 0.99}
# A frequent-items sketch that tracks m products has a count error of at most 3.5 / m of all lines.
_FREQUENT_ITEMS_ERROR = 3.5
# A KLL sketch of size k has a normalized rank error below 3 / k, with 99% confidence.
_KLL_ERROR = 3
_NUM_BUCKETS = 1024


def amount_quantiles(headers: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate the quartiles and 99th percentile of amounts per store and overall, in one scan.

    Each estimate is one of the group's amounts, with normalized rank error within ``rank_error`` with high probability.
    """
    sketch_size = math.ceil(_KLL_ERROR / rank_error)
    ranks = lit(list(_QUANTILES.values()))
    return (
        filter_valid_amounts(headers)
        .select("store_id", "total_amount", _partition_bucket())
        .groupBy("store_id", "lane")
        .agg(
            count("*").alias("amount_count"),
            kll_sketch_agg_double("total_amount", sketch_size).alias("sketch"),
        )
        .rollup("store_id")
        .agg(
            expr("IF(grouping(store_id) = 1, 'all', 'store') AS total_level"),
            F.sum("amount_count").alias("amount_count"),
            kll_sketch_get_quantile_double(
                kll_merge_agg_double("sketch", sketch_size), ranks
            ).alias("figures"),
        )
        .filter("total_level = 'all' OR store_id IS NOT NULL")
        .selectExpr(
            "total_level",
            "store_id",
            "amount_count",
            *(f"figures[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )


def customer_sketches(headers: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of customers per store and month; 14 bits give 16 KB and about 0.8% error."""
    return (
        with_sale_month(headers, "customer_id")
        .select("*", _partition_bucket())
        .groupBy("store_id", "sale_month", "lane")
        .agg(
            count("*").alias("transaction_count"),
            hll_sketch_agg("customer_id", precision_bits).alias("customers"),
        )
        .groupBy("store_id", "sale_month")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            hll_union_agg("customers").alias("customers"),
        )
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and overall, using only the sketches."""
    return (
        sketches.cube("store_id", "sale_month")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select(
            grouping_level(),
            "store_id",
            "sale_month",
            "transaction_count",
            "approx_customers",
        )
    )


def frequent_products(
    details: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find the products on at least ``min_share`` of all lines, using one frequent-items sketch per task.

    Counts are off by at most ``max_error`` of all lines. No product that reaches ``min_share`` is missed, and none
    below ``min_share - 2 * max_error`` is reported.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    max_frequent_items = math.ceil(1 / (min_share - 2 * max_error))
    return (
        filter_not_null(details, "product_id")
        .select("product_id", _partition_bucket())
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"),
            count("*").alias("lines"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(
            f"approx_top_k_estimate(sketch, {max_frequent_items}) AS top", "total_lines"
        )
        .selectExpr("inline(top) AS (product_id, approx_lines)", "total_lines")
        .filter(f"approx_lines >= {min_share - max_error}D * total_lines")
    )


def _partition_bucket() -> Column:
    return (spark_partition_id() % _NUM_BUCKETS).alias("lane")
