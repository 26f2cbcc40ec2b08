"""Recommend the products that each customer is most likely to buy for the first time.

The model is a set of association rules a -> b, whose confidence is the share of baskets with a that also contain b.
Each of a customer's purchases adds its rules' confidences to the scores of their consequents. Overall popularity
adds a small prior, which dominates for customers with little history.

Customers are never cross-joined with products. A product that no rule suggests can rank only on popularity, so
scoring the rule-based candidates plus enough of the most popular products gives the exact top k.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc, expr, lit, row_number

from tillflow.execution import materialize, get_parallelism
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.ordering import running_totals
from tillflow.operators.pairs import Baskets, count_product_pairs
from tillflow.operators.records import (
    filter_valid_dates,
    filter_not_null,
    union_by_name,
)

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
# Weight of the popularity prior, as an equivalent number of line items from an average customer.
_PRIOR_LINES = 6


def extract_purchases(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per ``basket`` and product for purchases with a known customer and date, excluding return lines."""
    line_items = (
        filter_not_null(details, "product_id")
        .filter("quantity > 0")
        .select("transaction_id", "product_id")
        .distinct()
    )
    purchases = line_items.join(
        filter_valid_dates(headers, "customer_id"), "transaction_id"
    )
    return purchases.selectExpr(
        "transaction_id AS basket", "customer_id", "product_id", "sale_day"
    )


def split_train_test(
    purchases: DataFrame, test_days: int = 28
) -> tuple[DataFrame, DataFrame]:
    """Split ``extract_purchases`` output into a training set and a test set of the last ``test_days`` days."""
    purchases = materialize(purchases)
    last_day = lit(purchases.agg(F.max("sale_day")).first()[0]).cast("date")
    is_recent = datediff(last_day, "sale_day") < test_days
    return purchases.filter(~is_recent), purchases.filter(is_recent)


def recommend(
    purchases: DataFrame,
    top_k: int = 10,
    min_baskets: int = 3,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Return the ``top_k`` products that each customer in ``purchases`` hasn't bought yet, with scores.

    A rule applies if its products co-occur in at least ``min_baskets`` baskets and it reaches ``min_confidence``.
    """
    purchase_counts = materialize(
        purchases.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(count("*").alias("times"))
    )
    # Partition by customer while each has at most one row per product, to avoid shuffling the far larger candidate set.
    history = purchase_counts.repartition(
        get_parallelism(purchases.sparkSession), "customer_id"
    )
    popularity = Lookup.of(_rank_by_popularity(purchases))
    rule_candidates = join_lookup(
        history,
        _mine_association_rules(purchases, min_baskets, min_confidence),
        "product_id",
    ).selectExpr(
        "customer_id", "suggested AS product_id", "times * confidence AS votes"
    )
    ranks_needed = expr(f"explode(sequence(1, count + {top_k})) AS popularity_rank")
    candidate_ranks = (
        history.groupBy("customer_id").count().select("customer_id", ranks_needed)
    )
    popular_candidates = join_lookup(
        candidate_ranks, popularity, "popularity_rank"
    ).select(*_CUSTOMER_PRODUCT_KEY)
    candidates = (
        union_by_name(rule_candidates, popular_candidates, history)
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            expr("coalesce(sum(votes), 0) AS votes"), expr("count(times) > 0 AS owned")
        )
        .filter("NOT owned")
    )
    score_sql = f"votes + {_PRIOR_LINES} * line_share AS score"
    scores = join_lookup(candidates, popularity, "product_id").selectExpr(
        *_CUSTOMER_PRODUCT_KEY, score_sql
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    ranked = scores.select(
        "customer_id", rank.alias("product_rank"), "product_id", "score"
    )
    return ranked.filter(f"product_rank <= {top_k}")


def hit_rates(
    recommendations: DataFrame, test_purchases: DataFrame, max_k: int = 10
) -> DataFrame:
    """Compute the hit rate at k for each ``list_length`` up to ``max_k``: among customers with both recommendations
    and test purchases, the number and percentage who bought one of their top k products.
    """
    actuals = (
        test_purchases.select("customer_id", "product_id")
        .distinct()
        .withColumn("hit", lit(True))
    )
    return (
        recommendations.join(
            actuals.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        .join(actuals, ["customer_id", "product_id"], "left")
        .groupBy("customer_id")
        .agg(expr("min(product_rank) FILTER (WHERE hit) AS first_hit"))
        .selectExpr("first_hit", f"explode(sequence(1, {max_k})) AS list_length")
        .groupBy("list_length")
        .agg(
            count("*").alias("active_customers"),
            expr("count_if(first_hit <= list_length) AS hit_customers"),
        )
        .selectExpr("*", "100 * hit_customers / active_customers AS hit_percent")
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    product_counts = purchases.groupBy("product_id").agg(
        count("*").alias("lines"), lit(1).alias("products")
    )
    return running_totals(
        product_counts, [], [desc("lines"), "product_id"], ["products", "lines"]
    ).selectExpr(
        "product_id",
        "products_before + 1 AS popularity_rank",
        "lines / lines_total AS line_share",
    )


def _mine_association_rules(
    purchases: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Mine pairwise association rules. Confidences are multiples of 2**-20, so they sum exactly in any order."""
    both_directions_sql = (
        "stack(2, product_a, product_b, baskets_a, product_b, product_a, baskets_b)"
    )
    return (
        count_product_pairs(
            Baskets.of(purchases.withColumnRenamed("basket", "transaction_id")),
            min_baskets,
        )
        .selectExpr(
            "basket_count", f"{both_directions_sql} AS (product_id, suggested, baskets)"
        )
        .selectExpr(
            "product_id",
            "suggested",
            f"floor(basket_count / baskets * {2**20}) / {2**20} AS confidence",
        )
        .filter(f"confidence >= {min_confidence}")
    )
