"""Market basket analysis. A basket is the set of distinct products in one transaction."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tillflow.execution import materialize
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.components import connected_components
from tillflow.operators.pairs import PAIR_KEY, Baskets, count_product_pairs


def product_pairs(details: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    baskets = Baskets.of(details)
    return count_product_pairs(baskets, min_baskets).selectExpr(
        *PAIR_KEY,
        "basket_count",
        "basket_count / baskets_a AS confidence_a",
        "basket_count / baskets_b AS confidence_b",
        f"basket_count * {baskets.count()}D / (double(baskets_a) * baskets_b) AS lift",
    )


def product_groups(
    details: DataFrame, min_baskets: int = 3, confidence_denominator: int = 20
) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    Two products have an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``1 / confidence_denominator`` of the more frequent product's baskets. An isolated product forms its own group.
    """
    baskets = Baskets.of(details)
    meets_confidence = (
        f"basket_count * {confidence_denominator} >= greatest(baskets_a, baskets_b)"
    )
    edges = materialize(
        count_product_pairs(baskets, min_baskets)
        .filter(meets_confidence)
        .select(*PAIR_KEY)
    )
    endpoints = edges.selectExpr(
        "explode(array(product_a, product_b)) AS product_id", "1 AS links"
    )
    all_products = baskets.product_counts().selectExpr("product_id", "0 AS links")
    products = endpoints.unionByName(all_products).groupBy("product_id")
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    return (
        products.agg(F.sum("links").alias("link_count"))
        .join(components, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(component, product_id) AS group_id",
            "coalesce(component_size, 1) AS group_size",
            "link_count",
        )
    )


def frequent_sets(
    details: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` products that meet both ``min_baskets`` and ``min_support``.

    Itemsets grow level by level, as in Apriori. Within a basket, only frequent itemsets are extended, and only by
    products that form a frequent pair with every member. This avoids enumerating all subsets of a large basket.
    """
    baskets = Baskets.of(details)
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    pairs = materialize(
        count_product_pairs(baskets, min_count).select(*PAIR_KEY, "basket_count")
    )
    adjacency_lists = pairs.groupBy(col("product_a").alias("product_id")).agg(
        collect_list("product_b").alias("partners")
    )
    pair_lookup = Lookup.of(adjacency_lists)

    itemsets = pairs.selectExpr("array(product_a, product_b) AS chosen", "basket_count")
    candidates = _extend_itemsets(
        _merge_duplicate_candidates(
            _extend_itemsets(_init_itemset_candidates(baskets, pairs), pair_lookup)
        ),
        pair_lookup,
    )
    for _ in range(3, max_size + 1):
        candidates = _extend_itemsets(
            materialize(_merge_duplicate_candidates(candidates)), pair_lookup
        )
        counts = candidates.groupBy("chosen").agg(
            F.sum("basket_count").alias("basket_count")
        )
        level_itemsets = Lookup.of(counts.filter(f"basket_count >= {min_count}"))
        itemsets = itemsets.unionByName(level_itemsets.rows)
        candidates = join_lookup(candidates, level_itemsets, "chosen", "left_semi")
    return itemsets.selectExpr(
        "array_join(CAST(chosen AS ARRAY<STRING>), ',') AS product_ids",
        "size(chosen) AS set_size",
        "basket_count",
        f"try_divide(basket_count, {total_baskets}D) AS support",
    )


def _init_itemset_candidates(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Create one candidate per basket of three or more products, with all products ``eligible`` and ``chosen`` empty.

    Large baskets are first pruned to products that appear in frequent pairs. There are at most
    (mean basket size / minimum support) such products, which bounds the array size.
    """
    basket_products = baskets.short
    if baskets.long_count:
        paired_products = pairs.selectExpr(
            "explode(array(product_a, product_b)) AS product_id"
        ).distinct()
        pruned = join_lookup(
            baskets.long, paired_products, "product_id", "left_semi"
        ).groupBy("basket")
        basket_products = basket_products.unionByName(
            pruned.agg(collect_list("product_id").alias("products")).drop("basket")
        )
    empty_itemset = "CAST(array() AS ARRAY<BIGINT>) AS chosen"
    return basket_products.filter("size(products) > 2").selectExpr(
        empty_itemset, "products AS eligible", "1L AS basket_count"
    )


def _extend_itemsets(candidates: DataFrame, pair_lookup: Lookup) -> DataFrame:
    """Extend ``chosen`` by each ``eligible`` product; only higher ids frequently paired with it remain eligible."""
    exploded = candidates.selectExpr("*", "explode(eligible) AS product_id")
    return join_lookup(exploded, pair_lookup, "product_id", "left").selectExpr(
        "concat(chosen, array(product_id)) AS chosen",
        "array_intersect(eligible, partners) AS eligible",
        "basket_count",
    )


def _merge_duplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Merge identical extendable candidates and sum their basket counts, so each is expanded only once."""
    extendable = candidates.filter("size(eligible) > 0")
    return extendable.groupBy("chosen", "eligible").agg(
        F.sum("basket_count").alias("basket_count")
    )
