"""Exact basket co-occurrence counts for product pairs, without expanding a huge basket in a single task.

Small baskets generate their pairs locally, a bounded number per line. Large baskets are handled in three
steps, based on prefix filtering for set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006):

1. Exclude each product's largest few large baskets, fewer than ``min_baskets``. If two products share
   ``min_baskets`` baskets, the smallest cannot be excluded for either, so the pair is still found.
   The very largest baskets are excluded for all their products and generate no pairs at all.
2. Split the rest of each large basket into tiles, so each pair of tiles is one small unit of work.
3. For the candidate pairs, look up the excluded baskets and add them to the count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    row_number,
    sort_array,
)

from tillflow.execution import materialize, get_parallelism
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.records import filter_not_null, union_by_name

MAX_SMALL_BASKET_SIZE = 512
PAIR_KEY = ["product_a", "product_b"]

_MAX_EXCLUDED_BASKETS = 8


@dataclass(frozen=True)
class Baskets:
    """The distinct products of every transaction, materialized for reuse across several passes.

    ``short`` has one row per small basket, with a sorted array of ``products``. The ``long_count`` large baskets
    are never collected into arrays: ``long`` has one row per ``basket`` and ``product_id``.
    """

    short: DataFrame
    long: DataFrame
    long_count: int

    @classmethod
    def of(
        cls, details: DataFrame, max_small_size: int = MAX_SMALL_BASKET_SIZE
    ) -> "Baskets":
        """Build baskets, treating those over ``max_small_size`` lines as large. The threshold never affects results."""
        lines = filter_not_null(details, "transaction_id", "product_id").selectExpr(
            "transaction_id AS basket", "product_id"
        )
        large_ids = Lookup.of(
            lines.groupBy("basket").count().filter(f"count > {max_small_size}")
        )
        small_groups = join_lookup(lines, large_ids, "basket", "left_anti").groupBy(
            "basket"
        )
        small_baskets = small_groups.agg(
            sort_array(collect_set("product_id")).alias("products")
        ).drop("basket")
        large_basket_items = join_lookup(
            lines, large_ids, "basket", "left_semi"
        ).distinct()
        return cls(
            materialize(small_baskets),
            (
                materialize(large_basket_items)
                if large_ids.size
                else large_basket_items.limit(0)
            ),
            large_ids.size,
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.short.count() + self.long_count

    def product_counts(self) -> DataFrame:
        """Return each ``product_id`` with the number of ``baskets`` that contain it."""
        basket_items = union_by_name(
            self.short.select(explode("products").alias("product_id")), self.long
        )
        return basket_items.groupBy("product_id").agg(F.count("*").alias("baskets"))


def count_product_pairs(
    baskets: Baskets, min_baskets: int, tile_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return every pair ``product_a < product_b`` whose ``basket_count`` is at least ``min_baskets``, with each
    product's own basket count as ``baskets_a`` and ``baskets_b``."""
    frequent_products = Lookup.of(
        baskets.product_counts().filter(f"baskets >= {min_baskets}")
    )
    pairs = _small_basket_pairs(baskets.short, frequent_products)
    if baskets.long_count:
        large_basket_items = join_lookup(
            baskets.long, frequent_products, "product_id", "left_semi"
        )
        pairs = _add_large_basket_pairs(
            pairs, large_basket_items, min_baskets, tile_size
        )
    pairs = _sum_pair_counts(pairs).filter(f"basket_count >= {min_baskets}")
    if not frequent_products.is_small:
        pairs = materialize(pairs)
    pairs = join_lookup(
        pairs, frequent_products.renamed("product_a", "baskets_a"), "product_a"
    )
    return join_lookup(
        pairs, frequent_products.renamed("product_b", "baskets_b"), "product_b"
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEY).agg(F.sum("basket_count").alias("basket_count"))


def _small_basket_pairs(
    small_baskets: DataFrame, frequent_products: Lookup
) -> DataFrame:
    """Generate pairs from small baskets, pruning infrequent products when that needs no shuffle."""

    def prune_infrequent(df: DataFrame, column: str) -> DataFrame:
        return (
            join_lookup(
                df, frequent_products.renamed(column, "baskets"), column, "left_semi"
            )
            if frequent_products.is_small
            else df
        )

    exploded = prune_infrequent(
        small_baskets.selectExpr(
            "products", "posexplode(products) AS (place, product_b)"
        ),
        "product_b",
    )
    pairs = exploded.selectExpr(
        "explode(slice(products, 1, place)) AS product_a",
        "product_b",
        "1L AS basket_count",
    )
    return prune_infrequent(pairs, "product_a")


def _add_large_basket_pairs(
    small_basket_pairs: DataFrame,
    basket_items: DataFrame,
    min_baskets: int,
    tile_size: int,
) -> DataFrame:
    """Return partial counts that sum to the exact count for every pair that reaches ``min_baskets``."""
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("basket_size"))
    basket_items = materialize(join_lookup(basket_items, basket_sizes, "basket"))
    excluded_baskets = Lookup.of(
        _largest_baskets(basket_items, min(min_baskets - 1, _MAX_EXCLUDED_BASKETS))
    )
    included_items = join_lookup(
        basket_items, excluded_baskets, "product_id", "left"
    ).filter("array_contains(withheld, basket) IS NOT TRUE")
    candidate_pairs = materialize(
        _sum_pair_counts(
            small_basket_pairs.unionByName(_pairs_by_tile(included_items, tile_size))
        )
    )
    return candidate_pairs.unionByName(
        _excluded_basket_matches(
            candidate_pairs, excluded_baskets, basket_items, min_baskets
        )
    )


def _largest_baskets(basket_items: DataFrame, top_n: int) -> DataFrame:
    size_desc_window = Window.partitionBy("product_id").orderBy(
        desc("basket_size"), "basket"
    )
    largest = basket_items.withColumn(
        "place", row_number().over(size_desc_window)
    ).filter(f"place <= {top_n}")
    return largest.groupBy("product_id").agg(collect_list("basket").alias("withheld"))


def _pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    tiles = (
        basket_items.selectExpr(
            "basket", "product_id", f"ceil(basket_size / {tile_size}) AS tile_count"
        )
        .groupBy("basket", expr("pmod(xxhash64(product_id), tile_count) AS tile"))
        .agg(collect_list("product_id").alias("products"))
    )
    other_tiles = tiles.selectExpr(
        "basket", "tile AS other_tile", "products AS other_products"
    )
    return (
        tiles.selectExpr("*", "explode(sequence(0L, tile)) AS other_tile")
        .join(other_tiles, ["basket", "other_tile"])
        .repartition(
            get_parallelism(basket_items.sparkSession), "basket", "tile", "other_tile"
        )
        .selectExpr(
            "tile = other_tile AS same_tile",
            "other_products",
            "explode(products) AS one",
        )
        .selectExpr("same_tile", "one", "explode(other_products) AS other")
        .filter("NOT same_tile OR one < other")
        .selectExpr(
            "least(one, other) AS product_a",
            "greatest(one, other) AS product_b",
            "1L AS basket_count",
        )
    )


def _excluded_basket_matches(
    candidate_pairs: DataFrame,
    excluded_baskets: Lookup,
    basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return one row per pair and basket that was excluded for one product and also contains the other."""
    lookup_keys_sql = """concat(transform(by_a, basket -> struct(basket, product_b AS product_id)),
                        transform(array_except(by_b, by_a), basket -> struct(basket, product_a AS product_id)))"""
    with_excluded_a = join_lookup(
        candidate_pairs, excluded_baskets.renamed("product_a", "by_a"), "product_a"
    )
    return (
        join_lookup(
            with_excluded_a, excluded_baskets.renamed("product_b", "by_b"), "product_b"
        )
        .filter(f"basket_count + size(array_union(by_a, by_b)) >= {min_baskets}")
        .selectExpr(*PAIR_KEY, f"inline({lookup_keys_sql}) AS (basket, product_id)")
        .join(basket_items, ["basket", "product_id"], "left_semi")
        .selectExpr(*PAIR_KEY, "1L AS basket_count")
    )
