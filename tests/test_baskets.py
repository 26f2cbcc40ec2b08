"""Tests for product pairs, frequent itemsets and connected components on large baskets and long chains."""

from collections import Counter
from itertools import combinations
from math import comb
from random import Random

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df
from tillflow.operators import baskets
from tillflow.operators.components import connected_components
from tillflow.operators.pairs import Baskets, count_product_pairs

BASKET_ITEM_SCHEMA = {"transaction_id": "bigint", "product_id": "bigint"}


@pytest.fixture(scope="module")
def contents():
    rng = Random(0)
    return [
        sorted(rng.sample(range(-5, 55), rng.choice([1, 2, 3, 5, 9, 9, 20, 45])))
        for _ in range(40)
    ]


@pytest.fixture(scope="module")
def members(spark, contents):
    rows = [
        (transaction_id, product_id)
        for transaction_id, products in enumerate(contents)
        for product_id in products
    ]
    return create_df(spark, rows, BASKET_ITEM_SCHEMA)


@pytest.mark.parametrize(
    "min_baskets, short_basket", [(1, 4), (3, 4), (3, 19), (10, 2), (3, 100)]
)
def test_pair_counts_are_independent_of_basket_size_threshold(
    members, contents, min_baskets, short_basket
):
    counts = Counter(
        pair for products in contents for pair in combinations(products, 2)
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    with_duplicates_df = members.union(members.filter("product_id < 0"))
    pairs_df = count_product_pairs(
        Baskets.of(with_duplicates_df, short_basket),
        min_baskets,
        tile_size=short_basket,
    )
    assert_same_rows(
        pairs_df.select("product_a", "product_b", "basket_count"), expected
    )


def test_frequent_itemsets_match_brute_force(members, contents):
    counts = Counter(
        itemset
        for products in contents
        for size in (2, 3, 4)
        for itemset in combinations(products, size)
    )
    expected = [
        (",".join(map(str, ids)), len(ids), n, n / len(contents))
        for ids, n in counts.items()
        if n >= 5
    ]
    assert {row[1] for row in expected} == {2, 3, 4}
    assert_same_rows(baskets.frequent_sets(members), expected)


def test_frequent_itemsets_are_exact_with_popular_bundle_and_full_catalog_basket(spark):
    # Enumerating the subsets of every copy of the bundle would produce over half a billion itemsets.
    bundle, num_copies = range(30), 20_000
    bundles_df = spark.range(num_copies).selectExpr(
        "id", f"explode(array_append(sequence(0L, {bundle[-1]}), 100 + id))"
    )
    details_df = bundles_df.union(spark.range(5000).selectExpr("-1", "id")).toDF(
        "transaction_id", "product_id"
    )
    itemset_counts_df = (
        baskets.frequent_sets(details_df).groupBy("set_size", "basket_count").count()
    )
    assert_same_rows(
        itemset_counts_df,
        [(size, num_copies + 1, comb(len(bundle), size)) for size in (2, 3, 4)],
    )


def test_full_catalog_baskets_are_counted_without_enumerating_all_pairs(spark):
    # Enumerating all pairs in the two full-catalog baskets would produce ten billion rows.
    products_df = spark.range(100_000)
    details_df = products_df.selectExpr(
        "explode(array(-1L, -2L, id DIV 2)) AS transaction_id", "id AS product_id"
    )
    pairs_df = baskets.product_pairs(details_df).selectExpr(
        "product_a % 2", "product_b - product_a", "basket_count"
    )
    assert Counter(pairs_df.collect()) == {(0, 1, 3): 50_000}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [(node, node + 1) for node in range(500)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(110)] + [
        (2**63 - 1, -(2**63))
    ]
    components_df = connected_components(
        create_df(spark, edges, {"one": "bigint", "other": "bigint"})
    )
    assert_same_rows(components_df, brute_force.components(edges))
