"""Tests that the approximate jobs stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, run_sql, read_table_rows
from tillflow.operators import basket_sizes, sketches
from tillflow.plans import distributions, estimates
from tillflow.plans.plain_sql import prepend_required_views
from tillflow.sources import tables


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    amounts_by_group = defaultdict(list)
    amounts_sql = "SELECT store_id, amount FROM read_headers WHERE amount IS NOT NULL"
    for store, amount in run_sql(data_dir, prepend_required_views(amounts_sql))[1]:
        amounts_by_group["all", None].append(amount)
        amounts_by_group["store", store].append(amount)
    amounts_by_group.pop(("store", None), None)

    rows = estimates.approx_amount_quartiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, len(amounts)) for group, amounts in amounts_by_group.items()],
    )
    for level, store, count, *quantiles in rows:
        amounts = np.array(amounts_by_group[level, store])
        for probability, quantile in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            assert quantile in amounts
            assert (amounts < quantile).sum() <= (probability + 0.001) * count
            assert (amounts <= quantile).sum() >= (probability - 0.001) * count


def test_distinct_customers_are_within_five_percent(spark, data_dir):
    exact_counts_sql = """SELECT store_id, sale_month, count(*), count(DISTINCT customer_id) FROM read_headers
                      WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND sale_month IS NOT NULL
                      GROUP BY CUBE (store_id, sale_month) HAVING count(*) > 0"""
    exact_counts = {
        row[:3]: row[3]
        for row in run_sql(data_dir, prepend_required_views(exact_counts_sql))[1]
    }
    rows = estimates.approx_distinct_customers(spark, data_dir).collect()
    assert_same_rows([row[1:4] for row in rows], exact_counts)
    assert all(
        row.approx_customers == pytest.approx(exact_counts[row[1:4]], rel=0.05)
        for row in rows
    )


def assert_frequent_products(rows, exact_counts):
    total = exact_counts.total()
    assert {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in rows}
    for product, estimate, total_lines in rows:
        assert total_lines == total and exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_frequent_products(spark, data_dir):
    exact_counts = Counter(
        row[2]
        for row in read_table_rows(data_dir, "stored_details")
        if row[2] is not None
    )
    assert_frequent_products(
        estimates.approx_frequent_products(spark, data_dir).collect(), exact_counts
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    details_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -bigint(sqrt(id % 10007)), id) AS product_id"
    )
    exact_counts = Counter(details_df.toArrow()["product_id"].to_pylist())
    assert_frequent_products(
        sketches.frequent_products(details_df).collect(), exact_counts
    )


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_amount_quartiles,
        estimates.approx_distinct_customers,
        estimates.approx_frequent_products,
    ],
)
def test_sketches_preserve_scan_parallelism(spark, sample_dir, job, capsys):
    job(spark, sample_dir).explain()
    sketches.customer_sketches(tables.stored_headers(spark, sample_dir)).explain()
    assert "Coalesce" not in capsys.readouterr().out


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_ids = {row[0] for row in read_table_rows(data_dir, "stored_transactions")}
    staged_counts = Counter(
        row[0] for row in read_table_rows(data_dir, "staged_transactions")
    )
    rows = estimates.approx_stored_key_filter(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], staged_counts.items())
    candidate_ids = {row.transaction_id for row in rows if row.maybe_stored}
    assert staged_counts.keys() & stored_ids <= candidate_ids
    assert (
        len(candidate_ids - stored_ids)
        <= 0.01 * len(staged_counts.keys() - stored_ids) + 2
    )


def test_stratified_sample_is_uniform_weighted_and_order_independent(spark, data_dir):
    eligible_sql = """SELECT transaction_id, store_id, item_count, amount FROM sized_headers
                  WHERE amount IS NOT NULL AND store_id IS NOT NULL"""
    columns, rows = run_sql(data_dir, prepend_required_views(eligible_sql))
    store_sizes = Counter(row[1] for row in rows)
    sample = distributions.items_amount_sample(spark, data_dir).collect()
    assert {row[:4] for row in sample} <= set(rows)
    assert Counter(row.store_id for row in sample) == {
        store: min(size, 100) for store, size in store_sizes.items()
    }
    assert all(
        row.sample_weight == max(store_sizes[row.store_id] / 100, 1) for row in sample
    )

    headers_df = tables.stored_headers(spark, data_dir)
    details_df = tables.stored_details(spark, data_dir)
    assert_same_rows(
        basket_sizes.sample_per_store(headers_df.repartition(5), details_df), sample
    )
    if sample:
        population = pd.DataFrame(rows, columns=columns)
        is_sampled = population.transaction_id.isin(
            [row.transaction_id for row in sample]
        )
        for column in ("transaction_id", "amount"):
            percentile_ranks = (
                population.groupby("store_id")[column].rank() - 0.5
            ) / population.store_id.map(store_sizes)
            assert (
                abs(percentile_ranks[is_sampled].mean() - 0.5)
                <= 1.2 / len(sample) ** 0.5
            )
