"""Validate the models against brute-force references, injected patterns and held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from random import Random

import numpy as np
import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    run_sql,
    new_session_with_conf,
)
from tillflow.models import anomalies, bootstrap, forecast, recommendations, segments
from tillflow.plans import customers, distributions, sales
from tillflow.plans.plain_sql import prepend_required_views
from tillflow.schemas import DETAILS_SCHEMA, HEADERS_SCHEMA
from tillflow.sources import tables

MODEL_JOBS = [
    distributions.store_mean_amount_interval,
    distributions.unusual_transactions,
    customers.customer_segments,
    customers.product_recommendations,
    sales.store_transactions_forecast,
]


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_edge_case_results_are_independent_of_row_order_and_query_plan(
    spark, odd_dir, tmp_path, job
):
    tables.save(
        tables.stored_headers(spark, odd_dir).repartition(3),
        str(tmp_path),
        "stored_transactions",
    )
    tables.save(
        tables.stored_details(spark, odd_dir).repartition(3),
        str(tmp_path),
        "stored_details",
    )
    baseline_rows = job(spark, odd_dir).drop("total_amount").collect()
    assert baseline_rows and all(
        np.isfinite(value)
        for row in baseline_rows
        for value in row
        if isinstance(value, float)
    )
    for conf in (NO_BROADCAST_CONF, {"spark.sql.adaptive.enabled": "false"}):
        rerun_df = job(new_session_with_conf(spark, conf), str(tmp_path))
        assert Counter(baseline_rows) == Counter(
            rerun_df.drop("total_amount").collect()
        )


@pytest.mark.parametrize("chunk_rows", [20_000, 25])
def test_confidence_intervals_match_naive_bootstrap(spark, chunk_rows):
    rng = np.random.default_rng(1)
    amounts_by_store = {
        1: rng.lognormal(5, 1.2, 30).round(2),
        2: rng.lognormal(5, 1.2, 5000).round(2),
        3: np.array([0.0] * 39 + [1000.0]),
        -4: np.full(50, 0.1),
        5: np.arange(29.0),
    }
    rows = [
        (store, amount)
        for store, amounts in amounts_by_store.items()
        for amount in amounts.tolist()
    ]
    headers_df = create_df(
        spark,
        [(key, store, None, None, amount) for key, (store, amount) in enumerate(rows)],
        HEADERS_SCHEMA,
    )
    intervals = {
        row.store_id: row
        for row in bootstrap.bootstrap_mean_intervals(
            headers_df, chunk_rows=chunk_rows
        ).collect()
    }

    assert intervals.keys() == {1, 2, 3, -4} and intervals[-4][1:] == (
        50,
        0.1,
        0.1,
        0.1,
    )
    for store in (1, 2, 3):
        amounts = amounts_by_store[store]
        means = [rng.choice(amounts, len(amounts)).mean() for _ in range(10_000)]
        lower_min, lower_max, upper_min, upper_max = np.quantile(
            means, [0.005, 0.06, 0.94, 0.995]
        )
        assert intervals[store][1:3] == (len(amounts), pytest.approx(amounts.mean()))
        assert (
            lower_min <= intervals[store].lower_bound <= lower_max
            and upper_min <= intervals[store].upper_bound <= upper_max
        )


def test_large_purchase_and_refund_widen_interval_at_every_sample_size(spark):
    rows = [
        (size, amount)
        for size in (2_048, 2_049, 50_000)
        for amount in [1e6, -1e6] + [0.0] * (size - 2)
    ]
    headers_df = create_df(
        spark,
        [(key, store, None, None, amount) for key, (store, amount) in enumerate(rows)],
        HEADERS_SCHEMA,
    )
    intervals = bootstrap.bootstrap_mean_intervals(headers_df).collect()
    assert len(intervals) == 3
    for row in intervals:
        # Both resample counts are Poisson(1). The 0.94 and 0.995 quantiles of their difference are 2 and 4.
        assert -4 <= round(row.lower_bound * row.amount_count / 1e6, 6) <= -2
        assert 2 <= round(row.upper_bound * row.amount_count / 1e6, 6) <= 4


def test_segmentation_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="settle"):
        customers.customer_segments(spark, sample_dir)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segmentation_cost_is_close_to_best_reference_kmeans_run(
    spark, sample_dir, tmp_path
):
    segments_df = customers.customer_segments(spark, sample_dir, str(tmp_path))
    rows = segments_df.collect()
    profiles_sql = """SELECT customer_id, count(*), avg(amount) FROM read_headers
                  WHERE amount > 0 AND customer_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in rows],
        run_sql(sample_dir, prepend_required_views(profiles_sql))[1],
    )

    log_features = np.log([row[1:3] for row in rows])
    labels = np.array([row.segment for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances = squared_distances(
        points, [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98

    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[assignments == segment].mean(axis=0)
                for segment in np.unique(assignments)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    assert distances[np.arange(len(labels)), labels].sum() <= 1.05 * min(costs)

    assert_same_rows(
        segments.SegmentModel.load(spark, str(tmp_path)).assign(
            segments_df.drop("segment")
        ),
        rows,
    )


@pytest.mark.parametrize(
    "amounts, segments_used",
    [
        ([5.0] * 9, 1),
        ([5.0, 6.0, 6.0], 2),
        ([1e6 + step / 100 for step in range(120)] + [0.01], 5),
    ],
)
def test_all_segments_are_used_given_enough_distinct_profiles(
    spark, amounts, segments_used
):
    headers_df = create_df(
        spark,
        [(key, 1, key, None, amount) for key, amount in enumerate(amounts)],
        HEADERS_SCHEMA,
    )
    profiles_df = segments.customer_profiles(headers_df)
    assert (
        segments.fit_segments(profiles_df)
        .assign(profiles_df)
        .select("segment")
        .distinct()
        .count()
        == segments_used
    )


def test_customer_with_overflowing_total_gets_separate_segment(spark):
    purchases = [(1, 1.7e308), (1, 1.7e308), (2, 5.0), (3, 5.0)]
    headers_df = create_df(
        spark,
        [
            (key, 1, customer, None, amount)
            for key, (customer, amount) in enumerate(purchases)
        ],
        HEADERS_SCHEMA,
    )
    profiles_df = segments.customer_profiles(headers_df)
    segment_by_customer = dict(
        segments.fit_segments(profiles_df)
        .assign(profiles_df)
        .select("customer_id", "segment")
        .collect()
    )
    assert segment_by_customer[1] != segment_by_customer[2] == segment_by_customer[3]


def test_forecast_outperforms_trailing_mean_baseline(spark, large_dir):
    rows = sales.store_transactions_forecast(spark, large_dir).collect()
    daily_counts_sql = """SELECT store_id, sale_day, count(*) FROM read_headers
                 WHERE store_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL"""
    counts = {
        (store, day): count
        for store, day, count in run_sql(
            large_dir, prepend_required_views(daily_counts_sql)
        )[1]
    }
    last_day = max(day for _, day in counts)
    days = [last_day - timedelta(offset) for offset in range(56)]
    expected = [
        (
            store,
            day,
            counts.get((store, day), 0),
            sum(counts.get((store, prior_day), 0) for prior_day in days[28:]) / 28,
        )
        for store in {store for store, day in counts if day < days[27]}
        for day in days[:28]
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert (
        predicted.min() >= 0
        and ((predicted - actual) ** 2).sum() < 0.9 * ((baseline - actual) ** 2).sum()
    )


def test_forecast_has_no_data_leakage_from_forecast_period(spark, sample_dir):
    counts_df = forecast.daily_counts(tables.stored_headers(spark, sample_dir))
    first_day = date(2024, 10, 1)
    history_only_forecast_df = forecast.forecast(
        counts_df.filter(counts_df.sale_day < first_day), first_day
    )
    assert_same_rows(forecast.forecast(counts_df, first_day), history_only_forecast_df)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_are_unseen_complete_and_outperform_popularity_baseline(
    spark, test_data, scale
):
    data_dir = str(test_data / scale)
    purchases_sql = """SELECT customer_id, product_id, max(sale_day) OVER () - sale_day < 28
                   FROM read_headers JOIN stored_details USING (transaction_id)
                   WHERE customer_id IS NOT NULL AND sale_day IS NOT NULL AND product_id IS NOT NULL AND quantity > 0"""
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer, product, is_holdout in run_sql(
        data_dir, prepend_required_views(purchases_sql)
    )[1]:
        (holdout_products if is_holdout else train_products)[customer].add(product)
    for row in sorted(customers.product_recommendations(spark, data_dir).collect()):
        recs_by_customer[row.customer_id].append(row)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recs_by_customer.keys() == train_products.keys()
    num_active_customers = len(train_products.keys() & holdout_products.keys())
    hits = 0
    baseline_hits = 0
    for customer, rows in recs_by_customer.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) & buyer_counts.keys() - train_products[customer]) == 10
        hits += not holdout_products[customer].isdisjoint(products)
        baseline_hits += not holdout_products[customer].isdisjoint(
            islice(
                (p for p in popular_products if p not in train_products[customer]), 10
            )
        )
    assert hits > 1.2 * baseline_hits
    assert max(customers.recommendation_hit_rates(spark, data_dir).collect())[:3] == (
        10,
        num_active_customers,
        hits,
    )


def test_recommends_all_unseen_products_when_few_remain(spark):
    rows = [(product, 1, product) for product in range(40)] + [
        (100 + product, 2, product) for product in range(3, 40)
    ]
    purchases_df = create_df(
        spark, rows, dict.fromkeys(["basket", "customer_id", "product_id"], "bigint")
    )
    assert_same_rows(
        recommendations.recommend(purchases_df).drop("score"),
        [(2, 1, 0), (2, 2, 1), (2, 3, 2)],
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    # Store 1 has low prices and daytime hours, store 2 high prices and night hours, so anomalies are store-specific.
    rng, transactions = Random(0), []
    for store, hours, price, basket_sizes in [
        (1, range(9, 18), 10, range(1, 16)),
        (2, range(1, 6), 400, range(1, 200)),
    ]:
        for _ in range(3000):
            item_count = rng.choice(basket_sizes)
            transactions.append(
                (
                    store,
                    rng.choice(hours),
                    item_count,
                    round(item_count * price * rng.uniform(0.8, 1.2), 2),
                )
            )
    injected_anomalies = [
        ((1, 3, 5, 50.0), "hour"),
        ((1, 12, 5, 2000.0), "amount"),
        ((2, 3, 5, -2000.0), "amount"),
    ]
    injected_anomalies += [
        ((1, 12, 150, 60_000.0), "items"),
        ((1, 12, 1, 150_000.0), "amount"),
    ]
    transactions = list(
        enumerate([transaction for transaction, _ in injected_anomalies] + transactions)
    )
    headers = [
        (key, store, None, f"2024-05-06 {hour:02}:15", amount)
        for key, (store, hour, _, amount) in transactions
    ]
    details = [
        (key, key, 1, None, item_count, None, None)
        for key, (_, _, item_count, _) in transactions
    ]

    ranked_rows = anomalies.rank_anomalies(
        create_df(spark, headers, HEADERS_SCHEMA),
        create_df(spark, details, DETAILS_SCHEMA),
    ).collect()
    assert sorted(row.unusual_rank for row in ranked_rows) == list(
        range(1, len(transactions) + 1)
    )
    top_reasons = {
        row.transaction_id: row.main_reason
        for row in ranked_rows
        if row.unusual_rank <= len(injected_anomalies)
    }
    assert top_reasons == {
        key: reason for key, (_, reason) in enumerate(injected_anomalies)
    }
