"""Tests for reports: hand-calculated results, row order and query plans."""

import re
from datetime import date, datetime, timedelta
from random import Random

import pytest

from tests import odd_tables
from tests.support import assert_same_rows, run_sql, write_tables
from tillflow.operators import delta
from tillflow.plans import assortment, distributions, integrity, raw_data, sales
from tillflow.plans.plain_sql import build_job_sql
from tillflow.sources import tables


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        stored_transactions=[
            (1, 1, 10, "2024-03-30 00:00:00", 300.0),
            (2, 2, None, "2024-03-31 02:30:00", 100.0),
            (3, 3, 11, "3/31/2024 14:07", 400.0),
            (4, 9, 12, None, 50.0),
            (5, None, 13, "2024-04-02 09:00:00", 70.0),
            (6, 4, 14, "2024-04-02 09:30:00", None),
        ],
        stores=[
            (1, "Öster"),
            (2, "harbour"),
            (3, "harbour"),
            (4, "West"),
            (5, "North"),
        ],
    )


@pytest.mark.parametrize(
    "job, rows",
    [
        (
            sales.sales_by_store,
            [
                (3, 400.0, "harbour"),
                (1, 300.0, "Öster"),
                (2, 100.0, "harbour"),
                (9, 50.0, None),
                (4, 0.0, "West"),
            ],
        ),
        (
            sales.sales_by_store_id,
            [(1, 1, 300.0), (2, 1, 100.0), (3, 1, 400.0), (4, 1, 0.0), (9, 1, 50.0)],
        ),
        (
            sales.sales_by_store_name,
            [("West", 0.0), ("harbour", 500.0), ("Öster", 300.0)],
        ),
        (
            sales.sales_share_by_store,
            [
                ("West", 0.0, 0.0, "0.0%"),
                ("harbour", 500.0, 62.5, "62.5%"),
                ("Öster", 300.0, 37.5, "37.5%"),
            ],
        ),
        (
            sales.transactions_per_day,
            [
                (datetime(2024, 3, 30), 1),
                (datetime(2024, 3, 31), 2),
                (datetime(2024, 4, 2), 2),
            ],
        ),
        (
            distributions.amount_spread,
            [(5, 50.0, 70.0, 100.0, 300.0, 400.0, 50.0, 400.0, 0)],
        ),
    ],
)
def test_report_returns_expected_rows_in_order(spark, shop, job, rows):
    assert job(spark, shop).collect() == rows


def test_mean_and_total_charts_differ_for_duplicate_names_and_null_amounts(spark, shop):
    expected_means = [("harbour", 2, 250.0), ("Öster", 1, 300.0), ("West", 1, 0.0)]
    assert_same_rows(sales.mean_store_total_by_name(spark, shop), expected_means)
    assert_same_rows(
        sales.sales_by_name_observed(spark, shop),
        [("harbour", 500.0), ("Öster", 300.0)],
    )


def test_sales_shares_are_null_when_total_is_zero(spark, tmp_path):
    headers = [
        (1, 1, None, None, 0.1),
        (2, 1, None, None, 0.2),
        (3, 2, None, None, -0.3),
    ]
    data_dir = write_tables(
        tmp_path, stored_transactions=headers, stores=[(1, "a"), (2, "b")]
    )
    assert sales.sales_share_by_store(spark, data_dir).collect() == [
        ("a", 0.3, None, None),
        ("b", -0.3, None, None),
    ]


@pytest.mark.parametrize("deliveries", [63, 130])
def test_detects_changes_across_many_deliveries(spark, tmp_path, deliveries):
    data_dir = write_tables(
        tmp_path, transaction_feed=odd_tables.generate_feed(Random(4), deliveries)
    )
    assert_same_rows(
        raw_data.delivery_changes(spark, data_dir),
        run_sql(data_dir, build_job_sql("delivery_changes"))[1],
    )


@pytest.mark.parametrize("withdrawn", [1, 5, 9, 10])
def test_withdrawals_exclude_transactions_that_age_out_of_feed(
    spark, tmp_path, withdrawn
):
    # Ten transactions per day, with IDs prefixed by the day of May. May 2 ages out, except for one resent row.
    delivery_dates = [date(2024, 5, 7) + timedelta(offset) for offset in range(2)]
    deliveries = zip(
        delivery_dates,
        [[10, *range(20, 50)], [10, 20, *range(30, 40), *range(40 + withdrawn, 60)]],
    )
    feed_rows = [
        (f"{key}", "1", "", f"2024-05-0{key // 10}", "5", "1", f"{key}", *[""] * 5, day)
        for day, keys in deliveries
        for key in keys
    ]
    withdrawn_df = raw_data.withdrawn_transactions(
        spark, write_tables(tmp_path, transaction_feed=feed_rows)
    )
    assert_same_rows(
        withdrawn_df,
        [(key, date(2024, 5, 4), *delivery_dates) for key in range(40, 40 + withdrawn)],
    )


def test_refunds_are_validated_against_latest_prior_customer_purchase(spark, tmp_path):
    # Customer ID, day of May, quantity, unit price. Refunds also list the expected purchase index and finding.
    lines = [
        (1, 1, 1, 10.0),
        (1, 3, 2, 8.0),
        (1, 3, -1, 8.0, 1, "matched"),
        (1, 9, -1, 10.0, 1, "overpaid"),
        (2, 9, -1, 10.0, None, "no_purchase"),
        (2, 10, 1, 10.0),
        (2, 11, -50, 10.0, 5, "over_quantity"),
        (None, 11, -1, 10.0, None, "untraceable"),
        (3, 1, 1, None),
        (3, 2, -1, 10.0, 8, "unpriced"),
    ]
    data_dir = write_tables(
        tmp_path,
        stored_transactions=[
            (key, 1, line[0], f"2024-05-{line[1]:02}", None)
            for key, line in enumerate(lines)
        ],
        stored_details=[
            (key, key, 5, None, line[2], None, line[3])
            for key, line in enumerate(lines)
        ],
        refund_lines=[
            (2, 99, 1, 1, "5/20/2024", 5, -1, -8.0, 8.0),
            (3, 99, 1, 1, "5/20/2024", 5, 1, 8.0, 8.0),
        ],
    )
    matches_df = integrity.refund_matches(spark, data_dir)
    expected = [
        (key, False, *line[4:]) for key, line in enumerate(lines) if line[4:]
    ] + [(2, True, 1, "over_quantity")]
    assert_same_rows(
        matches_df.select(
            "transaction_detail_id", "in_ledger", "purchase_detail_id", "finding"
        ),
        expected,
    )
    assert matches_df.filter("finding = 'overpaid'").select(
        "paid_price", "days_kept"
    ).collect() == [(8.0, 6)]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_store_report_uses_column_pruning_and_partial_aggregation(spark, shop, capsys):
    plan = get_query_plan(sales.sales_by_store(spark, shop), capsys)
    assert "ReadSchema: struct<store_id:bigint,total_amount:double>" in plan
    assert "PushedFilters: [IsNotNull(store_id)]" in plan and "partial_sum" in plan


def test_stored_id_lookup_prunes_columns_and_pushes_down_batch_key_range(
    spark, shop, capsys
):
    stored_df = tables.stored_headers(spark, shop)
    plan = get_query_plan(
        delta.stored_ids(stored_df, spark.range(2, 5).toDF("transaction_id")), capsys
    )
    assert "ReadSchema: struct<transaction_id:bigint>" in plan
    assert (
        "GreaterThanOrEqual(transaction_id,2), LessThanOrEqual(transaction_id,4)"
        in plan
    )


def test_salted_join_prunes_unused_columns(spark_at_scale, shop, capsys):
    plan = get_query_plan(integrity.check_foreign_key(spark_at_scale, shop), capsys)
    assert (
        "salt" in plan
        and "total_price" in plan
        and "quantity" not in plan
        and "store_id" not in plan
    )


def test_dates_are_parsed_once_despite_null_date_filter(spark, shop, capsys):
    plan = get_query_plan(sales.transactions_per_day(spark, shop), capsys)
    assert len(re.findall(r"try_cast\(", plan)) == 1


def test_cast_types_codegen_stays_below_jit_method_size_limit(spark, shop, capsys):
    # The JVM interprets larger methods instead of JIT-compiling them, making casting about three times slower.
    raw_data.cast_types(spark, shop).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "job", [assortment.top_products_per_store, distributions.items_amount_sample]
)
def test_top_n_per_store_applies_partial_limit_before_shuffle(
    spark, sample_dir, capsys, job
):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, sample_dir), capsys)
    )
