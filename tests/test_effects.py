"""Tests for campaign uplift, revenue decomposition and drift, using synthetic rows and hand-computed results."""

from datetime import date
from math import sqrt

from tests.support import assert_same_rows, create_df
from tillflow.operators.drift import amount_drift
from tillflow.operators.effects import campaign_uplift, revenue_changes
from tillflow.schemas import DETAILS_SCHEMA, RAW_FEED_SCHEMA, HEADERS_SCHEMA


def create_purchase_dfs(spark, line_items: list[tuple]):
    """Return header and detail DataFrames, each with one row per (day, product, campaign, quantity, price)."""
    headers = [(key, 1, None, item[0], None) for key, item in enumerate(line_items)]
    details = [(key, key, *item[1:], None) for key, item in enumerate(line_items)]
    return create_df(spark, headers, HEADERS_SCHEMA), create_df(
        spark, details, DETAILS_SCHEMA
    )


def test_campaign_uplift_uses_other_products_as_control_group(spark):
    line_items = [
        ("2024-03-07", 1, 9, 100, None),
        ("2024-03-08", 1, None, 2, None),
        ("2024-03-09", 2, None, 4, None),
        ("2024-03-10", 1, 7, 5, None),
        ("2024-03-11", 1, None, 1, None),
        ("2024-03-11", 3, 7, 50, None),
        ("2024-03-10", 2, 8, 6, None),
        ("2024-03-12", 1, 7, -1, None),
        ("junk", 1, 7, 9, None),
    ]
    # Campaign 7's control (product 2) grew from 4 to 6 units. Campaign 8 has no control, and 9 has no baseline period.
    expected = [
        (7, 1, 2, 6, 3.0, 2.0),
        (8, 1, 4, 6, None, None),
        (9, 0, 0, 0, None, None),
    ]
    assert_same_rows(campaign_uplift(*create_purchase_dfs(spark, line_items)), expected)


def test_effects_sum_to_revenue_change_even_after_empty_month(spark):
    line_items = [
        ("2024-01-31", 1, None, 2, 20.0),
        ("2024-01-05", 2, None, 1, 7.0),
        ("2024-01-06", 1, None, -1, -10.0),
        ("2024-02-01", 1, None, 3, 36.0),
        ("2024-02-02", 3, None, 1, 4.0),
        ("2024-02-03", None, None, 1, 1.0),
        ("2024-02-04", 2, None, 1, float("nan")),
        ("2024-04-01", 1, None, 1, 12.0),
    ]
    expected = [
        (date(2024, 1, 1), 17.0, 0.0, 0.0, 27.0, 0.0, -10.0),
        (date(2024, 2, 1), 41.0, 10.0, 6.0, 4.0, -7.0, 11.0),
        (date(2024, 4, 1), 12.0, 0.0, 0.0, 12.0, 0.0, 0.0),
    ]
    assert_same_rows(revenue_changes(*create_purchase_dfs(spark, line_items)), expected)


def test_drift_is_flagged_for_amounts_in_cents_but_not_for_matching_distribution(spark):
    def make_feed_row(day: int, key: int, amount: object) -> tuple:
        return (
            str(key),
            "1",
            "",
            "",
            str(amount),
            "1",
            str(key),
            "",
            "",
            "",
            "",
            "",
            date(2024, 5, day),
        )

    stored_df = create_df(
        spark,
        [(key, 1, None, None, float(1 + key % 4)) for key in range(8)],
        HEADERS_SCHEMA,
    )
    rows = [
        *(make_feed_row(1, 10 + amount, amount) for amount in (1, 2, 3, 4)),
        *(make_feed_row(2, 20 + amount, 100 * amount) for amount in (1, 2, 3, 4)),
        *(
            make_feed_row(3, *args)
            for args in [(30, 1), (30, 4), (31, ""), (11, 1), (0, 1)]
        ),
        make_feed_row(4, 31, 2),
        make_feed_row(5, 50, "12,50"),
    ]
    threshold_n4 = 1.358 * sqrt(1 / 4 + 1 / 8)
    threshold_n1 = 1.358 * sqrt(1 + 1 / 8)
    empty_stats = 0, None, None, None
    daily_stats = [
        (4, 0.0, threshold_n4, False),
        (4, 1.0, threshold_n4, True),
        (1, 0.75, threshold_n1, False),
        empty_stats,
        empty_stats,
    ]
    expected = [
        (date(2024, 5, day), *row) for day, row in enumerate(daily_stats, start=1)
    ]
    feed_df = create_df(spark, rows, RAW_FEED_SCHEMA)
    assert_same_rows(amount_drift(feed_df, stored_df), expected)
    assert_same_rows(
        amount_drift(feed_df, stored_df.limit(0)).select(
            "distance", "threshold", "drifted"
        ),
        [[None] * 3] * 5,
    )
