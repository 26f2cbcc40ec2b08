"""Tests for reports and checks against hand-calculated results on a small synthetic retail dataset."""

from datetime import date

import pytest

from tests.support import assert_same_rows, write_tables
from tillflow.plans.catalog import all_jobs

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB = {day: date(2024, 2, day) for day in range(1, 8)}


def make_feed_row(
    txn_id: str, txn_date: str, amount: str, detail_id: str, delivery_day: int
) -> tuple:
    return (
        txn_id,
        "1",
        "",
        txn_date,
        amount,
        detail_id,
        txn_id,
        "100",
        "",
        "1",
        "5",
        "5",
        FEB[delivery_day],
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        stored_transactions=[
            (1, 1, 10, "2024-01-30 10:00:00", 20.0),
            (2, 1, 10, "2024-02-02 10:00:00", 30.0),
            (3, 2, 11, "1/31/2024", 20.0),
            (4, 1, 12, "2024-02-05 09:00:00", -10.0),
            (5, 2, None, "2024-02-01", None),
            (6, None, 11, "junk", 7.0),
        ],
        stored_details=[
            (11, 1, 100, None, 2, 20.0, 10.0),
            (21, 2, 100, None, 1, 12.0, 12.0),
            (22, 2, 100, None, 1, 10.0, 10.0),
            (23, 2, 100, 7, 1, 8.5, 8.0),
            (31, 3, 200, 7, 4, None, 5.0),
            (41, 4, 100, None, -1, -10.0, 10.0),
            (51, 5, None, None, None, 1.0, 1.0),
            (91, 9, 300, 7, 0, 0.0, 3.0),
            (92, 9, None, None, 1, 1.004, 1.0),
            (93, 9, None, None, 1, 1.006, 1.0),
        ],
        stores=[(1, "A"), (1, ""), (3, "A"), (4, "a"), (None, "a")],
        staged_transactions=[
            (1, 1, 10, "2024-01-30T10:00:00.5", 20.0),
            (2, 1, None, "2024-02-02 10:00:00", 31.0),
            (2, 1, None, "2024-02-02 10:00:00", 31.0),
            (7, 1, None, None, 1.0),
            (7, 1, None, None, 2.0),
            (8, 1, None, None, 2.0),
        ],
        staged_details=[
            (*keys, 100, None, 1, 5.0, 5.0)
            for keys in [(11, 8), (None, 1), (None, 1), (81, 8)]
        ],
        transaction_feed=[
            make_feed_row("7", "2024-02-04", "300", "71", 6),
            make_feed_row("7.0", "2024/02/04", "300.0", "72", 6),
            make_feed_row("1", "2024-01-30", "20", "11", 6),
            make_feed_row("9", "2024-02-06", "12,50", "94", 6),
            make_feed_row("8", "2024-02-08", "5", "81", 7),
            make_feed_row("10", "NA", "5", "101", 7),
        ],
    )


EXPECTED = {
    # Product 100 has a baseline price of (10 + 12 + 10 + 10) / 4. The other products are only sold in the campaign.
    "campaign_results": [(7, 3, 3, 5, 8.5, 2.5, JAN_31, FEB[2])],
    "product_price_history": [
        (100, JAN_30, JAN_30, 10.0, 1),
        (100, FEB[2], FEB[2], 12.0, 1),
        (100, FEB[5], FEB[5], 10.0, 1),
    ],
    "product_sales_share": [
        (100, 1, 40.5, 4, 100.0, 100.0),
        (200, 2, 0.0, 4, 0.0, 100.0),
        (300, 3, 0.0, 0, 0.0, 100.0),
    ],
    # Ranking above zero, one or two of the three customers gives a score of 1, 2 or 4 respectively.
    "customer_value": [
        (10, 3, 2, 50.0, 2, 4, 4),
        (11, 5, 1, 20.0, 1, 1, 2),
        (12, 0, 1, -10.0, 4, 1, 1),
    ],
    "cohort_retention": [
        (JANUARY, 0, 2, 2, 100.0),
        (JANUARY, 1, 2, 1, 50.0),
        (FEBRUARY, 0, 1, 1, 100.0),
    ],
    "daily_sales_trend": [
        (JAN_30, 1, 20.0, None, 20.0),
        (JAN_31, 1, 20.0, None, 40.0),
        (FEB[1], 1, 0.0, None, 40.0),
        (FEB[2], 1, 30.0, None, 70.0),
        (FEB[3], 0, 0.0, None, 70.0),
        (FEB[4], 0, 0.0, None, 70.0),
        (FEB[5], 1, -10.0, 60 / 7, 60.0),
    ],
    "store_month_totals": [
        ("store_month", 1, JANUARY, 1, 20.0, 20.0, 1),
        ("store_month", 1, FEBRUARY, 2, 20.0, 10.0, 2),
        ("store_month", 2, JANUARY, 1, 20.0, 20.0, 1),
        ("store_month", 2, FEBRUARY, 1, 0.0, None, 0),
        ("store", 1, None, 3, 40.0, 40 / 3, 2),
        ("store", 2, None, 2, 20.0, 20.0, 1),
        ("month", None, JANUARY, 2, 40.0, 20.0, 2),
        ("month", None, FEBRUARY, 3, 20.0, 10.0, 2),
        ("all", None, None, 5, 60.0, 15.0, 3),
    ],
    "store_monthly_share": [
        (1, JANUARY, 20.0, 50.0, 1, None),
        (2, JANUARY, 20.0, 50.0, 1, None),
        (1, FEBRUARY, 20.0, 100.0, 1, 20.0),
        (2, FEBRUARY, 0.0, 0.0, 2, 20.0),
    ],
    "store_silent_days": [(1, JAN_31, FEB[1], 2, 2), (1, FEB[3], FEB[4], 2, 0)],
    "store_list_audit": [
        *[
            (1, finding, 3, 40.0)
            for finding in ("repeated_id", "no_name", "shared_name")
        ],
        (2, "unlisted", 2, 20.0),
        (3, "no_sales", 0, 0.0),
        (3, "shared_name", 0, 0.0),
        (4, "no_sales", 0, 0.0),
    ],
    "check_primary_key": [
        ("header", 1, 1, 1, True, False),
        ("header", 2, 2, 1, True, False),
        ("header", 7, 2, 2, False, True),
        ("detail", 11, 1, 1, True, True),
        ("detail", None, 2, 1, False, False),
    ],
    "check_line_prices": [
        (23, 2, "differs", 8.5, 8.0),
        (31, 3, "incomplete", None, 20.0),
        (51, 5, "incomplete", 1.0, None),
        (93, 9, "differs", 1.006, 1.0),
    ],
    "reconcile_totals": [
        (2, "differs", 30.0, 3, 30.5),
        (3, "unpriced_line", 20.0, 1, None),
        (5, "no_amount", None, 1, 1.0),
        (6, "no_details", 7.0, 0, None),
    ],
    "ignored_header_edits": [(2, "customer_id,total_amount", 30.0, 31.0)],
    "header_conflicts": [(FEB[6], 7, 2, 2, "transaction_id,total_amount", False)],
    "arrival_delays": [(-1, 1, 50.0), (2, 1, 100.0)],
    # The points are (2, 20), (3, 30), (4, 20) and (-1, -10), and their ranks (2, 2.5), (3, 4), (4, 2.5) and (1, 1).
    "items_amount_correlation": [(4, 100 / (14 * 900) ** 0.5, 3 / (5 * 4.5) ** 0.5)],
    "amount_on_items_fit": [(1, 3, 10.0, 0.0, 1.0), (2, 1, None, None, None)],
    "unloaded_transactions": [
        (7, FEB[6], FEB[6], 1, 300.0, False, False),
        (9, FEB[6], FEB[6], 1, None, True, False),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, shop, job):
    assert_same_rows(all_jobs()[job](spark, shop), EXPECTED[job])


def test_feed_column_profile(spark, shop):
    profile = {
        row[:2]: row[2:]
        for row in all_jobs()["feed_column_profile"](spark, shop).collect()
    }
    assert len(profile) == 24
    assert profile[FEB[6], "total_amount"] == (4, 0, 1, 4, 5)
    assert profile[FEB[6], "transaction_id"] == (4, 0, 0, 4, 3)
    assert profile[FEB[6], "customer_id"] == (4, 4, 0, 0, None)
    assert profile[FEB[7], "transaction_date"] == (2, 1, 0, 1, 10)
