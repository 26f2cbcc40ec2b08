"""Tests for the missing-value, number, date and money column functions. Malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from tests.support import create_df
from tillflow.functions import dates, money, values

NAN, INFINITY = float("nan"), float("inf")


def apply_column_function(spark, function, inputs, data_type="string"):
    df = create_df(spark, [(value,) for value in inputs], {"value": data_type})
    return dict(zip(inputs, (row[0] for row in df.select(function("value")).collect())))


def test_is_missing_requires_exact_marker_match(spark):
    expected = dict.fromkeys([*values.MISSING_MARKERS, None], True) | dict.fromkeys(
        [" ", "NA ", "none", "Null"], False
    )
    assert apply_column_function(spark, values.is_missing, expected) == expected


def test_parses_integers(spark):
    expected = {
        "7": 7,
        " 07 ": 7,
        "+7.00": 7,
        "-0": 0,
        "0" * 40 + "7": 7,
        "9007199254740993.0": 2**53 + 1,
    }
    expected |= {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        [
            str(2**63),
            "1.5",
            "7.",
            ".0",
            "1e3",
            "\t7",
            "7\n",
            "- 7",
            "٧",
            "",
            " ",
            "NA",
            None,
        ]
    )
    assert apply_column_function(spark, values.read_integer, expected) == expected


def test_parses_amounts(spark):
    expected = {
        "12": 12.0,
        "-.5": -0.5,
        "1e3": 1000.0,
        " +1.E-1 ": 0.1,
        "7.": 7.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        ["12,50", "49.9d", "inf", "Infinity", "NaN", "1e999", "0x1p3"]
    )
    expected |= dict.fromkeys([".", "e3", "1\n", "", None])
    assert apply_column_function(spark, values.read_amount, expected) == expected


ISO_DATES = {
    "2024-03-05": datetime(2024, 3, 5),
    "2024/03/05 07:08": datetime(2024, 3, 5, 7, 8),
    "2024.03.05T07:08:09": datetime(2024, 3, 5, 7, 8, 9),
    "20240305T07:08:09.999999999": datetime(2024, 3, 5, 7, 8, 9, 999999),
    "2024-03-05T23:59+14:00": datetime(2024, 3, 5, 23, 59),
    "\N{IDEOGRAPHIC SPACE}2024-03-05 07:08:09.5Z\x85\n": datetime(
        2024, 3, 5, 7, 8, 9, 500000
    ),
    "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
    "2024-02-29": datetime(2024, 2, 29),
    "1678-01-01": datetime(1678, 1, 1),
    "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
}
INVALID_DATES = [
    *[
        "1677-12-31",
        "2262-01-01",
        "2023-02-29",
        "2024-13-01",
        "2024-00-10",
        "2024-3-5",
        "2024-03/05",
        "202403",
        "2024",
    ],
    *[
        "2024-03-05 24:00:00",
        "2024-03-05 07:08:60",
        "2024-03-05  07:08",
        "2024-03-05 07",
        "2024-03-05Z",
        "2024-03-05T",
    ],
    *[
        "2024-03-05 07:08:09.1234567890",
        "2024-03-05 07:08+0100",
        "13/13/2024",
        "0/1/2024",
        "3/4/24",
        "now",
        "",
        None,
    ],
    "junk " * 50_000,
]
SLASHED_DATES = {
    "3/4/2024": datetime(2024, 3, 4),
    "13/4/2024": datetime(2024, 4, 13),
    " 04/13/2024T07:08:09Z ": datetime(2024, 4, 13, 7, 8, 9),
}


def test_parses_feed_dates(spark):
    expected = ISO_DATES | dict.fromkeys([*INVALID_DATES, *SLASHED_DATES])
    assert apply_column_function(spark, dates.read_iso_date, expected) == expected


def test_parses_stored_dates(spark):
    expected = ISO_DATES | SLASHED_DATES | dict.fromkeys(INVALID_DATES)
    assert apply_column_function(spark, dates.read_stored_date, expected) == expected


def test_strip_space_preserves_inner_whitespace_of_any_length(spark):
    long_text = "a" + " " * 500_000 + "b"
    expected = {
        "\t a b\xa0\r\n": "a b",
        "  ": "",
        f" {long_text} ": long_text,
        None: None,
    }
    assert apply_column_function(spark, dates.strip_space, expected) == expected


@pytest.mark.parametrize(
    "function, expected",
    [
        (dates.format_seconds, "2024-03-31 02:30:09"),
        (dates.hour_start_of, datetime(2024, 3, 31, 2)),
        (dates.midnight_of, datetime(2024, 3, 31)),
        (
            dates.wall_clock_seconds,
            (datetime(2024, 3, 31, 2, 30, 9) - datetime(1970, 1, 1)).total_seconds(),
        ),
    ],
)
def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark, function, expected):
    timestamp = datetime(2024, 3, 31, 2, 30, 9, 999999)
    assert apply_column_function(spark, function, [timestamp], "timestamp_ntz") == {
        timestamp: expected
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_of_cents_are_exact_in_any_order(spark, partitions):
    rng = Random(0)
    cents = [rng.randrange(-(10**6), 10**9) for _ in range(5000)]
    df = create_df(
        spark, [(value / 100,) for value in cents], {"amount": "double"}
    ).repartition(partitions)
    assert df.agg(money.money_sum("amount")).first()[0] == float(
        Decimal(sum(cents)) / 100
    )


@pytest.mark.parametrize(
    "amounts, total, mean",
    [
        ([None, NAN, INFINITY, -INFINITY], 0.0, None),
        ([1.5, NAN, INFINITY, -0.5], 1.0, 0.5),
        ([0.00012, 0.00003], 0.00015, 0.000075),
        ([1e307, 3e307], 4e307, 2e307),
    ],
)
def test_money_aggregates_include_extreme_amounts_and_ignore_non_finite_ones(
    spark, amounts, total, mean
):
    df = create_df(spark, [(amount,) for amount in amounts], {"amount": "double"})
    actual = df.agg(money.money_sum("amount"), money.money_mean("amount")).first()
    assert tuple(actual) == pytest.approx((total, mean))


def test_percent_labels_match_python_formatting(spark):
    percentages = [step / 200 for step in range(-4000, 4001)] + [1234.56, 1e-9, -1e-9]
    assert apply_column_function(spark, money.percent_label, percentages, "double") == {
        pct: f"{pct:.1f}%" for pct in percentages
    }
