"""Tests for order-dependent operators on groups that span multiple partitions."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, run_sql
from tillflow.operators import amounts, ordering, quantiles, table_checks, trimming
from tillflow.plans.plain_sql import build_job_sql
from tillflow.schemas import HEADERS_SCHEMA
from tillflow.sources import tables

ROW_SCHEMA = {"group_no": "bigint", "place": "bigint", "weight": "bigint"}
GROUP_SIZES = {1: 3, 2: 500, 3: 1, 4: 40}


@pytest.fixture(scope="module")
def weights():
    rng = Random(0)
    return {
        group: [rng.randrange(-5, 60) for _ in range(size)]
        for group, size in GROUP_SIZES.items()
    }


@pytest.fixture(scope="module")
def rows(spark, weights):
    return create_df(
        spark,
        [(group, *pair) for group in weights for pair in enumerate(weights[group])],
        ROW_SCHEMA,
    )


def test_running_totals(rows, weights):
    expected = [
        (group, index, running_total - values[index], sum(values))
        for group, values in weights.items()
        for index, running_total in enumerate(accumulate(values))
    ]
    totals_df = ordering.running_totals(rows, ["group_no"], ["place"], ["weight"])
    assert_same_rows(
        totals_df.select("group_no", "place", "weight_before", "weight_total"), expected
    )


def test_with_previous_crosses_partitions_but_not_groups(rows):
    expected = [
        (group, index, index - 1 if index else None)
        for group, size in GROUP_SIZES.items()
        for index in range(size)
    ]
    lagged_df = ordering.with_previous(rows, ["group_no"], ["place"])
    assert_same_rows(lagged_df.select("group_no", "place", "previous.place"), expected)
    rows_with_partition_id = lagged_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.group_no == 2}) > 1


def test_with_last_non_null_forward_fills_across_all_null_partitions(rows):
    sparse_df = rows.selectExpr("*", "IF(place IN (1, 20), place, NULL) AS mark")
    expected = [
        (group, index, max((mark for mark in (1, 20) if mark < index), default=None))
        for group, size in GROUP_SIZES.items()
        for index in range(size)
    ]
    filled_df = ordering.with_last_non_null(sparse_df, ["group_no"], ["place"], "mark")
    assert_same_rows(filled_df.select("group_no", "place", "latest"), expected)


def test_global_row_number_follows_sort_order(rows):
    expected = [
        (*row, position)
        for position, row in enumerate(sorted(rows.collect(), reverse=True), start=1)
    ]
    assert_same_rows(
        ordering.with_global_row_number(
            rows, [rows.group_no.desc(), rows.place.desc()], "position"
        ),
        expected,
    )


def test_quantiles_match_numpy(rows, weights):
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    ranked_df = quantiles.ranked_values(rows, ["group_no"], "weight")
    expected = [
        (group, *np.quantile(values, probabilities).tolist())
        for group, values in weights.items()
    ]
    assert_same_rows(
        ranked_df.groupBy("group_no").agg(*map(quantiles.quantile, probabilities)),
        expected,
    )


def test_each_duplicate_charge_links_to_previous_charge(spark):
    headers_df = create_df(
        spark,
        [(key, 7, 1, "2024-05-06 12:00:00", 9.0) for key in range(300)],
        HEADERS_SCHEMA,
    )
    expected = [(key, key - 1, 7, 1, 9.0, 0) for key in range(1, 300)]
    assert_same_rows(table_checks.find_duplicate_charges(headers_df), expected)


@pytest.mark.parametrize("data, array_amounts", [("odd_dir", 0), ("sample_dir", 150)])
def test_trimming_matches_sql_for_stores_over_array_limit(
    request, spark, data, array_amounts
):
    data_dir = request.getfixturevalue(data)
    trimmed_df = trimming.trim_store_amounts(
        tables.stored_headers(spark, data_dir), array_amounts
    )
    assert_same_rows(
        trimmed_df, run_sql(data_dir, build_job_sql("trimmed_store_amounts"))[1]
    )


def test_equal_amounts_have_unit_width_histogram_and_no_outliers(spark):
    headers_df = create_df(
        spark, [(key, 1, None, None, 0.0) for key in range(5)], HEADERS_SCHEMA
    )
    assert_same_rows(
        amounts.histogram(headers_df, bins=2), [(0, -0.5, 0.0, 0), (1, 0.0, 0.5, 5)]
    )
    assert_same_rows(amounts.box_plot_stats(headers_df), [(5, *[0.0] * 7, 0)])
    assert amounts.find_outliers(headers_df).isEmpty()
