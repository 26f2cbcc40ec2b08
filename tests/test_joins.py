"""Tests for skewed joins and for prefiltering stored tables by batch keys."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    new_session_with_conf,
)
from tillflow.joins import BROADCAST_BYTES_CONF_KEY, Lookup, join_lookup, join_null_safe
from tillflow.operators.delta import prefilter_by_batch_keys
from tillflow.operators.key_blocks import MAX_BLOCKS, MAX_RANGES, KeyBlocks
from tillflow.operators.merges import apply_changes
from tillflow.sources.tables import save

KEY_SCHEMA = {"key": "bigint"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_lookup_join_matches_standard_join(request, session, how):
    spark = request.getfixturevalue(session)
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE int(id) END AS key"
    df = spark.range(4000, numPartitions=6).selectExpr(key_expr, "id % 3 AS value")
    lookup_rows = [(7, "a"), (7, "b"), (3, "c"), (None, "d"), (2**32 + 7, "e")]
    lookup_df = create_df(spark, lookup_rows, {**KEY_SCHEMA, "name": "string"})
    joined_df = join_lookup(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)
    expected_null_safe_df = df.join(
        lookup_df, df.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert_same_rows(
        join_null_safe(df, Lookup.of(lookup_df), "key", how), expected_null_safe_df
    )


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_identical_hot_key_rows_are_distributed_across_partitions(spark, hot_key):
    session = new_session_with_conf(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}
    )
    skewed_df = session.range(30_000, numPartitions=40).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = join_lookup(
        skewed_df,
        session.range(30_000).selectExpr("id AS key", "-id AS value"),
        "key",
        "left",
    )
    partition_sizes = Counter(
        row.task
        for row in joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert (
        partition_sizes.total() == 30_000
        and len(partition_sizes) == 32
        and max(partition_sizes.values()) < 3000
    )


@pytest.mark.parametrize(
    "wanted", [[], [None], [5], [-(2**63), 0, 2**63 - 1], [3, 4, 2**40, None]]
)
def test_prefilter_retains_all_matching_rows(spark, wanted):
    stored_df = create_df(
        spark,
        [(key,) for key in [-(2**63), 0, 3, 4, 5, 2**39, 2**40, 2**62, 2**63 - 1]],
        KEY_SCHEMA,
    )
    retained_keys = {
        row.key
        for row in prefilter_by_batch_keys(
            stored_df, create_df(spark, [(key,) for key in wanted], KEY_SCHEMA), "key"
        ).collect()
    }
    assert set(wanted) - {None} <= retained_keys and 2**62 not in retained_keys


@pytest.mark.parametrize(
    "wanted, most_kept",
    [
        ([*range(9000, 10_000), -(2**63), 17, 2**63 - 1], 1500),
        (range(0, 10_000, 97), 10_000),
    ],
)
def test_block_count_is_bounded_and_outlier_keys_do_not_widen_blocks(
    spark, wanted, most_kept
):
    stored_df = spark.range(10_000).toDF("key")
    blocks = KeyBlocks.of(
        create_df(spark, [(key,) for key in wanted], KEY_SCHEMA), "key", most_blocks=64
    )
    retained_keys = {row.key for row in blocks.inside(stored_df).collect()}
    assert blocks.touched.count() <= 65
    assert (
        set(wanted) & set(range(10_000)) <= retained_keys
        and len(retained_keys) <= most_kept
    )


def test_keys_of_all_magnitudes_are_covered_within_range_limit(spark):
    rng = Random(0)
    batch_keys = [
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in range(63)
        for offset in (-2, -1, 0, 1)
    ]
    batch_keys += [
        rng.randrange(-(2**bits), 2**bits) for bits in range(64) for _ in range(50)
    ]
    batch_df = create_df(spark, [(key,) for key in batch_keys], KEY_SCHEMA)
    blocks = KeyBlocks.of(batch_df, "key")
    assert len(blocks.ranges) == MAX_RANGES
    assert_same_rows(blocks.inside(batch_df), batch_df)


def test_outlier_key_is_pushed_down_as_separate_range(spark, tmp_path, capsys):
    stored_df = save(spark.range(10).toDF("key"), str(tmp_path), "stored")
    batch_df = create_df(
        spark, [(key,) for key in [3, *range(900_000, 900_050)]], KEY_SCHEMA
    )
    prefilter_by_batch_keys(stored_df, batch_df, "key").explain("formatted")
    pushed_filters = re.search(r"PushedFilters: (.*)", capsys.readouterr().out)[1]
    assert re.findall(r"\d+", pushed_filters) == ["3", "3", "900000", "900049"]


def test_updates_too_large_to_broadcast_replace_only_matching_rows(spark):
    num_updates = MAX_BLOCKS + 10
    stored_df = spark.range(3 * num_updates).selectExpr("id AS key", "0 AS value")
    changes_df = spark.range(num_updates).selectExpr(
        "2 * id + 3 AS key", "1 AS value", "'updated' AS merge_action"
    )
    merged_totals_df = apply_changes(stored_df, changes_df, "key").agg(
        count("*"), F.sum("key"), F.sum("value")
    )
    assert merged_totals_df.first() == (
        3 * num_updates,
        sum(range(3 * num_updates)),
        num_updates,
    )


def test_lookup_with_few_wide_rows_is_not_broadcast(spark):
    session = new_session_with_conf(spark, {BROADCAST_BYTES_CONF_KEY: "10000"})
    assert Lookup.of(session.range(100)).is_small
    for wide_expr in (
        "repeat('x', 200)",
        "struct(sequence(1, 30))",
        "map('key', repeat('x', 200))",
    ):
        df = session.range(100).selectExpr("id", f"{wide_expr} AS wide")
        lookups = Lookup.of(df), Lookup.of_written(df), Lookup.of_at_most(df, 100)
        assert not any(lookup.is_small for lookup in lookups)
