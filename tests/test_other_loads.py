"""Tests for batch loads, quarantine loads and merges: output, idempotency and failure recovery."""

from datetime import date
from random import Random
from unittest.mock import patch

import pytest

from tests import odd_tables
from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    create_df,
    new_session_with_conf,
    stop_at,
    read_table_rows,
)
from tests.test_daily_load import record
from tillflow.loads import batch, corrections, quarantine
from tillflow.operators.offers import QUARANTINE_OUTCOMES
from tillflow.plans import loading
from tillflow.schemas import DETAILS_SCHEMA, RAW_FEED_SCHEMA, HEADERS_SCHEMA
from tillflow.sources import swaps, tables
from tillflow.sources.warehouse import Table, Warehouse


def make_header(transaction_id, amount=5.0):
    return transaction_id, 1, None, "2024-05-06 12:00:00", amount


def make_detail(detail_id, transaction_id, price=5.0):
    return detail_id, transaction_id, 100, None, 1, price, price


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with transaction 1 and an orphaned detail of transaction 2 from an interrupted load."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.append(
        create_df(spark, [make_header(1)], HEADERS_SCHEMA),
        create_df(spark, [make_detail(10, 1), make_detail(20, 2)], DETAILS_SCHEMA),
    )
    return warehouse


def load(warehouse, headers, details):
    spark = warehouse.spark
    return batch.load_batch(
        create_df(spark, headers, HEADERS_SCHEMA),
        create_df(spark, details, DETAILS_SCHEMA),
        warehouse,
    )


def test_batch_load_recovers_from_interruption_and_is_idempotent(warehouse):
    headers = [make_header(1, 9.0), make_header(1, 8.0), make_header(2)]
    details = [
        make_detail(None, 1),
        make_detail(11, 1),
        make_detail(20, 2),
        make_detail(21, 2),
        make_detail(30, 3),
    ]
    with stop_at(Table, "append", 1), pytest.raises(Stop):
        load(warehouse, headers, details)
    assert load(warehouse, headers, details).status == "loaded"
    assert_same_rows(
        warehouse.headers.read().select(*HEADERS_SCHEMA),
        [make_header(1), make_header(2)],
    )
    assert_same_rows(
        warehouse.details.read().select(*DETAILS_SCHEMA),
        [make_detail(10, 1), make_detail(20, 2), make_detail(21, 2)],
    )

    files_before = list_data_files(warehouse.folder)
    assert load(warehouse, headers, details).status == "nothing_new"
    assert list_data_files(warehouse.folder) == files_before


@pytest.mark.parametrize(
    "headers, details, reason",
    [
        ([make_header(2), make_header(2)], [], "repeated_key: 1 header"),
        (
            [make_header(2)],
            [make_detail(21, 2), make_detail(21, 2)],
            "repeated_key: 1 detail",
        ),
        ([make_header(2)], [make_detail(None, 2)], "null_key"),
        (
            [make_header(2)],
            [make_detail(20, 2, price=None)],
            "stored_with_other_values",
        ),
    ],
)
def test_batch_with_key_violation_writes_nothing(warehouse, headers, details, reason):
    files_before = list_data_files(warehouse.folder)
    outcome = load(warehouse, headers, details)
    assert outcome.status == "refused" and outcome.reasons[0].startswith(reason)
    assert list_data_files(warehouse.folder) == files_before


def test_append_resolves_columns_by_name(spark, warehouse):
    warehouse.headers.append(
        create_df(spark, [make_header(7)], HEADERS_SCHEMA).select(
            *reversed(HEADERS_SCHEMA)
        )
    )
    assert_same_rows(
        warehouse.headers.read().select(*HEADERS_SCHEMA),
        [make_header(1), make_header(7)],
    )


def test_delta_without_stored_table_treats_all_rows_as_new_and_overwrites_staging(
    spark, tmp_path
):
    data_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    for key in (1, 2):
        tables.save(
            create_df(spark, [make_header(key)], HEADERS_SCHEMA),
            data_dir,
            "staged_transactions",
        )
        details_df = create_df(
            spark, [make_detail(10, key)], DETAILS_SCHEMA
        ).withColumnRenamed("transaction_id", "transaction_id_1")
        tables.save(details_df, data_dir, "staged_details")
        assert loading.incremental_delta(spark, data_dir, output_dir).count() == 2
    assert (
        read_table_rows(output_dir, "new_headers"),
        read_table_rows(output_dir, "new_details"),
    ) == ([make_header(2)], [make_detail(10, 2)])


def test_quarantine_load_preserves_raw_rows_and_is_idempotent(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, odd_dir).copy_to(str(tmp_path))
    feed_df = tables.read_feed(spark, odd_dir)
    outcomes_df = quarantine.load_with_quarantine(feed_df, warehouse)
    loaded_df = outcomes_df.filter("outcome = 'loaded'").select(
        "delivery_date", "transaction_id"
    )
    for table in (warehouse.headers, warehouse.details):
        appended_df = (
            table.read()
            .filter("loaded_on IS NOT NULL")
            .select("loaded_on", "transaction_id")
        )
        assert_same_rows(appended_df.distinct(), loaded_df)
        assert (
            table.read()
            .groupBy(next(iter(table.schema)))
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    quarantined_df = quarantine.read_quarantine(warehouse)
    expected_df = (
        outcomes_df.filter(outcomes_df.outcome.isin(*QUARANTINE_OUTCOMES))
        .groupBy("delivery_date", "outcome")
        .sum("feed_rows")
    )
    assert_same_rows(
        quarantined_df.groupBy("delivery_date", "reason").count(), expected_df
    )
    assert quarantined_df.drop("reason").exceptAll(feed_df).isEmpty()

    def collect_tables():
        table_dfs = (
            warehouse.headers.read(),
            warehouse.details.read(),
            quarantine.read_quarantine(warehouse),
        )
        return [df.collect() for df in table_dfs]

    tables_before = collect_tables()
    quarantine.load_with_quarantine(feed_df, warehouse)
    for rows_after, rows_before in zip(collect_tables(), tables_before):
        assert_same_rows(rows_after, rows_before)


def test_quarantine_outcomes_are_independent_of_delivery_batching(spark, tmp_path):
    rows = odd_tables.generate_feed(Random(3))
    halves = [
        [row for row in rows if (row[-1] > date(2024, 5, 14)) == is_later]
        for is_later in (False, True)
    ]
    bulk_warehouse, incremental_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at_once", "in_two")
    )
    first_df, second_df = (
        quarantine.load_with_quarantine(
            create_df(spark, half, RAW_FEED_SCHEMA), incremental_warehouse
        )
        for half in halves
    )
    assert_same_rows(
        quarantine.load_with_quarantine(
            create_df(spark, rows, RAW_FEED_SCHEMA), bulk_warehouse
        ),
        first_df.union(second_df),
    )


def test_quarantine_load_handles_null_and_duplicate_keys_with_one_details_read(
    spark, tmp_path
):
    # Synthetic rows. Stored detail 20 has a null transaction ID, and detail 30 has no matching header.
    warehouse = Warehouse(spark, str(tmp_path))
    stored_details = [make_detail(10, 1), make_detail(20, None), make_detail(30, 3)]
    warehouse.append(
        create_df(spark, [make_header(1)], HEADERS_SCHEMA),
        create_df(spark, stored_details, DETAILS_SCHEMA),
    )
    cases = [
        (1, 1, "resent", [record(1, 10)]),
        (1, 2, "key_clash", [record(2, 20)]),
        (1, 3, "loaded", [record(3, 30), record(3, 31), record(3, 31)]),
        (
            1,
            4,
            "broken",
            [record(4, 40), record(4, 40, "x"), record(4, 41, "x"), record(4, "")],
        ),
        (1, None, "broken", [record("", 41)]),
        (2, 3, "resent", [record(3, 31)]),
        (2, 5, "key_clash", [record(5, 40)]),
        (2, 6, "loaded", [record(6, 41)]),
        (3, 3, "key_clash", [record(3, 31)]),
        (3, 7, "key_clash", [record(7, 31)]),
    ]
    rows = [
        (*line.split(","), date(2024, 5, day))
        for day, _, _, lines in cases
        for line in lines
    ]
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        outcomes_df = quarantine.load_with_quarantine(
            create_df(spark, rows, RAW_FEED_SCHEMA), warehouse
        )

    assert_same_rows(
        outcomes_df,
        [
            (date(2024, 5, day), key, outcome, len(lines))
            for day, key, outcome, lines in cases
        ],
    )
    keys_df = warehouse.details.read().select("transaction_detail_id", "transaction_id")
    assert_same_rows(keys_df, [(10, 1), (20, None), (30, 3), (31, 3), (41, 6)])
    assert [call.args[0] for call in read_spy.call_args_list].count(
        warehouse.details
    ) == 1


def test_upsert_quarantines_invalid_rows_and_is_idempotent(spark, warehouse):
    headers_df = create_df(
        spark,
        [
            make_header(1, None),
            make_header(2),
            make_header(2),
            make_header(3),
            make_header(3, 6.0),
        ],
        HEADERS_SCHEMA,
    )
    detail_rows = [
        make_detail(20, 2),
        make_detail(21, 2),
        make_detail(None, 1),
        make_detail(30, 3),
        make_detail(10, 1),
        make_detail(10, 1, 6.0),
    ]
    details_df = create_df(spark, detail_rows, DETAILS_SCHEMA)

    result = corrections.upsert_batch(headers_df, details_df, warehouse)
    assert_same_rows(
        result.headers,
        [(*make_header(1, None), "updated"), (*make_header(2), "inserted")],
    )
    assert_same_rows(
        warehouse.headers.read().select(*HEADERS_SCHEMA),
        [make_header(1, None), make_header(2)],
    )
    assert_same_rows(
        warehouse.details.read().select(*DETAILS_SCHEMA),
        [make_detail(10, 1), make_detail(20, 2), make_detail(21, 2)],
    )
    reasons = [
        (row[1], row[-1]) for row in read_table_rows(result.folder, "merge_quarantine")
    ]
    conflicts = [(key, "conflicting_rows") for key in (3, 3, 10, 10)]
    assert_same_rows(reasons, [*conflicts, (None, "null_key"), (30, "no_header")])

    files_before = list_data_files(*warehouse.in_writing_order)
    rerun_result = corrections.upsert_batch(headers_df, details_df, warehouse)
    assert rerun_result.headers.isEmpty() and rerun_result.details.isEmpty()
    assert list_data_files(*warehouse.in_writing_order) == files_before


@pytest.mark.parametrize(
    "step, done", [("touch", 0), ("move_into", 0), ("move_into", 4)]
)
def test_interrupted_upsert_loses_no_rows_and_rerun_rewrites_only_affected_file(
    spark, tmp_path, step, done
):
    warehouse = Warehouse(spark, str(tmp_path))
    loaded_on = date(2024, 5, 7)
    stored_rows = [(*make_header(key), loaded_on) for key in range(30)]
    warehouse.headers.append(
        create_df(spark, stored_rows, warehouse.headers.schema).repartitionByRange(
            3, "transaction_id"
        )
    )
    files_before = list_data_files(warehouse.headers.path)
    correction_dfs = create_df(
        spark, [make_header(15, 9.0)], HEADERS_SCHEMA
    ), create_df(spark, [], DETAILS_SCHEMA)

    with stop_at(swaps, step, done), pytest.raises(Stop):
        corrections.upsert_batch(*correction_dfs, warehouse)
    assert set(stored_rows) <= set(map(tuple, warehouse.headers.read().collect()))

    corrections.upsert_batch(*correction_dfs, warehouse)
    on_disk_df = spark.read.option("mergeSchema", "true").parquet(
        warehouse.headers.path
    )
    assert_same_rows(
        on_disk_df,
        [*stored_rows[:15], (*make_header(15, 9.0), loaded_on), *stored_rows[16:]],
    )
    assert (
        len(files_before) == 3
        and len(files_before - list_data_files(warehouse.headers.path)) == 1
    )


def test_late_arriving_lines_are_appended_once(spark, warehouse):
    details_df = create_df(
        spark,
        [
            make_detail(11, 1),
            make_detail(11, 1),
            make_detail(10, 1, 6.0),
            make_detail(21, 2),
        ],
        DETAILS_SCHEMA,
    )
    assert_same_rows(
        corrections.append_late_lines(details_df, warehouse), [(*make_detail(11, 1), 1)]
    )
    assert corrections.append_late_lines(details_df, warehouse).isEmpty()
    assert_same_rows(
        warehouse.details.read().select(*DETAILS_SCHEMA),
        [make_detail(10, 1), make_detail(11, 1), make_detail(20, 2)],
    )


def test_compacted_files_have_disjoint_key_ranges(spark, odd_dir, tmp_path):
    compacted = Warehouse(spark, odd_dir).compact_to(str(tmp_path))
    file_keys_df = compacted.details.read().selectExpr(
        "input_file_name() AS file", "transaction_detail_id AS key"
    )
    files_in_key_order = [
        row.file for row in sorted(file_keys_df.collect(), key=lambda row: row.key)
    ]
    assert (
        files_in_key_order == sorted(files_in_key_order)
        and len(set(files_in_key_order)) > 1
    )


def test_compaction_reduces_file_count_and_preserves_rows(spark, warehouse, tmp_path):
    warehouse.headers.append(
        create_df(
            spark, [make_header(key) for key in range(2, 200)], HEADERS_SCHEMA
        ).repartition(40)
    )
    session = new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    )
    compacted = Warehouse(session, warehouse.folder).compact_to(str(tmp_path / "next"))
    assert (
        len(list_data_files(compacted.headers.path)) == 1
        and len(list_data_files(warehouse.headers.path)) > 20
    )
    assert_same_rows(compacted.headers.read(), warehouse.headers.read())
