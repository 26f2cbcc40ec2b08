"""Tests for delivery rollback, using synthetic data and comparisons with loads that omit the delivery."""

from collections import Counter
from dataclasses import astuple
from datetime import date
from unittest.mock import patch

import pytest

from tests.support import (
    TABLES,
    Stop,
    assert_same_rows,
    list_data_files,
    run_sql,
    stop_at,
    read_table_rows,
    write_tables,
)
from tests.test_daily_load import write_delivery, record
from tillflow.cli import main
from tillflow.loads import daily, quarantine, rollback
from tillflow.plans.loading import rollback_delivery
from tillflow.plans.plain_sql import prepend_required_views
from tillflow.sources import swaps
from tillflow.sources.landing import open_delivery, read_deliveries
from tillflow.sources.warehouse import Warehouse

MAY = {day: date(2024, 5, day) for day in range(1, 10)}
# Day 2 is the bad delivery. It causes a key conflict on day 3 and masks day 4's amount and day 5's duplicate key.
DELIVERIES = {
    1: [record(1, 11)],
    2: [record(2, 21, "999"), record(3, 31), record(6, 61)],
    3: [record(4, 31)],
    4: [record(2, 21, "7"), record(4, 41, "8"), record(5, 51)],
    5: [record(6, 61), record(6, 61), record(7, 71)],
}
REPLAYED_LOADS = [
    (MAY[3], 1, "loaded", 1, 1),
    (MAY[4], 3, "loaded", 2, 2),
    (MAY[5], 3, "duplicate_key", 0, 0),
]


@pytest.fixture
def landing(tmp_path):
    for day, records in DELIVERIES.items():
        write_delivery(tmp_path / "landing", day, records)
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, tmp_path, landing):
    loaded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    statuses = [
        outcome.status for outcome in daily.load_pending(str(landing), loaded_warehouse)
    ]
    assert statuses == ["loaded", "loaded", "duplicate_key", "loaded", "loaded"]
    return loaded_warehouse


def assert_day_two_rolled_back(warehouse: Warehouse) -> None:
    headers_df = warehouse.headers.read().select(
        "transaction_id", "total_amount", "loaded_on"
    )
    assert_same_rows(
        headers_df,
        [(1, 5.0, MAY[1]), (4, 5.0, MAY[3]), (2, 7.0, MAY[4]), (5, 5.0, MAY[4])],
    )
    details_df = warehouse.details.read().select(
        "transaction_detail_id", "transaction_id"
    )
    assert_same_rows(details_df, [(11, 1), (31, 4), (21, 2), (51, 5)])
    current_runs_df = warehouse.run_log.read().filter("status != 'undone'")
    assert_same_rows(
        current_runs_df,
        [
            (MAY[1], 1, "loaded", 1, 1),
            (MAY[2], None, "taken_back", 0, 0),
            *REPLAYED_LOADS,
        ],
    )


def test_rollback_replays_later_deliveries_and_prevents_reloading_bad_delivery(
    spark, landing, warehouse
):
    assert (
        list(map(astuple, rollback.roll_back_delivery(MAY[2], str(landing), warehouse)))
        == REPLAYED_LOADS
    )
    assert_day_two_rolled_back(warehouse)
    assert daily.load_pending(str(landing), warehouse) == []

    files_before = list_data_files(warehouse.folder)
    write_delivery(landing, 6, [record(8, 81)])
    assert rollback.roll_back_delivery(MAY[2], str(landing), warehouse) == []
    assert list_data_files(warehouse.folder) == files_before

    table_files = list_data_files(*warehouse.in_writing_order)
    bad_delivery = open_delivery(spark, f"{landing}/delivery_date={MAY[2]}")
    assert daily.load_delivery(bad_delivery.location, warehouse).status == "taken_back"
    assert quarantine.load_with_quarantine(
        read_deliveries(spark, [bad_delivery]), warehouse
    ).isEmpty()
    assert list_data_files(*warehouse.in_writing_order) == table_files


@pytest.mark.parametrize(
    "owner, step, done",
    [
        (swaps, "touch", 0),
        (swaps, "move_into", 2),
        (daily.StagedLoad, "append_headers", 0),
    ],
)
def test_rerun_completes_interrupted_rollback(landing, warehouse, owner, step, done):
    with stop_at(owner, step, done), pytest.raises(Stop):
        rollback.roll_back_delivery(MAY[2], str(landing), warehouse)
    assert not warehouse.headers.read().filter("transaction_id = 1").isEmpty()
    rollback.roll_back_delivery(MAY[2], str(landing), warehouse)
    assert_day_two_rolled_back(warehouse)


def test_rollback_with_unknown_date_or_missing_later_delivery_changes_nothing(
    tmp_path, landing, warehouse, capsys
):
    table_paths = [*warehouse.in_writing_order, warehouse.run_log.path]
    files_before = list_data_files(*table_paths)
    write_delivery(tmp_path / "thinned", 3, DELIVERIES[3])
    assert main(["take-back", str(landing), warehouse.folder, "2024-04-30"]) == 2
    assert (
        main(["take-back", str(tmp_path / "thinned"), warehouse.folder, "2024-05-02"])
        == 2
    )
    assert (
        "2024-05-04, 2024-05-05" in capsys.readouterr().err
        and list_data_files(*table_paths) == files_before
    )


def test_rollback_job_parses_deliveries_once_despite_duplicate_rows_and_null_keys(
    spark, tmp_path
):
    deliveries = {**DELIVERIES, 6: [record("", 81)], 7: [record(9, "")]}
    rows = [
        (*line.split(","), MAY[day])
        for day, lines in deliveries.items()
        for line in lines
    ]
    with patch.object(daily, "read_lines", wraps=daily.read_lines) as read_lines_spy:
        records_df = rollback_delivery(
            spark, write_tables(tmp_path, transaction_feed=rows)
        )

    headers_df = records_df.filter("record_type = 'header'").selectExpr(
        "record_id", "day(loaded_before)", "day(loaded_after)"
    )
    assert_same_rows(
        headers_df,
        [
            (1, 1, 1),
            (2, 2, 4),
            (3, 2, None),
            (4, 4, 3),
            (5, 4, 4),
            (6, 2, None),
            (7, 5, None),
        ],
    )
    assert read_lines_spy.call_count == 1


def test_delivery_arriving_after_normalization_is_read_from_source_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with daily.normalized_once(
        spark, [open_delivery(spark, write_delivery(tmp_path, 1, [record(1, 11)]))]
    ) as reader:
        write_delivery(tmp_path, 2, [record(2, 21)])
        assert [
            outcome.status
            for outcome in daily.load_pending(str(tmp_path), warehouse, reader)
        ] == ["loaded"] * 2


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_rollback_job_matches_load_without_rolled_back_delivery(
    request, spark, tmp_path, tables
):
    def get_appended_records(data_dir: str) -> dict[tuple, tuple]:
        sql = "SELECT record_type, record_id, delivery_date, coalesce(total_amount, total_price) FROM appended_records"
        return {
            row[:2]: row[2:]
            for row in run_sql(data_dir, prepend_required_views(sql))[1]
        }

    input_dir = request.getfixturevalue(tables)
    before = get_appended_records(input_dir)
    header_counts = Counter(
        day for (record_type, _), (day, _) in before.items() if record_type == "header"
    )
    largest_delivery_date = max(
        sorted(header_counts), key=header_counts.get, default=None
    )
    rows_by_table = {name: read_table_rows(input_dir, name) for name in TABLES}
    rows_by_table["transaction_feed"] = [
        row
        for row in rows_by_table["transaction_feed"]
        if row[-1] != largest_delivery_date
    ]
    after = get_appended_records(write_tables(tmp_path, **rows_by_table))
    missing = (None, None)

    expected = [
        (*key, before.get(key, missing)[0], *after.get(key, missing))
        for key in before | after
    ]
    assert_same_rows(rollback_delivery(spark, input_dir), expected)
    assert expected or tables == "empty_dir"
