"""Tests for incrementally maintained tables and exports: on-disk output and rerun behavior."""

import csv
from datetime import date
from itertools import batched, cycle
from pathlib import Path
from random import Random

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    create_df,
    run_sql,
    stop_at,
    read_table_rows,
)
from tillflow.functions.csv_text import BYTE_ORDER_MARK
from tillflow.loads import exports
from tillflow.loads.derived import DailySummary, HeaderHistory
from tillflow.operators.feed import delivered_on
from tillflow.plans import loading, sales, upkeep
from tillflow.plans.plain_sql import build_job_sql
from tillflow.schemas import DETAILS_SCHEMA, RAW_FEED_SCHEMA, HEADERS_SCHEMA
from tillflow.sources import tables
from tillflow.sources.batched import BatchedTable, KeyedTable
from tillflow.sources.csv_tables import read_csv, write_csv
from tillflow.sources.landing import (
    write_feed_to_landing,
    open_delivery,
    read_deliveries,
)

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "string"}


@pytest.mark.parametrize(
    "write, read", [(tables.save, tables.read_table), (write_csv, read_csv)]
)
def test_overwrite_backs_up_previous_output(spark, tmp_path, write, read):
    for value in ("earlier", "later"):
        write(create_df(spark, [(1, value)], KEY_VALUE_SCHEMA), str(tmp_path), "pairs")
    [backup_dir] = tmp_path.glob("_replaced/*")
    assert_same_rows(
        read(spark, str(tmp_path), "pairs", KEY_VALUE_SCHEMA), [(1, "later")]
    )
    assert_same_rows(
        read(spark, str(backup_dir), "pairs", KEY_VALUE_SCHEMA), [(1, "earlier")]
    )


def test_only_overwritten_partitions_are_backed_up(spark, tmp_path):
    for rows in ([(1, "a"), (2, "b: c"), (3, None)], [(4, "b: c")], []):
        tables.overwrite_partitions(
            create_df(spark, rows, KEY_VALUE_SCHEMA), str(tmp_path), "pairs", "value"
        )
    [backup_dir] = tmp_path.glob("_replaced/*")
    assert_same_rows(
        tables.read_table(spark, str(tmp_path), "pairs", KEY_VALUE_SCHEMA),
        [(1, "a"), (3, None), (4, "b: c")],
    )
    assert_same_rows(
        tables.read_table(spark, str(backup_dir), "pairs", KEY_VALUE_SCHEMA),
        [(2, "b: c")],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_replaced",
        "pairs.parquet",
    ]


def test_keyed_table_returns_latest_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_after=2, fold_after=2
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b"}, {1: None}, {3: "c"}, {}, {2: "d"}]
    ):
        previous_state = expected
        expected = expected | changes
        table.upsert(
            create_df(spark, list(changes.items()), KEY_VALUE_SCHEMA), batch_id
        )
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(before=batch_id), previous_state.items())
    assert all("batch=4" in file for file in table.read().inputFiles())


def get_input_dirs(table: BatchedTable) -> set[str]:
    return {Path(file).parent.name for file in table.read().inputFiles()}


def test_appended_batches_are_compacted_and_earlier_versions_stay_readable(
    spark, tmp_path
):
    table = BatchedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, fold_after=2)
    rows = [(key // 2, "a") for key in range(7)]
    for batch_id in [*range(7), 3, 5]:
        table.append(create_df(spark, [rows[batch_id]], KEY_VALUE_SCHEMA), batch_id)
    assert get_input_dirs(table) == {"3", "5", "batch=6"} and table.next_batch() == 7
    for batch_id in range(8):
        assert_same_rows(table.read(before=batch_id), rows[:batch_id])
    assert_same_rows(table.read_batch(3), [rows[3]])


def test_compaction_handles_snapshots_batch_id_gaps_and_interruptions(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, fold_after=2)
    table.append(create_df(spark, [(0, "superseded")], KEY_VALUE_SCHEMA), 5)
    table.replace(create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), 998)
    with stop_at(BatchedTable, "_fold", 0), pytest.raises(Stop):
        table.append(create_df(spark, [(2, "b")], KEY_VALUE_SCHEMA), 999)
    create_df(spark, [(0, "half written")], KEY_VALUE_SCHEMA).write.parquet(
        f"{tmp_path}/_folds/1007"
    )
    table.append(create_df(spark, [(3, "c")], KEY_VALUE_SCHEMA), 1007)
    assert get_input_dirs(table) == {"1007"}
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    create_df(spark, [(1, "half written")], KEY_VALUE_SCHEMA).write.parquet(
        f"{tmp_path}/batch=0"
    )
    assert table.read().isEmpty() and table.next_batch() == 0
    for value in ("first", "replayed"):
        table.upsert(create_df(spark, [(2, value)], KEY_VALUE_SCHEMA), 0)
    assert_same_rows(table.read(), [(2, "first")])


def test_summary_counts_batch_once_across_interruptions_and_reruns(
    spark, odd_dir, tmp_path
):
    stored_df = tables.stored_headers(spark, odd_dir)
    staged_df = tables.read_staged_headers(spark, odd_dir)
    summary = DailySummary(spark, str(tmp_path))
    with stop_at(KeyedTable, "upsert", 0), pytest.raises(Stop):
        summary.merge(staged_df.filter("transaction_id < 430"), stored_df)
    summary.merge(staged_df, stored_df)
    files_before = list_data_files(tmp_path)
    summary.merge(staged_df, stored_df)
    assert list_data_files(tmp_path) == files_before
    assert_same_rows(
        summary.read(), run_sql(odd_dir, build_job_sql("daily_summary_merge"))[1]
    )


def test_incremental_history_merge_matches_full_rebuild(spark, odd_dir, tmp_path):
    feed_df = tables.read_feed(spark, odd_dir)
    history = HeaderHistory(spark, str(tmp_path))
    days = sorted({row[-1] for row in read_table_rows(odd_dir, "transaction_feed")})
    for batch_days in (days[:4], days[4:5], days[2:9], days[9:], days):
        history.merge(feed_df.filter(delivered_on(batch_days)))
    assert_same_rows(
        history.read(), run_sql(odd_dir, build_job_sql("transaction_history"))[1]
    )


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    # Synthetic date string containing every character that requires CSV quoting.
    date_text = ' é, "x"\r\n\\ '
    headers_df = create_df(
        spark, [(2**63 - 1, None, 5, date_text, 0.1)], HEADERS_SCHEMA
    ).coalesce(1)
    for _ in range(2):
        exports.export_csv(
            headers_df, create_df(spark, [], DETAILS_SCHEMA), str(tmp_path)
        )
    (csv_path,) = list_data_files(tmp_path / "transactions")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            list(HEADERS_SCHEMA),
            [str(2**63 - 1), "", "5", date_text, "0.1"],
        ]


def generate_csv_edge_cases(count: int) -> list[str]:
    """Generate random strings from characters that CSV readers and writers treat specially."""
    rng = Random(0)
    characters = (
        "a7 ,\"'\\#\t\r\n\0\x1a\x85\N{LINE SEPARATOR}\N{SHOPPING TROLLEY}"
        + BYTE_ORDER_MARK
    )
    return [
        "".join(rng.choices(characters, k=rng.randrange(1, 5))) for _ in range(count)
    ]


def test_csv_export_round_trips_edge_case_date_strings_and_amounts(spark, tmp_path):
    amounts = cycle(
        [
            -0.0,
            5e-324,
            1.7976931348623157e308,
            float("nan"),
            float("inf"),
            float("-inf"),
            None,
        ]
    )
    rows = [
        (key, None, None, text, next(amounts))
        for key, text in enumerate(generate_csv_edge_cases(5000))
    ]
    headers_df, _ = exports.export_csv(
        create_df(spark, rows, HEADERS_SCHEMA),
        create_df(spark, [], DETAILS_SCHEMA),
        str(tmp_path),
    )
    assert sorted(repr(tuple(row)) for row in headers_df.collect()) == sorted(
        map(repr, rows)
    )


def test_landing_round_trips_edge_case_feed_strings(spark, tmp_path):
    rows = [
        (*fields, date(2024, 5, 1))
        for fields in batched(generate_csv_edge_cases(60_000), 12)
    ]
    write_feed_to_landing(
        create_df(spark, rows, RAW_FEED_SCHEMA), f"{tmp_path}/landing"
    )
    landed_df = read_deliveries(
        spark, [open_delivery(spark, f"{tmp_path}/landing/delivery_date=2024-05-01")]
    )
    assert_same_rows(landed_df, [(*row, False) for row in rows])


def test_normalize_feed_writes_valid_deliveries_and_lists_rejected_ones(
    spark, odd_dir, tmp_path
):
    loading.normalize_feed(spark, odd_dir, str(tmp_path))
    statuses = {
        row[0]: row[2] for row in run_sql(odd_dir, build_job_sql("etl_run_report"))[1]
    }
    rejected = {
        day: status
        for day, status in statuses.items()
        if status in ("id_mismatch", "bad_value")
    }
    assert {
        day: reason
        for day, _, reason in read_table_rows(tmp_path, "rejected_deliveries")
    } == rejected
    for name in ("transactions", "transaction_details"):
        partition_dirs = {file.parent.name for file in list_data_files(tmp_path / name)}
        assert partition_dirs == {
            f"delivery_date={day}" for day in statuses.keys() - rejected.keys()
        }


def test_reexporting_month_overwrites_only_its_partition(spark, odd_dir, tmp_path):
    totals = upkeep.monthly_flat_export(spark, odd_dir, str(tmp_path)).collect()
    files_before = list_data_files(tmp_path)
    headers_df = tables.stored_headers(spark, odd_dir)
    details_df = tables.stored_details(spark, odd_dir)
    exports.export_months(headers_df, details_df, str(tmp_path), ["2024-03"])
    assert {file.parent.name for file in files_before ^ list_data_files(tmp_path)} == {
        "folder=2024-03"
    }
    assert_same_rows(exports.control_totals(spark, str(tmp_path)), totals)


def test_report_refresh_overwrites_only_charts(spark, odd_dir, empty_dir, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    sales.sales_report_refresh(spark, odd_dir, str(tmp_path))
    assert sales.sales_report_refresh(spark, empty_dir, str(tmp_path)).isEmpty()
    charts = {"per_day", "mean_total", "name_total", "share"}
    assert {path.stem for path in tmp_path.iterdir()} == charts | {"notes", "_replaced"}
    assert {path.stem for path in tmp_path.glob("_replaced/*/*")} == charts


def test_report_refresh_raises_when_stores_table_is_missing(spark, tmp_path):
    tables.save(
        create_df(spark, [], HEADERS_SCHEMA), str(tmp_path), "stored_transactions"
    )
    with pytest.raises(FileNotFoundError, match="stores table is absent"):
        sales.sales_report_refresh(spark, str(tmp_path))
