"""Tests for the raw CSV archive, using Python's CSV reader as the reference."""

from datetime import date, datetime, timedelta

import pytest

from tests import brute_force
from tests.support import (
    Stop,
    assert_same_rows,
    create_df,
    run_sql,
    stop_at,
    read_table_rows,
    write_tables,
)
from tillflow.loads.first_load import load_archive
from tillflow.plans import loading, raw_data
from tillflow.plans.plain_sql import prepend_required_views
from tillflow.schemas import LANDED_FILES_SCHEMA
from tillflow.sources import archive, tables
from tillflow.sources.landing import DEFAULT_CSV_HEADER
from tillflow.sources.warehouse import Table, Warehouse

CSV_HEADER_LINE = ",".join(DEFAULT_CSV_HEADER)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(data_dir) -> dict[int, str]:
    """Return file contents keyed by file ID, in arrival order."""
    files = sorted(
        read_table_rows(data_dir, "landed_files"), key=lambda file: (file[2], file[0])
    )
    return {file_id: text for file_id, _, _, text in files}


def test_scan_parses_rows_and_reports_rejected_files(spark, data_dir, texts, tmp_path):
    expected = [
        (file_id, *row)
        for file_id, text in texts.items()
        for row in brute_force.parse_file_rows(text)
    ]
    assert_same_rows(raw_data.csv_scan_raw(spark, data_dir, str(tmp_path)), expected)

    statuses = {
        file_id: brute_force.check_file_structure(text)[0]
        for file_id, text in texts.items()
    }
    rejection_reasons = {
        file_id: reason
        for file_id, _, reason in read_table_rows(tmp_path, "refused_files")
    }
    assert rejection_reasons == {
        file_id: status
        for file_id, status in statuses.items()
        if status not in ("ok", "no_records")
    }


def test_scan_is_independent_of_large_file_threshold(spark, odd_dir):
    files_df = tables.landed_files(spark, odd_dir)
    assert_same_rows(
        archive.scan_files(files_df, large_file_bytes=1000),
        archive.scan_files(files_df),
    )


def test_file_check_reports_structure_and_duplicates(spark, data_dir, texts):
    first_id_by_text = {text: file_id for file_id, text in reversed(texts.items())}
    expected = [
        (
            file_id,
            *brute_force.check_file_structure(text),
            first_id_by_text[text] if first_id_by_text[text] != file_id else None,
        )
        for file_id, text in texts.items()
    ]
    assert_same_rows(raw_data.csv_file_check(spark, data_dir), expected)


def test_deduplicates_column_names(spark, data_dir, texts):
    columns_by_file = {
        file_id: brute_force.parse_csv(text)[0] for file_id, text in texts.items()
    }
    expected = [
        (file_id, position, *pair)
        for file_id, names in columns_by_file.items()
        for position, pair in enumerate(
            zip(names, brute_force.deduplicate_column_names(names))
        )
    ]
    assert_same_rows(raw_data.csv_duplicate_headers(spark, data_dir), expected)


def test_initial_load_matches_brute_force(spark, data_dir, texts, tmp_path):
    # Parse the values with the reference SQL, treating each file as a separate delivery.
    text_by_date = {
        date(2000, 1, 1) + timedelta(i): text for i, text in enumerate(texts.values())
    }
    feed = [
        (*row, day)
        for day, text in text_by_date.items()
        for row in brute_force.parse_file_rows(text)
    ]
    columns, rows = run_sql(
        write_tables(tmp_path, transaction_feed=feed),
        prepend_required_views("FROM feed_lines"),
    )
    lines = [dict(zip(columns, row)) for row in rows]
    expected = brute_force.expected_initial_load(
        [
            [line for line in lines if line["delivery_date"] == day]
            for day in text_by_date
        ]
    )
    assert_same_rows(loading.csv_files_first_load(spark, data_dir), expected)


def test_initial_load_reports_rejections_and_is_idempotent(spark, tmp_path):
    def make_csv_line(transaction_id, detail_id, amount="5"):
        return f"{transaction_id},1,,2024-05-06,{amount},{detail_id},{transaction_id},7,,1,5,5"

    contents = [
        [CSV_HEADER_LINE, make_csv_line(1, 10), make_csv_line(2, 20)],
        [CSV_HEADER_LINE, make_csv_line(1, 11, amount="6"), make_csv_line(3, 20)],
        [CSV_HEADER_LINE, make_csv_line(4, 40), make_csv_line(4, 41, amount="5.0")],
        [CSV_HEADER_LINE, make_csv_line(5, "x")],
        [CSV_HEADER_LINE, make_csv_line(6, 60) + ","],
        ["StoreID", "1"],
    ]
    rows = [
        (file_id, "export.csv", datetime(2024, 5, 6), "\n".join(lines))
        for file_id, lines in enumerate(contents)
    ]
    files_df = create_df(spark, rows, LANDED_FILES_SCHEMA)
    warehouse = Warehouse(spark, str(tmp_path))

    assert [load_archive(files_df, warehouse).status for _ in range(2)] == [
        "loaded",
        "nothing_new",
    ]
    assert_same_rows(
        warehouse.headers.read().select("transaction_id", "total_amount"), [(1, 5.0)]
    )
    assert_same_rows(warehouse.details.read().select("transaction_detail_id"), [(10,)])
    rejection_reasons = dict(read_table_rows(tmp_path, "rejected_files"))
    assert rejection_reasons == {
        2: "duplicate_key",
        3: "bad_value",
        4: "long_records",
        5: "missing_columns",
    }
    excluded_transactions = read_table_rows(tmp_path, "left_out_transactions")
    assert_same_rows(
        excluded_transactions,
        [(2, 0, "shared_detail_key", 20), (3, 1, "shared_detail_key", 20)],
    )


def test_initial_load_recovers_from_crash_between_appends(spark, tmp_path):
    files_df = create_df(
        spark,
        [(1, "export.csv", datetime(2024, 5, 6), f"{CSV_HEADER_LINE}\n1,,,,,10,1")],
        LANDED_FILES_SCHEMA,
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with stop_at(Table, "append", 1), pytest.raises(Stop):
        load_archive(files_df, warehouse)
    assert load_archive(files_df, warehouse).status == "loaded"
    assert (warehouse.headers.read().count(), warehouse.details.read().count()) == (
        1,
        1,
    )


def test_scan_handles_large_fields_and_unbalanced_quotes(spark):
    # Synthetic edge cases: a million-character field of quotes, commas and newlines, and an unclosed quote.
    note = '"' + '"",\n' * 250_000 + '"'
    texts = [
        f"{CSV_HEADER_LINE},Note\n1,,,,,2,1,,,,,,{note}\n",
        f'{CSV_HEADER_LINE}\n1,"open,,,,2,1\n3,a"b\r,,,,4,3\n',
    ]
    files_df = create_df(
        spark,
        [
            (file_id, "", datetime(2024, 5, 6), text)
            for file_id, text in enumerate(texts)
        ],
        LANDED_FILES_SCHEMA,
    )
    scanned_df = archive.scan_files(files_df).select("file_id", "transaction_detail_id")
    assert_same_rows(scanned_df, [(0, "2"), (1, "2"), (1, "4")])
