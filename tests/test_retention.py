"""Tests for erasing inactive customer IDs. All customer data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    create_df,
    stop_at,
    read_table_rows,
    write_tables,
)
from tillflow.loads.retention import (
    erase_inactive_customers,
    read_headers_after_erasure,
)
from tillflow.schemas import HEADERS_SCHEMA
from tillflow.sources import swaps
from tillflow.sources.tables import save, table_path
from tillflow.sources.warehouse import Warehouse

CUTOFF = date(2024, 10, 1)
LOADED_ON = date(2024, 11, 1)
LAPSED_CUSTOMER_IDS = {12, 13, 14}
ACTIVE_FILE_ROWS = [
    (1, 7, 10, "2020-01-01", 1.0),
    (2, 7, 10, "10/1/2024", None),
    (3, 7, 11, "2020-01-01", 3.0),
]
MIXED_FILE_ROWS = [
    (4, 7, 12, "2024-09-30 23:59:59", 4.0),
    (5, None, 13, "junk", 5.0),
    (6, 7, None, " 2020-01-01", 6.0),
]
# After erasure, customer 14's two rows are identical to the row whose customer ID was already null.
STAGED_ROWS = [
    (7, 7, 11, "2024-12-24", 7.0),
    (8, 7, 14, None, 8.0),
    (8, 7, 14, None, 8.0),
    (8, 7, None, None, 8.0),
]


def anonymized(row: tuple) -> tuple:
    return *row[:2], None if row[2] in LAPSED_CUSTOMER_IDS else row[2], *row[3:]


@pytest.fixture
def warehouse(spark, tmp_path):
    loaded_warehouse = Warehouse(spark, str(tmp_path))
    for rows in (ACTIVE_FILE_ROWS, MIXED_FILE_ROWS):
        loaded_warehouse.headers.append(
            create_df(
                spark,
                [(*row, LOADED_ON) for row in rows],
                loaded_warehouse.headers.schema,
            ).coalesce(1)
        )
    save(
        create_df(spark, STAGED_ROWS, HEADERS_SCHEMA).coalesce(1),
        loaded_warehouse.folder,
        "staged_transactions",
    )
    return loaded_warehouse


def assert_erased(data_dir: str) -> None:
    expected_stored = [
        (*anonymized(row), LOADED_ON) for row in ACTIVE_FILE_ROWS + MIXED_FILE_ROWS
    ]
    for name, expected in {
        "stored_transactions": expected_stored,
        "staged_transactions": map(anonymized, STAGED_ROWS),
    }.items():
        files = list_data_files(table_path(data_dir, name))
        assert_same_rows(
            (row.values() for file in files for row in pq.read_table(file).to_pylist()),
            expected,
        )


def test_erasure_nulls_only_inactive_customer_ids_and_is_idempotent(spark, warehouse):
    files_before = list_data_files(warehouse.headers.path)
    erasure = erase_inactive_customers(spark, warehouse.folder, CUTOFF)
    assert_erased(warehouse.folder)
    assert len(files_before & list_data_files(warehouse.headers.path)) == 1
    rows_by_table = {
        "stored_transactions": ACTIVE_FILE_ROWS + MIXED_FILE_ROWS,
        "staged_transactions": STAGED_ROWS,
    }
    expected = [
        (name, *anonymized(row), row[2] in LAPSED_CUSTOMER_IDS)
        for name, rows in rows_by_table.items()
        for row in rows
    ]
    assert_same_rows(
        read_headers_after_erasure(spark, warehouse.folder, erasure), expected
    )

    files_before = list_data_files(warehouse.headers.path)
    second_erasure = erase_inactive_customers(spark, warehouse.folder, CUTOFF)
    assert (
        read_headers_after_erasure(spark, warehouse.folder, second_erasure)
        .filter("erased")
        .isEmpty()
    )
    assert list_data_files(warehouse.headers.path) == files_before
    assert_same_rows(
        warehouse.side_table("erasure_log"), [(CUTOFF, 3, 4), (CUTOFF, 0, 0)]
    )


@pytest.mark.parametrize(
    "step, done", [("touch", 1), ("move_into", 1), ("move_into", 4)]
)
def test_interrupted_erasure_loses_no_transactions_and_completes_on_rerun(
    spark, warehouse, step, done
):
    with stop_at(swaps, step, done), pytest.raises(Stop):
        erase_inactive_customers(spark, warehouse.folder, CUTOFF)
    assert {
        row[0] for row in read_table_rows(warehouse.folder, "stored_transactions")
    } == set(range(1, 7))
    erase_inactive_customers(spark, warehouse.folder, CUTOFF)
    assert_erased(warehouse.folder)
    assert_same_rows(
        warehouse.side_table("erasure_log").filter("rows_erased > 0"), [(CUTOFF, 3, 4)]
    )


def test_next_load_completes_interrupted_file_swap_including_staged_table(
    spark, warehouse
):
    with stop_at(swaps, "move_into", 4), pytest.raises(Stop):
        erase_inactive_customers(spark, warehouse.folder, CUTOFF)
    warehouse.create()
    assert_erased(warehouse.folder)


def test_erasure_rejects_single_file_table_without_modifying_it(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_transactions=MIXED_FILE_ROWS)
    with pytest.raises(ValueError, match="single file"):
        erase_inactive_customers(spark, data_dir, CUTOFF)
    assert read_table_rows(data_dir, "stored_transactions") == MIXED_FILE_ROWS
