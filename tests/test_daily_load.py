"""Tests for the daily load using handwritten deliveries and random backlogs. Invalid records are synthetic."""

import csv
import gzip
import io
from dataclasses import astuple
from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from tests import odd_tables
from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    create_df,
    run_sql,
    new_session_with_conf,
    stop_at,
    write_tables,
)
from tillflow.execution import get_parallelism
from tillflow.functions.csv_text import BYTE_ORDER_MARK
from tillflow.loads import daily
from tillflow.operators.records import union_as_records
from tillflow.plans.plain_sql import build_job_sql
from tillflow.schemas import DETAILS_SCHEMA, RAW_FEED_SCHEMA, HEADERS_SCHEMA
from tillflow.sources.landing import (
    DEFAULT_CSV_HEADER,
    write_feed_to_landing,
    open_delivery,
    parse_deliveries,
    read_deliveries,
    stream_deliveries,
)
from tillflow.sources.storage import get_shared_folder
from tillflow.sources.warehouse import Table, Warehouse

CSV_HEADER_LINE = ",".join(DEFAULT_CSV_HEADER)
DAY_ONE = [
    "1,1,10,2024-03-30,300.0,11,1,100,,2,200.0,100.0",
    "1,1,10,2024-03-30 00:00:00,300.0,12,1,101,7,1,100.0,100.0",
    "2,2,NA, 2024-03-31 02:30:00 ,100.0,21,2,101,,1,100.0,100.0",
    "3,3,11,2024-03-31T14:07:09.987,400.0,31,3,102,,4,400.0,100.0",
    '4,9,12,"not a ""date"",\nat all",50.0,41,4,103,,1,50.0,50.0',
    "5,,13,2024-04-02 09:00:00,,51,5,104",
]
DAY_ONE_HEADERS = [
    (1, 1, 10, "2024-03-30 00:00:00", 300.0),
    (2, 2, None, "2024-03-31 02:30:00", 100.0),
    (3, 3, 11, "2024-03-31 14:07:09", 400.0),
    (4, 9, 12, None, 50.0),
    (5, None, 13, "2024-04-02 09:00:00", None),
]


def record(transaction_id, detail_id, amount="5.0", line_key=None):
    return f"{transaction_id},1,,2024-04-03,{amount},{detail_id},{transaction_id if line_key is None else line_key},100,,1,5.0,5.0"


def write_delivery(
    landing_dir: Path, day: int, records: list[str], header_line: str = CSV_HEADER_LINE
) -> str:
    delivery_dir = landing_dir / f"delivery_date={date(2024, 5, day)}"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "export.csv").write_text("\n".join([header_line, *records]))
    return str(delivery_dir)


def read_warehouse_records(warehouse: Warehouse):
    return union_as_records(warehouse.headers.read(), warehouse.details.read())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_load_delivery_writes_typed_headers_and_details_idempotently(
    warehouse, tmp_path
):
    location = write_delivery(tmp_path, 1, DAY_ONE)
    assert astuple(daily.load_delivery(location, warehouse)) == (
        date(2024, 5, 1),
        6,
        "loaded",
        5,
        6,
    )
    assert_same_rows(warehouse.headers.read().select(*HEADERS_SCHEMA), DAY_ONE_HEADERS)
    assert_same_rows(
        warehouse.details.read().filter("product_id = 104").select(*DETAILS_SCHEMA),
        [(51, 5, 104, *[None] * 4)],
    )

    files_before = list_data_files(warehouse.headers.path, warehouse.details.path)
    assert daily.load_delivery(location, warehouse).status == "nothing_new"
    assert (
        list_data_files(warehouse.headers.path, warehouse.details.path) == files_before
    )
    assert not list(Path(get_shared_folder(warehouse.spark)).glob("tillflow/staging-*"))


def test_load_rejects_invalid_deliveries_and_continues(warehouse, tmp_path):
    deliveries = [
        ("loaded", DAY_ONE),
        ("id_mismatch", [record(7, 71), record(8, 81, line_key="08")]),
        ("id_mismatch", [record("", 71)]),
        ("bad_value", [record("abc", 71)]),
        ("bad_value", [record(7, "")]),
        ("long_record", [record(7, 71) + ",surplus"]),
        ("long_record", [record(7, 71) + ",,surplus"]),
        # An unclosed quote is kept in the field value, so a truncated export is not mistaken for a complete one.
        ("bad_value", [record(7, 71)[:-3] + '"5']),
        ("long_record", [record(7, 71).replace("2024", '"2024'), record(8, 81)]),
        ("duplicate_key", [record(7, 71, "300"), record(7, 72, "300.0")]),
        ("duplicate_key", [record(7, 71), record(7, 71)]),
        ("duplicate_key", [record(7, 71), record(8, 71)]),
        ("duplicate_key", [record(8, 11)]),
        ("nothing_new", []),
        ("nothing_new", [record(3, 31, "1.0"), record(1, 13), record(1, 13)]),
        ("loaded", [record(7, 71), record(7, 72), record(1, 71)]),
    ]
    for day, (_, records) in enumerate(deliveries, start=1):
        write_delivery(tmp_path, day, records)
    write_delivery(
        tmp_path, 20, [record(9, 91)], CSV_HEADER_LINE.replace("Quantity", "Units")
    )

    outcomes = daily.load_pending(str(tmp_path), warehouse)
    assert [outcome.status for outcome in outcomes] == [
        *(status for status, _ in deliveries),
        "missing_columns",
    ]
    assert_same_rows(warehouse.run_log.read(), map(astuple, outcomes))
    new_header = (7, 1, None, "2024-04-03 00:00:00", 5.0)
    assert_same_rows(
        warehouse.headers.read().select(*HEADERS_SCHEMA), [*DAY_ONE_HEADERS, new_header]
    )
    assert warehouse.details.read().count() == 8
    assert daily.load_pending(str(tmp_path), warehouse) == []


def test_columns_are_resolved_by_name_in_single_gzip_file(warehouse, tmp_path):
    column_names = ["Note", *reversed(DEFAULT_CSV_HEADER)]
    fields = ['"a,b"', *reversed(DAY_ONE[0].split(","))]
    path = tmp_path / "export.csv.gz"
    path.write_bytes(
        gzip.compress(
            f"{','.join(column_names)}\r\n\r\n{','.join(fields)}\r\n".encode(
                "utf-8-sig"
            )
        )
    )

    assert astuple(daily.load_delivery(str(path), warehouse, date(2024, 5, 9))) == (
        date(2024, 5, 9),
        1,
        "loaded",
        1,
        1,
    )
    assert_same_rows(
        warehouse.headers.read(), [(*DAY_ONE_HEADERS[0], date(2024, 5, 9))]
    )


def test_each_delivery_file_is_parsed_with_its_own_csv_header(warehouse, tmp_path):
    delivery_dir = Path(write_delivery(tmp_path, 1, DAY_ONE[:2]))
    swapped_header = CSV_HEADER_LINE.replace("StoreID,CustomerID", "CustomerID,StoreID")
    (delivery_dir / "more [2].csv").write_text(
        f"{swapped_header}\n3,11,3,2024-03-31T14:07:09,400.0,31,3,102,,4,400.0,100.0"
    )
    (delivery_dir / "nothing.csv").touch()

    assert daily.load_delivery(str(delivery_dir), warehouse).status == "loaded"
    assert_same_rows(
        warehouse.headers.read().select(*HEADERS_SCHEMA),
        [DAY_ONE_HEADERS[0], DAY_ONE_HEADERS[2]],
    )


@pytest.mark.parametrize("date_text", ['a "b", c', "a\r\nb"])
def test_large_export_is_partitioned_without_changing_rows(spark, tmp_path, date_text):
    quoted = '"' + date_text.replace('"', '""') + '"'
    records = [record(key, key).replace("2024-04-03", quoted) for key in range(200)] + [
        "",
        "1,2",
        record(0, 0) + ",x",
    ]
    delivery = open_delivery(
        spark,
        write_delivery(tmp_path, 1, records, f"{BYTE_ORDER_MARK}{CSV_HEADER_LINE}"),
    )
    unsplit_rows = read_deliveries(spark, [delivery]).collect()
    assert (
        len(unsplit_rows) == 202
        and sum(row.transaction_date == date_text for row in unsplit_rows) == 200
    )

    file_size = Path(delivery.location, "export.csv").stat().st_size
    session = new_session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": str(file_size // 5 + 1)}
    )
    partitioned_df = read_deliveries(session, [delivery])
    assert_same_rows(partitioned_df, unsplit_rows)
    num_partitions = (
        partitioned_df.selectExpr("spark_partition_id()").distinct().count()
    )
    assert num_partitions == (get_parallelism(spark) if "\n" in date_text else 5)


def test_whole_file_split_and_streaming_reads_match_python_csv(spark, tmp_path):
    simple_records = [
        record(1, 1),
        record(2, 2)[:-3] + '"5.0"',
        "",
        " ",
        record(3, 3) + ",,surplus",
        record(4, 4) + ",",
    ]
    edge_case_records = [
        *simple_records,
        '5,"a\r\n\n1,2\n""b",6',
        '7,a 5" nail',
        '8,"x\n",",\ny"',
        CSV_HEADER_LINE,
    ]
    csv_texts = [
        CSV_HEADER_LINE + header_sep + record_sep.join(records)
        for records in (simple_records, edge_case_records)
        for header_sep in ("\n", "\r\n")
        for record_sep in ("\n", "\r\n")
    ]
    landing_dir = tmp_path / "landing"
    deliveries = [
        open_delivery(spark, write_delivery(landing_dir, day, [], text))
        for day, text in enumerate(csv_texts, 1)
    ]
    expected = [
        (
            *(field or None for field in (fields + [""] * 12)[:12]),
            delivery.day,
            len(fields) > 12,
        )
        for delivery, text in zip(deliveries, csv_texts)
        for fields in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    ]
    for session in (
        spark,
        new_session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "100"}),
    ):
        assert_same_rows(read_deliveries(session, deliveries), expected)

    streamed_rows = []
    writer = stream_deliveries(spark, str(landing_dir)).writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(
            parse_deliveries(batch_df, deliveries).collect()
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(streamed_rows, expected)


def test_interrupted_delivery_is_completed_and_logged_before_later_ones(
    warehouse, tmp_path, monkeypatch
):
    write_delivery(tmp_path, 1, [record(1, 10)])
    with stop_at(Table, "append", 1), pytest.raises(Stop):
        daily.load_pending(str(tmp_path), warehouse)
    write_delivery(tmp_path, 2, [record(2, 20)])

    appends, original_append = [], Table.append

    def spy_append(table, df):
        date_column = "loaded_on" if "loaded_on" in df.columns else "delivery_date"
        appends.extend(
            (Path(table.path).stem, row[date_column].day) for row in df.collect()
        )
        original_append(table, df)

    monkeypatch.setattr(Table, "append", spy_append)
    outcomes = daily.load_pending(str(tmp_path), warehouse)
    assert [astuple(outcome)[2:] for outcome in outcomes] == [("loaded", 1, 1)] * 2
    first_day_appends = [("stored_transactions", 1), ("run_log", 1)]
    assert appends == [
        *first_day_appends,
        ("stored_details", 2),
        ("stored_transactions", 2),
        ("run_log", 2),
    ]


def test_restart_compares_all_pending_deliveries_with_stored_tables_once(
    warehouse, tmp_path
):
    write_delivery(tmp_path, 1, [record(1, 10)])
    with stop_at(Table, "append", 1), pytest.raises(Stop):
        daily.load_pending(str(tmp_path), warehouse)
    later_deliveries = [
        ("duplicate_key", [record(2, 10)]),
        ("duplicate_key", [record(3, 30), record(3, 30)]),
        ("id_mismatch", [record("", 40)]),
        ("bad_value", [record(4, "")]),
        ("nothing_new", []),
        ("loaded", [record(1, 10), record(1, 10), record(3, 30)]),
    ]
    for day, (_, records) in enumerate(later_deliveries, start=2):
        write_delivery(tmp_path, day, records)

    with patch.object(
        daily, "compare_with_stored", wraps=daily.compare_with_stored
    ) as compare_spy:
        outcomes = daily.load_pending(str(tmp_path), warehouse)
    assert [outcome.status for outcome in outcomes] == [
        "loaded",
        *(status for status, _ in later_deliveries),
    ]
    assert_same_rows(warehouse.run_log.read(), map(astuple, outcomes))
    assert_same_rows(
        read_warehouse_records(warehouse).select("record_id"),
        [(1,), (3,), (10,), (30,)],
    )
    assert compare_spy.call_count == 1


def test_interrupted_delivery_takes_precedence_over_late_arriving_earlier_delivery(
    warehouse, tmp_path
):
    write_delivery(tmp_path, 2, [record(1, 10)])
    with stop_at(Table, "append", 1), pytest.raises(Stop):
        daily.load_pending(str(tmp_path), warehouse)
    write_delivery(tmp_path, 1, [record(1, 11)])

    assert [
        outcome.status for outcome in daily.load_pending(str(tmp_path), warehouse)
    ] == ["nothing_new", "loaded"]
    assert_same_rows(
        read_warehouse_records(warehouse).select("record_id"), [(1,), (10,)]
    )


def test_restart_does_not_commit_leftover_files_from_killed_append(
    spark, warehouse, tmp_path
):
    # Hadoop's output committer stages a completed task's output here until the job commits.
    task_output_dir = (
        f"{warehouse.details.path}/_temporary/0/task_202405010000_0001_m_000000"
    )
    create_df(spark, [(71, 7, 100, None, 1, 5.0, 5.0)], DETAILS_SCHEMA).write.parquet(
        task_output_dir
    )
    daily.load_delivery(write_delivery(tmp_path, 1, [record(7, 71)]), warehouse)
    assert warehouse.details.read().count() == 1


def test_empty_delivery_creates_empty_tables_with_expected_schemas(
    spark, warehouse, tmp_path
):
    daily.load_delivery(write_delivery(tmp_path, 1, []), warehouse)
    for table in (warehouse.headers, warehouse.details):
        written_df = spark.read.parquet(table.path)
        assert written_df.dtypes == list(table.schema.items()) and written_df.isEmpty()


def test_corrupt_table_fails_load_instead_of_being_treated_as_empty(
    warehouse, tmp_path
):
    Path(warehouse.headers.path).mkdir(parents=True)
    Path(warehouse.headers.path, "part-0.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="part-0.parquet"):
        daily.load_delivery(write_delivery(tmp_path, 1, DAY_ONE), warehouse)
    assert warehouse.details.read().isEmpty()


def test_feed_missing_required_column_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="quantity"):
        daily.load_feed(
            create_df(spark, [], RAW_FEED_SCHEMA).drop("quantity"), warehouse
        )


def test_backlog_load_matches_incremental_daily_loads(spark, tmp_path):
    rows = odd_tables.generate_feed(Random(2), deliveries=6)
    backlog_warehouse, daily_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at_once", "day_by_day")
    )
    deliveries = [
        [row for row in rows if row[-1] == day]
        for day in sorted({row[-1] for row in rows})
    ]
    outcomes = [
        daily.load_feed(create_df(spark, delivery, RAW_FEED_SCHEMA), daily_warehouse)[0]
        for delivery in deliveries
    ]
    assert (
        daily.load_feed(create_df(spark, rows, RAW_FEED_SCHEMA), backlog_warehouse)
        == outcomes
    )
    assert_same_rows(
        read_warehouse_records(backlog_warehouse),
        read_warehouse_records(daily_warehouse),
    )


@pytest.mark.parametrize("seed", range(3))
def test_backlog_with_key_conflicts_matches_reference_sql(
    spark, warehouse, tmp_path, seed
):
    rng = Random(seed)
    rows = [
        (*record(rng.randrange(25), rng.randrange(45)).split(","), date(2024, 5, day))
        for day in range(1, 25)
        for _ in range(3)
    ]
    data_dir = write_tables(tmp_path / "tables", transaction_feed=rows)
    daily.load_feed(create_df(spark, rows, RAW_FEED_SCHEMA), warehouse)
    assert_same_rows(
        warehouse.run_log.read(), run_sql(data_dir, build_job_sql("etl_run_report"))[1]
    )
    assert_same_rows(
        read_warehouse_records(warehouse),
        run_sql(data_dir, build_job_sql("etl_end_to_end"))[1],
    )


@pytest.mark.parametrize("appends_done", [1, 2, 3])
def test_restart_completes_backlog_interrupted_between_writes(
    spark, warehouse, tmp_path, appends_done
):
    # The first delivery would pass validation once the last one is loaded, but it must stay rejected.
    deliveries = [
        [record(1, 10), record(1, 10), record(9, 90)],
        [record(2, 20)],
        [record(1, 10), record(3, 30)],
    ]
    rows = [
        (*line.split(","), date(2024, 5, day))
        for day, lines in enumerate(deliveries, 1)
        for line in lines
    ]
    landing_dir = str(tmp_path / "landing")
    write_feed_to_landing(create_df(spark, rows, RAW_FEED_SCHEMA), landing_dir)

    with stop_at(Table, "append", appends_done), pytest.raises(Stop):
        daily.load_pending(landing_dir, warehouse)
    daily.load_pending(landing_dir, Warehouse(spark, warehouse.folder))

    assert_same_rows(
        read_warehouse_records(warehouse).select("record_id"),
        [(1,), (2,), (3,), (10,), (20,), (30,)],
    )
    run_log_df = warehouse.run_log.read().select(
        "status", "headers_added", "details_added"
    )
    assert_same_rows(
        run_log_df, [("duplicate_key", 0, 0), ("loaded", 1, 1), ("loaded", 2, 2)]
    )
