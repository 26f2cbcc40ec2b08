"""Tests for streaming jobs with failures, micro-batch replays and out-of-order data."""

import os
import time
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, create_df, run_sql, stop_at, read_table_rows
from tillflow.operators.feed import delivered_on
from tillflow.plans.plain_sql import build_job_sql
from tillflow.schemas import RAW_FEED_SCHEMA, HEADERS_SCHEMA
from tillflow.sources import tables
from tillflow.sources.batched import BatchedTable
from tillflow.sources.landing import (
    DEFAULT_CSV_HEADER,
    write_feed_to_landing,
    stream_deliveries,
)
from tillflow.sources.storage import glob_paths, move_into
from tillflow.sources.warehouse import Table, Warehouse
from tillflow.streaming import replay
from tillflow.streaming.loading import IncrementalLoad, LatestHeaders
from tillflow.streaming.monitors import AmountAlerts, FeedQuality, LateLines
from tillflow.streaming.reports import HourlyActivity, SalesByStore


def backdate_files(folder):
    """Set file modification times to 30 days ago to simulate a late delivery."""
    for path in Path(folder).rglob("*"):
        os.utime(path, (time.time() - 30 * 86_400,) * 2)


def crash_before_commit(job, stream):
    """Write one micro-batch, then fail before the checkpoint commit so that it is replayed."""
    write_batch = job.write_batch

    def write_and_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(job, "write_batch", write_and_fail)
        job.catch_up(stream)


def run_with_crashes(job, rows, schema, tables_written=1):
    """Run three micro-batches with injected failures and return the job's result.

    The second fails before its last table is written and the third after. Both have their input files
    backdated by 30 days.
    """
    input_dir = f"{job.folder}/inbox"
    batch_size = len(rows) // 3

    def append_input(batch_rows):
        create_df(job.spark, batch_rows, schema).coalesce(2).write.mode(
            "append"
        ).parquet(input_dir)
        return tables.create_file_stream_reader(job.spark, schema).parquet(input_dir)

    job.catch_up(append_input(rows[:batch_size]))
    stream = append_input(rows[batch_size : 2 * batch_size])
    backdate_files(input_dir)
    with stop_at(BatchedTable, "_write", tables_written - 1), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.catch_up(stream)
    job.catch_up(stream)
    append_input(rows[2 * batch_size :])
    backdate_files(input_dir)
    crash_before_commit(job, stream)
    job.catch_up(stream)
    return job.result()


@pytest.fixture
def shuffled_feed(odd_dir):
    rows = read_table_rows(odd_dir, "transaction_feed")
    return Random(0).sample(rows, len(rows))


def expected_rows(data_dir, job_name):
    return run_sql(data_dir, build_job_sql(job_name))[1]


def test_sales_by_store(spark, odd_dir, shuffled_feed, tmp_path):
    job = SalesByStore(tables.stores(spark, odd_dir), str(tmp_path))
    result = run_with_crashes(job, shuffled_feed, RAW_FEED_SCHEMA, tables_written=2)
    assert_same_rows(result, expected_rows(odd_dir, "stream_sales_by_store"))


def test_hourly_activity(spark, odd_dir, shuffled_feed, tmp_path):
    result = run_with_crashes(
        HourlyActivity(spark, str(tmp_path)), shuffled_feed, RAW_FEED_SCHEMA
    )
    assert_same_rows(result, expected_rows(odd_dir, "stream_hourly_activity"))


def test_latest_headers(spark, odd_dir, shuffled_feed, tmp_path):
    original_conf = spark.conf.getAll
    result = run_with_crashes(
        LatestHeaders(spark, str(tmp_path)), shuffled_feed, RAW_FEED_SCHEMA
    )
    assert_same_rows(result, expected_rows(odd_dir, "stream_latest_headers"))
    assert spark.conf.getAll == original_conf


def test_feed_quality_quarantines_each_invalid_row_once(
    spark, odd_dir, shuffled_feed, tmp_path
):
    job = FeedQuality(spark, str(tmp_path))
    expected_counts = expected_rows(odd_dir, "stream_feed_quality")
    assert_same_rows(
        run_with_crashes(job, shuffled_feed, RAW_FEED_SCHEMA, tables_written=2),
        expected_counts,
    )
    reason_counts = dict(job.quarantine.read().groupBy("reason").count().collect())
    mismatch_count = sum(row[2] for row in expected_counts)
    invalid_count = sum(row[3] for row in expected_counts)
    assert reason_counts == {
        "id_mismatch": mismatch_count,
        "bad_value": invalid_count - mismatch_count,
    }
    assert (
        job.quarantine.read()
        .drop("reason")
        .exceptAll(tables.read_feed(spark, odd_dir))
        .isEmpty()
    )


def test_late_lines(spark, odd_dir, shuffled_feed, tmp_path):
    in_delivery_order = sorted(shuffled_feed, key=lambda row: row[-1])
    result = run_with_crashes(
        LateLines(spark, str(tmp_path)), in_delivery_order, RAW_FEED_SCHEMA
    )
    assert_same_rows(result, expected_rows(odd_dir, "stream_late_lines"))


def test_amount_alerts_are_not_duplicated_for_resent_rows(spark, odd_dir, tmp_path):
    job = AmountAlerts(tables.stored_headers(spark, odd_dir), str(tmp_path))
    result = run_with_crashes(
        job, read_table_rows(odd_dir, "staged_transactions") * 2, HEADERS_SCHEMA
    )
    assert_same_rows(result, expected_rows(odd_dir, "stream_amount_alerts"))


def test_incremental_load(spark, odd_dir, tmp_path):
    feed_df = tables.read_feed(spark, odd_dir)
    landing_dir = f"{tmp_path}/landing"
    job = IncrementalLoad(
        landing_dir,
        Warehouse(spark, odd_dir).copy_to(f"{tmp_path}/warehouse"),
        str(tmp_path),
    )
    first_day = min(row[-1] for row in read_table_rows(odd_dir, "transaction_feed"))
    write_feed_to_landing(feed_df.filter(delivered_on([first_day])), landing_dir)
    write_feed_to_landing(
        feed_df.filter(~delivered_on([first_day])), f"{tmp_path}/waiting"
    )
    pending = glob_paths(spark, f"{tmp_path}/waiting/delivery_date=*")
    stream = stream_deliveries(spark, landing_dir)

    job.catch_up(stream)
    backdate_files(f"{tmp_path}/waiting")
    for delivery_dir in pending[:7]:
        move_into(spark, delivery_dir, landing_dir)
    with stop_at(Table, "append", 2), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.catch_up(stream)
    for delivery_dir in pending[7:]:
        move_into(spark, delivery_dir, landing_dir)
    crash_before_commit(job, stream)
    job.catch_up(stream)

    assert_same_rows(job.result(), expected_rows(odd_dir, "stream_incremental_load"))
    assert_same_rows(
        job.warehouse.run_log.read(), expected_rows(odd_dir, "etl_run_report")
    )


def test_running_load_resolves_columns_by_name_on_schema_drift(spark, tmp_path):
    default_header = ",".join(DEFAULT_CSV_HEADER)
    landing_dir = tmp_path / "landing"
    exports = [
        f"{default_header}\n1,7,50,,5,10,1",
        f"{default_header.replace('StoreID,CustomerID', 'CustomerID,StoreID')}\n2,50,7,,5,20,2",
        f"{default_header.replace('StoreID', 'Shop')}\n3,7,50,,5,30,3",
        default_header,
        "",
    ]
    landing_dir.mkdir()
    job = IncrementalLoad(
        str(landing_dir), Warehouse(spark, f"{tmp_path}/warehouse"), str(tmp_path)
    )
    query = job.start(
        stream_deliveries(spark, str(landing_dir)), every="100 milliseconds"
    )
    try:
        for day, export in enumerate(exports, start=1):
            delivery_dir = tmp_path / f"delivery_date=2024-05-0{day}"
            delivery_dir.mkdir()
            (delivery_dir / "export.csv").write_text(export)
            move_into(spark, str(delivery_dir), str(landing_dir))
            query.processAllAvailable()
    finally:
        query.stop()

    assert_same_rows(
        job.warehouse.headers.read().select(*HEADERS_SCHEMA),
        [(1, 7, 50, None, 5.0), (2, 7, 50, None, 5.0)],
    )
    statuses = [
        row.status
        for row in job.warehouse.run_log.read().orderBy("delivery_date").collect()
    ]
    assert statuses == [
        "loaded",
        "loaded",
        "missing_columns",
        "nothing_new",
        "missing_columns",
    ]


def test_full_feed_replay_with_one_delivery_per_micro_batch(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.001")
    warehouse = Warehouse(spark, data_dir).copy_to(f"{tmp_path}/warehouse")
    job = IncrementalLoad(
        replay.get_input_folder(str(tmp_path)), warehouse, str(tmp_path)
    )
    expected_log = expected_rows(data_dir, "etl_run_report")
    replay.replay_as_csv(
        tables.read_feed(spark, data_dir), job, waves=len(expected_log)
    )
    assert_same_rows(job.result(), expected_rows(data_dir, "stream_incremental_load"))
    assert_same_rows(warehouse.run_log.read(), expected_log)
