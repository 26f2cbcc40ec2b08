"""Tests for the CLI and shared folder resolution."""

from datetime import datetime
from types import SimpleNamespace
from pathlib import Path

import pytest

from tests.support import read_table_rows, write_tables
from tillflow.cli import main
from tillflow.plans.catalog import all_jobs
from tillflow.sources.landing import DEFAULT_CSV_HEADER
from tillflow.sources.storage import get_shared_folder
from tillflow.sources.warehouse import AUXILIARY_TABLE_SCHEMAS

pytestmark = pytest.mark.usefixtures("spark")


def test_load_reports_each_delivery_and_exits_nonzero_on_rejection(tmp_path, capsys):
    def write_delivery(day, transaction_id, detail_transaction_id):
        partition_dir = tmp_path / "landing" / f"delivery_date=2024-05-0{day}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "export.csv").write_text(
            f"{','.join(DEFAULT_CSV_HEADER)}\n{transaction_id},7,,2024-05-01,5,{transaction_id}0,{detail_transaction_id}\n"
        )
        return str(partition_dir)

    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["load", write_delivery(1, 1, 1), warehouse_dir]) == 0
    write_delivery(2, 2, 3)
    assert main(["catch-up", landing_dir, warehouse_dir]) == 1
    write_delivery(3, 4, 4)
    assert main(["watch", landing_dir, warehouse_dir]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "2024-05-01 loaded: +1 headers, +1 details",
        "2024-05-02 id_mismatch: +0 headers, +0 details",
    ]

    assert (
        main(
            [
                "run",
                "sales_by_store_id",
                warehouse_dir,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert read_table_rows(tmp_path / "report", "result") == [(7, 2, 10.0)]


def test_rejected_delivery_is_salvaged_and_compaction_preserves_all_tables(
    tmp_path, capsys
):
    export_path = tmp_path / "export.csv"
    warehouse_dir = write_tables(tmp_path / "tables", stores=[(7, "Alder")])
    export_path.write_text(
        f"{','.join(DEFAULT_CSV_HEADER)}\n1,7,,2024-05-01,5,10,1\n2,7,,2024-05-01,6,20,3\n"
    )
    compacted_dir = str(tmp_path / "first")
    recompacted_dir = str(tmp_path / "second")
    assert main(["compact", warehouse_dir, compacted_dir]) == 0
    for command in ("load", "salvage"):
        assert (
            main([command, str(export_path), compacted_dir, "--day", "2024-05-02"]) == 1
        )
    assert main(["erase-lapsed", compacted_dir, "2024-01-01"]) == 0
    assert main(["compact", compacted_dir, recompacted_dir]) == 0
    assert (
        main(
            ["export", recompacted_dir, str(tmp_path / "months"), "--months", "2024-05"]
        )
        == 0
    )

    assert capsys.readouterr().out.splitlines() == [
        "2024-05-02 id_mismatch: +0 headers, +0 details",
        "purchases: 1 broken, 1 loaded",
        "Erased 0 customers from 0 rows",
        "folder=2024-05 line_count=1 transaction_count=1 header_total=5.0 line_total=0.0",
    ]
    for table_name in AUXILIARY_TABLE_SCHEMAS:
        assert (
            read_table_rows(recompacted_dir, table_name)
            == read_table_rows(compacted_dir, table_name)
            != []
        )


def test_initial_load_then_batch_load_and_merge(tmp_path, capsys):
    archived_csv = f"{','.join(DEFAULT_CSV_HEADER)}\n1,7,,,5,10,1\n"
    data_dir = write_tables(
        tmp_path / "tables",
        landed_files=[(1, "export.csv", datetime(2024, 5, 1), archived_csv)],
        staged_transactions=[(1, 7, None, None, 9.0), (2, 7, None, None, 4.0)],
        staged_details=[(11, 1, *[None] * 5), (20, 2, *[None] * 5)],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    for command in ("first-load", "load-batch", "load-batch", "add-late-lines"):
        assert main([command, data_dir, warehouse_dir]) == 0
    assert main(["merge", data_dir, warehouse_dir]) == 0

    expected_lines = [
        "loaded",
        "loaded",
        "nothing_new",
        "+1 details",
        "headers: 1 updated",
        "details: none",
    ]
    [merge_dir] = Path(warehouse_dir, "merges").iterdir()
    assert capsys.readouterr().out.splitlines() == [
        *expected_lines,
        f"Rows set aside and files replaced are in {merge_dir}",
    ]


@pytest.mark.parametrize("command", ["load", "catch-up", "compact", "export", "charts"])
def test_missing_input_path_fails_without_writing(tmp_path, capsys, command):
    assert main([command, str(tmp_path / "mistyped"), str(tmp_path / "output")]) == 2
    assert "mistyped" in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_charts_are_published(odd_dir, tmp_path, capsys):
    assert main(["charts", odd_dir, str(tmp_path)]) == 0
    assert sorted(capsys.readouterr().out.split()) == sorted(
        map(str, tmp_path.iterdir())
    )


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert [name for name, _ in listed_jobs] == list(all_jobs())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
