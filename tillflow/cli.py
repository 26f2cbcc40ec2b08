"""Command-line interface to load, maintain and export a warehouse, or run any job by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillflow.loads import (
    batch,
    corrections,
    daily,
    exports,
    first_load,
    quarantine,
    retention,
    rollback,
)
from tillflow.operators.offers import QUARANTINE_OUTCOMES
from tillflow.plans import catalog
from tillflow.session import build_session
from tillflow.sources.landing import open_delivery, read_deliveries, stream_deliveries
from tillflow.sources.storage import require_path
from tillflow.sources.tables import (
    landed_files,
    save,
    staged_details,
    read_staged_headers,
    table_path,
)
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.loading import IncrementalLoad


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return an exit code for scheduler alerts: 1 for rejected input, 2 for a bad path or date."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return options.command(options) or 0
    except (FileNotFoundError, rollback.UnknownDelivery) as error:
        print(error, file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    for name, handler in (("load", _load), ("salvage", _salvage)):
        load = add_command(name, handler, "delivery", "warehouse")
        load.add_argument(
            "--day",
            type=date.fromisoformat,
            help="default: the date in the folder name, or else today",
        )
    add_command("catch-up", _catch_up, "landing", "warehouse")
    watch = add_command("watch", _watch, "landing", "warehouse")
    watch.add_argument(
        "--every",
        help='how often to look, such as "5 minutes"; default: load what is there and stop',
    )
    add_command("first-load", _first_load, "data_dir", "warehouse")
    add_command("load-batch", _load_batch, "data_dir", "warehouse")
    add_command("add-late-lines", _add_late_lines, "data_dir", "warehouse")
    add_command("merge", _merge, "data_dir", "warehouse")
    add_command("take-back", _take_back, "landing", "warehouse").add_argument(
        "day", type=date.fromisoformat
    )
    add_command("erase-lapsed", _erase_lapsed, "warehouse").add_argument(
        "cutoff", type=date.fromisoformat
    )
    add_command("compact", _compact, "warehouse", "target")
    export = add_command("export", _export, "warehouse", "output")
    export.add_argument("--months", nargs="+", metavar="YYYY-MM", help="default: all")
    add_command("charts", _charts, "data_dir", "output")
    add_command("jobs", _jobs)
    run = add_command("run", _run)
    run.add_argument("job", choices=catalog.all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a new folder for the result and all else that the job writes"
    )
    return parser


def _load(options: argparse.Namespace) -> int:
    """Load one CSV delivery into a warehouse."""
    return _report_outcomes(
        [daily.load_delivery(options.delivery, _open_warehouse(options), options.day)]
    )


def _salvage(options: argparse.Namespace) -> int:
    """Load the valid transactions from one CSV delivery and quarantine the rest."""
    warehouse = _open_warehouse(options)
    feed_df = read_deliveries(
        warehouse.spark, [open_delivery(warehouse.spark, options.delivery, options.day)]
    )
    counts = _print_counts(
        quarantine.load_with_quarantine(feed_df, warehouse), "outcome", "purchases"
    )
    return int(not counts.keys().isdisjoint(QUARANTINE_OUTCOMES))


def _catch_up(options: argparse.Namespace) -> int:
    """Load all unprocessed deliveries from a landing folder."""
    return _report_outcomes(
        daily.load_pending(options.landing, _open_warehouse(options))
    )


def _watch(options: argparse.Namespace) -> None:
    """Stream deliveries into the warehouse as they arrive."""
    job = IncrementalLoad(
        options.landing, _open_warehouse(options), f"{options.warehouse}/stream"
    )
    job.start(
        stream_deliveries(job.spark, options.landing), options.every
    ).awaitTermination()


def _first_load(options: argparse.Namespace) -> int:
    """Run the initial load of a new warehouse from a data folder's CSV archive."""
    warehouse = _open_warehouse(options)
    return _report_batch(
        first_load.load_archive(
            landed_files(warehouse.spark, options.data_dir), warehouse
        )
    )


def _load_batch(options: argparse.Namespace) -> int:
    """Append new transactions from a data folder's staged batch."""
    return _report_batch(
        batch.load_batch(*_read_staged_batch(options), _open_warehouse(options))
    )


def _add_late_lines(options: argparse.Namespace) -> None:
    """Append late-arriving line items from a data folder's staged batch to existing transactions."""
    warehouse = _open_existing_warehouse(options)
    late_lines_df = corrections.append_late_lines(
        staged_details(warehouse.spark, options.data_dir), warehouse
    )
    print(f"+{late_lines_df.count()} details")


def _merge(options: argparse.Namespace) -> None:
    """Upsert a data folder's staged batch, including corrections, into the warehouse."""
    merge_result = corrections.upsert_batch(
        *_read_staged_batch(options), _open_existing_warehouse(options)
    )
    _print_counts(merge_result.headers, "merge_action", "headers")
    _print_counts(merge_result.details, "merge_action", "details")
    print(f"Rows set aside and files replaced are in {merge_result.folder}")


def _take_back(options: argparse.Namespace) -> int:
    """Roll back one day's delivery and reload the later deliveries."""
    return _report_outcomes(
        rollback.roll_back_delivery(
            options.day, options.landing, _open_existing_warehouse(options)
        )
    )


def _erase_lapsed(options: argparse.Namespace) -> None:
    """Erase the IDs of customers with no transactions on or after the cutoff date."""
    erasure = retention.erase_inactive_customers(
        build_session(), options.warehouse, options.cutoff
    )
    print(f"Erased {erasure.customers} customers from {erasure.rows} rows")
    if erasure.rows:
        print(
            f"The replaced files still hold their ids. Delete {erasure.folder} to be rid of them"
        )


def _compact(options: argparse.Namespace) -> None:
    """Write a compacted copy of the warehouse, sorted by key."""
    _open_existing_warehouse(options).compact_to(options.target)


def _export(options: argparse.Namespace) -> None:
    """Export denormalized line items partitioned by month, and print the control totals."""
    warehouse = _open_existing_warehouse(options)
    exports.export_months(
        warehouse.headers.read(),
        warehouse.details.read(),
        options.output,
        options.months,
    )
    for totals in sorted(
        exports.control_totals(warehouse.spark, options.output).collect()
    ):
        print(*(f"{name}={value}" for name, value in totals.asDict().items()))


def _charts(options: argparse.Namespace) -> None:
    """Publish the source tables for the four sales charts."""
    for name in exports.publish_charts(
        build_session(), options.data_dir, options.output
    ):
        print(table_path(options.output, name))


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs that can be run by name."""
    for topic in catalog.TOPICS:
        print(f"\n{topic.__doc__}")
        for name, job in catalog.get_module_jobs(topic).items():
            print(f"  {name:28} {job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job on a data folder, and show the first rows or save the full result."""
    job = catalog.all_jobs()[options.job]
    job_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result = job(build_session(), options.data_dir, **job_kwargs)
    if options.output:
        save(result, options.output, "result")
        print(table_path(options.output, "result"))
    else:
        result.show(truncate=40)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _open_existing_warehouse(options: argparse.Namespace) -> Warehouse:
    """Open a warehouse, failing if its header table does not exist.

    A missing table reads as empty, so a mistyped path would otherwise go unnoticed.
    """
    warehouse = _open_warehouse(options)
    require_path(
        warehouse.spark, warehouse.headers.path, "The warehouse's header table"
    )
    return warehouse


def _read_staged_batch(options: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    spark = build_session()
    return read_staged_headers(spark, options.data_dir), staged_details(
        spark, options.data_dir
    )


def _print_counts(df: DataFrame, column: str, title: str) -> dict[str, int]:
    counts = dict(sorted(df.groupBy(column).count().collect()))
    print(
        f"{title}:",
        ", ".join(f"{count} {label}" for label, count in counts.items()) or "none",
    )
    return counts


def _report_batch(outcome: batch.BatchOutcome) -> int:
    print(outcome.status, *outcome.reasons, sep="\n  ")
    return int(outcome.status == "refused")


def _report_outcomes(outcomes: Sequence[daily.DeliveryOutcome]) -> int:
    for outcome in outcomes:
        summary = f"+{outcome.headers_added} headers, +{outcome.details_added} details"
        print(f"{outcome.delivery_date} {outcome.status}: {summary}")
    return int(any(outcome.rejected for outcome in outcomes))
