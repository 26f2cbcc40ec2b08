"""Roll back an incorrectly loaded delivery, leaving the warehouse as if it had never been received.

Deleting its rows isn't enough. Later deliveries were validated against them: they skipped its transactions as already
stored, and may have been rejected for key conflicts. So the warehouse is first restored to its state before the
delivery, in a single file swap, and the later deliveries are then reloaded. A rerun uses the run log to determine which
of the two steps remains.
"""

from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql.functions import col, isnull

from tillflow.execution import create_literal_df, run_concurrently
from tillflow.loads import daily
from tillflow.loads.daily import DeliveryOutcome, DeliveryReader
from tillflow.loads.intents import get_started_days
from tillflow.sources.landing import list_delivery_folders
from tillflow.sources.swaps import Swap, collect_file_names, read_files, with_file_name
from tillflow.sources.warehouse import (
    RUN_LOG_SCHEMA,
    TAKEN_BACK,
    UNDONE,
    Table,
    Warehouse,
)


class UnknownDelivery(LookupError):
    """Raised when no load was ever started for the given delivery date."""


def roll_back_delivery(
    day: date,
    landing_dir: str,
    warehouse: Warehouse,
    reader: DeliveryReader | None = None,
) -> list[DeliveryOutcome]:
    """Roll back and permanently block the delivery for ``day``, then reload later deliveries and return their outcomes.

    All later deliveries must still be in the landing folder; otherwise nothing is changed. Previously rejected ones are
    revalidated too. Rows from earlier deliveries or other sources are unaffected. Salvages of the later deliveries and
    corrections to their rows must be reapplied. A rerun resumes an interrupted rollback and is a no-op after a
    completed one. Callers that already have the later deliveries' rows can supply a custom ``reader``.
    """
    warehouse.finish_swaps()
    if day not in warehouse.days_logged(TAKEN_BACK):
        _undo_loads_since(day, landing_dir, warehouse)
    undone_days = warehouse.days_logged(UNDONE)
    to_reload = [
        delivery
        for delivery in daily.pending_deliveries(landing_dir, warehouse)
        if delivery.day in undone_days
    ]
    return daily.resume_and_load(to_reload, warehouse, reader)


def _undo_loads_since(day: date, landing_dir: str, warehouse: Warehouse) -> None:
    """Delete the rows loaded on or after ``day`` and mark those loads as undone."""
    spark = warehouse.spark
    run_log = warehouse.run_log
    log_entries = [DeliveryOutcome(*row) for row in run_log.read().collect()]
    old_log_files = (
        collect_file_names(with_file_name(run_log.read())) if log_entries else []
    )
    interrupted_days = get_started_days(warehouse) - {
        entry.delivery_date for entry in log_entries
    }
    log_entries += [
        DeliveryOutcome(load_day, None, UNDONE)
        for load_day in interrupted_days
        if load_day >= day
    ]
    if not any(entry.delivery_date == day for entry in log_entries):
        raise UnknownDelivery(f"The warehouse has seen no delivery of {day}")

    swap = Swap.begin(spark, warehouse.folder)
    delete_tasks = (
        partial(_stage_table_delete, swap, table, day)
        for table in (warehouse.headers, warehouse.details)
    )
    later_days = {
        entry.delivery_date for entry in log_entries if entry.delivery_date > day
    }.union(*run_concurrently(spark, *delete_tasks))
    blocked_days = {
        day,
        *(entry.delivery_date for entry in log_entries if entry.status == TAKEN_BACK),
    }
    if missing_days := sorted(
        later_days - blocked_days - list_delivery_folders(spark, landing_dir).keys()
    ):
        raise FileNotFoundError(
            f"{landing_dir} lacks deliveries that must be loaded again: {', '.join(map(str, missing_days))}"
        )

    log_entries = [
        (
            replace(entry, status=UNDONE)
            if entry.delivery_date >= day and entry.status != TAKEN_BACK
            else entry
        )
        for entry in log_entries
    ]
    new_log = create_literal_df(
        spark,
        map(asdict, [*log_entries, DeliveryOutcome(day, None, TAKEN_BACK)]),
        RUN_LOG_SCHEMA,
    )
    swap.prepare(run_log.path, new_log, old_log_files)
    swap.switch([warehouse.headers.path, warehouse.details.path])


def _stage_table_delete(swap: Swap, table: Table, day: date) -> set[date]:
    """Stage the deletion of rows loaded on or after ``day``, rewriting only affected files. Return their load dates."""
    delete_condition = col("loaded_on") >= day
    if not (
        file_names := collect_file_names(
            with_file_name(table.read()).filter(delete_condition)
        )
    ):
        return set()
    affected_df = read_files(table.spark, table.path, file_names, table.schema)
    swap.prepare(
        table.path,
        affected_df.filter(isnull("loaded_on") | ~delete_condition),
        file_names,
    )
    return {
        row.loaded_on
        for row in affected_df.filter(delete_condition)
        .select("loaded_on")
        .distinct()
        .collect()
    }
