"""Load a batch of normalized, typed headers and details."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.execution import materialize
from tillflow.operators.delta import (
    compare_with_stored,
    filter_details_by_headers,
    find_key_violations,
    filter_new_transactions,
)
from tillflow.sources.storage import scratch_folder
from tillflow.sources.tables import save
from tillflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchOutcome:
    """Result of a batch load: ``loaded``, ``nothing_new`` or ``refused`` (with one reason per key violation type)."""

    status: str
    reasons: tuple[str, ...] = ()


def stage_delta(
    headers: DataFrame, details: DataFrame, stored_headers: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write the new headers and their details to ``folder``, overwriting any previous delta.

    The delta must be written to disk before any append, because recomputing it afterwards would return no rows.
    """
    new_headers = save(
        filter_new_transactions(headers, stored_headers), folder, "new_headers"
    )
    return new_headers, save(
        filter_details_by_headers(details, new_headers), folder, "new_details"
    )


def load_batch(
    headers: DataFrame, details: DataFrame, warehouse: Warehouse
) -> BatchOutcome:
    """Append the batch's new transactions, or reject the whole batch if they would violate a primary key.

    Violations among rows that aren't new are ignored. Details already written by an interrupted load are
    detected, so a rerun completes that load.
    """
    warehouse.create()
    with scratch_folder(warehouse.spark, "staging") as staging_dir:
        new_headers, new_details = stage_delta(
            headers, details, warehouse.headers.read(), staging_dir
        )
        if new_headers.isEmpty():
            return BatchOutcome("nothing_new")
        compared_details = materialize(
            compare_with_stored(new_details, warehouse.details.read())
        )
        if reasons := _format_violations(
            find_key_violations(new_headers, compared_details)
        ):
            log.warning("Batch refused: %s", "; ".join(reasons))
            return BatchOutcome("refused", reasons)
        warehouse.append(new_headers, compared_details.filter("same_as_stored IS NULL"))
        return BatchOutcome("loaded")


def _format_violations(violations: DataFrame) -> tuple[str, ...]:
    summary = (
        violations.groupBy("record_type", "problem")
        .agg(F.count("*"), F.min("record_id"))
        .collect()
    )
    return tuple(
        f"{problem}: {count} {table} key(s), such as {key}"
        for table, problem, count, key in sorted(summary)
    )
