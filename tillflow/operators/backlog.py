"""Validate a backlog of deliveries in one batch, with exactly the same outcome as loading them sequentially.

Loading day by day scans the stored tables once per delivery. But a delivery affects later ones in only
two ways: its transactions are no longer new, and its detail keys are in use. So each transaction carries
``sent_on``, its delivery dates, and is new in the first of those deliveries that isn't rejected. That
array has at most one entry per delivery. The stored tables are then scanned once for the whole backlog.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
)

from tillflow.execution import materialize
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.feed import delivered_on
from tillflow.schemas import DETAIL_KEY, HEADER_KEY

# Aggregate over the rows sharing a detail key in one delivery: true if they would violate a primary key when new.
_KEY_VIOLATION_SQL = "count(*) > 1 OR any(same_as_stored IS FALSE OR array_contains(disputed_on, delivery_date)) AS faulty"


def collect_delivery_dates(headers: DataFrame) -> DataFrame:
    """Return each transaction's delivery dates (``sent_on``) and the dates with multiple headers (``disputed_on``)."""
    return (
        headers.groupBy(HEADER_KEY, "delivery_date")
        .agg(count("*").alias("versions"))
        .groupBy(HEADER_KEY)
        .agg(
            collect_list("delivery_date").alias("sent_on"),
            expr(
                "collect_list(delivery_date) FILTER (WHERE versions > 1) AS disputed_on"
            ),
        )
    )


def is_new(rejected_days: Collection[date]) -> Column:
    """Return whether a row is from the first non-rejected delivery that contains its transaction.

    The date-only predicate is pushed down to the Parquet scan, which then skips the rejected deliveries.
    """
    accepted_days = array_except(
        "sent_on", lit(sorted(rejected_days)).cast("array<date>")
    )
    return ~delivered_on(rejected_days) & (
        col("delivery_date") == array_min(accepted_days)
    )


def find_rejected_deliveries(details: DataFrame) -> set[date]:
    """Return the dates of the deliveries whose new rows would violate a primary key.

    ``details`` holds the line items of transactions not yet stored, with the ``collect_delivery_dates`` columns and
    ``same_as_stored``. Rejecting a delivery makes its transactions new in later ones, so the check repeats until it
    finds no more rejections. Each iteration covers only the few suspect keys, and usually there are none.
    """
    suspect_keys = Lookup.of(_find_suspect_keys(details))
    if suspect_keys.size == 0:
        return set()
    key_occurrences = materialize(
        join_lookup(details, suspect_keys, DETAIL_KEY, "left_semi")
        .groupBy(DETAIL_KEY, "delivery_date", "sent_on")
        .agg(expr(_KEY_VIOLATION_SQL))
    )
    rejected_days: set[date] = set()
    while newly_rejected := _find_definite_rejections(
        key_occurrences.filter(is_new(rejected_days))
    ):
        rejected_days |= newly_rejected
    return rejected_days


def _find_suspect_keys(details: DataFrame) -> DataFrame:
    """Return detail keys that would cause a key violation if new in some delivery, or span multiple transactions."""
    return (
        details.groupBy(DETAIL_KEY, "delivery_date")
        .agg(
            expr(_KEY_VIOLATION_SQL),
            F.min(HEADER_KEY).alias("lowest_id"),
            F.max(HEADER_KEY).alias("highest_id"),
        )
        .groupBy(DETAIL_KEY)
        .agg(expr("any(faulty) OR min(lowest_id) < max(highest_id) AS doubtful"))
        .filter("doubtful")
        .select(DETAIL_KEY)
    )


def _find_definite_rejections(new_key_occurrences: DataFrame) -> set[date]:
    """Return the dates of the deliveries that are rejected regardless of the other deliveries' outcomes.

    New rows stay new when an earlier delivery is rejected, so a violation within a delivery is final. A key conflict
    with an earlier delivery is a violation only if that delivery is accepted, which is guaranteed for the earliest
    conflict when there are no other rejections.
    """
    delivery_flags = (
        new_key_occurrences.groupBy(DETAIL_KEY, "delivery_date")
        .agg(expr("count(*) > 1 OR any(faulty) AS faulty"))
        .selectExpr(
            "*",
            f"delivery_date > min(delivery_date) OVER (PARTITION BY {DETAIL_KEY}) AS taken",
        )
        .groupBy("delivery_date")
        .agg(bool_or("faulty"), bool_or("taken"))
        .collect()
    )
    violation_days = {day for day, has_violation, _ in delivery_flags if has_violation}
    return violation_days or set(
        sorted(day for day, _, has_conflict in delivery_flags if has_conflict)[:1]
    )
