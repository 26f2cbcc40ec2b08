"""Daily incremental load: validate and normalize each delivery, then append only new transactions.

Deliveries are accepted or rejected as a whole, in date order. The load is append-only, so updates and
late-arriving lines for a stored transaction are ignored. Each delivery gets a run log entry with the
first status that applies:

``missing_columns``  a CSV header row lacks one of the twelve columns
``taken_back``       the delivery is blocked by a rollback
``long_record``      a record has more fields than the CSV header row
``id_mismatch``      a row's two transaction ids differ as strings, or one is missing
``bad_value``        a row has a missing detail key or an unparseable number
``duplicate_key``    the new rows contain a duplicate key, or a detail key already stored with different values
``nothing_new``      all transactions are already stored
``loaded``           the new transactions were appended

A rollback marks the entries it reverts as ``undone``. A delivery with no other entry becomes pending again.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count

from tillflow.execution import create_literal_df, run_concurrently
from tillflow.joins import Lookup, join_lookup
from tillflow.loads.intents import Intent, read_intents
from tillflow.operators.backlog import (
    is_new,
    find_rejected_deliveries,
    collect_delivery_dates,
)
from tillflow.operators.delta import compare_with_stored, stored_ids
from tillflow.operators.feed import (
    delivered_on,
    summarize_delivery_errors,
    distinct_headers,
    read_lines,
)
from tillflow.operators.records import union_by_name
from tillflow.schemas import DETAILS_SCHEMA, HEADER_KEY, HEADERS_SCHEMA
from tillflow.sources.landing import (
    Delivery,
    list_delivery_folders,
    open_delivery,
    read_deliveries,
)
from tillflow.sources.storage import scratch_folder
from tillflow.sources.tables import save
from tillflow.sources.warehouse import RUN_LOG_SCHEMA, TAKEN_BACK, UNDONE, Warehouse

log = logging.getLogger(__name__)

# Run log statuses that count toward ``Intent.earlier_loads``.
_PAST_LOAD_STATUSES = ("loaded", UNDONE)


@dataclass(frozen=True, order=True)
class DeliveryOutcome:
    """Result of loading one delivery, as recorded in the run log."""

    delivery_date: date
    feed_rows: int | None
    status: str
    headers_added: int = 0
    details_added: int = 0

    @property
    def rejected(self) -> bool:
        """Whether the delivery was rejected."""
        return self.status not in ("loaded", "nothing_new")


@dataclass(frozen=True)
class NormalizedFeed:
    """The warehouse-independent part of a load: the typed ``lines``, the ``checks`` from
    ``summarize_delivery_errors``, and the deduplicated ``headers`` of the valid deliveries.
    """

    lines: DataFrame
    checks: list[Row]
    headers: DataFrame

    @classmethod
    def of(cls, feed: DataFrame, staging_dir: str) -> "NormalizedFeed":
        """Parse, validate and normalize raw rows, writing the results to a staging folder."""
        lines = save(read_lines(feed).drop("raw"), staging_dir, "normalized_lines")
        checks = sorted(summarize_delivery_errors(lines).collect())
        valid_lines = lines.filter(
            delivered_on(check.delivery_date for check in checks if check.fault is None)
        )
        return cls(
            lines,
            checks,
            save(
                distinct_headers(valid_lines, ["delivery_date"]),
                staging_dir,
                "normalized_headers",
            ),
        )

    def only(self, days: Collection[date]) -> "NormalizedFeed":
        """Return the feed filtered to the given delivery dates."""
        checks = [check for check in self.checks if check.delivery_date in days]
        return NormalizedFeed(
            self.lines.filter(delivered_on(days)),
            checks,
            self.headers.filter(delivered_on(days)),
        )


DeliveryReader = Callable[[Sequence[Delivery]], DataFrame | NormalizedFeed]


@dataclass(frozen=True)
class StagedLoad:
    """Delivery outcomes and staged new rows that have not been written to the warehouse yet.

    The write has two steps and is safe to interrupt between them. A transaction only counts as stored once its
    header is written, so the next run finds the same new transactions and skips the details already written. It
    takes the run log counts from the ``intents``, which are recorded before the first append.
    """

    warehouse: Warehouse
    outcomes: list[DeliveryOutcome]
    new_headers: DataFrame | None = None
    new_details: DataFrame | None = None
    intents: Sequence[Intent] = ()

    @property
    def loading(self) -> list[DeliveryOutcome]:
        """The outcomes of the deliveries that add rows."""
        return [outcome for outcome in self.outcomes if outcome.status == "loaded"]

    def only(self, days: Collection[date]) -> "StagedLoad":
        """Return the subset of the load for the given delivery dates, which can be written separately."""
        outcomes = [
            outcome for outcome in self.outcomes if outcome.delivery_date in days
        ]
        intents = [intent for intent in self.intents if intent.day in days]
        if not intents:
            return StagedLoad(self.warehouse, outcomes)
        date_filter = col("loaded_on").isin(sorted(days))
        new_headers = self.new_headers.filter(date_filter)
        new_details = self.new_details.filter(date_filter)
        return StagedLoad(self.warehouse, outcomes, new_headers, new_details, intents)

    def append_details(self) -> None:
        """Append details (step 1). Log rejections first so a restart can't re-evaluate them against later deliveries."""
        _append_run_log(
            self.warehouse,
            [outcome for outcome in self.outcomes if outcome.status != "loaded"],
        )
        for intent in self.intents:
            intent.record(self.warehouse)
        if self.loading:
            self.warehouse.details.append(self.new_details)

    def append_headers(self) -> None:
        """Append headers and log the loaded deliveries (step 2), completing the load."""
        if self.loading:
            self.warehouse.headers.append(self.new_headers)
            _append_run_log(self.warehouse, self.loading)


def load_delivery(
    location: str, warehouse: Warehouse, day: date | None = None
) -> DeliveryOutcome:
    """Load one delivery from a CSV file or a folder of CSV files. The load is idempotent."""
    return load_deliveries([open_delivery(warehouse.spark, location, day)], warehouse)[
        0
    ]


def load_pending(
    landing_dir: str, warehouse: Warehouse, reader: DeliveryReader | None = None
) -> list[DeliveryOutcome]:
    """Load every delivery in the landing folder that isn't in the run log yet. Also resumes an interrupted run."""
    return resume_and_load(
        pending_deliveries(landing_dir, warehouse), warehouse, reader
    )


def resume_and_load(
    pending: Sequence[Delivery],
    warehouse: Warehouse,
    reader: DeliveryReader | None = None,
) -> list[DeliveryOutcome]:
    """Resume the deliveries that an interrupted run started writing, then load the remaining pending ones.

    A single comparison with the stored tables normally covers all of them. It processes deliveries in date order,
    so two passes are needed if a remaining delivery is dated before an interrupted one.
    """
    interrupted, remaining = split_interrupted_deliveries(pending, warehouse)
    interrupted_days = {delivery.day for delivery in interrupted}
    last_interrupted_day = max(interrupted_days, default=date.min)
    if any(delivery.day < last_interrupted_day for delivery in remaining):
        return sorted(
            load_deliveries(interrupted, warehouse, reader)
            + load_deliveries(remaining, warehouse, reader)
        )
    return load_deliveries(pending, warehouse, reader, interrupted_days)


def pending_deliveries(landing_dir: str, warehouse: Warehouse) -> list[Delivery]:
    """Return the deliveries in the landing folder that no run has completed, in date order."""
    warehouse.finish_swaps()
    completed_days = {
        entry.delivery_date
        for entry in warehouse.run_log.read().collect()
        if entry.status != UNDONE
    }
    folders = list_delivery_folders(warehouse.spark, landing_dir)
    return [
        open_delivery(warehouse.spark, location)
        for day, location in folders.items()
        if day not in completed_days
    ]


def split_interrupted_deliveries(
    pending: Sequence[Delivery], warehouse: Warehouse
) -> tuple[list[Delivery], list[Delivery]]:
    """Split pending deliveries into ``(interrupted, remaining)``. Interrupted deliveries must be completed first."""
    load_counts = warehouse.days_logged(*_PAST_LOAD_STATUSES)
    interrupted = [
        delivery
        for delivery in pending
        if any(
            intent.earlier_loads == load_counts[delivery.day]
            for intent in read_intents(warehouse, delivery.day)
        )
    ]
    return interrupted, [
        delivery for delivery in pending if delivery not in interrupted
    ]


@contextmanager
def normalized_once(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> Iterator[DeliveryReader]:
    """Normalize the deliveries once and yield a reader that reuses the result across loads. The data stays staged until
    the ``with`` block exits. A load that includes any other delivery falls back to reading the source files.
    """
    readable = [delivery for delivery in deliveries if not delivery.missing_columns]
    with scratch_folder(spark, "staging") as staging_dir:
        feed = (
            NormalizedFeed.of(read_deliveries(spark, readable), staging_dir)
            if readable
            else None
        )

        def read_cached(requested: Sequence[Delivery]) -> DataFrame | NormalizedFeed:
            if feed and set(requested).issubset(readable):
                return feed.only({delivery.day for delivery in requested})
            return read_deliveries(spark, requested)

        yield read_cached


def load_deliveries(
    deliveries: Sequence[Delivery],
    warehouse: Warehouse,
    reader: DeliveryReader | None = None,
    interrupted_days: Collection[date] = (),
) -> list[DeliveryOutcome]:
    """Load CSV deliveries with distinct dates. Equivalent to loading them one at a time in date order.

    Rows are read from the delivery files by default; callers that already have them can pass a custom ``reader``.
    See ``load_feed`` for ``interrupted_days``.
    """
    warehouse.create()
    reader = reader or partial(read_deliveries, warehouse.spark)
    readable = [delivery for delivery in deliveries if not delivery.missing_columns]
    outcomes = (
        load_feed(reader(readable), warehouse, interrupted_days) if readable else []
    )
    days_with_rows = {outcome.delivery_date for outcome in outcomes}
    outcomes_without_rows = [
        _outcome_without_rows(delivery)
        for delivery in deliveries
        if delivery.day not in days_with_rows
    ]
    _append_run_log(warehouse, outcomes_without_rows)
    return sorted(outcomes + outcomes_without_rows)


def load_feed(
    feed: DataFrame | NormalizedFeed,
    warehouse: Warehouse,
    interrupted_days: Collection[date] = (),
) -> list[DeliveryOutcome]:
    """Load feed rows that have a ``delivery_date`` column. Equivalent to loading one delivery at a time.

    ``interrupted_days`` must be the earliest dates. They are written and logged before any later delivery.
    """
    with staged_load(feed, warehouse) as load:
        remaining_days = {
            outcome.delivery_date for outcome in load.outcomes
        }.difference(interrupted_days)
        for subset in (load.only(interrupted_days), load.only(remaining_days)):
            subset.append_details()
            subset.append_headers()
        return load.outcomes


@contextmanager
def staged_load(
    feed: DataFrame | NormalizedFeed, warehouse: Warehouse
) -> Iterator[StagedLoad]:
    """Validate the feed and stage the new rows. The staging folder is removed when the ``with`` block exits."""
    warehouse.create()
    with scratch_folder(warehouse.spark, "staging") as staging_dir:
        feed = (
            feed
            if isinstance(feed, NormalizedFeed)
            else NormalizedFeed.of(feed, staging_dir)
        )
        blocked_days = warehouse.days_logged(TAKEN_BACK)
        deliveries = [
            (day, feed_rows, TAKEN_BACK if day in blocked_days else error)
            for day, feed_rows, error in feed.checks
        ]
        valid_days = [day for day, _, error in deliveries if error is None]
        if not valid_days:
            yield StagedLoad(
                warehouse, [DeliveryOutcome(*delivery) for delivery in deliveries]
            )
            return

        rejected_days, new_headers, new_details = _stage_new_rows(
            feed.only(valid_days), warehouse, staging_dir
        )
        accepted_row_counts = {
            day: feed_rows
            for day, feed_rows, error in deliveries
            if not error and day not in rejected_days
        }
        intents = _build_intents(
            new_headers, new_details, accepted_row_counts, warehouse
        )
        added_counts = {
            intent.day: (intent.headers, intent.details) for intent in intents
        }
        outcomes = []
        for day, feed_rows, error in deliveries:
            status = error or (
                "duplicate_key"
                if day in rejected_days
                else "loaded" if day in added_counts else "nothing_new"
            )
            outcomes.append(
                DeliveryOutcome(day, feed_rows, status, *added_counts.get(day, ()))
            )
        yield StagedLoad(warehouse, outcomes, new_headers, new_details, intents)


def _stage_new_rows(
    valid_feed: NormalizedFeed, warehouse: Warehouse, staging_dir: str
) -> tuple[set[date], DataFrame, DataFrame]:
    """Stage new rows. Return the dates rejected for key violations and the other deliveries' new headers and details."""
    headers = valid_feed.headers
    existing_ids = stored_ids(warehouse.headers.read(), headers)
    new_transactions = Lookup.of(
        collect_delivery_dates(headers).join(existing_ids, HEADER_KEY, "left_anti")
    )
    candidates = join_lookup(
        valid_feed.lines.select("delivery_date", *DETAILS_SCHEMA),
        new_transactions,
        HEADER_KEY,
    )
    details = compare_with_stored(
        save(candidates, staging_dir, "unstored_details"), warehouse.details.read()
    )
    rejected_days = find_rejected_deliveries(details)

    loaded_on_expr = "delivery_date AS loaded_on"
    new_headers = (
        join_lookup(headers, new_transactions, HEADER_KEY)
        .filter(is_new(rejected_days))
        .selectExpr(*HEADERS_SCHEMA, loaded_on_expr)
    )
    new_details = (
        details.filter(is_new(rejected_days))
        .filter("same_as_stored IS NULL")
        .selectExpr(*DETAILS_SCHEMA, loaded_on_expr)
    )
    return rejected_days, *run_concurrently(
        warehouse.spark,
        lambda: save(new_headers, staging_dir, "new_headers"),
        lambda: save(new_details, staging_dir, "new_details"),
    )


def _build_intents(
    new_headers: DataFrame,
    new_details: DataFrame,
    feed_rows: dict[date, int],
    warehouse: Warehouse,
) -> list[Intent]:
    """Build an intent for each accepted delivery that adds rows. If an interrupted run recorded an intent but never
    logged the load, reuse it so that a restart doesn't change the logged counts."""
    past_loads = warehouse.run_log.read().filter(
        col("status").isin(*_PAST_LOAD_STATUSES)
    )
    entries = union_by_name(
        new_headers.selectExpr("loaded_on", "1 AS header"),
        new_details.selectExpr("loaded_on", "1 AS detail"),
        past_loads.selectExpr("delivery_date AS loaded_on", "1 AS logged"),
    )
    count_rows = (
        entries.groupBy("loaded_on")
        .agg(*map(count, ("logged", "header", "detail")))
        .collect()
    )
    counts_by_day = {day: counts for day, *counts in count_rows}
    intents = []
    for day, row_count in feed_rows.items():
        new_intent = Intent(day, row_count, *counts_by_day.get(day, (0, 0, 0)))
        intents.append(
            next(filter(new_intent.resumes, read_intents(warehouse, day)), new_intent)
        )
    return [intent for intent in intents if intent.headers]


def _outcome_without_rows(delivery: Delivery) -> DeliveryOutcome:
    if not delivery.missing_columns:
        return DeliveryOutcome(delivery.day, 0, "nothing_new")
    log.warning(
        "%s lacks the column(s) %s",
        delivery.location,
        ", ".join(delivery.missing_columns),
    )
    return DeliveryOutcome(delivery.day, None, "missing_columns")


def _append_run_log(warehouse: Warehouse, outcomes: list[DeliveryOutcome]) -> None:
    for outcome in outcomes:
        log.log(
            logging.WARNING if outcome.rejected else logging.INFO,
            "%s: %s",
            outcome.delivery_date,
            outcome.status,
        )
    if outcomes:
        warehouse.run_log.append(
            create_literal_df(warehouse.spark, map(asdict, outcomes), RUN_LOG_SCHEMA)
        )
