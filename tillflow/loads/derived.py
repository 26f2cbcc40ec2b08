"""Tables derived from the transactions, maintained by incremental merges instead of full rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.execution import materialize
from tillflow.functions.money import money_sum
from tillflow.operators.delta import filter_new_transactions
from tillflow.operators.history import (
    HISTORY_SCHEMA,
    changed_versions,
    extract_header_snapshots,
)
from tillflow.operators.records import filter_valid_dates, drop_conflicting_keys
from tillflow.schemas import HEADER_KEY, HEADERS_SCHEMA
from tillflow.sources.batched import BatchedTable, KeyedTable

_STORE_DAY = ["store_id", "sale_day"]
_SUMMARY_SCHEMA = {
    "store_id": "bigint",
    "sale_day": "date",
    "transaction_count": "bigint",
    "added_count": "bigint",
    "total_amount": "double",
}


class DailySummary:
    """Transaction counts and sales totals per store and day; ``added_count`` counts transactions added by merges.

    A merge first appends its new headers to a ledger, then applies that ledger batch to the summary. This prevents
    double counting and lets the next merge catch up after an interruption between the two steps.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._summary = KeyedTable(
            spark, f"{folder}/daily_summary", _SUMMARY_SCHEMA, _STORE_DAY
        )
        self._ledger = BatchedTable(spark, f"{folder}/merged_headers", HEADERS_SCHEMA)

    def create(self, stored_headers: DataFrame) -> None:
        """Build the summary from the stored headers if it doesn't exist yet."""
        if self._summary.next_batch() == 0:
            self._summary.replace(
                _sum_contributions(_contributions(stored_headers, added=0)), 0
            )

    def merge(self, staged_headers: DataFrame, stored_headers: DataFrame) -> None:
        """Merge the staged headers that aren't already stored or merged, deferring ids with conflicting rows.

        Call this before loading the batch. Only the affected days are written.
        """
        self.create(stored_headers)
        counted_ids = stored_headers.select(HEADER_KEY).unionByName(
            self._ledger.read().select(HEADER_KEY)
        )
        new_headers = materialize(
            drop_conflicting_keys(
                filter_new_transactions(staged_headers, counted_ids),
                HEADER_KEY,
                HEADERS_SCHEMA,
            )
        )
        if not new_headers.isEmpty():
            self._ledger.append(new_headers, max(self._ledger.next_batch(), 1))
        for batch_id in range(self._summary.next_batch(), self._ledger.next_batch()):
            increments = _contributions(self._ledger.read_batch(batch_id), added=1)
            affected_rows = self._summary.read().join(
                increments.select(*_STORE_DAY).distinct(), _STORE_DAY, "left_semi"
            )
            self._summary.upsert(
                _sum_contributions(affected_rows.unionByName(increments)), batch_id
            )

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._summary.read()


def _contributions(headers: DataFrame, added: int) -> DataFrame:
    return filter_valid_dates(headers, "store_id").selectExpr(
        *_STORE_DAY,
        "1L AS transaction_count",
        f"{added}L AS added_count",
        "total_amount",
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_STORE_DAY).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("added_count").alias("added_count"),
        money_sum("total_amount").alias("total_amount"),
    )


class HeaderHistory:
    """SCD Type 2 history of transaction headers, with each version's validity range bounded by deliveries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._versions = KeyedTable(
            spark,
            f"{folder}/header_history",
            HISTORY_SCHEMA,
            [HEADER_KEY, "version_no"],
        )

    def merge(self, feed: DataFrame) -> None:
        """Merge complete deliveries, which must be later than those already merged. The result matches a full rebuild,
        but only new versions and the versions they close are written."""
        snapshots = materialize(extract_header_snapshots(feed))
        self._versions.upsert(
            changed_versions(self._versions.read(), snapshots),
            self._versions.next_batch(),
        )

    def read(self) -> DataFrame:
        """Return the current history."""
        return self._versions.read()
