"""Streaming reports updated incrementally from the feed. Invalid rows are skipped; late rows are never dropped.

The cost of a micro-batch scales with its size: it applies its deltas to the previous totals and never
re-aggregates the transactions of earlier batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillflow.execution import materialize
from tillflow.functions.dates import hour_start_of
from tillflow.functions.money import money_sum
from tillflow.functions.values import nulls_last_sql
from tillflow.operators.feed import parse_valid_lines
from tillflow.operators.records import filter_not_null
from tillflow.operators.store_sales import with_store_name
from tillflow.schemas import DETAIL_KEY, HEADER_KEY
from tillflow.sources.batched import BatchedTable, KeyedTable
from tillflow.streaming.job import StreamJob, aggregate_with_first_seen_flag

_COUNTED_TRANSACTIONS_SCHEMA = {
    HEADER_KEY: "bigint",
    "store_id": "bigint",
    "total_amount": "double",
}
_STORE_SALES_SCHEMA = {
    "store_id": "bigint",
    "store_name": "string",
    "transaction_count": "bigint",
    "total_amount": "double",
}
_HOURLY_ACTIVITY_SCHEMA = {"hour_start": "timestamp_ntz", "transaction_count": "bigint"}


class SalesByStore(StreamJob):
    """Aggregates sales per store, counting each transaction once using the store and amount of its earliest row.

    Rows are ordered by delivery date, not arrival time. If an older delivery arrives late, the previous
    contributions of its transactions are retracted and replaced.
    """

    def __init__(self, stores: DataFrame, folder: str) -> None:
        super().__init__(stores.sparkSession, folder)
        self.stores = stores
        self.counted = KeyedTable(
            self.spark,
            f"{folder}/counted_transactions",
            _COUNTED_TRANSACTIONS_SCHEMA,
            [HEADER_KEY],
        )
        self.report = BatchedTable(
            self.spark, f"{folder}/sales_by_store", _STORE_SALES_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit the transactions whose earliest row arrived in this micro-batch."""
        tiebreakers = nulls_last_sql("store_id", "total_amount")
        first_row_expr = (
            f"min(struct(delivery_date, {DETAIL_KEY}, {tiebreakers}, batch_time))"
        )
        transactions = aggregate_with_first_seen_flag(
            parse_valid_lines(stream),
            [HEADER_KEY],
            expr(f"{first_row_expr} AS first_row"),
            F.max("batch_time").alias("now"),
        )
        changed = transactions.filter("first_row.batch_time = now")
        return changed.select(
            HEADER_KEY, "first_row.store_id", "first_row.total_amount", "first_sight"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changed = materialize(batch_df)
        self.counted.upsert(changed, batch_id)
        sales_columns = ["store_id", "transaction_count", "total_amount"]
        contributions = (
            self.report.read(before=batch_id).select(*sales_columns).distinct()
        )
        contributions = contributions.unionByName(_to_signed_deltas(changed, sign=1))
        updates = changed.filter("NOT first_sight")
        if not updates.isEmpty():
            retractions = self.counted.read(before=batch_id).join(
                updates, HEADER_KEY, "left_semi"
            )
            contributions = contributions.unionByName(
                _to_signed_deltas(retractions, sign=-1)
            )
        totals = (
            filter_not_null(contributions, "store_id")
            .groupBy("store_id")
            .agg(
                F.sum("transaction_count").alias("transaction_count"),
                money_sum("total_amount").alias("total_amount"),
            )
            .filter("transaction_count > 0")
        )
        self.report.replace(with_store_name(totals, self.stores), batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


class HourlyActivity(StreamJob):
    """Maintains an exact count of distinct transactions per wall-clock hour. Late rows update past hours."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = KeyedTable(
            spark, f"{folder}/hourly_activity", _HOURLY_ACTIVITY_SCHEMA, ["hour_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit one row the first time each (hour, transaction) pair is seen."""
        lines_with_hour = filter_not_null(
            parse_valid_lines(stream), "sold_at"
        ).withColumn("hour_start", hour_start_of("sold_at"))
        deduplicated = aggregate_with_first_seen_flag(
            lines_with_hour, ["hour_start", HEADER_KEY]
        )
        return deduplicated.filter("first_sight").select("hour_start")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            batch_df.groupBy("hour_start").agg(count("*").alias("transaction_count"))
        )
        previous_counts = self.counts.read(before=batch_id).join(
            batch_counts, "hour_start", "left_semi"
        )
        by_hour = previous_counts.unionByName(batch_counts).groupBy("hour_start")
        self.counts.upsert(
            by_hour.agg(F.sum("transaction_count").alias("transaction_count")), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _to_signed_deltas(transactions: DataFrame, sign: int) -> DataFrame:
    return transactions.selectExpr(
        "store_id",
        f"{sign} AS transaction_count",
        f"{sign} * total_amount AS total_amount",
    )
