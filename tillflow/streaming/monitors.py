"""Streaming jobs that monitor incoming rows and record each issue exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from tillflow.execution import materialize
from tillflow.functions.values import is_present_sql
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.amounts import OUTLIER_COLUMNS, store_fences
from tillflow.operators.delta import filter_new_transactions
from tillflow.operators.feed import read_lines, parse_valid_lines
from tillflow.operators.quantiles import filter_outliers
from tillflow.operators.records import (
    filter_not_null,
    filter_valid_amounts,
    union_by_name,
)
from tillflow.schemas import DETAIL_KEY, HEADER_KEY, QUARANTINE_SCHEMA
from tillflow.sources.batched import BatchedTable
from tillflow.streaming.job import StreamJob, aggregate_with_first_seen_flag

_QUALITY_COUNT_CONDITIONS = {
    "feed_rows": "true",
    "mismatch_rows": "fault <=> 'id_mismatch'",
    "broken_rows": "fault IS NOT NULL",
    "undated_rows": "sold_at IS NULL",
    "no_amount_rows": f"({is_present_sql('raw.total_amount')}) IS NOT TRUE",
}
_LATE_LINES_SCHEMA = {
    HEADER_KEY: "bigint",
    DETAIL_KEY: "bigint",
    "transaction_delivery": "date",
    "line_delivery": "date",
    "days_late": "int",
}
_ALERTS_SCHEMA = {
    HEADER_KEY: "bigint",
    "store_id": "bigint",
    "total_amount": "double",
    "side": "string",
    "fence": "double",
}


class FeedQuality(StreamJob):
    """Tracks data quality counts per delivery and quarantines each invalid raw row with its rejection reason."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        counts_schema = {
            "delivery_date": "date",
            **dict.fromkeys(_QUALITY_COUNT_CONDITIONS, "bigint"),
        }
        self.counts = BatchedTable(spark, f"{folder}/feed_quality", counts_schema)
        self.quarantine = BatchedTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        flag_exprs = (
            f"int({condition}) AS {name}"
            for name, condition in _QUALITY_COUNT_CONDITIONS.items()
        )
        invalid_row_expr = "IF(fault IS NOT NULL, raw, NULL) AS broken"
        flagged = materialize(
            read_lines(batch_df).selectExpr(
                "delivery_date", *flag_exprs, invalid_row_expr, "fault AS reason"
            )
        )
        by_delivery = union_by_name(self.counts.read(before=batch_id), flagged).groupBy(
            "delivery_date"
        )
        self.counts.replace(
            by_delivery.agg(
                *(F.sum(name).alias(name) for name in _QUALITY_COUNT_CONDITIONS)
            ),
            batch_id,
        )
        self.quarantine.append(
            filter_not_null(flagged, "reason").select(
                "broken.*", "delivery_date", "reason"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class LateLines(StreamJob):
    """Alerts on line items first delivered later than their transaction. Deliveries must arrive in date order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.alerts = BatchedTable(spark, f"{folder}/late_lines", _LATE_LINES_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit the first delivery date of each new line and, with a null detail key, of each transaction in the batch.

        State holds one small entry per line, so very large transactions do not create oversized entries.
        """
        keyed = parse_valid_lines(stream).selectExpr(
            HEADER_KEY,
            "delivery_date",
            f"explode(array({DETAIL_KEY}, NULL)) AS {DETAIL_KEY}",
        )
        first_deliveries = aggregate_with_first_seen_flag(
            keyed, [HEADER_KEY, DETAIL_KEY], F.min("delivery_date").alias("first_day")
        )
        return first_deliveries.filter(f"first_sight OR {DETAIL_KEY} IS NULL")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        first_deliveries = materialize(batch_df)
        transactions = first_deliveries.filter(f"{DETAIL_KEY} IS NULL").selectExpr(
            HEADER_KEY, "first_day AS transaction_delivery"
        )
        lines = first_deliveries.filter(f"{DETAIL_KEY} IS NOT NULL").selectExpr(
            HEADER_KEY, DETAIL_KEY, "first_day AS line_delivery"
        )
        line_delays = join_lookup(
            lines, Lookup.of_written(transactions), HEADER_KEY
        ).selectExpr("*", "datediff(line_delivery, transaction_delivery) AS days_late")
        self.alerts.append(line_delays.filter("days_late > 0"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class AmountAlerts(StreamJob):
    """Alerts on incoming headers that are not already stored and whose amount is an outlier for their store.

    Outlier fences are computed once, when the job is created, from the stored headers of stores with at least
    ``min_sample_size`` amounts. Incoming rows never update them.
    """

    def __init__(
        self, stored_headers: DataFrame, folder: str, min_sample_size: int = 5
    ) -> None:
        super().__init__(stored_headers.sparkSession, folder)
        self.stored_headers = stored_headers
        fences = Lookup.of(
            store_fences(stored_headers).filter(f"value_count >= {min_sample_size}")
        )
        self.fences = broadcast(fences.rows) if fences.is_small else fences.rows
        self.alerts = BatchedTable(
            self.spark, f"{folder}/amount_alerts", _ALERTS_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit deduplicated outliers. Filtering happens first, so only outliers enter the state store."""
        outliers = filter_outliers(
            filter_valid_amounts(stream).join(self.fences, "store_id"), "total_amount"
        )
        breached_fence = F.max(struct("side", "fence")).alias("passed")
        deduplicated = aggregate_with_first_seen_flag(
            outliers, [HEADER_KEY, "store_id", "total_amount"], breached_fence
        )
        return (
            deduplicated.filter("first_sight")
            .select("*", "passed.*")
            .select(*OUTLIER_COLUMNS)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(
            filter_new_transactions(materialize(batch_df), self.stored_headers),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
