"""Streaming jobs that keep transaction tables up to date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillflow.functions.values import nulls_last_sql
from tillflow.loads import daily
from tillflow.operators.feed import parse_valid_lines, with_transaction_date
from tillflow.operators.records import union_as_records
from tillflow.schemas import DETAIL_KEY, HEADER_KEY, HEADERS_SCHEMA
from tillflow.sources.batched import KeyedTable
from tillflow.sources.landing import parse_deliveries
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.job import StreamJob


class IncrementalLoad(StreamJob):
    """Runs the daily load on a landing folder streamed by ``sources.landing.stream_deliveries``.

    The warehouse itself holds the state. A rejected delivery is logged without stopping the stream. A replayed
    micro-batch skips deliveries already in the run log and completes the rest.
    """

    def __init__(self, landing_folder: str, warehouse: Warehouse, folder: str) -> None:
        super().__init__(warehouse.spark, folder)
        self.landing = landing_folder
        self.warehouse = warehouse

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load the batch's pending deliveries. Also log those with only empty files, which appear in no micro-batch."""
        batch_dates = {
            row.delivery_date
            for row in batch_df.select("delivery_date").distinct().collect()
        }
        pending = daily.pending_deliveries(self.landing, self.warehouse)
        to_load = [
            delivery
            for delivery in pending
            if delivery.day in batch_dates or not delivery.parts
        ]
        for deliveries in daily.split_interrupted_deliveries(to_load, self.warehouse):
            daily.load_deliveries(
                deliveries, self.warehouse, partial(parse_deliveries, batch_df)
            )

    def result(self) -> DataFrame:
        """Return the headers and details loaded from deliveries, each with its ``delivery_date``."""
        records = union_as_records(
            self.warehouse.headers.read(),
            self.warehouse.details.read(),
            leading=["loaded_on"],
        )
        return records.filter("loaded_on IS NOT NULL").withColumnRenamed(
            "loaded_on", "delivery_date"
        )


class LatestHeaders(StreamJob):
    """Upserts each transaction's header from its latest delivery, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = {**HEADERS_SCHEMA, "first_delivery": "date", "last_delivery": "date"}
        self.headers = KeyedTable(
            spark, f"{folder}/latest_headers", schema, [HEADER_KEY]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Select the latest header per transaction, breaking ties by smallest detail key, then smallest values."""
        tiebreakers = nulls_last_sql(
            "store_id", "customer_id", "sold_at", "total_amount"
        )
        latest = (
            parse_valid_lines(stream)
            .groupBy(HEADER_KEY)
            .agg(
                expr(
                    f"min(struct(-unix_date(delivery_date) AS newest_first, {DETAIL_KEY}, {tiebreakers})) AS winner"
                ),
                F.min("delivery_date").alias("first_delivery"),
                F.max("delivery_date").alias("last_delivery"),
            )
        )
        return with_transaction_date(latest.select("*", "winner.*")).select(
            *self.headers.schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.headers.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.headers.read()
