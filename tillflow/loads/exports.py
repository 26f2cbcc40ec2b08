"""Exports for downstream consumers. Each export overwrites its own named subfolders of the output folder."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillflow.execution import materialize, run_concurrently
from tillflow.functions.money import money_sum
from tillflow.joins import salted_join
from tillflow.operators import activity, store_sales
from tillflow.operators.feed import (
    delivered_on,
    summarize_delivery_errors,
    distinct_headers,
    read_lines,
)
from tillflow.operators.records import filter_not_null, union_by_name, with_sale_time
from tillflow.schemas import DETAILS_SCHEMA, HEADER_KEY, HEADERS_SCHEMA, Schema
from tillflow.sources import tables
from tillflow.sources.csv_tables import read_csv, write_csv
from tillflow.sources.storage import scratch_folder

log = logging.getLogger(__name__)

_FLAT_LINES_SCHEMA = {**HEADERS_SCHEMA, **DETAILS_SCHEMA, "folder": "string"}


def export_csv(
    headers: DataFrame,
    details: DataFrame,
    output_dir: str,
    partition_schema: Schema | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write both tables as CSV to ``transactions`` and ``transaction_details``, and read them back with their schemas."""
    spark = headers.sparkSession
    partition_schema = partition_schema or {}

    def export_table(df: DataFrame, name: str, schema: Schema) -> DataFrame:
        write_csv(
            df.select(*schema, *partition_schema),
            output_dir,
            name,
            list(partition_schema),
        )
        return read_csv(spark, output_dir, name, {**schema, **partition_schema})

    exported_headers, exported_details = run_concurrently(
        spark,
        lambda: export_table(headers, "transactions", HEADERS_SCHEMA),
        lambda: export_table(details, "transaction_details", DETAILS_SCHEMA),
    )
    return exported_headers, exported_details


def export_normalized(feed: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split valid deliveries into headers and details, and export them as CSV partitioned by delivery date.

    A delivery with an invalid row is skipped entirely, logged and listed in ``rejected_deliveries``.
    """
    with scratch_folder(feed.sparkSession, "staging") as staging_dir:
        lines = tables.save(
            read_lines(feed).drop("raw"), staging_dir, "normalized_lines"
        )
        rejected_deliveries = tables.save(
            summarize_delivery_errors(lines).filter("fault IS NOT NULL"),
            output_dir,
            "rejected_deliveries",
        )
        errors_by_day = {
            row.delivery_date: row.fault for row in rejected_deliveries.collect()
        }
        for day in sorted(errors_by_day):
            log.warning("%s: %s", day, errors_by_day[day])
        valid_lines = lines.filter(~delivered_on(errors_by_day))
        return export_csv(
            distinct_headers(valid_lines, ["delivery_date"]),
            valid_lines,
            output_dir,
            {"delivery_date": "date"},
        )


def export_months(
    headers: DataFrame,
    details: DataFrame,
    output_dir: str,
    months: Sequence[str] | None = None,
) -> None:
    """Write ``flat_lines``: one row per header-detail pair, partitioned by month (``YYYY-MM`` or ``undated``).

    A header without details produces one row. If ``months`` is given, only those partitions are overwritten.
    """
    month_col = expr(
        "coalesce(substring(CAST(sale_day AS STRING), 1, 7), 'undated') AS folder"
    )
    headers_with_month = with_sale_time(filter_not_null(headers, HEADER_KEY)).select(
        *HEADERS_SCHEMA, month_col
    )
    if months is not None:
        headers_with_month = headers_with_month.filter(col("folder").isin(*months))
    # A left join couldn't split a skewed transaction, so add a placeholder line for each header without details.
    placeholder_lines = headers.select(HEADER_KEY).join(
        details.select(HEADER_KEY).distinct(), HEADER_KEY, "left_anti"
    )
    lines = salted_join(
        union_by_name(details.select(*DETAILS_SCHEMA), placeholder_lines),
        headers_with_month,
        [HEADER_KEY],
    )
    tables.overwrite_partitions(
        lines.select(*_FLAT_LINES_SCHEMA), output_dir, "flat_lines", "folder"
    )


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a monthly export and return the line count, transaction count and both amount totals per partition."""
    return (
        tables.read_if_exists(
            spark, tables.table_path(output_dir, "flat_lines"), _FLAT_LINES_SCHEMA
        )
        .groupBy("folder", HEADER_KEY)
        .agg(
            count("*").alias("lines"),
            F.max("total_amount").alias("paid"),
            money_sum("total_price").alias("priced"),
        )
        .groupBy("folder")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("transaction_count"),
            money_sum("paid").alias("header_total"),
            money_sum("priced").alias("line_total"),
        )
    )


def publish_charts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the source tables for the four sales charts, read them back and return them keyed by name."""
    stores = tables.stores(spark, data_dir)
    headers = tables.stored_headers(spark, data_dir)
    totals = materialize(store_sales.store_totals(headers))
    charts = {
        "per_day": activity.transactions_per_day(headers),
        "mean_total": store_sales.mean_total_by_name(totals, stores),
        "name_total": store_sales.observed_sales_by_name(totals, stores),
        "share": store_sales.share_by_name(totals, stores),
    }
    saved_tables = run_concurrently(
        spark,
        *(partial(tables.save, df, output_dir, name) for name, df in charts.items())
    )
    return dict(zip(charts, saved_tables))
