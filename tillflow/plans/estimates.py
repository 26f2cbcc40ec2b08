"""Approximate jobs with stated error bounds, for tables too large for the exact jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import key_filter, sketches
from tillflow.plans.workspace import resolve_output_folder
from tillflow.sources.tables import (
    save,
    read_staged_headers,
    stored_details,
    stored_headers,
)


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles and the 99th percentile per store and overall, within 0.1% rank error."""
    return sketches.amount_quantiles(stored_headers(spark, data_dir))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store and month and at every rollup level from compact saved sketches."""
    customer_sketches = sketches.customer_sketches(stored_headers(spark, data_dir))
    return sketches.distinct_customers(
        save(
            customer_sketches, resolve_output_folder(spark, output), "customer_sketches"
        )
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 0.5% of lines, using bounded memory."""
    return sketches.frequent_products(stored_details(spark, data_dir))


def approx_stored_key_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Identify staged ids that are definitely new by probing a saved Bloom filter instead of the stored table."""
    bloom_filter = key_filter.build_bloom_filter(stored_headers(spark, data_dir))
    saved_filter = save(
        bloom_filter, resolve_output_folder(spark, output), "key_filter"
    )
    return key_filter.probe_bloom_filter(
        read_staged_headers(spark, data_dir), saved_filter
    )
