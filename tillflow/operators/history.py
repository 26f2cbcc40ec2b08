"""Track transaction header versions across deliveries as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, row_number

from tillflow.functions.dates import format_seconds_sql
from tillflow.functions.values import has_multiple_values_sql
from tillflow.operators.delta import prefilter_by_batch_keys
from tillflow.operators.feed import (
    HEADER_VALUE_COLUMNS,
    parse_valid_lines,
    with_transaction_date,
)
from tillflow.schemas import HEADER_KEY, HEADERS_SCHEMA

HISTORY_SCHEMA = {
    HEADER_KEY: "bigint",
    "version_no": "int",
    "valid_from": "date",
    "valid_to": "date",
    **HEADERS_SCHEMA,
}

_TRACKED_COLUMNS = [name for name in HEADERS_SCHEMA if name != HEADER_KEY]


def extract_header_snapshots(feed: DataFrame) -> DataFrame:
    """Return one header per transaction and delivery where all valid rows agree, comparing times to the second."""
    has_time_conflict = has_multiple_values_sql(
        "sold_at", compared_as=format_seconds_sql
    )
    has_conflict = " OR ".join(
        has_time_conflict if name == "sold_at" else has_multiple_values_sql(name)
        for name in HEADER_VALUE_COLUMNS
    )
    snapshots = (
        parse_valid_lines(feed)
        .groupBy(HEADER_KEY, "delivery_date")
        .agg(
            *(F.min(name).alias(name) for name in HEADER_VALUE_COLUMNS),
            expr(has_conflict).alias("disputed"),
        )
    )
    return with_transaction_date(snapshots.filter("NOT disputed")).select(
        "delivery_date", *HEADERS_SCHEMA
    )


def changed_versions(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the history rows to upsert, keyed by id and version number, given ``extract_header_snapshots`` output.

    Snapshots dated on or before the start of a transaction's current version are already in the history and are
    ignored, which makes the merge idempotent. Each window partition has at most one row per delivery.
    """
    current = prefilter_by_batch_keys(history, snapshots, HEADER_KEY).filter(
        "valid_to IS NULL"
    )
    combined = snapshots.withColumnRenamed("delivery_date", "valid_from").unionByName(
        current, allowMissingColumns=True
    )
    transaction_window = Window.partitionBy(HEADER_KEY)
    ordered_window = transaction_window.orderBy("valid_from")
    version_starts = (
        combined.selectExpr(
            "*",
            "version_no IS NOT NULL AS recorded",
            f"struct({', '.join(_TRACKED_COLUMNS)}) AS state",
        )
        .withColumn(
            "latest",
            F.max(expr("IF(recorded, struct(valid_from, version_no), NULL)")).over(
                transaction_window
            ),
        )
        .filter("recorded OR latest IS NULL OR valid_from > latest.valid_from")
        .withColumn("state_before", lag("state").over(ordered_window))
        .filter("NOT state <=> state_before")
    )
    versions = version_starts.withColumns(
        {
            "version_no": expr("coalesce(latest.version_no - 1, 0)")
            + row_number().over(ordered_window),
            "valid_to": lead("valid_from").over(ordered_window),
        }
    )
    return versions.filter("NOT recorded OR valid_to IS NOT NULL").select(
        *HISTORY_SCHEMA
    )
