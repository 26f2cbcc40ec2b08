"""Validate each transaction of each delivery separately, instead of accepting or rejecting whole deliveries.

A candidate is all rows of one delivery with the same transaction id; rows without a parseable id form one
candidate per delivery, with a null id. Window partitions hold at most one row per delivery and per stored owner.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, min_by

from tillflow.functions.values import has_multiple_values_sql
from tillflow.joins import join_lookup
from tillflow.operators.delta import prefilter_by_batch_keys, stored_ids
from tillflow.operators.feed import HEADER_VALUE_COLUMNS
from tillflow.schemas import DETAIL_KEY, DETAILS_SCHEMA, HEADER_KEY, KEY_CLAIMS_SCHEMA

CANDIDATE_KEY = ["delivery_date", HEADER_KEY]
QUARANTINE_OUTCOMES = ("broken", "conflict", "key_clash")

_DETAIL_VALUE_COLUMNS = [
    name for name in DETAILS_SCHEMA if name not in (HEADER_KEY, DETAIL_KEY)
]


def aggregate_candidate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per candidate and detail key, with its values, ``feed_rows``, and ``broken`` and ``conflict``
    flags. The values are only meaningful if neither is set. ``claimed`` means at least one row is valid.
    """
    value_columns = [*HEADER_VALUE_COLUMNS, *_DETAIL_VALUE_COLUMNS]
    return lines.groupBy(*CANDIDATE_KEY, DETAIL_KEY).agg(
        *(expr(f"min({name}) AS {name}") for name in value_columns),
        count("*").alias("feed_rows"),
        expr("count(fault) > 0 AS broken"),
        expr("count(fault) < count(*) AS claimed"),
        expr(f"{_any_varies_sql(value_columns)} AS conflict"),
    )


def get_key_owners(candidate_lines: DataFrame) -> DataFrame:
    """Return the lowest and highest transaction id among valid rows, per delivery and detail key."""
    return (
        candidate_lines.filter("claimed")
        .groupBy("delivery_date", DETAIL_KEY)
        .agg(
            F.min(HEADER_KEY).alias("lowest_id"), F.max(HEADER_KEY).alias("highest_id")
        )
    )


def get_first_seen_key_owners(
    key_owners: DataFrame, candidate_lines: DataFrame, stored_details: DataFrame
) -> DataFrame:
    """Return the distinct owners of the candidates' detail keys, each with its first-seen date as ``since``.

    Owners from stored details are treated as predating all deliveries, and are flagged as ``stored``.
    """
    stored_owners = stored_details.selectExpr(
        DETAIL_KEY,
        f"{HEADER_KEY} AS lowest_id",
        f"{HEADER_KEY} AS highest_id",
        f"DATE '{date.min}' AS delivery_date",
    )
    delivered_owners = key_owners.selectExpr(*KEY_CLAIMS_SCHEMA, "false AS stored")
    all_owners = delivered_owners.unionByName(
        stored_owners.withColumn("stored", lit(True))
    )
    return (
        prefilter_by_batch_keys(all_owners, candidate_lines, DETAIL_KEY)
        .groupBy(DETAIL_KEY, "lowest_id", "highest_id")
        .agg(F.min("delivery_date").alias("since"), bool_or("stored").alias("stored"))
    )


def classify_candidates(
    candidate_lines: DataFrame, key_owners: DataFrame, stored_headers: DataFrame
) -> DataFrame:
    """Return one row per candidate with its header values, ``feed_rows`` and the first ``outcome`` that applies.

    ``broken``: it has an invalid row. ``conflict``: its rows have different header values, or differing rows share
    a detail key. ``key_clash``: another transaction owns one of its detail keys, in the stored details or in
    ``key_owners`` as of its delivery date. ``resent``: it is stored, or an earlier candidate with its id is loaded.
    Otherwise ``loaded``. ``key_owners`` is the output of ``get_first_seen_key_owners``.
    """
    rejection_sql = f"""CASE WHEN any(broken) THEN 'broken'
                         WHEN any(conflict) OR {_any_varies_sql(HEADER_VALUE_COLUMNS)} THEN 'conflict'
                         WHEN any(clashes_from <= delivery_date) THEN 'key_clash' END AS objection"""
    candidates = (
        join_lookup(
            candidate_lines, _find_conflicting_keys(key_owners), DETAIL_KEY, "left"
        )
        .groupBy(*CANDIDATE_KEY)
        .agg(
            *(expr(f"min({name}) AS {name}") for name in HEADER_VALUE_COLUMNS),
            F.sum("feed_rows").alias("feed_rows"),
            expr(rejection_sql),
        )
    )
    existing_ids = stored_ids(stored_headers, candidate_lines).withColumn(
        "stored", lit(True)
    )
    first_valid_date = F.min(expr("IF(objection IS NULL, delivery_date, NULL)")).over(
        Window.partitionBy(HEADER_KEY)
    )
    return (
        candidates.join(existing_ids, HEADER_KEY, "left")
        .withColumn("first_clean", first_valid_date)
        .selectExpr(
            *CANDIDATE_KEY,
            "coalesce(objection, IF(stored OR first_clean < delivery_date, 'resent', 'loaded')) AS outcome",
            "feed_rows",
            *HEADER_VALUE_COLUMNS,
        )
    )


def _find_conflicting_keys(key_owners: DataFrame) -> DataFrame:
    """Return the detail keys with a second or null owner, with the first conflict date as ``clashes_from``."""
    return (
        key_owners.withColumn(
            "owner", min_by("lowest_id", "since").over(Window.partitionBy(DETAIL_KEY))
        )
        .filter("NOT (lowest_id <=> owner AND highest_id <=> owner)")
        .groupBy(DETAIL_KEY)
        .agg(F.min("since").alias("clashes_from"))
    )


def _any_varies_sql(columns: list[str]) -> str:
    return " OR ".join(has_multiple_values_sql(name) for name in columns)
