"""Daily load that quarantines invalid transactions with a reason and loads the rest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.execution import materialize, run_concurrently
from tillflow.functions.values import read_integer
from tillflow.joins import Lookup, join_lookup, join_null_safe
from tillflow.operators.feed import delivered_on, read_lines, with_transaction_date
from tillflow.operators.offers import (
    CANDIDATE_KEY,
    QUARANTINE_OUTCOMES,
    get_first_seen_key_owners,
    get_key_owners,
    classify_candidates,
    aggregate_candidate_lines,
)
from tillflow.schemas import DETAIL_KEY, DETAILS_SCHEMA, RAW_FEED_SCHEMA, HEADER_KEY
from tillflow.sources.storage import scratch_folder
from tillflow.sources.tables import save, overwrite_partitions
from tillflow.sources.warehouse import TAKEN_BACK, Warehouse


def load_with_quarantine(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load raw rows per candidate transaction (see ``operators.offers``) and return each candidate's outcome.

    Maintains two more tables in the warehouse folder, each with one partition per delivery that is overwritten on
    rerun. ``quarantine`` holds the rejected raw rows. ``key_claims`` tracks which transactions used each
    detail key, so that loading day by day gives the same outcomes as loading all deliveries in one call.
    Deliveries blocked by a rollback are skipped.
    """
    spark = warehouse.spark
    warehouse.create()
    if blocked_days := warehouse.days_logged(TAKEN_BACK):
        feed = feed.filter(~delivered_on(blocked_days))
    with scratch_folder(spark, "staging") as staging_dir:
        candidate_lines = save(
            aggregate_candidate_lines(read_lines(feed)), staging_dir, "offered_lines"
        )
        overwrite_partitions(
            get_key_owners(candidate_lines),
            warehouse.folder,
            "key_claims",
            "delivery_date",
        )
        key_owners = get_first_seen_key_owners(
            warehouse.side_table("key_claims"),
            candidate_lines,
            warehouse.details.read(),
        )
        key_owners = save(key_owners, staging_dir, "first_claims")
        candidates = materialize(
            classify_candidates(candidate_lines, key_owners, warehouse.headers.read())
        )
        run_concurrently(
            spark,
            lambda: overwrite_partitions(
                _get_quarantined_rows(feed, candidates),
                warehouse.folder,
                "quarantine",
                "delivery_date",
            ),
            lambda: _append_accepted(
                candidates.filter("outcome = 'loaded'"),
                candidate_lines,
                key_owners,
                warehouse,
                staging_dir,
            ),
        )
    return candidates.select(*CANDIDATE_KEY, "outcome", "feed_rows")


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined raw rows, each with its ``reason``."""
    return warehouse.side_table("quarantine")


def _get_quarantined_rows(feed: DataFrame, candidates: DataFrame) -> DataFrame:
    rejected = candidates.filter(col("outcome").isin(*QUARANTINE_OUTCOMES))
    reasons = Lookup.of_written(
        rejected.selectExpr(
            "delivery_date", f"{HEADER_KEY} AS id_as_read", "outcome AS reason"
        )
    )
    feed_with_id = feed.withColumn("id_as_read", read_integer(HEADER_KEY))
    return join_null_safe(
        feed_with_id, reasons, ["delivery_date", "id_as_read"]
    ).select(*RAW_FEED_SCHEMA, "reason")


def _append_accepted(
    accepted: DataFrame,
    candidate_lines: DataFrame,
    key_owners: DataFrame,
    warehouse: Warehouse,
    staging_dir: str,
) -> None:
    accepted_keys = Lookup.of_written(accepted.select(*CANDIDATE_KEY))
    if accepted_keys.size == 0:
        return
    details = join_lookup(
        candidate_lines, accepted_keys, CANDIDATE_KEY, "left_semi"
    ).selectExpr(*DETAILS_SCHEMA, "delivery_date AS loaded_on")
    stored_keys = key_owners.filter("stored").select(DETAIL_KEY)
    new_details = save(
        details.join(stored_keys, DETAIL_KEY, "left_anti"), staging_dir, "new_details"
    )
    warehouse.append(
        with_transaction_date(accepted).withColumnRenamed("delivery_date", "loaded_on"),
        new_details,
    )
