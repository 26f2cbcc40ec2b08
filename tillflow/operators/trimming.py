"""Find each store's typical amount range by iteratively removing IQR outliers until none remain.

The number of iterations isn't known in advance. Amounts are first aggregated into value counts. A store whose
distinct amounts fit in a small array is trimmed in memory in a single task. The remaining stores stay distributed
and are trimmed together, with one Spark query per iteration. Both paths give the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from tillflow.execution import materialize
from tillflow.functions.money import money_sum
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.quantiles import (
    IQR_MULTIPLIER,
    FENCE_TOLERANCE,
    compute_iqr_fences,
    outlier_side,
    ranked_counts,
    value_counts,
)
from tillflow.operators.records import filter_valid_amounts
from tillflow.schemas import to_ddl

MAX_IN_MEMORY_AMOUNTS = 100_000

_TRIMMED_SCHEMA = {
    "store_id": "bigint",
    "round_count": "int",
    "kept_count": "bigint",
    "removed_count": "bigint",
    "min_amount": "double",
    "max_amount": "double",
    "mean_amount": "double",
}


def trim_store_amounts(
    headers: DataFrame, max_in_memory_amounts: int = MAX_IN_MEMORY_AMOUNTS
) -> DataFrame:
    """Return per-store counts of iterations that removed outliers and of retained and removed amounts, plus
    the range and mean of the retained amounts.

    Stores with more than ``max_in_memory_amounts`` distinct amounts are never collected into a single task.
    """
    counts = materialize(
        value_counts(
            filter_valid_amounts(headers, "store_id"), ["store_id"], "total_amount"
        )
    )
    large_stores = Lookup.of(
        counts.groupBy("store_id").count().filter(f"count > {max_in_memory_amounts}")
    )
    if large_stores.size == 0:
        return _trim_in_memory(counts)
    small_store_stats = _trim_in_memory(
        join_lookup(counts, large_stores, "store_id", "left_anti")
    )
    return small_store_stats.unionByName(
        _trim_distributed(join_lookup(counts, large_stores, "store_id", "left_semi"))
    )


def _trim_in_memory(counts: DataFrame) -> DataFrame:
    def compute_outlier_mask(values: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        cumulative_counts = frequencies.cumsum()
        positions = np.array([0.25, 0.75]) * (cumulative_counts[-1] - 1)
        lower, upper = values[
            np.searchsorted(
                cumulative_counts,
                [np.floor(positions), np.ceil(positions)],
                side="right",
            )
        ]
        q1, q3 = lower + (upper - lower) * (positions % 1)
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        return (values < q1 - fence_offset - FENCE_TOLERANCE) | (
            values > q3 + fence_offset + FENCE_TOLERANCE
        )

    def trim_store(store_counts: pa.Table) -> pa.Table:
        store_counts = store_counts.sort_by("value")
        values = store_counts["value"].to_numpy()
        frequencies = store_counts["copies"].to_numpy()
        iterations, total_count = 0, frequencies.sum()
        while (is_outlier := compute_outlier_mask(values, frequencies)).any():
            values = values[~is_outlier]
            frequencies = frequencies[~is_outlier]
            iterations = iterations + 1
        kept_count = frequencies.sum()
        stats = [
            np.int32(iterations),
            kept_count,
            total_count - kept_count,
            values[0],
            values[-1],
            np.average(values, weights=frequencies),
        ]
        return pa.table(
            [store_counts["store_id"][:1], *([stat] for stat in stats)],
            list(_TRIMMED_SCHEMA),
        )

    return counts.groupBy("store_id").applyInArrow(trim_store, to_ddl(_TRIMMED_SCHEMA))


def _trim_distributed(counts: DataFrame) -> DataFrame:
    """Trim outliers with one Spark query per iteration.

    A store's retained amounts are always contiguous in sort order: ``kept_count`` values starting at offset
    ``skipped``. Amounts are therefore ranked once, and each iteration only updates the bounds of that range.
    """
    ranked = materialize(ranked_counts(counts, ["store_id"]))
    ranges = materialize(
        ranked.filter("copies_before = 0").selectExpr(
            "store_id",
            "0L AS skipped",
            "copies_total AS kept_count",
            "0 AS round_count",
            "true AS shrinking",
        )
    )
    while (active_ranges := Lookup.of_written(ranges.filter("shrinking"))).size > 0:
        ranges = materialize(
            _trim_once(ranked, active_ranges).unionByName(
                ranges.filter("NOT shrinking")
            )
        )
    return (
        _filter_retained_values(ranked, Lookup.of_written(ranges))
        .groupBy("store_id", "round_count", "kept_count")
        .agg(
            expr("max(copies_total) - kept_count AS removed_count"),
            F.min("value").alias("min_amount"),
            F.max("value").alias("max_amount"),
            (money_sum("value * copies") / col("kept_count")).alias("mean_amount"),
        )
    )


def _trim_once(ranked: DataFrame, ranges: Lookup) -> DataFrame:
    state_columns = ["store_id", "skipped", "kept_count", "round_count"]
    fences = compute_iqr_fences(
        _filter_retained_values(ranked, ranges),
        state_columns,
        skipped="skipped",
        size="kept_count",
    )
    return (
        _filter_retained_values(ranked, Lookup.of_at_most(fences, ranges.size))
        .filter(isnull(outlier_side("value")))
        .groupBy("store_id")
        .agg(
            F.min("copies_before").alias("skipped"),
            F.sum("copies").alias("kept_count"),
            expr(
                "max(round_count) + int(sum(copies) < max(kept_count)) AS round_count"
            ),
            expr("sum(copies) < max(kept_count) AS shrinking"),
        )
    )


def _filter_retained_values(ranked: DataFrame, ranges: Lookup) -> DataFrame:
    in_range = "copies_before >= skipped AND copies_before < skipped + kept_count"
    return join_lookup(ranked, ranges, "store_id").filter(in_range)
