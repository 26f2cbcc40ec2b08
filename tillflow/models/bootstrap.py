"""Bootstrap confidence intervals for each store's mean amount.

Every resample draws individual rows from the whole store, regardless of its size, without collecting the store in one
task. Its rows are hash-partitioned into chunks. Each chunk computes its share of a resample's draws and samples them
from its own rows, and Spark aggregates the partial sums.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile

from tillflow.execution import get_parallelism
from tillflow.functions.money import money_mean, money_sum
from tillflow.joins import Lookup, join_lookup
from tillflow.operators.records import filter_valid_amounts

_CHUNK_KEY = ["store_id", "chunk"]


def bootstrap_mean_intervals(
    headers: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    min_sample_size: int = 30,
    chunk_rows: int = 20_000,
) -> DataFrame:
    """Return the count, exact mean and percentile interval for each store with at least ``min_sample_size`` amounts."""
    amounts = filter_valid_amounts(headers, "store_id")
    store_stats = Lookup.of(
        amounts.groupBy("store_id")
        .agg(
            F.count("*").alias("amount_count"),
            money_mean("total_amount").alias("mean_amount"),
            expr(
                "IF(min(total_amount) = max(total_amount), min(total_amount), NULL) AS only_amount"
            ),
        )
        .filter(f"amount_count >= {min_sample_size}")
    )
    chunk_id = expr(
        f"pmod(xxhash64(transaction_id), ceil(amount_count / {chunk_rows})) AS chunk"
    )
    chunked = join_lookup(amounts, store_stats, "store_id").select(
        "store_id", chunk_id, "amount_count", "total_amount"
    )
    offset_sql = (
        "sum(count) OVER (PARTITION BY store_id ORDER BY chunk) - count AS rows_before"
    )
    chunk_offsets = (
        chunked.groupBy(*_CHUNK_KEY).count().selectExpr(*_CHUNK_KEY, offset_sql)
    )
    bounds = (
        _partial_sums(join_lookup(chunked, chunk_offsets, _CHUNK_KEY), n_resamples)
        .groupBy("store_id", "resample")
        .agg(money_sum("total").alias("total"))
        .groupBy("store_id")
        .agg(
            percentile("total", [(1 - confidence) / 2, (1 + confidence) / 2]).alias(
                "totals"
            )
        )
    )
    return join_lookup(bounds, store_stats, "store_id").selectExpr(
        "store_id",
        "amount_count",
        "mean_amount",
        "coalesce(only_amount, totals[0] / amount_count) AS lower_bound",
        "coalesce(only_amount, totals[1] / amount_count) AS upper_bound",
    )


def _partial_sums(chunked: DataFrame, n_resamples: int) -> DataFrame:
    """Compute each chunk's partial sum for every resample.

    Draws are seeded by store ID and each chunk is sorted, so neither row order nor task retries affect the result.
    """

    def count_draws_before(offset: int, n_rows: int, seed: int) -> np.ndarray:
        """Count each resample's draws from the rows before ``offset``.

        The row range is repeatedly bisected, with a binomial splitting the draws between the halves. Each split is
        seeded by its range, so all chunks see the same multinomial sample.
        """
        low = 0
        high = n_rows
        draws_before = np.zeros(n_resamples, np.int64)
        draws_in_range = np.full(n_resamples, n_rows)
        while low < offset < high:
            middle = (low + high) // 2
            left_draws = np.random.default_rng([seed, 0, low, high]).binomial(
                draws_in_range, (middle - low) / (high - low)
            )
            if offset < middle:
                high, draws_in_range = middle, left_draws
            else:
                low = middle
                draws_before = draws_before + left_draws
                draws_in_range = draws_in_range - left_draws
        return draws_before + draws_in_range * (offset == high)

    def resample_chunk(chunk: pa.Table) -> pa.Table:
        store_id, n_rows, offset = (
            chunk[name][0].as_py()
            for name in ("store_id", "amount_count", "rows_before")
        )
        amounts = np.sort(chunk["total_amount"].to_numpy())
        seed = store_id % 2**64
        draw_counts = count_draws_before(
            offset + len(amounts), n_rows, seed
        ) - count_draws_before(offset, n_rows, seed)
        rng = np.random.default_rng([seed, 1, offset])
        totals = [
            amounts[rng.integers(len(amounts), size=count)].sum()
            for count in draw_counts
        ]
        return pa.table(
            {
                "store_id": np.full(n_resamples, store_id),
                "resample": np.arange(n_resamples),
                "total": totals,
            }
        )

    chunks = chunked.repartition(
        get_parallelism(chunked.sparkSession), *_CHUNK_KEY
    ).groupBy(*_CHUNK_KEY)
    return chunks.applyInArrow(
        resample_chunk, "store_id bigint, resample bigint, total double"
    )
