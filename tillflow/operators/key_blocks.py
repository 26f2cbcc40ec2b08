"""Summarize a batch's keys as ranges and blocks that are compact enough to broadcast.

A daily batch can be far too large to broadcast yet tiny relative to the stored tables. Keys are mostly assigned
sequentially, so the batch occupies few blocks of consecutive keys, which can prune most stored rows without
a shuffle. Scattered keys make pruning less effective but don't affect correctness.
"""

from dataclasses import dataclass
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, shiftright

from tillflow.joins import Lookup

MAX_BLOCKS = 2**20
MAX_RANGES = 16

_LEADING_BITS = 8
# Parquet skips whole pages, so there is no benefit in splitting a range at a smaller gap.
_PAGE_ROWS = 20_000


@dataclass(frozen=True)
class KeyBlocks:
    """A few ``ranges`` covering all of a batch's keys, and the ``touched`` blocks of ``2**bits`` consecutive keys."""

    key: str
    ranges: list[tuple[int, int]]
    bits: int
    touched: DataFrame

    @classmethod
    def of(
        cls, batch: DataFrame, key: str, most_blocks: int = MAX_BLOCKS
    ) -> "KeyBlocks":
        """Build key blocks using the smallest of three block sizes that yields at most ``most_blocks + 1`` blocks.

        A small batch gets one block per key. Otherwise, blocks are sized assuming consecutive keys and then counted,
        so that a few outliers don't inflate the block size. If there are too many, the key range is divided evenly.
        """
        keys = batch.select(col(key).alias("batch_key")).filter("batch_key IS NOT NULL")
        ranges, row_count = _ranges_and_count(keys)

        def get_block_ids(bits: int) -> DataFrame:
            return keys.select(shiftright("batch_key", bits).alias("touched_block"))

        if row_count <= most_blocks:
            return cls(key, ranges, 0, get_block_ids(0))
        span = ranges[-1][1] - ranges[0][0]
        fine_bits = (8 * row_count // most_blocks).bit_length()
        fallback_bits = (span // most_blocks).bit_length()
        if (
            fine_bits < fallback_bits
            and (fine_blocks := Lookup.of(get_block_ids(fine_bits).distinct())).size
            <= most_blocks
        ):
            return cls(key, ranges, fine_bits, fine_blocks.rows)
        return cls(key, ranges, fallback_bits, get_block_ids(fallback_bits).distinct())

    def inside(self, stored: DataFrame) -> DataFrame:
        """Filter stored rows to the touched blocks. Range predicates are pushed down to Parquet for data skipping."""
        offset_mask = 2**self.bits - 1
        predicates = (
            f"{self.key} BETWEEN {low & ~offset_mask}L AND {high | offset_mask}L"
            for low, high in self.ranges
        )
        in_block = shiftright(self.key, self.bits) == col("touched_block")
        return stored.filter(" OR ".join(predicates) or "false").join(
            broadcast(self.touched), in_block, "left_semi"
        )


def _ranges_and_count(keys: DataFrame) -> tuple[list[tuple[int, int]], int]:
    """Return ranges covering all keys, and the row count.

    Ranges are split at the widest gaps, so that one resent old key doesn't force a scan of the full history.
    Gaps are detected between groups of keys with the same leading bits; there are fewer than 2**15 such groups.
    """
    dropped_bits = (
        f"greatest(int(log2(abs(double(batch_key)) + 1)) - {_LEADING_BITS}, 0)"
    )
    groups = sorted(
        keys.groupBy(
            expr(
                f"shiftleft(shiftright(batch_key, {dropped_bits}), {dropped_bits}) AS leading_bits"
            )
        )
        .agg(
            F.min("batch_key").alias("low"),
            F.max("batch_key").alias("high"),
            count("*").alias("rows"),
        )
        .drop("leading_bits")
        .collect()
    )
    if not groups:
        return [], 0
    gaps = [
        (prev.high, curr.low)
        for prev, curr in pairwise(groups)
        if curr.low - prev.high > _PAGE_ROWS
    ]
    widest_gaps = nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted([groups[0].low, groups[-1].high, *chain(*widest_gaps)])
    return list(zip(bounds[::2], bounds[1::2])), sum(group.rows for group in groups)
