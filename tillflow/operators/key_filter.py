"""A Bloom filter of stored transaction ids, kept as a table so it never has to fit on one machine.

Each id sets a few bits within a single 64-bit word, and each row of the table is one word, so a lookup is
a single equi-join on the word index. At sixteen bits per id the false positive rate is about 0.4%.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, count, expr

from tillflow.schemas import HEADER_KEY

_BITS_PER_ID = 16
_NUM_HASHES = 6

# Each bit position within the word comes from six bits of a second hash.
_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64('bits', {HEADER_KEY}), {6 * index}) & 63))"
    for index in range(_NUM_HASHES)
)


def build_bloom_filter(headers: DataFrame) -> DataFrame:
    """Build the filter with one row per non-zero word: ``word_no``, ``bits`` and the filter length ``word_count``."""
    word_count = max(math.ceil(headers.count() * _BITS_PER_ID / 64), 64)
    words = headers.selectExpr(
        _word_index_sql(word_count), f"{_MASK_SQL} AS bits"
    ).groupBy("word_no")
    return words.agg(bit_or("bits").alias("bits"), expr(f"{word_count}L AS word_count"))


def probe_bloom_filter(staged_headers: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each staged id with its row count and ``maybe_stored``, which is false only if it is definitely new."""
    first_word = bloom_filter.first()
    return (
        staged_headers.groupBy(HEADER_KEY)
        .agg(count("*").alias("staged_rows"))
        .selectExpr(
            "*",
            _word_index_sql(first_word.word_count if first_word else 1),
            f"{_MASK_SQL} AS wanted",
        )
        .join(bloom_filter, "word_no", "left")
        .selectExpr(
            HEADER_KEY, "staged_rows", "(bits & wanted) <=> wanted AS maybe_stored"
        )
    )


def _word_index_sql(word_count: int) -> str:
    return f"pmod(xxhash64({HEADER_KEY}), {word_count}L) AS word_no"
