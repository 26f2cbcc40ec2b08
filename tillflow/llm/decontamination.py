"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles with their offsets. A document contains the window if a span
of the same length has a given fraction of those shingles at the same offsets. If ``needed`` of ``n`` shingles must
match, any ``n - needed + 1`` of them include a match, so only that many are joined: the rarest in the corpus.
Candidates are pruned by length and position filters, then verified against the actual words.

The benchmark can be of any size. Tasks only receive a fixed-size bitmap, which filters out most shingles before the join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from tillflow.joins import Lookup, join_lookup
from tillflow.llm.frames import (
    Batches,
    join_results,
    map_batches,
    merge_spans,
    checkpoint_and_cleanup,
    struct_array,
    text_digest,
    sanitize_text,
    with_arrow_columns,
)
from tillflow.llm.words import Words, list_array, ranges

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

# The bitmap has 2**26 bits (8 MB).
_BIT_MASK = (1 << 26) - 1
_ROWS_PER_BATCH = 20_000

# For each shingle size, yields the positions and hashes of the shingles that may be in a table.
_ShingleFilter = Callable[[Words], Iterator[tuple[np.ndarray, np.ndarray]]]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Mark the word spans in each ``text`` that match a window of a ``benchmark`` (item_id, text) item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_size`` consecutive words, or all words of a shorter item; an item without words has no windows. A
    ``containment`` of 1 requires an exact match, and lower values tolerate word substitutions.

    Adds ``n_words``, ``n_hit``, ``hits`` (zero-based, end-exclusive ``(start, end)`` word ranges), ``item_ids``
    (distinct and sorted) and ``contaminated``. Null text has no words. Items with a null id produce hits but are
    omitted from ``item_ids``. The result depends only on the text, so document ids may be null or duplicated.
    """
    hits = _find_contaminated_texts(docs, benchmark, window_size, containment)
    marked = join_results(
        with_arrow_columns(docs, _count_words, "n_words long", sanitize_text()),
        hits,
        {"digest": text_digest()},
    )
    return (
        marked.withColumns(
            {name: coalesce(name, array()) for name in ("hits", "item_ids")}
        )
        .withColumn(
            "n_hit",
            aggregate(
                "hits",
                lit(0).cast("long"),
                lambda total, hit: total + hit.end - hit.start,
            ),
        )
        .withColumn("contaminated", col("n_hit") > 0)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    hits = _find_contaminated_texts(docs, benchmark, window_size, containment).select(
        "digest", lit(True).alias("hit")
    )
    marked = join_results(
        docs.select(struct("*").alias("row")), hits, {"digest": text_digest("row.text")}
    )
    return marked.filter("hit IS NULL").select("row.*")


def _count_words(texts: pa.Array) -> pa.Array:
    return struct_array(n_words=Words.folded(texts).counts)


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, window_size: int, containment: float
) -> DataFrame:
    """Return one row per contaminated text, with its ``digest``, ``hits`` and ``item_ids``."""
    if window_size < 1 or not 0 < containment <= 1:
        raise ValueError(
            "A window needs at least one word, and containment is a share above 0"
        )
    texts = docs.select(text_digest().alias("digest"), sanitize_text().alias("text"))
    min_matches = ceil(F.size("shingles") * containment - 1e-9).cast("int")
    windows = checkpoint_and_cleanup(
        _build_benchmark_windows(benchmark, window_size)
        .distinct()
        .withColumn("needed", min_matches)
    )
    shingle_sizes = [
        row[0] for row in windows.select("shingle_words").distinct().collect()
    ]
    prefix_index = checkpoint_and_cleanup(
        _build_prefix_index(windows, texts, shingle_sizes)
    )
    probes = checkpoint_and_cleanup(
        _build_probes(
            texts, _build_shingle_filter(prefix_index, shingle_sizes), window_size
        )
    )

    shingle_match_sql = (
        "slice(stretch, at, shingle_words) = slice(words, at, shingle_words)"
    )
    matches = (
        join_lookup(probes, Lookup.of_written(prefix_index), "shingle")
        .filter("n_words >= size(words)")
        .withColumn("start", col("position") - col("offset"))
        .withColumn("end", col("start") + F.size("words"))
        .filter("start >= 0 AND end <= n_words")
        .withColumn(
            "stretch",
            expr("slice(context, greatest(start - context_start, 0) + 1, size(words))"),
        )
        .filter(
            f"stretch = words OR size(filter(sequence(1, n_shingles), at -> {shingle_match_sql})) >= needed"
        )
    )
    hits_per_text = matches.groupBy("digest").agg(
        collect_set(struct("start", "end")).alias("hits"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return merge_spans(hits_per_text, "hits")


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    max_shingle_size = min(SHINGLE_WORDS, window_size)

    def extract_windows(batches: Batches) -> Batches:
        for batch in batches:
            words = Words.folded(batch["text"])
            row_indices = words.owners()
            shingles = words.shingles(max_shingle_size)
            lengths = np.minimum(words.counts, window_size)[row_indices]
            for starts in _split_into_batches(np.flatnonzero(words.room() >= lengths)):
                shingle_sizes = np.minimum(lengths[starts], max_shingle_size)
                shingle_counts = lengths[starts] - shingle_sizes + 1
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(row_indices[starts]),
                        "words": list_array(
                            lengths[starts],
                            words.strings(ranges(starts, lengths[starts])),
                        ),
                        "shingle_words": shingle_sizes.astype(np.int32),
                        "shingles": list_array(
                            shingle_counts, shingles[ranges(starts, shingle_counts)]
                        ),
                    }
                )

    items = benchmark.select("item_id", sanitize_text().alias("text"))
    schema = f"item_id {items.dtypes[0][1]}, words array<string>, shingle_words int, shingles array<long>"
    return map_batches(items, extract_windows, schema)


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Return each window's ``n_shingles - needed + 1`` rarest shingles by corpus frequency, one per row."""
    window_shingles = windows.selectExpr(
        "*", "size(shingles) AS n_shingles", "posexplode(shingles) AS (offset, shingle)"
    )
    shingle_filter = _build_shingle_filter(window_shingles, shingle_sizes)

    def count_shingles(batches: Batches) -> Batches:
        for batch in batches:
            for _, shingles in shingle_filter(Words.folded(batch["text"])):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)), ["shingle", "seen"]
                )

    partial_counts = map_batches(
        texts.select("text"), count_shingles, "shingle long, seen long"
    )
    counts = partial_counts.groupBy("shingle").agg(F.sum("seen").alias("seen"))
    by_frequency = Window.partitionBy("item_id", "words").orderBy(
        asc_nulls_first("seen"), "shingle", "offset"
    )
    return (
        join_lookup(window_shingles.drop("shingles"), counts, "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= n_shingles - needed + 1")
        .drop("seen", "rank")
    )


def _build_probes(
    texts: DataFrame, shingle_filter: _ShingleFilter, window_size: int
) -> DataFrame:
    """Return one row per shingle that passes the filter, with context words covering every window that includes it."""

    def extract_probes(batches: Batches) -> Batches:
        for batch in batches:
            words = Words.folded(batch["text"])
            for all_positions, all_shingles in shingle_filter(words):
                for positions, shingles in zip(
                    _split_into_batches(all_positions),
                    _split_into_batches(all_shingles),
                ):
                    row_indices = np.searchsorted(words.bounds, positions, "right") - 1
                    text_starts = words.bounds[row_indices]
                    context_starts = np.maximum(
                        positions - window_size + 1, text_starts
                    )
                    lengths = (
                        np.minimum(
                            positions + window_size, words.bounds[row_indices + 1]
                        )
                        - context_starts
                    )
                    yield pa.record_batch(
                        {
                            "digest": batch["digest"].take(row_indices),
                            "shingle": shingles,
                            "n_words": words.counts[row_indices],
                            "position": (positions - text_starts).astype(np.int32),
                            "context_start": (context_starts - text_starts).astype(
                                np.int32
                            ),
                            "context": list_array(
                                lengths, words.strings(ranges(context_starts, lengths))
                            ),
                        }
                    )

    schema = "digest binary, shingle long, n_words long, position int, context_start int, context array<string>"
    return map_batches(texts, extract_probes, schema)


def _build_shingle_filter(df: DataFrame, shingle_sizes: list[int]) -> _ShingleFilter:
    """Build a bitmap filter over the ``shingle`` column. False positives are possible; false negatives are not."""
    bit_indices = df.selectExpr(f"int(shingle & {_BIT_MASK}) AS bit")
    bitmap_cells = (
        bit_indices.groupBy(expr("bit >> 6 AS cell"))
        .agg(expr("bit_or(1L << (bit & 63)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros((_BIT_MASK + 1) >> 6, np.int64)
    bitmap[bitmap_cells["cell"].to_numpy()] = bitmap_cells["bits"].to_numpy()
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    def filter_shingles(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words_remaining = words.room()
        for size in shingle_sizes:
            shingles = words.shingles(size)
            positions = np.flatnonzero(
                broadcast_bitmap.value[(shingles & _BIT_MASK) >> 6] >> (shingles & 63)
                & 1
            )
            positions = positions[words_remaining[positions] >= size]
            yield positions, shingles[positions]

    return filter_shingles


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(values), _ROWS_PER_BATCH)
    ]
