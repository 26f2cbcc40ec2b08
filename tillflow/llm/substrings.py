"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash of the short shingles in it.
Identical windows have the same minimiser and adjacent ones usually do, so a run of windows that share one is shuffled
to the minimiser's bucket as one compressed string. Each word is shuffled about three times instead of once per window.
Within a bucket, sorting windows by their words groups the duplicates. Hashes are used for partitioning, never matching.

Two measures limit bucket skew from common passages. Frequent shingles rank last, so they are the minimiser only of
windows that contain nothing else. Runs of such windows are also deduplicated map-side, so each task sends only the
earliest occurrence to the bucket.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    make_valid_utf8,
    struct,
    substring,
    xxhash64,
)

from tillflow.llm.compression import Codec, train_dictionary
from tillflow.llm.frames import (
    Batches,
    join_results,
    map_batches,
    merge_spans,
    cache_per_worker,
    checkpoint_and_cleanup,
    struct_array,
    sanitize_text,
    with_arrow_columns,
)
from tillflow.llm.words import Words, lengths_to_offsets, ranges, find_runs

WINDOW_WORDS = 50
MINIMISER_WORDS = 5

# A sample of the documents tunes partitioning and compression. It never affects the result.
_SAMPLE_FRACTION = 0.01
_MAX_FREQUENT_SHINGLES = 500_000
_DICTIONARY_SAMPLES = 2_000

_SPAN_SCHEMA = "doc_id long, text_key long, start int, end int"
_SPAN_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
# A null "packed" value marks a run already known to duplicate an earlier document.
_RUN_ARROW_SCHEMA = pa.schema(
    [*_SPAN_ARROW_SCHEMA, ("minimiser", pa.int64()), ("packed", pa.binary())]
)
_FREQUENT_BIT = 1 << 62
_HELD_RUNS = 100_000


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, and windows are matched against the original input.
    A passage is removed with its trailing whitespace; the remaining text is unchanged, and null stays null. Adds
    ``n_words``, ``n_removed`` and ``removed``, the removed ``(start, end)`` word ranges (zero-based, end-exclusive).

    Repeats within a document are kept. Rows with the same id are not deduplicated against each other, and rows with
    a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    join_keys = {
        "doc_id": col("doc_id").cast("long"),
        "text_key": xxhash64(sanitize_text()),
    }
    texts = (
        docs.select(*join_keys.values(), sanitize_text())
        .toDF(*join_keys, "text")
        .where("doc_id IS NOT NULL")
    )
    spans_df = (
        _find_repeated_spans(texts, window)
        .groupBy(*join_keys)
        .agg(collect_set(struct("start", "end")).alias("removed"))
    )
    joined_df = join_results(
        docs, merge_spans(spans_df, "removed"), join_keys
    ).withColumn("removed", coalesce("removed", array()))
    schema = "text string, n_words long, n_removed long"
    return with_arrow_columns(
        joined_df, _remove_spans, schema, make_valid_utf8("text"), "removed"
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    spark = texts.sparkSession
    size = min(MINIMISER_WORDS, window)
    sample_df = checkpoint_and_cleanup(
        texts.select("text").sample(_SAMPLE_FRACTION, seed=0)
    )
    get_frequent_shingles = cache_per_worker(
        spark, pd.Index, _find_frequent_shingles(sample_df, size)
    )
    excerpts = sample_df.select(substring("text", 1, 500).cast("binary")).take(
        _DICTIONARY_SAMPLES
    )
    get_codec = cache_per_worker(
        spark, Codec, train_dictionary([bytes(row[0]) for row in excerpts])
    )

    def emit_runs(batches: Batches) -> Batches:
        return _bucket_runs(batches, window, size, get_frequent_shingles(), get_codec())

    def compare_runs(batches: Batches) -> Batches:
        return _compare_bucket_runs(batches, window, get_codec())

    runs_df = map_batches(
        texts, emit_runs, f"{_SPAN_SCHEMA}, minimiser long, packed binary"
    )
    partitioned_df = runs_df.repartition("minimiser").sortWithinPartitions(
        "minimiser", "packed", "doc_id"
    )
    return map_batches(partitioned_df, compare_runs, _SPAN_SCHEMA)


def _find_frequent_shingles(sample_df: DataFrame, size: int) -> np.ndarray:
    def count_shingles(batches: Batches) -> Batches:
        for batch in batches:
            shingles, counts = np.unique(
                Words.verbatim(batch["text"]).shingles(size), return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "seen": counts})

    counts_df = (
        map_batches(sample_df, count_shingles, "shingle long, seen long")
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
    )
    return (
        counts_df.where("seen >= 3")
        .orderBy(desc("seen"))
        .limit(_MAX_FREQUENT_SHINGLES)
        .toArrow()["shingle"]
        .to_numpy()
    )


def _super_kmers(
    words: Words, window: int, size: int, frequent_shingles: pd.Index
) -> tuple[np.ndarray, ...]:
    """Return the start word index, exclusive end index and minimiser of each run of windows sharing a minimiser."""
    shingles = words.shingles(size)
    min_hashes = shingles & (_FREQUENT_BIT - 1)
    min_hashes[frequent_shingles.get_indexer(shingles) >= 0] |= _FREQUENT_BIT
    covered, width = 1, window - size + 1
    while covered < width:
        step = min(covered, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    window_starts = np.flatnonzero(words.room() >= window)
    minimisers = min_hashes[window_starts]
    starts, lengths = find_runs(minimisers, words.owners()[window_starts])
    # Only periodic text keeps the same minimiser for more than one window width. Split such runs into chunks.
    chunk_counts = -(-lengths // width)
    offsets = width * ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = np.repeat(starts, chunk_counts) + offsets
    lengths = np.minimum(np.repeat(lengths, chunk_counts) - offsets, width)
    return (
        window_starts[starts],
        window_starts[starts] + lengths + window - 1,
        minimisers[starts],
    )


def _build_compressed_runs(
    batch: pa.RecordBatch,
    window: int,
    size: int,
    frequent_shingles: pd.Index,
    codec: Codec,
) -> pa.RecordBatch:
    words = Words.verbatim(batch["text"])
    starts, ends, minimisers = _super_kmers(words, window, size, frequent_shingles)
    texts = (
        b" ".join(text.split()) for text in batch["text"].cast(pa.binary()).to_pylist()
    )
    text_buffer = b" ".join(filter(None, texts))
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    byte_ranges = zip(byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
    payloads = [
        codec.compress(text_buffer[start : end - 1]) for start, end in byte_ranges
    ]
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    key_columns = batch.select(["doc_id", "text_key"]).take(text_indices).columns
    text_starts = words.bounds[text_indices]
    return pa.record_batch(
        [*key_columns, starts - text_starts, ends - text_starts, minimisers, payloads],
        _RUN_ARROW_SCHEMA,
    )


def _bucket_runs(
    batches: Batches, window: int, size: int, frequent_shingles: pd.Index, codec: Codec
) -> Batches:
    """Yield runs keyed by bucket, deduplicating those with a frequent minimiser map-side.

    Bucket assignment depends on the task's rows but not on their order. A retried task may receive its rows in a
    different order after some buckets have already consumed the output of its first attempt.
    """
    buffered = pa.RecordBatch.from_pylist([], _RUN_ARROW_SCHEMA)
    buffer_limit = _HELD_RUNS
    for batch in batches:
        runs = _build_compressed_runs(batch, window, size, frequent_shingles, codec)
        is_frequent = runs["minimiser"].to_numpy() >= _FREQUENT_BIT
        yield runs.filter(~is_frequent)
        buffered = pa.concat_batches([buffered, runs.filter(is_frequent)])
        if len(buffered) > buffer_limit:
            buffered, duplicates = _deduplicate_local_runs(buffered)
            buffer_limit = max(_HELD_RUNS, 2 * len(buffered))
            yield duplicates
    yield from _deduplicate_local_runs(buffered)


def _deduplicate_local_runs(
    runs: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split runs into earliest occurrences, which keep their bucket, and known duplicates, spread across buckets."""
    earliest, duplicates = _split_duplicate_runs(
        runs.sort_by([("packed", "ascending"), ("doc_id", "ascending")])
    )
    duplicates = _distinct(duplicates)
    partition_keys = sum(
        duplicates[name].to_numpy() for name in ("text_key", "doc_id", "start")
    )
    return _distinct(earliest), pa.record_batch(
        [*duplicates.columns, partition_keys, pa.nulls(len(duplicates), pa.binary())],
        _RUN_ARROW_SCHEMA,
    )


def _distinct(rows: pa.RecordBatch) -> pa.RecordBatch:
    groups = pa.table(rows).group_by(rows.schema.names, use_threads=False).aggregate([])
    return pa.concat_batches([rows[:0], *groups.to_batches()])


def _split_duplicate_runs(
    sorted_runs: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split runs sorted by ``packed`` and ``doc_id`` into unresolved runs and the spans of fully duplicated runs."""
    payload_ids = (
        pc.dictionary_encode(sorted_runs["packed"]).indices.fill_null(-1).to_numpy()
    )
    doc_ids = sorted_runs["doc_id"].to_numpy()
    starts, lengths = find_runs(payload_ids)
    is_duplicate = (payload_ids < 0) | (doc_ids > np.repeat(doc_ids[starts], lengths))
    return sorted_runs.filter(~is_duplicate), sorted_runs.filter(is_duplicate).select(
        _SPAN_ARROW_SCHEMA.names
    )


def _compare_bucket_runs(batches: Batches, window: int, codec: Codec) -> Batches:
    """Yield duplicate spans from sorted buckets, buffering only the last bucket's unresolved runs between batches."""
    pending = pa.RecordBatch.from_pylist([], _RUN_ARROW_SCHEMA)
    for batch in batches:
        unresolved, duplicates = _split_duplicate_runs(
            pa.concat_batches([pending, batch.cast(_RUN_ARROW_SCHEMA)])
        )
        yield duplicates
        last_bucket_start = find_runs(unresolved["minimiser"].to_numpy())[0].max(
            initial=0
        )
        yield from _find_repeated_windows(unresolved[:last_bucket_start], window, codec)
        pending = unresolved[last_bucket_start:]
    yield from _find_repeated_windows(pending, window, codec)


def _find_repeated_windows(
    runs: pa.RecordBatch, window: int, codec: Codec
) -> Iterator[pa.RecordBatch]:
    _, bucket_sizes = find_runs(runs["minimiser"].to_numpy())
    candidates = runs.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
    if not len(candidates):
        return
    words = Words.verbatim(
        pa.array(
            [codec.decompress(payload) for payload in candidates["packed"].to_pylist()]
        )
    )
    word_ids = pc.dictionary_encode(words.strings()).indices.to_numpy()
    window_starts = np.flatnonzero(words.room() >= window)
    run_indices = words.owners()[window_starts]
    windows = (
        sliding_window_view(word_ids, window)[window_starts]
        .view(f"V{word_ids.itemsize * window}")
        .ravel()
    )

    order = np.argsort(windows, kind="stable")
    starts, counts = find_runs(windows[order])
    doc_ids = candidates["doc_id"].to_numpy()[run_indices[order]]
    duplicate_indices = np.sort(
        order[doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), counts)]
    )

    starts, lengths = find_runs(
        duplicate_indices - np.arange(len(duplicate_indices)),
        run_indices[duplicate_indices],
    )
    run_indices = run_indices[duplicate_indices[starts]]
    window_starts = window_starts[duplicate_indices[starts]]
    span_starts = (
        candidates["start"].to_numpy()[run_indices]
        + window_starts
        - words.bounds[run_indices]
    )
    key_columns = candidates.select(["doc_id", "text_key"]).take(run_indices).columns
    yield pa.record_batch(
        [*key_columns, span_starts, span_starts + lengths + window - 1],
        _SPAN_ARROW_SCHEMA,
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    words = Words.verbatim(texts)
    cleaned_texts = texts.to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(removed.value_lengths().to_numpy()):
        starts = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]],
            words.text_offsets[row + 1],
        )
        chunks, cursor = [], words.text_offsets[row]
        for span in removed[row].as_py():
            chunks.append(words.data[cursor : starts[span["start"]]])
            cursor = starts[span["end"]]
            n_removed[row] += span["end"] - span["start"]
        cleaned_texts[row] = b"".join(
            [*chunks, words.data[cursor : starts[-1]]]
        ).decode()
    return struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        n_words=words.counts,
        n_removed=n_removed,
    )
