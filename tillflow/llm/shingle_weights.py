"""TF-IDF and TF weights of word shingles, from exact document frequencies over all distinct texts.

A corpus has about as many distinct shingles as words, so the frequency table is too large to broadcast. Instead, texts
are split into blocks. Each block sends its packed partial counts to buckets partitioned by shingle hash, and receives
the totals in the same order. Each shingle is therefore shuffled once per block, however many texts contain it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull

from tillflow.llm.frames import (
    Batches,
    bucket_count,
    map_batches,
    checkpoint_and_cleanup,
    text_digest,
    sanitize_text,
)
from tillflow.llm.words import (
    Words,
    binary_array,
    count_pairs,
    list_array,
    unpack_binary_array,
    find_runs,
)

_TEXT_BYTES_PER_BUCKET = 8 << 20
_VECTOR_SCHEMA = (
    "digest binary, shingles array<long>, weights array<double>, own_weight double, "
    "tf_weights array<double>, own_tf_weight double, own_ratio double"
)


def build_tfidf_vectors(
    docs: DataFrame, shingle_words: int, max_own_ratio: float
) -> DataFrame:
    """Build a weighted vector for each distinct ``text`` that shares enough of its shingles with other texts.

    A shingle's weight is ``(1 + ln tf) * (1 + ln((1 + texts) / (1 + df)))``. ``shingles`` lists the shared shingles in
    ascending order, with their ``weights``. Shingles unique to the text can never match, so their weights are summed
    into ``own_weight``. ``tf_weights`` and ``own_tf_weight`` are the equivalents using only ``1 + ln tf``.
    ``own_ratio`` is the ratio of unique to shared weight, under whichever weighting makes it smaller; texts above
    ``max_own_ratio`` are filtered out.
    """
    texts_df = (
        docs.select(sanitize_text().alias("text"))
        .distinct()
        .select(text_digest().alias("digest"), "text")
    )
    serialized_df = map_batches(
        texts_df, _serialize_blocks, "n_texts long, n_bytes long, texts binary"
    )
    blocks_df = checkpoint_and_cleanup(
        serialized_df.withColumn("block", monotonically_increasing_id())
    )
    n_texts, n_bytes = blocks_df.agg(
        zeroifnull(F.sum("n_texts")), zeroifnull(F.sum("n_bytes"))
    ).first()
    n_buckets = bucket_count(docs.sparkSession, n_bytes, _TEXT_BYTES_PER_BUCKET)

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["texts"]):
                yield _build_frequency_requests(
                    block_id.as_py(),
                    _deserialize_block(payload),
                    shingle_words,
                    n_buckets,
                )

    def build_vectors(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_frequencies = unpack_binary_array(
            responses.sort_by("bucket")["totals"], np.int64
        )
        return _build_block_vectors(
            _deserialize_block(block["texts"][0]),
            shingle_words,
            doc_frequencies,
            n_texts,
            max_own_ratio,
        )

    requests_df = map_batches(
        blocks_df,
        build_requests,
        "block long, bucket long, shingles binary, counts binary",
    )
    responses_df = checkpoint_and_cleanup(
        requests_df.groupBy("bucket").applyInArrow(
            _aggregate_document_frequencies, "block long, bucket long, totals binary"
        )
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(build_vectors, _VECTOR_SCHEMA)
    )


def _serialize_blocks(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        payload = sink.getvalue().to_pybytes()
        yield pa.record_batch(
            {"n_texts": [len(batch)], "n_bytes": [batch.nbytes], "texts": [payload]}
        )


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _term_frequencies(
    block: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of shingle, text index and term frequency, sorted by shingle."""
    words = Words.folded(block["text"])
    is_shingle_start = words.room() >= shingle_words
    is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
    return count_pairs(
        words.shingles(shingle_words)[is_shingle_start],
        words.owners()[is_shingle_start],
    )


def _build_frequency_requests(
    block_id: int, block: pa.RecordBatch, shingle_words: int, n_buckets: int
) -> pa.RecordBatch:
    shingles, _, _ = _term_frequencies(block, shingle_words)
    starts, counts = find_runs(shingles)
    shingles = shingles[starts]
    # Range-partition the hashes so that responses sorted by bucket line up with the sorted shingles.
    bucket_ids = ((shingles >> 32) + (1 << 31)) * n_buckets >> 32
    starts, lengths = find_runs(bucket_ids)
    return pa.record_batch(
        {
            "block": np.full(len(starts), block_id),
            "bucket": bucket_ids[starts],
            "shingles": binary_array(lengths, shingles),
            "counts": binary_array(lengths, counts.astype(np.int32)),
        }
    )


def _aggregate_document_frequencies(requests: pa.Table) -> pa.Table:
    _, inverse = np.unique(
        unpack_binary_array(requests["shingles"], np.int64), return_inverse=True
    )
    totals = np.bincount(
        inverse, unpack_binary_array(requests["counts"], np.int32)
    ).astype(np.int64)[inverse]
    lengths = np.array(
        [payload.as_buffer().size // 8 for payload in requests["shingles"]]
    )
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "totals": binary_array(lengths, totals),
        }
    )


def _build_block_vectors(
    block: pa.RecordBatch,
    shingle_words: int,
    doc_frequencies: np.ndarray,
    n_texts: int,
    max_own_ratio: float,
) -> pa.Table:
    shingles, text_indices, counts = _term_frequencies(block, shingle_words)
    doc_frequencies = np.repeat(doc_frequencies, find_runs(shingles)[1])
    tf_weights = 1 + np.log(counts)
    tfidf_weights = tf_weights * (1 + np.log((1 + n_texts) / (1 + doc_frequencies)))
    is_shared = doc_frequencies > 1
    unique_totals, shared_totals = (
        np.array(
            [
                np.bincount(text_indices, weights * mask, len(block))
                for weights in (tfidf_weights, tf_weights)
            ],
            float,
        )
        for mask in (~is_shared, is_shared)
    )
    is_candidate = (
        (shared_totals > 0) & (unique_totals <= max_own_ratio * shared_totals)
    ).any(0)

    shared_indices = np.flatnonzero(is_shared & is_candidate[text_indices])
    shared_indices = shared_indices[
        np.argsort(text_indices[shared_indices], kind="stable")
    ]
    lengths = np.bincount(text_indices[shared_indices], minlength=len(block))[
        is_candidate
    ]
    return pa.table(
        {
            "digest": block["digest"].filter(is_candidate),
            "shingles": list_array(lengths, shingles[shared_indices]),
            "weights": list_array(lengths, tfidf_weights[shared_indices]),
            "own_weight": unique_totals[0, is_candidate],
            "tf_weights": list_array(lengths, tf_weights[shared_indices]),
            "own_tf_weight": unique_totals[1, is_candidate],
            "own_ratio": (
                unique_totals[:, is_candidate] / shared_totals[:, is_candidate]
            ).min(0),
        }
    )
