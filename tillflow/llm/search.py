"""Exact top-k BM25 search over an index that is sharded by document.

Each shard is searched independently, using corpus-wide term weights and mean document length. Scores therefore do not
depend on the sharding, and merging the per-shard top-k results gives the exact global top-k.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    log1p,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tillflow.joins import salted_join
from tillflow.llm.frames import (
    Batches,
    map_batches,
    checkpoint_and_cleanup,
    sanitize_text,
)
from tillflow.llm.wand import MAX_DOCUMENTS, SHARD_COLUMNS, Shard, build_inverted_index
from tillflow.llm.words import Words, list_array, find_runs

SHARD_TEXT_BYTES = 32 << 20
BLOCK_QUERY_TERMS = 500_000

_MERGED_AT_ONCE = 1024


@dataclass(frozen=True)
class Index:
    """Inverted index. ``shards`` has one row per shard, and ``weights`` maps each ``term`` to its IDF."""

    shards: DataFrame
    weights: DataFrame
    mean_length: float


def build_index(docs: DataFrame, shard_text_bytes: int = SHARD_TEXT_BYTES) -> Index:
    """Index the full ``text`` of every row that has a ``doc_id``. Shards are built per partition, without a shuffle.

    Terms are 64-bit hashes of the runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A null or empty text counts as a zero-length document, and duplicate rows are counted separately.
    """

    def build_shards(batches: Batches) -> Batches:
        for shard_batches in _group_into_shards(batches, shard_text_bytes):
            columns = build_inverted_index(shard_batches)
            stats = {
                "n_docs": [len(columns["doc_ids"])],
                "n_words": [columns["doc_lengths"].sum()],
            }
            yield pa.record_batch(
                stats | {name: [column.tobytes()] for name, column in columns.items()}
            )

    schema = ", ".join(
        ["n_docs long, n_words long", *(f"{name} binary" for name in SHARD_COLUMNS)]
    )
    shards_df = checkpoint_and_cleanup(
        map_batches(_select_texts_with_id(docs, "doc_id"), build_shards, schema)
    )
    n_docs, n_words = shards_df.agg(
        zeroifnull(F.sum("n_docs")), zeroifnull(F.sum("n_words"))
    ).first()
    doc_frequency = F.sum("list_lengths")
    weights_df = (
        map_batches(
            shards_df.select("terms", "list_lengths"),
            _unpack_rows,
            "terms long, list_lengths int",
        )
        .groupBy(col("terms").alias("term"))
        .agg(
            log1p((n_docs - doc_frequency + 0.5) / (doc_frequency + 0.5)).alias(
                "weight"
            )
        )
    )
    return Index(
        shards_df,
        checkpoint_and_cleanup(weights_df),
        n_words / n_docs if n_words else 1.0,
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_QUERY_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents for each of the ``queries`` (query_id, text), as (query_id, rank, doc_id, score).

    Each distinct query term counts once. Scores have six decimal places, and ties are broken by ascending ``doc_id``.
    Only documents that share a term with the query match, so a null or empty query returns no rows. Rows with the
    same ``query_id`` are combined into one query, and rows with a null ``query_id`` are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    bm25_params = {"mean_length": index.mean_length, "k1": k1, "b": b}

    def search_shards(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                block = pa.ipc.open_stream(batch["queries"][row].as_py()).read_all()
                yield _search_block(
                    _read_shard_columns(batch.select(list(SHARD_COLUMNS)), row),
                    block,
                    k,
                    bm25_params,
                )

    # Cross join shards with query blocks. Tasks read both from shared storage, avoiding a shuffle or broadcast.
    shard_queries_df = index.shards.join(
        _build_query_blocks(index, queries, block_terms).hint("shuffle_replicate_nl")
    )
    hits_df = map_batches(
        shard_queries_df,
        search_shards,
        "query_id long, best array<struct<cost: double, doc_id: long>>",
    )
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    if (n_salt_buckets := index.shards.count() // _MERGED_AT_ONCE) > 1:
        hits_df = hits_df.groupBy(
            "query_id", pmod(xxhash64("best"), lit(n_salt_buckets))
        ).agg(top_k)
    ranked_df = (
        hits_df.groupBy("query_id")
        .agg(top_k)
        .selectExpr("query_id", "posexplode(best) AS (place, hit)")
    )
    return ranked_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.doc_id", "abs(hit.cost) AS score"
    )


def _select_texts_with_id(df: DataFrame, id_col: str) -> DataFrame:
    return df.where(col(id_col).isNotNull()).select(
        col(id_col).cast("long"), sanitize_text().alias("text")
    )


def _group_into_shards(
    batches: Batches, max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    group: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), MAX_DOCUMENTS):
            next_group = [*group, batch.slice(offset, MAX_DOCUMENTS)]
            if group and (
                sum(map(len, next_group)) > MAX_DOCUMENTS
                or sum(chunk.nbytes for chunk in next_group) > max_bytes
            ):
                yield group
                next_group = next_group[-1:]
            group = next_group
    if group:
        yield group


def _read_shard_columns(shards: pa.RecordBatch, row: int) -> dict[str, np.ndarray]:
    return {
        name: np.frombuffer(shards[name][row].as_buffer(), SHARD_COLUMNS[name])
        for name in shards.schema.names
    }


def _unpack_rows(batches: Batches) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            yield pa.record_batch(_read_shard_columns(batch, row))


def _build_query_blocks(
    index: Index, queries: DataFrame, block_terms: int
) -> DataFrame:
    """Serialize queries and their term weights into rows of about ``block_terms`` terms, never splitting a query."""
    terms_df = checkpoint_and_cleanup(
        map_batches(
            _select_texts_with_id(queries, "query_id"),
            _extract_query_terms,
            "query_id long, term long",
        )
    )
    n_blocks = max(1, -(-terms_df.count() // block_terms))
    block = pmod(xxhash64("query_id"), lit(n_blocks))
    weighted_df = salted_join(terms_df, index.weights, ["term"]).withColumn(
        "block", block
    )
    return checkpoint_and_cleanup(
        weighted_df.groupBy("block").applyInArrow(_pack_queries, "queries binary")
    ).coalesce(n_blocks)


def _extract_query_terms(batches: Batches) -> Batches:
    for batch in batches:
        terms, row_indices, _ = Words.folded(batch["text"]).postings()
        query_terms = pa.table(
            {"query_id": batch["query_id"].take(row_indices), "term": terms}
        )
        yield from query_terms.group_by(
            query_terms.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _pack_queries(block: pa.Table) -> pa.Table:
    distinct_terms = block.group_by(
        ["query_id", "term", "weight"], use_threads=False
    ).aggregate([])
    sorted_terms = distinct_terms.sort_by(
        [("query_id", "ascending"), ("term", "ascending")]
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, sorted_terms.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(sorted_terms)
    return pa.table({"queries": [sink.getvalue().to_pybytes()]})


def _search_block(
    columns: dict[str, np.ndarray], queries: pa.Table, k: int, bm25_params: dict
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits in one shard. ``cost`` is the negated score, so an ascending sort ranks them."""
    term_indices = pd.Index(columns["terms"]).get_indexer(queries["term"].to_numpy())
    queries, term_indices = (
        queries.filter(term_indices >= 0),
        term_indices[term_indices >= 0],
    )
    weights = np.zeros(len(columns["terms"]))
    weights[term_indices] = queries["weight"].to_numpy()
    shard = Shard(columns, weights, **bm25_params)

    query_ids = queries["query_id"].to_numpy()
    starts, lengths = find_runs(query_ids)
    results = [
        shard.top(term_indices[start:end], k)
        for start, end in zip(starts, starts + lengths)
    ]
    doc_ids = np.concatenate(
        [np.zeros(0, np.int64), *(doc_ids for doc_ids, _ in results)]
    )
    scores = np.concatenate([np.zeros(0), *(scores for _, scores in results)])
    hits = pa.StructArray.from_arrays([-scores, doc_ids], ["cost", "doc_id"])
    hit_counts = np.array([len(doc_ids) for doc_ids, _ in results], int)
    return pa.record_batch(
        {"query_id": query_ids[starts], "best": list_array(hit_counts, hits)}
    )
