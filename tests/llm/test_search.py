import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    folded_words,
    create_df,
    with_conflicting_columns,
)
from tillflow.llm.search import build_index, search
from tillflow.llm.wand import Shard, build_inverted_index
from tillflow.llm.words import Words


def zipf_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(3_000 ** rng.random())}" for _ in range(n_words))


def brute_force(rows: list[tuple], query: str, k: int) -> list[tuple[int, float]]:
    docs = [
        (doc_id, Counter(folded_words(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_freq = Counter(word for _, counts in docs for word in counts)
    mean_length = sum(counts.total() for _, counts in docs) / len(docs)
    terms = set(folded_words(query))
    scores = []
    for doc_id, counts in docs:
        norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        idf = {
            word: math.log1p(
                (len(docs) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            for word in terms & counts.keys()
        }
        if idf:
            scores.append(
                (
                    doc_id,
                    math.fsum(
                        idf[w] * counts[w] * 2.2 / (counts[w] + norm) for w in idf
                    ),
                )
            )
    return sorted(scores, key=lambda hit: (-round(hit[1], 6), hit[0]))[:k]


ROWS = [(i, zipf_text(i, 5 + i % 200)) for i in range(900)]
ROWS += [(2_000 - i, "tied w1 w2") for i in range(30)]
ROWS += [
    (900, zipf_text(0, 50_000)),
    (901, None),
    (902, ""),
    (None, "tied"),
    ROWS[77],
    (903, "Rare É"),
]
QUERIES = {i: ROWS[i][1] for i in range(0, 901, 60)}
QUERIES |= {
    77: ROWS[77][1],
    -1: "TIED!",
    -2: "w1",
    -3: "rare",
    -4: "absent",
    -5: None,
    -6: "",
}


@pytest.mark.parametrize("shard_bytes", [1, 1 << 30])
def test_results_match_brute_force_bm25(
    spark, spark_in_small_batches, shard_bytes, monkeypatch
):
    monkeypatch.setattr("tillflow.llm.search._MERGED_AT_ONCE", 16)
    session = spark_in_small_batches if shard_bytes == 1 else spark
    index = build_index(
        with_conflicting_columns(create_documents_df(session, ROWS), "score").coalesce(
            2
        ),
        shard_bytes,
    )
    queries = create_df(
        session,
        [*QUERIES.items(), (-2, "w1"), (None, "w1")],
        "query_id long, text string",
    )
    result = search(index, queries, block_terms=2_000).orderBy("rank").collect()
    assert {row.query_id for row in result} == QUERIES.keys() - {-4, -5, -6}
    for query_id, text in QUERIES.items():
        hits, expected = [
            row for row in result if row.query_id == query_id
        ], brute_force(ROWS, text, 10)
        assert [(hit.rank, hit.doc_id) for hit in hits] == [
            (rank, hit[0]) for rank, hit in enumerate(expected, 1)
        ]
        assert [hit.score for hit in hits] == pytest.approx(
            [score for _, score in expected], rel=1e-6, abs=1e-6
        )


def test_pruning_reduces_candidate_count():
    texts = pa.array([zipf_text(i, 150) for i in range(3_000)])
    columns = build_inverted_index(
        [pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})]
    )
    shard = Shard(
        columns, np.log1p(len(texts) / columns["list_lengths"]), 150, 1.2, 0.75
    )
    candidates, _ = shard.candidates(
        np.searchsorted(columns["terms"], Words.folded(texts[:1]).postings()[0]), 10
    )
    assert 10 <= len(candidates) < 300


def test_handles_empty_inputs(spark):
    queries = create_df(spark, [(1, "word")], "query_id long, text string")
    assert search(build_index(create_documents_df(spark, [])), queries).collect() == []
    assert (
        search(build_index(create_documents_df(spark, [(1, None)])), queries).collect()
        == []
    )
    assert (
        search(
            build_index(create_documents_df(spark, [(1, "word")])), queries.limit(0)
        ).collect()
        == []
    )
