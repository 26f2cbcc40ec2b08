import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    folded_words,
    random_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillflow.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillflow.llm.shingle_weights import build_tfidf_vectors
from tillflow.llm.weighted_minhash import VectorBlock, WeightedSampler


def replace_random_words(words: list[str], seed: object, n_edits: int) -> list[str]:
    positions = random.Random(str(seed)).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    tokenized = {text or "": folded_words(text) for _, text in rows}
    tf = {
        t: Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w))))
        for t, w in tokenized.items()
    }
    doc_freq = Counter(shingle for counts in tf.values() for shingle in counts)
    idf = {
        shingle: 1 + math.log((1 + len(tf)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    clusters = {text: {text} for text in tf}
    for weights in (idf, dict.fromkeys(idf, 1)):
        vectors = {
            t: {s: (1 + math.log(count)) * weights[s] for s, count in counts.items()}
            for t, counts in tf.items()
        }
        totals = {text: sum(vector.values()) for text, vector in vectors.items()}
        for left, right in combinations(vectors, 2):
            overlap = sum(
                min(vectors[left][s], vectors[right][s])
                for s in vectors[left].keys() & vectors[right].keys()
            )
            if overlap and overlap / (totals[left] + totals[right] - overlap) >= 0.8:
                clusters.update(
                    dict.fromkeys(merged := clusters[left] | clusters[right], merged)
                )
    members = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        for _, text in rows
    ]
    return [
        (row[0], min(set(ids) - {None}, default=None), len(ids))
        for row, ids in zip(rows, members)
    ]


def assert_matches_brute_force(spark, rows):
    result = cluster_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "class_id")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.class_id, row.class_size) for row in result],
        brute_force(rows),
    )
    assert_conflicting_columns_preserved(result)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "?!"),
    (4, "!?"),
    (5, "Two words"),
    (6, "two, WORDS."),
    (7, join_words(random_words(7, 50))),
    (7, join_words(random_words(7, 50))),
    (7, join_words(random_words("other", 50))),
    (None, join_words(random_words(7, 50))),
    (None, "no id at all"),
    (None, "no id at all"),
    (8, join_words(random_words("long", 30_000))),
    (9, join_words(replace_random_words(random_words("long", 30_000), 9, 100))),
]


def test_matches_brute_force_on_varying_similarity_and_edge_cases(spark):
    base = random_words("base", 300)
    rows = [
        (100 + n, join_words(replace_random_words(base, n, n % 12))) for n in range(150)
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + rows)


def test_matches_brute_force_on_transitive_chains_and_large_buckets(
    spark_in_small_batches, monkeypatch
):
    monkeypatch.setattr("tillflow.llm.near_duplicates._TILE_SHINGLES", 5_000)
    base = random_words("story", 700)
    prefix = random_words("common", 100)
    chain_rows = [(n, join_words(base[15 * n : 15 * n + 200])) for n in range(30)]
    # Near-duplicate pairs with 0.7 similarity to all other pairs: most share buckets, but no bucket centre links them.
    pair_rows = [
        (100 + n, join_words(prefix, random_words(n // 2, 20), [f"end{n}"]))
        for n in range(300)
    ]
    assert_matches_brute_force(spark_in_small_batches, chain_rows + pair_rows)


@pytest.mark.parametrize("copies", [20, 1_000])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, copies):
    base = random_words("base", 300)
    # Six synthetic edits keep similarity to the base at 0.81 or higher; thirty put it well below the threshold.
    cluster = [(0, join_words(base))] + [
        (n, join_words(replace_random_words(base, n, 6))) for n in range(1, copies + 1)
    ]
    non_duplicates = [
        (n, join_words(replace_random_words(base, n, 30))) for n in range(5_000, 5_010)
    ]
    result = (
        cluster_near_duplicates(create_documents_df(spark, cluster + non_duplicates))
        .drop("text")
        .collect()
    )
    expected = [(n, 0, len(cluster)) for n, _ in cluster] + [
        (n, n, 1) for n, _ in non_duplicates
    ]
    assert_same_rows([tuple(row) for row in result], expected)


def test_drops_duplicates_that_differ_only_in_boilerplate(spark):
    body = random_words("story", 100)
    footer = random_words("footer", 40)
    non_duplicates = [
        (n, join_words(random_words(n, 100), footer)) for n in range(2, 100)
    ]
    docs = create_documents_df(
        spark, [(0, join_words(body)), (1, join_words(body, footer)), *non_duplicates]
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [
        0,
        *range(2, 100),
    ]


def test_keeps_one_row_per_cluster(spark):
    result = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [EDGE_CASE_ROWS[i] for i in (0, 2, 3, 4, 6, 8, 10, 12)],
    )
    assert_conflicting_columns_preserved(result)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_upper_bound_is_never_below_similarity(spark):
    base = random_words("base", 200, vocabulary=3)
    rows = [
        (
            n,
            join_words(
                replace_random_words(base, n // 2, n % 9),
                base[: n % 30],
                random_words(n % 5, 10),
            ),
        )
        for n in range(60)
    ]
    (vectors,) = (
        build_tfidf_vectors(create_documents_df(spark, rows), 5, 1.0)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    block = VectorBlock(vectors)
    indices = np.arange(len(rows))
    for i in indices:
        assert (
            block.upper_bounds(i, indices) >= block.similarities(i, indices) - 1e-12
        ).all()


@pytest.mark.parametrize("size", [3, 600])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    features = np.sort(rng.integers(-(2**63), 2**63, size))
    weights, other_weights = rng.uniform(0.1, 9, (2, size))
    sampler = WeightedSampler(4_000)
    collision_rate = np.mean(
        sampler.sample(features, weights)
        == sampler.sample(features[1:], other_weights[1:])
    )
    other_weights[0] = 0
    similarity = (
        np.minimum(weights, other_weights).sum()
        / np.maximum(weights, other_weights).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.03)
