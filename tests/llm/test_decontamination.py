import math
import random

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    folded_words,
    random_words,
    create_df,
    join_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillflow.llm.decontamination import (
    SHINGLE_WORDS,
    drop_contaminated,
    mark_contamination,
)


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


def find_occurrences(
    words: list[str], window: list[str], containment: float
) -> list[int]:
    shingle_size = min(SHINGLE_WORDS, len(window))
    offsets = range(len(window) - shingle_size + 1)
    return [
        start
        for start in range(len(words) - len(window) + 1)
        if sum(
            words[start + i : start + i + shingle_size] == window[i : i + shingle_size]
            for i in offsets
        )
        >= math.ceil(containment * len(offsets))
    ]


def assert_matches_brute_force(spark, rows, items, containment=1.0):
    tokenized = [(item_id, folded_words(text)) for item_id, text in items]
    windows = [
        (item_id, w[i : i + 10])
        for item_id, w in tokenized
        if w
        for i in range(max(len(w) - 9, 1))
    ]
    expected = []
    for doc_id, text in rows:
        words = folded_words(text)
        matches = [
            (item_id, start, len(w))
            for item_id, w in windows
            for start in find_occurrences(words, w, containment)
        ]
        hit_positions = {
            pos for _, start, length in matches for pos in range(start, start + length)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted({m[0] for m in matches} - {None}),
                bool(hit_positions),
            )
        )

    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "n_words", "hits", "n_hit"
    )
    result = mark_contamination(
        docs, create_benchmark_df(spark, items), containment=containment
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            [pos for hit in r.hits for pos in range(*hit)],
            r.item_ids,
            r.contaminated,
        )
        for r in result
    ]
    assert_same_rows(actual, expected)
    assert_conflicting_columns_preserved(result)


def test_matches_brute_force_on_injected_items_and_edge_cases(spark):
    item = random_words("item", 14)
    items = [
        (10, join_words(item)),
        (10, join_words(item)),
        (9, join_words(item[2:13])),
        (2, "Été, AND rain!"),
        (3, "solo"),
    ]
    items += [(None, "no id here"), (4, None), (5, "?!")]
    rows = [
        (1, ", ".join(item).upper()),
        (2, join_words(random_words(2, 20), item[:9], ["x"], item[5:])),
        (
            3,
            join_words(
                random_words(3, 20_000), item[4:], random_words(4, 5), item[:10]
            ),
        ),
        (4, "Été and rain; été and rain"),
        (4, "Solo solo, and no id here"),
        (5, "it ends with Été and"),
        (6, "rain"),
        (None, join_words(item)),
        (None, join_words(item)),
        (7, None),
        (8, ""),
    ]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_matches_brute_force_with_many_false_positive_candidates(
    spark_in_small_batches, containment
):
    rng = random.Random(1)
    rows = [(i, join_words(random_words(i, rng.randrange(80), 2))) for i in range(50)]
    items = [
        (i, join_words(random_words(-i, rng.randrange(7, 14), 2))) for i in range(1, 9)
    ]
    assert_matches_brute_force(spark_in_small_batches, rows, items, containment)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, "a leak"), (2, "clean"), (2, "clean"), (None, None)]
        )
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, [(1, "Leak")]))
    assert_same_rows(clean_df, docs.filter("doc_id IS DISTINCT FROM 1"))


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, [(1, "some words")], [])
