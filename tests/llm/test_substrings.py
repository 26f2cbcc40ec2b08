import random
import re

import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillflow.llm import substrings
from tillflow.llm.compression import Codec, train_dictionary
from tillflow.llm.substrings import remove_repeated_passages
from tillflow.llm.words import Words


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[i : i + window]), doc_id)
    expected = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        repeated_starts = [
            i for i in starts if first_doc_ids[tuple(words[i : i + window])] < doc_id
        ]
        removed = {pos for i in repeated_starts for pos in range(i, i + window)}
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return expected


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    result = remove_repeated_passages(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_words", "removed"
        ),
        window,
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            re.findall(r"[^ \t-\r]+", row.text or ""),
        )
        for row in result
    ]
    assert_same_rows(actual, brute_force(rows, window))
    assert_conflicting_columns_preserved(result)


def test_matches_brute_force_on_injected_passages_and_edge_cases(spark):
    passage = random_words("passage", 70)
    long_doc = random_words("long", 60_000)
    rows = [
        (i, join_words(random_words(i, i % 40), passage, random_words(-i, 30)))
        for i in range(100, 900)
    ]
    rows += [
        (1, join_words(passage[:49])),
        (2, join_words(random_words(2, 10), passage[10:60])),
        (3, "\n\t".join(passage).upper()),
        (4, join_words(long_doc)),
        (5, join_words(long_doc[500:40_000], ["é"], long_doc[40_001:])),
        (6, "again " * 700),
        (7, "again " * 300),
        (8, join_words(random_words(8, 60), random_words(8, 60))),
        (9, join_words(random_words(9, 80))),
        (9, join_words(random_words(9, 80))),
        (9, join_words(random_words(9, 80), random_words(8, 55))),
        (None, join_words(random_words(10, 60), passage)),
        (10, join_words(random_words(10, 60))),
        (11, None),
        (12, ""),
        (13, " \n "),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("window", [1, 9])
def test_matches_brute_force_when_all_shingles_are_frequent(
    spark_in_small_batches, window
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(300), join_words(random_words(i, rng.randrange(60), 3)))
        for i in range(400)
    ]
    assert_matches_brute_force(spark_in_small_batches, rows, window)


def test_bucket_output_is_deterministic_on_retry_with_reordered_rows(monkeypatch):
    passages = [join_words(random_words(i, 120)) for i in range(5)]
    frequent_shingles = pd.Index(
        Words.verbatim(pa.array(passages)).shingles(5)
    ).unique()
    rows = [
        {"doc_id": i % 50, "text_key": i % 5, "text": passages[i % 5]}
        for i in range(60)
    ]
    monkeypatch.setattr(substrings, "_HELD_RUNS", 10)

    def collect_runs(seed: int) -> set[tuple]:
        batches = pa.Table.from_pylist(
            random.Random(seed).sample(rows, len(rows))
        ).to_batches(4)
        output_batches = substrings._bucket_runs(
            iter(batches), 50, 5, frequent_shingles, Codec(train_dictionary([]))
        )
        return {
            tuple(run.values()) for batch in output_batches for run in batch.to_pylist()
        }

    assert collect_runs(1) == collect_runs(2)
    assert {doc_id for doc_id, *_, packed in collect_runs(1) if packed} == set(range(5))


def test_preserves_text_outside_removed_passages(spark):
    rows = [(1, "b c d"), (2, " a\n\nb  c\td e\nf "), (3, None), (4, "b c d")]
    result = (
        remove_repeated_passages(create_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["b c d", " a\n\ne\nf ", None, ""]
    assert [list(map(tuple, row.removed)) for row in result] == [
        [],
        [(1, 4)],
        [],
        [(0, 3)],
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
