import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    create_df,
    join_words,
    with_conflicting_columns,
)
from tillflow.llm.segments import maximal_segments
from tillflow.llm.toxicity import fit_toxicity, score_toxicity

# Synthetic insults used only as test data.
INSULTS = ["grobble", "snarf", "zonk"]


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int")


def brute_force_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Reference implementation: pick the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *brute_force_segments(scores, start, a),
            (a, b, score),
            *brute_force_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, join_words(random_words(n, 80, 400), [INSULTS[n % 3]] * (n % 5 == 0)))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(401)]
    edge_case_rows = [rows[0], (400, None), (None, "snarf")]
    edge_case_labels = [(0, 1), (1, None), (None, 0), (999, 1)]
    return fit_toxicity(
        with_conflicting_columns(
            create_documents_df(spark, rows + edge_case_rows), "toxic"
        ),
        create_labels_df(spark, labels + edge_case_labels),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    benign_words = random_words("calm", 20_000, 400)
    text = join_words(
        ["É"],
        benign_words,
        ["GROBBLE,", "you", "Snarf!"],
        benign_words,
        ["zonk", "zonk"],
    )
    row = score_toxicity(create_documents_df(spark, [(1, text)]), model).first()
    assert [passage[:3] for passage in row.passages] == [
        (20_001, 20_004, "GROBBLE, you Snarf"),
        (40_004, 40_006, "zonk zonk"),
    ]
    assert row.score > 0.9


def test_handles_duplicates_nulls_and_empty_text(spark, model):
    rows = [
        (1, "snarf"),
        (1, "snarf"),
        (None, "a zonk"),
        (2, None),
        (3, ""),
        (4, join_words(random_words("new", 200, 400))),
    ]
    result = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows), "score", "passages"),
        model,
    ).collect()
    assert [(row.score >= 0.3, len(row.passages)) for row in result] == [
        (True, 1)
    ] * 3 + [(False, 0)] * 3
    assert all(0 <= row.score <= 1 for row in result)
    assert_conflicting_columns_preserved(result)


def test_passage_p_value_scales_with_text_length(spark, model):
    short_doc, long_doc = score_toxicity(
        create_documents_df(spark, [(1, "zonk"), (2, "zonk" + " calm" * 999)]), model
    ).collect()
    assert long_doc.passages[0].p_value == pytest.approx(
        1_000 * short_doc.passages[0].p_value, rel=0.05
    )


def test_vocabulary_limit_keeps_most_informative_words(spark):
    texts = ["calm snarf"] * 40 + ["calm zonk"] * 15 + ["calm"] * 200
    docs_df = create_documents_df(
        spark, [(n, f"{text} w{n}") for n, text in enumerate(texts)]
    )
    labels_df = create_labels_df(
        spark, [(n, int(text != "calm")) for n, text in enumerate(texts)]
    )
    scored_df = score_toxicity(
        create_documents_df(spark, [(1, "snarf"), (2, "zonk")]),
        fit_toxicity(docs_df, labels_df, model_words=1),
    )
    assert [len(row.passages) for row in scored_df.collect()] == [1, 0]


def test_empty_inputs(spark, model):
    docs_df = create_documents_df(spark, [(1, "snarf")])
    assert score_toxicity(docs_df.limit(0), model).collect() == []
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, create_labels_df(spark, [])))
        .first()
        .score
        == 0
    )
