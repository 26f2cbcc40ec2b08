import math
from collections import Counter

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)
from tillflow.llm.language import (
    FEATURE_BITS,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

EXAMPLES = [
    ("the weather is nice and the children are playing with their friends", "en"),
    ("this is what they thought of the other thing", "en"),
    ("das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    ("погода хорошая и дети играют с друзьями", "ru"),
]


def create_examples_df(spark, rows):
    return create_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_examples_df(
            spark, [*EXAMPLES, ("no label", None), (None, "xx"), ("123", "xx")]
        )
    )


def char_ngrams(text: str) -> list[str]:
    padded = f"   {text.lower()} "
    return [
        padded[end - size : end]
        for end in range(4, len(padded) + 1)
        for size in (1, 2, 3, 4)
    ]


def test_scores_match_naive_bayes_without_feature_hashing(spark, model):
    text, log_probs = "The Winter", {}
    for language in ("de", "en", "ru"):
        examples = [example for example, label in EXAMPLES if label == language]
        counts = Counter(
            ngram for example in examples for ngram in char_ngrams(example)
        )
        total = counts.total() + 0.1 * 2**FEATURE_BITS
        log_probs[language] = math.log(len(examples)) + sum(
            math.log((counts[ngram] + 0.1) / total) for ngram in char_ngrams(text)
        )
    odds = [
        math.exp((value - max(log_probs.values())) / len(char_ngrams(text)) ** 0.5)
        for value in log_probs.values()
    ]
    row = identify_languages(create_documents_df(spark, [(1, text)]), model).first()
    assert (row.lang_pred, row.score) == (
        max(log_probs, key=log_probs.get),
        pytest.approx(1 / sum(odds), abs=1e-4),
    )


def test_handles_edge_case_rows(spark, model):
    mostly_german = "the thing " * 7_000 + "die Kinder spielen " * 20_000
    rows = [
        (1, "THE OTHER FRIENDS"),
        (1, "THE OTHER FRIENDS"),
        (None, "дети"),
        (2, mostly_german),
    ]
    rows += [(3, None), (4, ""), (5, "12 + ½ 🙂")]
    result = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows).coalesce(1), "score"),
        model,
    ).collect()
    assert [row.lang_pred for row in result] == [
        "en",
        "en",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < row.score <= 1 for row in result[:4]) and all(
        row.score == 0 for row in result[4:]
    )
    assert_conflicting_columns_preserved(result)


def test_filter_drops_unknown_scripts_and_preserves_remaining_rows(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, "they are playing with the children"), (2, "東京"), (3, None)]
        ),
        "score",
    )
    assert filter_by_language_score(docs, model).collect() == docs.take(1)


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_examples_df(spark, [("same", "zu"), ("same", "af")])
    )
    assert identify_languages(
        create_documents_df(spark, [(1, "same")]), tied_model
    ).first()[2:] == ("af", 0.5)


def test_handles_empty_inputs(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(create_examples_df(spark, []))
    assert identify_languages(
        create_documents_df(spark, [(1, "word")]), empty_model
    ).first()[2:] == ("und", 0.0)
