import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import folded_words
from tillflow.llm.words import Words

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "é",
        "É",
        "7",
        " ",
        "\n",
        "\x1c",
        "\0",
        ".",
        "\xa0",
        "abcdefgh",
        "x" * 31,
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), max_size=6
)


def split_by_text(words: Words, values: list) -> list[list]:
    return [values[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    folded = Words.folded(sliced)
    verbatim = Words.verbatim(sliced)
    assert split_by_text(folded, folded.strings().to_pylist()) == [
        folded_words(text) for text in texts
    ]
    assert split_by_text(verbatim, verbatim.strings().to_pylist()) == [
        re.findall(r"[^ \t-\r]+", t or "") for t in texts
    ]


@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_consistent_and_do_not_collide(texts, size):
    shingles = [
        tuple(words[i : i + size])
        for words in map(folded_words, texts)
        for i in range(len(words))
    ]
    hashes = Words.folded(pa.array(texts, pa.string())).shingles(size).tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )
