import base64
from functools import cache

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    create_df,
    join_words,
    with_conflicting_columns,
)
from tillflow.llm.byte_bpe import SPLIT_PATTERN, ByteEncoder, decode_ids, encode_texts
from tillflow.llm.jobs import RANK_FILE
from tillflow.llm.vocabularies import read_vocabulary

RANKS = read_vocabulary(RANK_FILE)
TEXT_FRAGMENTS = [
    "a",
    "the",
    "'",
    "'s",
    "'ll",
    "1",
    "٣",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "\x1c",
]
TEXT_FRAGMENTS += [".", "!", "東", "。", "é", "🙂"]


@cache
def whole_text_encoding() -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, RANKS.splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def chunked_encoder(chunk_chars: int) -> ByteEncoder:
    return ByteEncoder(RANKS, chunk_chars)


@settings(deadline=None, max_examples=1_500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    st.sampled_from([1, 5]),
)
def test_chunked_encoding_matches_whole_text_encoding(text, chunk_chars):
    assert chunked_encoder(chunk_chars).encode(
        text
    ).tolist() == whole_text_encoding().encode_ordinary(text)


def test_round_trips_whitespace_exceeding_split_pattern_limit():
    text = f"before{' ' * 1_200_000}after"
    encoder = chunked_encoder(1_000)
    assert encoder.decode(encoder.encode(text).tolist()) == text.encode()


def test_round_trips_edge_case_rows(spark):
    rows = [
        (1, "Héllo 🙂\0"),
        (1, "Héllo 🙂\0"),
        (None, "<|endoftext|>"),
        (2, None),
        (3, ""),
    ]
    rows += [
        (4, join_words(random_words(4, 50_000))),
        (5, "東京。" * 20_000),
        (6, "a" * 70_000),
    ]
    result = decode_ids(
        encode_texts(
            with_conflicting_columns(
                create_documents_df(spark, rows), "ids", "decoded"
            ),
            RANKS,
        ),
        RANKS,
    ).collect()
    assert [row[:2] for row in result] == rows
    assert all(
        row.ids == whole_text_encoding().encode_ordinary(row.text or "")
        for row in result
    )
    assert all(row.decoded == (row.text or "").encode() for row in result)
    assert_conflicting_columns_preserved(result)


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark):
    partial_utf8_id = whole_text_encoding().encode_single_token(b"\xc3")
    ids_df = create_df(
        spark,
        [([partial_utf8_id],), (None,), ([10**7],), ([-1],), ([None],)],
        "ids array<int>",
    )
    assert [row.decoded for row in decode_ids(ids_df, RANKS).collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert (
        decode_ids(encode_texts(create_documents_df(spark, []), RANKS), RANKS).collect()
        == []
    )
