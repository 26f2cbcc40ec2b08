import tracemalloc
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    random_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillflow.llm.jobs import WORD_TOKENIZER
from tillflow.llm.token_store import read_index, read_tokens, write_token_store
from tillflow.llm.vocabularies import read_vocabulary
from tillflow.llm.word_encoder import WordEncoder

TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    "12",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "\x01",
    ".",
    "Σ",
    "İ",
    "e",
    "\u0301",
    "<|endoftext|>",
]
ROWS = [(3_000 - i, join_words(random_words(i, 60, 300))) for i in range(700)]
ROWS += [
    (1, None),
    (2, ""),
    (None, "no id"),
    (5, "twice"),
    (5, "twice"),
    (5, "É 🙂"),
    (6, join_words(random_words(6, 40_000))),
]


@cache
def encoders(name: str) -> tuple[Tokenizer, WordEncoder]:
    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, WordEncoder(read_vocabulary(name), 2)


def expected_token_ids(text: str | None, name: str = WORD_TOKENIZER) -> list[int]:
    return [*encoders(name)[0].encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ROWS), "start", "origin"
    )
    write_token_store(docs_df, str(store_dir), read_vocabulary(WORD_TOKENIZER), 2)
    return store_dir


def test_texts_without_spaces_do_not_accumulate_in_word_cache():
    texts = pa.array(["-".join(random_words(seed, 1_000)) for seed in range(100)])
    encoder = encoders(WORD_TOKENIZER)[1]
    encoder.serialize(pa.array(["warm up"]))
    tracemalloc.start()
    encoder.serialize(texts)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < texts.nbytes / 10


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([WORD_TOKENIZER, "byte_bpe_50k.json"]),
)
def test_cached_encoder_matches_reference_tokenizer(texts, name):
    records = encoders(name)[1].serialize(pa.array(texts))
    assert [np.frombuffer(record, "<u2").tolist() for record in records] == [
        expected_token_ids(text, name) for text in texts
    ]


def test_documents_round_trip_in_id_order(spark, store):
    rows = (
        read_tokens(read_index(spark, str(store)), str(store))
        .orderBy("start")
        .collect()
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        [(doc_id, expected_token_ids(text)) for doc_id, text in ROWS],
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]


def test_frames_support_random_access_and_dictionary_improves_compression(spark, store):
    index_df = read_index(spark, str(store)).filter("doc_id IN (2990, 2995)")
    assert [row.ids for row in read_tokens(index_df, str(store)).collect()] == [
        expected_token_ids(ROWS[n][1]) for n in (10, 5)
    ]
    entry = index_df.filter("doc_id = 2990").first()
    frame = (store / entry.file).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (store / f"dictionary-{entry.dictionary_sha256}.bin").read_bytes()
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert np.frombuffer(record, "<u2").tolist() == expected_token_ids(ROWS[10][1])
    assert dictionary.dict_id() and len(frame) < 0.8 * len(zstandard.compress(record))


def test_write_raises_if_directory_exists(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, []),
            str(store),
            read_vocabulary(WORD_TOKENIZER),
            2,
        )


def test_preserves_ids_above_uint16_and_detects_dictionary_mismatch(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(
        create_documents_df(spark, [(1, "word")]),
        store_dir,
        read_vocabulary(WORD_TOKENIZER),
        70_000,
    )
    assert read_tokens(read_index(spark, store_dir), store_dir).first().ids == [
        *expected_token_ids("word")[:-1],
        70_000,
    ]
    next(tmp_path.glob("store/dictionary-*")).write_bytes(
        b"corrupted on purpose for this test"
    )
    with pytest.raises(PythonException, match="not the one"):
        read_tokens(read_index(spark, store_dir), store_dir).collect()


def test_empty_input(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(
        create_documents_df(spark, []), store_dir, read_vocabulary(WORD_TOKENIZER), 2
    )
    assert read_tokens(read_index(spark, store_dir), store_dir).collect() == []
