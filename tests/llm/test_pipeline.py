import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_words,
    create_df,
    join_words,
    with_conflicting_columns,
)
from tests.llm.test_byte_bpe import whole_text_encoding
from tillflow.sources.tables import read_table, save

STORY = random_words("story", 300)
ITEM = random_words("item", 12)
TAIL = random_words("tail", 200)
TEXTS = {
    1: join_words(STORY),
    2: None,
    3: "",
    4: "12345 !!!",
    5: join_words(STORY),
    6: join_words(STORY[:-1], ["changed"]),
    7: join_words(STORY[:60], TAIL),
    8: join_words(STORY[100:170]),
    9: join_words(random_words(9, 100), ITEM),
    10: join_words(random_words("long", 30_000)),
    None: join_words(random_words("no id", 40)),
}


def write_data_dir(spark, data_dir, texts) -> str:
    rows = [
        (doc_id, text, None if doc_id == 7 else "en", None, len(text or ""))
        for doc_id, text in texts
    ]
    docs = create_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    save(
        with_conflicting_columns(docs, "score", "n_words", "ids"),
        str(data_dir),
        "documents",
    )
    save(
        create_df(spark, [(1, join_words(ITEM))], "item_id long, text string"),
        str(data_dir),
        "benchmark",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = write_data_dir(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (10, TEXTS[10])]
    )
    corpus_pipeline.run(spark, data_dir, output=data_dir)
    return data_dir


@pytest.mark.parametrize(
    "stage, ids",
    [
        ("language_id", [None, 1, 5, 6, 7, 8, 9, 10, 10]),
        ("near_dedup", [None, 1, 7, 8, 9, 10]),
        ("substring_dedup", [None, 1, 7, 9, 10]),
        ("decontamination", [None, 1, 7, 10]),
    ],
)
def test_stage_drops_expected_rows_and_preserves_schema(spark, folder, stage, ids):
    stage_df = read_table(spark, folder, stage).orderBy("doc_id")
    assert stage_df.dtypes == read_table(spark, folder, "documents").dtypes
    rows = stage_df.collect()
    assert [row.doc_id for row in rows] == ids
    assert all(
        row.n_chars == len(row.text) and row.score == row.n_words == "mine"
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_token_ids_decode_to_cleaned_text(spark, folder):
    encoded = read_table(spark, folder, "byte_bpe").collect()
    decoded = {row.doc_id: whole_text_encoding().decode(row.ids) for row in encoded}
    assert decoded == {
        None: TEXTS[None],
        1: TEXTS[1],
        7: join_words(TAIL),
        10: TEXTS[10],
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
