"""Integration tests that run the named jobs against the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest

from tests.llm.test_byte_bpe import whole_text_encoding
from tests.llm.test_token_store import expected_token_ids
from tests.support import assert_same_rows, read_table_rows
from tillflow.llm import jobs
from tillflow.llm.plain_sql import BENCHMARK_OVERLAP_SQL, REPEATED_PASSAGES_SQL
from tillflow.sources.tables import read_table


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.benchmark_overlap, BENCHMARK_OVERLAP_SQL),
        (jobs.repeated_passages, REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_overlap", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        result = job(spark, sample_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_stored_token_ids_match_tokenizer(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(read_table_rows(sample_dir, "documents")):
        ids = np.array(expected_token_ids(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(jobs.stored_token_ids(spark, sample_dir), expected)


def test_byte_bpe_digests_match_tiktoken(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in read_table_rows(sample_dir, "documents"):
        ids = whole_text_encoding().encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert_same_rows(jobs.byte_bpe_round_trip(spark, sample_dir), expected)


def test_language_id_held_out_accuracy_reaches_98_percent(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    predictions = (
        jobs.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )


@pytest.fixture(scope="module")
def toxic_recall_and_precision(spark, large_dir):
    held_out_df = jobs.toxic_documents(spark, large_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    true_positives, n_flagged, n_toxic = labelled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    return true_positives / n_toxic, true_positives / n_flagged


def test_toxicity_held_out_recall_and_precision_reach_90_percent(
    toxic_recall_and_precision,
):
    assert min(toxic_recall_and_precision) >= 0.9


@pytest.mark.xfail(
    strict=True, reason="with 3,000 labelled documents, recall is 111 of 120"
)
def test_toxicity_held_out_recall_and_precision_reach_95_percent(
    toxic_recall_and_precision,
):
    assert min(toxic_recall_and_precision) >= 0.95
