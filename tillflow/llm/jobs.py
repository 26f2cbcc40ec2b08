"""Named jobs, ``(spark, data_dir) -> DataFrame``, that each run a text operator over a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). If an operator's output is large, its job returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillflow.llm.byte_bpe import encode_and_decode
from tillflow.llm.decontamination import mark_contamination
from tillflow.llm.html_text import extract_text
from tillflow.llm.language import fit_language_model, identify_languages
from tillflow.llm.near_duplicates import cluster_near_duplicates
from tillflow.llm.search import build_index, search
from tillflow.llm.substrings import remove_repeated_passages
from tillflow.llm.token_store import read_index, read_tokens, write_token_store
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.llm.vocabularies import read_vocabulary
from tillflow.sources.storage import generate_temp_path
from tillflow.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 50


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, read it back, and return each one's offset, token count and checksum."""
    store_dir = output_dir or generate_temp_path(spark, "tokens")
    write_token_store(
        _documents(spark, data_dir),
        store_dir,
        read_vocabulary(WORD_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    tokens = read_tokens(read_index(spark, store_dir), store_dir, packed=True)
    return tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and return each document's cluster id and size."""
    return cluster_near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", "class_id", "class_size"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matching items."""
    marked = mark_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = _documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, including self-matches, using the full text of every 50th document as a query."""
    docs = _documents(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return search(build_index(docs), queries)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the ids and decoded bytes."""
    ranks = read_vocabulary(RANK_FILE, tokenizer_dir)
    return encode_and_decode(_documents(spark, data_dir), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_passages(_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count its toxic passages with a model trained without the held-out labels."""
    docs = _documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Return a predicate for a deterministic 25% held-out split by ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
