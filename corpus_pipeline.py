"""Corpus preprocessing pipeline: language ID, near-deduplication, substring deduplication, decontamination, BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillflow.llm.byte_bpe import encode_texts
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.jobs import RANK_FILE
from tillflow.llm.language import fit_language_model, filter_by_language_score
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.substrings import remove_repeated_passages
from tillflow.llm.vocabularies import read_vocabulary
from tillflow.sources.storage import generate_temp_path
from tillflow.sources.tables import read_table, save


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` column and drop documents without a confident prediction.

    Documents whose text is null or contains no letters are dropped. A null ``lang`` does not cause a document to be
    dropped, unless ``lang`` is null for every document.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the single row with the lowest ID in each cluster of exact and near duplicates, including identical rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and update ``n_chars``.

    Documents that have all their words removed are dropped. Documents with no repeated passages are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize losslessly with byte-level BPE, returning ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``ids``."""
    encoded_df = encode_texts(docs, read_vocabulary(RANK_FILE))
    return encoded_df.select(
        "doc_id", "lang", "source", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as a Parquet table named for its stage, in ``output``
    or else a new folder under ``spark.checkpoint.dir``, and read back as the next one's input.
    """
    output_dir = output or generate_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), output_dir, name)
    return docs
