"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillflow.llm.frames import (
    Batches,
    map_batches,
    struct_array,
    sanitize_text,
    with_arrow_columns,
)
from tillflow.llm.words import lengths_to_offsets

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 17
# Caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

_NUM_FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has a row per hashed n-gram and a column per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_model(examples: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model from the n-gram counts of the full ``text`` per ``lang``.

    Rows with a null language or no letters are ignored. Counts are pre-aggregated within each task, so a language
    produces at most one vector per task regardless of skew.
    """
    labelled_df = examples.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds {MAX_LANGUAGES} languages at most")
    languages = list(doc_counts)

    def count_partition_ngrams(batches: Batches) -> Batches:
        return _count_ngrams(batches, languages)

    partial_counts_df = map_batches(
        labelled_df, count_partition_ngrams, "cell int, occurrences long"
    )
    totals = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    counts = np.full((_NUM_FEATURES, len(languages)), smoothing)
    counts.ravel()[totals["cell"].to_numpy()] += totals["occurrences"].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages,
        np.log(priors / priors.sum()),
        np.log(counts / counts.sum(0)).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, a confidence from 0 to 1.

    N-grams overlap, so the raw posterior saturates at 1 for nearly any text. The score divides the log-odds by the
    square root of the n-gram count, which preserves the prediction but lowers confidence for mixed and very short
    texts. Ties are broken by language name. Null texts, texts without letters, and all texts under a model with no
    languages get ``und`` with score 0.
    """
    broadcast_likelihoods = docs.sparkSession.sparkContext.broadcast(
        model.log_likelihoods
    )
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors

    def predict(texts: pa.Array) -> pa.Array:
        label_indices, scores = _classify(
            texts, log_priors, broadcast_likelihoods.value
        )
        return struct_array(
            lang_pred=pa.array(labels[label_indices], pa.string()), score=scores
        )

    return with_arrow_columns(
        docs, predict, "lang_pred string, score double", sanitize_text()
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    predictions_df = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _count_ngrams(batches: Batches, languages: list[str]) -> Batches:
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for features, _, _ in _iter_sparse_features(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                counts[language] += np.bincount(
                    features.ravel(), minlength=_NUM_FEATURES
                )
    for language, vector in counts.items():
        feature_ids = np.flatnonzero(vector).astype(np.int32)
        yield pa.record_batch(
            {
                "cell": feature_ids * len(languages) + languages.index(language),
                "occurrences": vector[feature_ids],
            }
        )


def _classify(
    texts: pa.Array, log_priors: np.ndarray, log_likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (-1 if undetermined) and confidence score."""
    if not len(log_priors):
        return np.full(len(texts), -1), np.zeros(len(texts))
    log_joint = np.tile(log_priors, (len(texts), 1))
    for features, text_indices, row_starts in _iter_sparse_features(texts):
        char_log_likelihoods = sum(
            log_likelihoods.take(feature_ids, axis=0) for feature_ids in features
        )
        log_joint[text_indices] += np.add.reduceat(
            char_log_likelihoods, row_starts, dtype=np.float64
        )
    ngram_counts = MAX_NGRAM_SIZE * (pc.utf8_length(texts).to_numpy() + 1.0)
    odds = np.exp(
        (log_joint - log_joint.max(1, keepdims=True)) / np.sqrt(ngram_counts)[:, None]
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return np.where(has_letter, log_joint.argmax(1), -1), has_letter / odds.sum(1)


def _iter_sparse_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text-by-feature matrix in compressed sparse row form, in chunks of bounded character count.

    Each chunk is ``(features, text_indices, row_starts)``: the hashed n-gram of each size ending at each character, the
    indices of the source texts, and each text's offset in the chunk. Texts are padded with spaces on both sides.
    """
    padding = MAX_NGRAM_SIZE - 1
    padded = [f"{' ' * padding}{text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(np.array([len(text) - padding for text in padded]))
    for chunk_start in range(0, offsets[-1], _CHUNK_CHARS):
        clipped = offsets.clip(chunk_start, chunk_start + _CHUNK_CHARS)
        text_indices = np.flatnonzero(np.diff(clipped))
        positions = np.arange(chunk_start, clipped[-1]) + np.repeat(
            padding * (text_indices + 1), np.diff(clipped)[text_indices]
        )
        features = np.empty((MAX_NGRAM_SIZE, len(positions)), np.intp)
        hashes = np.zeros(len(positions), np.uint32)
        for lag in range(MAX_NGRAM_SIZE):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[positions - lag]
            ) * _HASH_MULTIPLIER
            features[lag] = hashes >> 32 - FEATURE_BITS
        yield features, text_indices, clipped[text_indices] - chunk_start
