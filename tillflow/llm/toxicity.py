"""Detect toxic passages as maximum-scoring segments, and score documents by how unlikely those are in clean text.

A word's score is its log-odds of occurring in a toxic rather than a clean document, under a Dirichlet prior, minus a
small per-word penalty. A passage therefore spans neutral words only if that raises its total score. In clean text, the
number of segments scoring at least ``S`` is approximately Poisson with mean ``K * words * exp(-lambda * S)``, and the
maximum score follows an extreme-value distribution (Karlin and Altschul, 1990). This gives each passage a p-value
adjusted for document length. The log p-values are summed into the document's evidence, which logistic regression
calibrates to a probability.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expm1,
    expr,
    greatest,
    lit,
    log,
    log1p,
    signum,
    size,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from tillflow.joins import join_lookup
from tillflow.llm.frames import (
    Batches,
    map_batches,
    cache_per_worker,
    checkpoint_and_cleanup,
    struct_array,
    sanitize_text,
    with_arrow_columns,
)
from tillflow.llm.segments import maximal_segments
from tillflow.llm.words import Words, find_runs

# Pseudocount added to each word's document frequency, split between the classes in proportion to their sizes.
PRIOR_DOCUMENTS = 3.0
# Each word's log-odds are shrunk toward zero by this many standard errors.
STANDARD_ERRORS = 2.0
# Shrinkage for repeats of a word within a text, so that a small log-odds error can't accumulate into a passage.
REPEAT_DISCOUNT = 1.0
WORD_PENALTY = 0.05
SIGNIFICANCE = 0.05
# Caps the broadcast model at 16 MB. Uninformative words are excluded regardless of this limit.
MAX_VOCAB_SIZE = 1_000_000

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "text": pa.string(), "score": pa.float64()}
)
_SEGMENTS_SCHEMA = "n_words long, passages array<struct<start: int, end: int, text: string, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model parameters.

    ``log_odds`` is indexed by word hash. ``rate`` and ``decay`` are the Karlin-Altschul K and lambda, and ``intercept``
    and ``slope`` are the logistic calibration coefficients.
    """

    log_odds: pd.Series
    rate: float
    decay: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, model_words: int = MAX_VOCAB_SIZE
) -> ToxicityModel:
    """Fit a model on the full ``text`` of every document that has a row in ``labels`` (doc_id, toxic as 0 or 1).

    Null ids and labels are ignored. Texts are deduplicated, and labelled toxic if any duplicate is. Calibration uses
    leave-one-out scores. With no labels every text scores 0, and with labels from a single class every text gets the
    same score.

    All words are counted, but because the model is broadcast it keeps at most the ``model_words`` most informative.
    """
    doc_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS toxic"))
    )
    labelled_df = join_lookup(
        docs.select("doc_id", sanitize_text().alias("text")), doc_labels_df, "doc_id"
    )
    train_df = checkpoint_and_cleanup(
        labelled_df.groupBy("text").agg((F.max("toxic") > 0).alias("toxic"))
    )
    word_log_odds = _compute_word_log_odds(train_df, model_words)

    leave_one_out_dfs = [
        _with_segments(train_df.where(col("toxic") == is_toxic), word_log_odds[column])
        for is_toxic, column in ((False, "without_clean"), (True, "without_toxic"))
    ]
    segments_df = checkpoint_and_cleanup(
        leave_one_out_dfs[0]
        .union(leave_one_out_dfs[1])
        .selectExpr("toxic", "n_words", "passages.score AS scores")
    )
    rate, decay = _fit_extreme_value_params(segments_df.where("NOT toxic"))
    evidence = _evidence(
        transform("scores", lambda score: _log_p_value(score, rate, decay))
    )
    # Safe to collect: the evidence is on a log scale, so it has at most a few thousand distinct rounded values.
    histogram = (
        segments_df.groupBy(F.round(evidence, 2), col("toxic").cast("int"))
        .count()
        .collect()
    )
    coefs = _fit_logistic_regression(np.array(sorted(histogram), float).reshape(-1, 3))
    return ToxicityModel(word_log_odds["log_odds"], rate, decay, *coefs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is toxic), ``n_words`` and ``passages`` columns.

    ``passages`` holds every passage with a p-value of at most ``significance``, each with ``start`` and ``end`` word
    indices (zero-based, end exclusive), ``text``, ``score`` and ``p_value``. A null or empty text gets the same score
    as any text with no passages.
    """

    def compute_log_p(passage: Column) -> Column:
        return _log_p_value(passage.score, model.rate, model.decay)

    evidence = _evidence(transform("passages", compute_log_p))
    scored_passages = transform(
        "passages",
        lambda passage: passage.withField("p_value", exp(compute_log_p(passage))),
    )
    return _with_segments(docs, model.log_odds).withColumns(
        {
            "score": 1 / (1 + exp(-model.intercept - model.slope * evidence)),
            "passages": F.filter(
                scored_passages, lambda passage: passage.p_value <= significance
            ),
        }
    )


def _compute_word_log_odds(train_df: DataFrame, model_words: int) -> pd.DataFrame:
    """Return ``log_odds`` by word hash, plus leave-one-out values omitting one clean or toxic text with that word."""
    partial_counts_df = map_batches(
        train_df, _count_words, "word long, toxic long, clean long"
    )
    counts_df = checkpoint_and_cleanup(
        partial_counts_df.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic_total, clean_total = counts_df.agg(
        zeroifnull(F.sum("toxic")), zeroifnull(F.sum("clean"))
    ).first()
    toxic_prior = (toxic_total + 1) / (toxic_total + clean_total + 2)

    def estimate_log_odds(held_out_toxic: int, held_out_clean: int) -> Column:
        toxic = (
            greatest(col("toxic") - held_out_toxic, lit(0))
            + PRIOR_DOCUMENTS * toxic_prior
        )
        clean = greatest(col("clean") - held_out_clean, lit(0)) + PRIOR_DOCUMENTS * (
            1 - toxic_prior
        )
        log_odds = log(toxic / toxic_prior) - log(clean / (1 - toxic_prior))
        return signum(log_odds) * greatest(
            F.abs(log_odds) - STANDARD_ERRORS * sqrt(1 / toxic + 1 / clean), lit(0.0)
        )

    log_odds_df = counts_df.select(
        "word",
        estimate_log_odds(0, 0),
        estimate_log_odds(0, 1),
        estimate_log_odds(1, 0),
    )
    log_odds_df = log_odds_df.toDF("word", "log_odds", "without_clean", "without_toxic")
    magnitude = greatest(F.abs("without_clean"), F.abs("without_toxic"))
    vocab_df = (
        log_odds_df.where(magnitude > 0)
        .orderBy(magnitude.desc(), "word")
        .limit(model_words)
    )
    return vocab_df.toArrow().to_pandas().set_index("word")


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        word_hashes, doc_indices, _ = Words.folded(batch["text"]).postings()
        starts, doc_counts = find_runs(word_hashes)
        toxic_counts = np.add.reduceat(
            batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices],
            starts,
            dtype=np.int64,
        )
        yield pa.record_batch(
            {
                "word": word_hashes[starts],
                "toxic": toxic_counts,
                "clean": doc_counts - toxic_counts,
            }
        )


def _with_segments(docs: DataFrame, log_odds: pd.Series) -> DataFrame:
    get_log_odds = cache_per_worker(docs.sparkSession, pd.Series, log_odds)

    def find_passages(texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        scores = _word_scores(words, get_log_odds())
        passages = []
        for text, text_offset, lo, hi in zip(
            texts, words.text_offsets, words.bounds, words.bounds[1:]
        ):
            byte_starts, byte_ends = (
                words.starts[lo:hi] - text_offset,
                words.ends[lo:hi] - text_offset,
            )
            passages.append(
                [
                    (
                        start,
                        end,
                        text.as_buffer()[
                            byte_starts[start] : byte_ends[end - 1]
                        ].to_pybytes(),
                        score,
                    )
                    for start, end, score in maximal_segments(scores[lo:hi])
                ]
            )
        return struct_array(
            n_words=words.counts, passages=pa.array(passages, pa.list_(_PASSAGE_TYPE))
        )

    return with_arrow_columns(docs, find_passages, _SEGMENTS_SCHEMA, sanitize_text())


def _word_scores(words: Words, log_odds: pd.Series) -> np.ndarray:
    vocab_indices = log_odds.index.get_indexer(words.hashes().view(np.int64))
    in_vocab = np.flatnonzero(vocab_indices >= 0)
    word_log_odds = log_odds.to_numpy()[vocab_indices[in_vocab]]
    _, first_occurrences = np.unique(
        words.owners()[in_vocab] * np.int64(len(log_odds)) + vocab_indices[in_vocab],
        return_index=True,
    )
    scores = np.zeros(len(words))
    scores[in_vocab] = word_log_odds - word_log_odds.clip(
        -REPEAT_DISCOUNT, REPEAT_DISCOUNT
    )
    scores[in_vocab[first_occurrences]] = word_log_odds[first_occurrences]
    return scores - WORD_PENALTY


def _fit_extreme_value_params(clean_df: DataFrame) -> tuple[float, float]:
    """Estimate K and lambda by maximum likelihood from clean-text segments, plus one pseudo-segment with score 1."""
    score_sum = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    agg_exprs = (
        zeroifnull(F.sum(column)) for column in ("n_words", size("scores"), score_sum)
    )
    num_words, num_segments, total_score = clean_df.agg(*agg_exprs).first()
    return (num_segments + 1) / (num_words + 1), (num_segments + 1) / (total_score + 1)


def _log_p_value(score: Column, rate: float, decay: float) -> Column:
    """Return the log probability that a clean text of ``n_words`` words has a segment scoring at least ``score``."""
    log_expected = log(rate * col("n_words")) - decay * score
    return when(log_expected < -30, log_expected).otherwise(
        log(-expm1(-exp(log_expected)))
    )


def _evidence(log_p_values: Column) -> Column:
    return log1p(aggregate(log_p_values, lit(0.0), lambda acc, log_p: acc - log_p))


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope to (evidence, label, count) rows by Newton's method, with a unit L2 penalty on both."""
    if not len(histogram):
        return -np.inf, 0.0
    evidence, labels, counts = histogram.T
    features = np.column_stack([np.ones(len(evidence)), evidence])
    coefs = np.zeros(2)
    step = np.ones(2)

    def loss(beta: np.ndarray) -> float:
        return (
            counts @ (np.logaddexp(0, features @ beta) - labels * (features @ beta))
            + beta @ beta / 2
        )

    while np.abs(step).max() > 1e-9:
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (labels - probs)) - coefs
        )
        while loss(coefs + step) >= loss(coefs) and np.abs(step).max() > 1e-9:
            step /= 2
        coefs += step
    return float(coefs[0]), max(float(coefs[1]), 0.0)
