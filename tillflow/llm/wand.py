"""An inverted index shard searched with block-max WAND (Ding and Suel, 2011).

WAND only evaluates a document if its score upper bound reaches the threshold, the k-th best score so far. A query's
posting lists are split into lead (essential) and tail (non-essential) lists. The tail's upper bounds sum to less than
the threshold, so only documents in the lead lists are pivots. A pivot is looked up in the tail lists only if its lead
score plus the tail's block maxima reaches the threshold. Each step is vectorized over all pivots in the shard.
"""

import numpy as np
import pyarrow as pa

from tillflow.llm.words import (
    Words,
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    find_runs,
)

SCORE_DECIMALS = 6
BLOCK_DOCUMENTS = 16
MAX_DOCUMENTS = 1 << 16

# Posting lists covering at least one in this many documents are expanded into dense rows for random access.
_LONG_POSTING_LIST_LENGTH = 16
# A longer tail means fewer postings are read, but gives looser score bounds.
_TAIL_FRACTION = 0.5
# Bounds are summed in single precision. This margin keeps rounding error from pruning a valid candidate.
_SAFETY_FACTOR = 1 - 1e-3

SHARD_COLUMNS = {
    "doc_ids": np.int64,
    "doc_lengths": np.int64,
    "terms": np.int64,
    "list_lengths": np.int32,
    "documents": np.uint16,
    "counts": np.int32,
}


def build_inverted_index(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Build an inverted index over the documents and return its ``SHARD_COLUMNS`` arrays."""
    batch_offsets = lengths_to_offsets(
        np.array([len(batch) for batch in batches])
    ).tolist()
    tokenized = (Words.folded(batch["text"]) for batch in batches)
    doc_lengths, terms, local_indices, term_freqs = zip(
        *((words.counts, *words.postings()) for words in tokenized)
    )
    doc_indices = np.concatenate(
        [
            (indices + offset).astype(np.uint16)
            for indices, offset in zip(local_indices, batch_offsets)
        ]
    )
    terms = np.concatenate(terms)
    order = np.argsort(terms, kind="stable")
    starts, list_lengths = find_runs(terms[order])
    doc_ids = np.concatenate([batch["doc_id"].to_numpy() for batch in batches])
    postings = (
        terms[order[starts]],
        list_lengths,
        doc_indices[order],
        np.concatenate(term_freqs)[order],
    )
    columns = doc_ids, np.concatenate(doc_lengths), *postings
    return {
        name: column.astype(dtype, copy=False)
        for (name, dtype), column in zip(SHARD_COLUMNS.items(), columns)
    }


class Shard:
    """An index shard with each posting's BM25 impact score precomputed from the per-term ``weights``."""

    def __init__(
        self,
        columns: dict[str, np.ndarray],
        weights: np.ndarray,
        mean_length: float,
        k1: float,
        b: float,
    ):
        self._doc_ids = columns["doc_ids"]
        list_lengths = columns["list_lengths"]
        doc_indices = columns["documents"]
        term_freqs = columns["counts"].astype(np.float32)
        norms = (k1 * (1 - b + b * columns["doc_lengths"] / mean_length)).astype(
            np.float32
        )
        impacts = (
            np.repeat((weights * (k1 + 1)).astype(np.float32), list_lengths)
            * term_freqs
            / (term_freqs + norms[doc_indices])
        )
        self._documents = binary_array(list_lengths, doc_indices)
        self._impacts = binary_array(list_lengths, impacts)

        long_lists = np.flatnonzero(
            (list_lengths * _LONG_POSTING_LIST_LENGTH >= len(self._doc_ids))
            & (weights > 0)
        )
        num_blocks = -(-len(self._doc_ids) // BLOCK_DOCUMENTS)
        offsets = lengths_to_offsets(list_lengths)
        self._row_of = np.full(len(list_lengths), -1, np.int32)
        self._row_of[long_lists] = np.arange(len(long_lists))
        self._rows = np.zeros(
            (len(long_lists), num_blocks * BLOCK_DOCUMENTS), np.float32
        )
        for row, start, end in zip(
            self._rows, offsets[long_lists], offsets[long_lists + 1]
        ):
            row[doc_indices[start:end]] = impacts[start:end]
        self._block_max = self._rows.reshape(-1, num_blocks, BLOCK_DOCUMENTS).max(2)
        self._list_max = self._block_max.max(1)

    def candidates(
        self, term_indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of unpruned documents, which include the top ``k`` and all ties."""
        rows = self._row_of[term_indices]
        sparse_scores, rows = (
            self._sum_short_lists(term_indices[rows < 0]),
            rows[rows >= 0],
        )

        def compute_scores(doc_indices: np.ndarray) -> np.ndarray:
            return sparse_scores[doc_indices] + self._rows[
                rows[:, None], doc_indices
            ].sum(0, np.float64)

        def estimate_threshold(partial_scores: np.ndarray) -> float:
            """Return a lower bound on the k-th best score."""
            return (
                _SAFETY_FACTOR
                * compute_scores(np.argpartition(-partial_scores, k - 1)[:k]).min()
                if k < len(partial_scores)
                else 0.0
            )

        lead_scores = sparse_scores.astype(np.float32)
        rows_by_bound = rows[np.argsort(self._list_max[rows])]
        tail_length = np.searchsorted(
            np.cumsum(self._list_max[rows_by_bound]),
            _TAIL_FRACTION * estimate_threshold(lead_scores),
        )
        for row in rows_by_bound[tail_length:].tolist():
            lead_scores += self._rows[row]
        upper_bounds = lead_scores + np.repeat(
            self._block_max[rows_by_bound[:tail_length]].sum(0), BLOCK_DOCUMENTS
        )
        pivots = np.flatnonzero(
            (upper_bounds >= estimate_threshold(lead_scores) - 10.0**-SCORE_DECIMALS)
            & (upper_bounds > 0)
        )
        return pivots, compute_scores(pivots)

    def top(self, term_indices: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents matching any term, breaking ties by ascending id."""
        doc_indices, scores = self.candidates(term_indices, k)
        doc_ids = self._doc_ids[doc_indices[scores > 0]]
        scores = scores[scores > 0].round(SCORE_DECIMALS)
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return doc_ids[top_k], scores[top_k]

    def _sum_short_lists(self, term_indices: np.ndarray) -> np.ndarray:
        take_indices = pa.array(term_indices)
        doc_indices = unpack_binary_array(self._documents.take(take_indices), np.uint16)
        return np.bincount(
            doc_indices,
            unpack_binary_array(self._impacts.take(take_indices), np.float32),
            self._rows.shape[1],
        )
