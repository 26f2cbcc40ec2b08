"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    """Candidate segment. ``low`` and ``high`` are the prefix sums before and after it. ``lower`` is the index of the
    nearest earlier candidate with a smaller ``low``, or -1; following these back pointers keeps the search linear.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for the top-scoring segment and, recursively, for those to its left and right."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for start, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, index = start + 1, len(candidates) - 1
        while True:
            while index >= 0 and candidates[index].low >= low:
                index = candidates[index].lower
            if index < 0 or candidates[index].high >= high:
                break
            previous = candidates[index]
            del candidates[index:]
            start = previous.start
            low = previous.low
            index = previous.lower
        candidates.append(_Candidate(start, end, low, high, index))
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]
