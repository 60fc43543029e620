"""Exact word-level edit distance between a passage and the best-matching span of a longer text."""

from __future__ import annotations

import numpy as np


def find_best_alignments(
    passage: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of the span that best matches ``passage`` in each row of ``texts``.

    Uses Sellers' dynamic programming algorithm, vectorized across rows. Each cell packs its edit distance and span
    start into one integer, so a cumulative minimum handles all insertions in a row of the DP table.
    """
    width = texts.shape[1] + 1
    insertion_costs = np.arange(width) * width
    cells = np.tile(np.arange(width), (len(texts), 1))
    for word in passage:
        diagonal = cells[:, :-1] + (texts != word) * width
        cells += width
        np.minimum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.minimum.accumulate(cells - insertion_costs, axis=1) + insertion_costs
    ends = cells.argmin(axis=1)
    distances, starts = np.divmod(cells[np.arange(len(texts)), ends], width)
    return distances, starts, ends
