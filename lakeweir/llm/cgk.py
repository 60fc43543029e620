"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016; Zhang and Zhang, 2017).

A random **walk** embeds a word sequence. Each step emits the current word, and a random bit derived from the word
and step decides whether to advance. Similar sequences quickly resynchronize after an edit, so a small edit
distance maps to a small Hamming distance. Each LSH **table** hashes a few sampled steps of one walk, and
sequences that collide in any table are candidate matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lakeweir.llm.arrays import GOLDEN_RATIO_64, mix64

SAMPLED_STEPS = 3
TABLES_PER_WALK = 6
MAX_WALKS = 200
# On average, a walk advances one word every two steps.
_STEPS_PER_WORD = 2
_MIN_TRIALS = 1_000


class Walk(NamedTuple):
    """Random walk parameters: a hash multiplier per step (``coins``) and sampled steps per table (``samples``)."""

    coins: np.ndarray
    samples: np.ndarray


def compute_lsh_keys(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, walk: Walk
) -> np.ndarray:
    """Embed the windows ``words[start:end]`` with one walk and return one row of keys per LSH table."""
    padded = np.append(words, np.uint64(0))
    positions = starts.copy()
    keys = np.repeat(
        mix64(walk.coins[:1] + np.arange(len(walk.samples), dtype=np.uint64))[:, None],
        len(starts),
        axis=1,
    )
    for step, multiplier in enumerate(walk.coins[: walk.samples.max() + 1]):
        # Past the end of its window, a walk reads zero padding and never advances.
        current_words = padded[positions] * (positions < ends)
        for table in np.flatnonzero((walk.samples == step).any(axis=1)):
            keys[table] = keys[table] * GOLDEN_RATIO_64 + current_words
        positions += (current_words * multiplier >> np.uint64(63)).view(np.int64)
    return mix64(keys)


def sample_walks_for_recall(
    window_size: int, length: int, n_edits: int, recall: float, seed: int
) -> list[Walk]:
    """Sample walks until passages of ``length`` words with ``n_edits`` random edits are found with the target recall.

    The embedding's worst-case bounds are too loose to choose the walk count, so recall is estimated on simulated
    passages, hashed by their first ``window_size`` words. Half of the allowed miss rate is reserved as a safety margin.
    """
    rng = np.random.default_rng([seed, window_size])
    n_trials = max(_MIN_TRIALS, math.ceil(20 / (1 - recall)))
    originals = (
        rng.integers(1, 2**63, (n_trials, length), dtype=np.uint64) * GOLDEN_RATIO_64
    )
    words = np.concatenate(
        [originals, _apply_random_edits(originals, n_edits, rng)]
    ).ravel()
    missed, walks = np.arange(n_trials), []
    for walk in _generate_random_walks(window_size, rng):
        walks.append(walk)
        starts = np.concatenate([missed, missed + n_trials]) * length
        original_keys, edited_keys = np.split(
            compute_lsh_keys(words, starts, starts + window_size, walk), 2, axis=1
        )
        missed = missed[(original_keys != edited_keys).all(axis=0)]
        if len(missed) <= n_trials * (1 - recall) / 2:
            return walks
    raise ValueError(
        f"{MAX_WALKS} walks don't reach a recall of {recall} for {n_edits} edits in {length} words"
    )


def _generate_random_walks(
    window_size: int, rng: np.random.Generator
) -> Iterator[Walk]:
    n_steps = _STEPS_PER_WORD * window_size
    for _ in range(MAX_WALKS):
        samples = [
            rng.choice(n_steps, SAMPLED_STEPS, replace=False)
            for _ in range(TABLES_PER_WALK)
        ]
        yield Walk(
            rng.integers(0, 2**64, n_steps, dtype=np.uint64) | np.uint64(1),
            np.array(samples),
        )


def _apply_random_edits(
    passages: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``n_edits`` random insertions, deletions or substitutions to each row, right-padding with random words."""
    n_trials, length = passages.shape
    rows = np.arange(n_trials)[:, None]
    columns = np.arange(length + n_edits)
    edited = np.hstack([passages, mix64(rng.integers(1, 2**63, (n_trials, n_edits)))])
    for _ in range(n_edits):
        position = rng.integers(0, length, (n_trials, 1))
        shift = rng.integers(-1, 2, (n_trials, 1))
        edited = edited[
            rows,
            np.where(columns < position, columns, columns + shift).clip(0, columns[-1]),
        ]
        edited = np.where(
            (columns == position) & (shift < 1),
            mix64(rng.integers(1, 2**63, (n_trials, 1))),
            edited,
        )
    return edited[:, :length]
