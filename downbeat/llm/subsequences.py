"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002) and its Nystroem approximation.

Two words are similar if they share character subsequences, contiguous or not. Each skipped character multiplies
the weight of a match by `decay`, so "idiot" remains similar to "idiiot" and "id1iot".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from downbeat.llm.batches import lengths_to_offsets, offsets_to_parent_indices

# Approximate limit on the number of subsequences held in memory at once.
MAX_CELLS = 1 << 18
NEWTON_STEPS = 30


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of `length` characters with at most `max_gap` skipped characters.

    The start and end of a word each count as a character.
    """

    length: int = 4
    decay: float = 0.6
    max_gap: int = 3

    def expand(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse L2-normalised feature vectors in batches of (word indices, subsequence hashes, weights)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            size = max(length + 2, self.length)
            padding = " " * (size - length - 1)
            positions, gaps = _subsequence_positions(size, self.length, self.max_gap)
            word_idx = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                word_idx, min(len(word_idx) * len(gaps) // MAX_CELLS + 1, len(word_idx))
            ):
                padded = "".join([f" {words[i]}{padding}" for i in batch.tolist()])
                code_points = np.frombuffer(
                    padded.encode("utf-32-le"), np.uint32
                ).reshape(-1, size)
                row_idx, keys, weights = self._features(
                    code_points.astype(np.uint64), positions, gaps
                )
                yield batch[row_idx], keys, weights

    def _features(
        self, code_points: np.ndarray, positions: np.ndarray, gaps: np.ndarray
    ) -> tuple:
        keys = np.zeros((len(code_points), len(gaps)), np.uint64)
        for position in positions:
            keys += code_points[:, position]
            keys *= np.uint64(0x9E3779B97F4A7C15)
        # Sorting groups each word's identical subsequences. Store the gap in the low byte to keep it with its key.
        packed_keys = np.sort(keys & ~np.uint64(0xFF) | gaps, axis=1).ravel()
        keys = packed_keys >> np.uint64(8)
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        is_group_start[:: len(gaps)] = True
        group_starts = np.flatnonzero(is_group_start)
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.max_gap + 1))[packed_keys.astype(np.uint8)],
            group_starts,
        )
        row_idx = group_starts // len(gaps)
        return (
            row_idx,
            keys[group_starts],
            weights / np.sqrt(np.bincount(row_idx, weights * weights))[row_idx],
        )


@cache
def _subsequence_positions(
    size: int, length: int, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character positions and total gap of each subsequence of a string with `size` characters.

    The positions array has shape (length, n_subsequences).
    """
    positions = np.array(
        [
            (first, *rest)
            for first in range(size)
            for rest in combinations(
                range(first + 1, min(first + length + max_gap, size)), length - 1
            )
        ]
    )
    return positions.T, (positions[:, -1] - positions[:, 0] - length + 1).astype(
        np.uint64
    )


class Nystroem:
    """Low-rank kernel approximation based on a set of landmark words (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: Sequence[str]) -> None:
        self.kernel = kernel
        self.landmarks = tuple(landmarks)
        landmark_idx, keys, weights = map(
            np.concatenate, zip(*kernel.expand(landmarks), strict=True)
        )
        order = np.argsort(keys, kind="stable")
        self._keys, counts = np.unique(keys, return_counts=True)
        self._offsets = lengths_to_offsets(counts)
        self._landmark = landmark_idx[order]
        self._weights = weights[order]

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        result = np.zeros((len(words), len(self.landmarks)))
        for word_idx, feature_idx, weights in self._shared_features(words):
            offsets = lengths_to_offsets(np.diff(self._offsets)[feature_idx])
            match_idx = offsets_to_parent_indices(offsets)
            entry_idx = (
                self._offsets[feature_idx][match_idx]
                + np.arange(len(match_idx))
                - offsets[match_idx]
            )
            np.add.at(
                result,
                (word_idx[match_idx], self._landmark[entry_idx]),
                weights[match_idx] * self._weights[entry_idx],
            )
        return result

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps `similarities` to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.landmarks))
        above_tolerance = eigenvalues > 1e-8
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def combine(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute `similarities(words) @ coefficients` at a per-word cost independent of the number of landmarks."""
        feature_coefficients = np.add.reduceat(
            self._weights * coefficients[self._landmark], self._offsets[:-1]
        )
        result = np.zeros(len(words))
        for word_idx, feature_idx, weights in self._shared_features(words):
            np.add.at(result, word_idx, weights * feature_coefficients[feature_idx])
        return result

    def _shared_features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for word_idx, keys, weights in self.kernel.expand(words):
            feature_idx = (
                pc.index_in(keys, pa.array(self._keys)).fill_null(-1).to_numpy()
            )
            match_idx = np.flatnonzero(feature_idx >= 0)
            yield word_idx[match_idx], feature_idx[match_idx], weights[match_idx]


@dataclass(frozen=True)
class WordSVM:
    """Support vector machine that classifies words, with one coefficient per landmark and a bias term."""

    basis: Nystroem
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, basis: Nystroem, words: Sequence[str], signs: np.ndarray, costs: np.ndarray
    ) -> WordSVM:
        """Minimise the squared hinge loss using Newton's method (Keerthi and DeCoste, 2005)."""
        whitening = basis.whitening()
        features = np.column_stack(
            [basis.similarities(words) @ whitening, np.ones(len(words))]
        )
        support_mask = np.ones(len(words), bool)
        for _ in range(NEWTON_STEPS):
            sqrt_costs = np.sqrt(costs[support_mask])
            scaled = features[support_mask] * sqrt_costs[:, None]
            weights = np.linalg.solve(
                scaled.T @ scaled + np.eye(scaled.shape[1]),
                scaled.T @ (sqrt_costs * signs[support_mask]),
            )
            previous_mask = support_mask
            support_mask = signs * (features @ weights) < 1
            if np.array_equal(previous_mask, support_mask):
                break
        return cls(basis, whitening @ weights[:-1], weights[-1])

    def margins(self, words: Sequence[str]) -> np.ndarray:
        return self.basis.combine(words, self.coefficients) + self.bias
