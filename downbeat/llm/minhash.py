"""Word shingles and their circulant MinHash signatures (Li and Li, 2021)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from downbeat.llm.batches import as_list, split_words

# Signatures are computed in chunks of this many shingles to bound memory use on long texts.
SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length `bands * rows`, built from just two permutations of `dimension` positions.

    The first permutation randomizes a set's positions. The second ranks them, circularly shifted by one more place
    for each coordinate. Sets with Jaccard similarity s collide in an LSH band with probability
    1 - (1 - s**rows)**bands, so the defaults miss about two in a million pairs at similarity 0.75.
    """

    shingle_words: int = 5
    bands: int = 48
    rows: int = 5
    dimension: int = 1 << 20
    seed: int = 0

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word n-grams, ASCII-lowercased. A text shorter than `shingle_words` is one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the 64-bit hashes of each text's `shingles` in ascending order."""
        words = split_words(texts)
        vocabulary = as_list(words.distinct.cast(pa.large_binary()))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        shingle_hashes = _shingle_hashes(
            word_hashes, min(self.shingle_words, len(word_hashes))
        )
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                yield _shingle_hashes(word_hashes[start:end], end - start)
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of hashed shingles.

        Coordinate k is the minimum, over the permuted positions, of the second permutation shifted by k.
        """
        permutation, shifted = _permutations(self)
        positions = permutation[shingles % np.uint64(self.dimension)]
        min_hashes = np.full(self.bands * self.rows, self.dimension, np.uint32)
        for start in range(0, len(positions), SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                shifted[positions[start : start + SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute LSH bucket keys by hashing each band of each signature together with its band index."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for coordinates in np.moveaxis(
            signatures.reshape(-1, self.bands, self.rows), 2, 0
        ):
            keys = _mix_hashes(keys) + coordinates
        return _mix_hashes(keys).view(np.int64)


@lru_cache(maxsize=1)
def _permutations(scheme: CirculantMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose row i holds the second's values at i under every shift."""
    rng = np.random.default_rng(scheme.seed)
    first, second = (
        rng.permutation(scheme.dimension).astype(np.uint32) for _ in range(2)
    )
    num_hashes = scheme.bands * scheme.rows
    return first, sliding_window_view(
        np.resize(second, scheme.dimension + num_hashes - 1), num_hashes
    )


def _shingle_hashes(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    num_shingles = len(word_hashes) - shingle_words + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, shingle_words):
        hashes = _mix_hashes(hashes) + word_hashes[offset : offset + num_shingles]
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)
