"""Sparse counts of hashed n-grams, used as features by the linear text classifiers."""

from collections.abc import Iterable, Iterator

import numpy as np

_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def ngram_hashes(symbols: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes of a sequence of 32-bit symbols, one array for each n from 1 to ``max_n``."""
    hashes = np.ones(len(symbols), np.uint32)
    for offset in range(min(max_n, len(symbols))):
        hashes = (hashes[: len(symbols) - offset] + symbols[offset:]) * _GOLDEN_RATIO
        hashes ^= hashes >> 15
        yield hashes


def sparse_counts(
    hashes: Iterable[np.ndarray], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map hashes to ``2 ** bits`` features and return the sorted nonzero indices with their counts."""
    indices = np.concatenate([np.empty(0, np.uint32), *hashes]) >> (32 - bits)
    indices, counts = np.unique(indices, return_counts=True)
    return indices.astype(np.int32), counts
