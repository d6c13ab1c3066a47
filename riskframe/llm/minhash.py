"""MinHash signatures, LSH banding, and sequential Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

import math
from collections.abc import Collection, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import xxhash

from riskframe.errors import ConfigError

HASHES_PER_BATCH = 32
NUM_HASH_BATCHES = 8
_HASH_CHUNK_SIZE = 512


class MinHasher:
    """Detects near-duplicate texts within a block.

    ``miss_probability`` bounds the error of both probabilistic steps: the probability that a pair exactly
    at the threshold shares no band, and the posterior probability that a pair is wrongly pruned.
    """

    def __init__(self, threshold: float, shingle_words: int, miss_probability: float):
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words >= 1):
            raise ConfigError(
                "need 0 < threshold <= 1, 0 < miss_probability < 1 and shingle_words >= 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        # Use the longest bands for which a pair at the threshold still collides at least 25% of the time.
        self.band_rows = max(
            (rows for rows in range(1, 17) if threshold**rows >= 0.25), default=1
        )
        band_miss_probability = max(1 - threshold**self.band_rows, miss_probability)
        self.bands = math.ceil(
            math.log(miss_probability) / math.log(band_miss_probability)
        )
        self.fewest_matches = [
            fewest_matches(
                HASHES_PER_BATCH * n_batches,
                threshold,
                miss_probability / NUM_HASH_BATCHES,
            )
            for n_batches in range(1, NUM_HASH_BATCHES + 1)
        ]
        n_hashes = NUM_HASH_BATCHES * HASHES_PER_BATCH + self.bands * self.band_rows
        self._multipliers = (
            hash_shingles([b"%d" % i for i in range(n_hashes)]).astype(np.uint32) | 1
        )
        mixers = (
            hash_shingles([b"band %d" % i for i in range(self.bands * self.band_rows)])
            | 1
        )
        self._band_mixers = mixers.reshape(self.bands, self.band_rows)

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the text's ``word_shingles`` at the configured width."""
        return word_shingles(text, self.shingle_words)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation: pruning batches first, then band rows."""
        values = hashes.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _HASH_CHUNK_SIZE):
            permuted = values[start : start + _HASH_CHUNK_SIZE] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band."""
        rows = signature[NUM_HASH_BATCHES * HASHES_PER_BATCH :].reshape(
            self.bands, self.band_rows
        )
        return (rows * self._band_mixers).sum(axis=1)

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune unlikely candidates after each hash batch and return the rest by descending match count."""
        matches = np.zeros(len(candidates), np.int64)
        for batch_index, min_matches in enumerate(self.fewest_matches):
            if not len(candidates):
                break
            batch = slice(
                batch_index * HASHES_PER_BATCH, (batch_index + 1) * HASHES_PER_BATCH
            )
            matches += (signatures[candidates, batch] == signatures[probe, batch]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def are_similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def connect(
        self, shingle_sets: Sequence[set[bytes]], labels: np.ndarray, split: int = 0
    ) -> np.ndarray:
        """Merge the component labels of similar sets, skipping pairs that already share a label.

        If ``split`` is nonzero, only compare ``shingle_sets[:split]`` against ``shingle_sets[split:]``.
        """
        labels = labels.copy()
        signatures = np.stack(
            [self.signature(hash_shingles(shingles)) for shingles in shingle_sets]
        )
        buckets = np.stack([self.buckets(signature) for signature in signatures])
        for probe in range(split or len(shingle_sets) - 1):
            start = split or probe + 1
            unlinked = start + np.flatnonzero(labels[start:] != labels[probe])
            candidates = unlinked[(buckets[unlinked] == buckets[probe]).any(axis=1)]
            for candidate in self.survivors(signatures, probe, candidates):
                if labels[candidate] != labels[probe] and self.are_similar(
                    shingle_sets[probe], shingle_sets[candidate]
                ):
                    labels[labels == labels[candidate]] = labels[probe]
        return labels


def word_shingles(text: bytes, width: int) -> set[bytes]:
    """Return distinct ASCII-lowercased word shingles. Text under ``width`` words yields one; blank text, none."""
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(width, len(words))))
    return set(map(b" ".join, zip(*shifted, strict=False)))


def hash_shingles(shingles: Collection[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each shingle."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles)
    ).view(np.int64)


def fewest_matches(n_hashes: int, threshold: float, min_posterior: float) -> int:
    """Return the minimum matches out of ``n_hashes`` for which P(similarity >= threshold) >= ``min_posterior``.

    Under a uniform prior, m matches give the posterior Beta(m + 1, n_hashes - m + 1). Its upper tail at the
    threshold equals the CDF of Binomial(n_hashes + 1, threshold) at m.
    """
    trials = n_hashes + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, cdf in enumerate(accumulate(pmf)) if cdf >= min_posterior), n_hashes
    )
