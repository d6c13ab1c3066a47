"""Score document quality with logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Updates follow McMahan et al. (2013). Shards are trained in parallel, and Spark averages their state deltas
after each round. Shard assignment and example order depend only on the data, not on the cluster.
"""

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import ConfigError
from riskframe.llm.batches import BoundedCache, map_texts
from riskframe.llm.hashed_ngrams import ngram_hashes, sparse_counts
from riskframe.llm.shuffles import checkpoint_and_release_shuffles
from riskframe.llm.training_sample import (
    resolve_binary_labels,
    draw,
    sample_labelled_docs,
)

SHARD_ENTRIES = 2**21

_STATE_DELTA_SCHEMA = "slot bigint, z double, n double"
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_SHAPES = (str.islower, str.istitle, str.isupper, str.isdigit, str.isalnum)
_SHAPE_MASK = _REPEATED = 7


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: learning rate (``alpha``, ``beta``), L1/L2 penalties and shard ``passes`` per round."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.001
    rounds: int = 3
    passes: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        active_z, active_n = z[slots], n[slots]
        weights = self.weights(active_z, active_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[slots] = updated_n = active_n + gradient**2
        z[slots] = (
            active_z
            + gradient
            - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
        )


class WordNgramVectorizer:
    """Encodes text as a sparse unit vector over ``2 ** bits`` hash slots, plus a final intercept slot.

    Features are counts of word unigrams, word bigrams and n-grams of up to three word shapes (such as
    uppercase or repeated word), which generalise to unseen words. A run of punctuation counts as one word.
    """

    def __init__(self, bits: int):
        if not 1 <= bits <= 22:
            raise ConfigError("hash_bits must lie between 1 and 22")
        self.bits, self.size = bits, 2**bits + 1
        self._codes = BoundedCache(_code)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        tokens = _TOKEN.findall(text.decode(errors="replace"))
        codes = np.fromiter(
            map(self._codes.__getitem__, tokens), np.uint32, len(tokens)
        )
        word_hashes = codes | _SHAPE_MASK
        shapes = codes & _SHAPE_MASK
        shapes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED
        slots, counts = sparse_counts(
            [*ngram_hashes(word_hashes, 2), *ngram_hashes(shapes, 3)], self.bits
        )
        values = np.append(np.sqrt(counts / counts.sum()), 1.0)
        return np.append(slots, np.int32(self.size - 1)), values.astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per slot of ``WordNgramVectorizer(hash_bits)``."""

    weights: np.ndarray
    hash_bits: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1. Null or blank text uses only the intercept."""
        weights = self.weights
        vectorizer = WordNgramVectorizer(self.hash_bits)

        def predict_probability(text: bytes) -> tuple[float]:
            slots, values = vectorizer(text)
            return (_sigmoid(np.sum(weights[slots] * values, dtype=np.float64)),)

        return map_texts(docs, predict_probability, "score double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 30_000,
    hash_bits: int = 18,
    ftrl: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Fit a quality model on the full text of at most ``max_docs`` documents with a ``label`` of 0 or 1.

    Null labels and ids are ignored, and rows are deduplicated. With no training examples, every score is 0.5.
    """
    vectorizer = WordNgramVectorizer(hash_bits)
    sample = sample_labelled_docs(docs, resolve_binary_labels(labels), max_docs)
    feature_schema = "slots array<int>, values array<float>"
    examples = checkpoint_and_release_shuffles(
        map_texts(sample, vectorizer, feature_schema, keep=["doc_id", "label"])
    )
    (n_entries,) = examples.selectExpr("coalesce(sum(size(slots)), 0)").first()
    n_shards = max(math.ceil(n_entries / SHARD_ENTRIES), 1)
    sort_key = draw("doc_id", F.lit("turn"))
    shards = examples.withColumns(
        {"turn": sort_key, "shard": F.floor(sort_key * n_shards)}
    ).groupBy("shard")

    z = np.zeros(vectorizer.size)
    n = np.zeros(vectorizer.size)
    for _ in range(ftrl.rounds):
        deltas = shards.applyInArrow(
            lambda shard: _train_shard(shard, z, n, ftrl), _STATE_DELTA_SCHEMA
        )
        delta_sums = (
            deltas.groupBy("slot")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        slots = delta_sums["slot"].to_numpy()
        z[slots] += delta_sums["z"].to_numpy() / n_shards
        n[slots] += delta_sums["n"].to_numpy() / n_shards
    return QualityModel(ftrl.weights(z, n).astype(np.float32), hash_bits)


def _train_shard(
    shard: pa.Table, initial_z: np.ndarray, initial_n: np.ndarray, ftrl: FtrlSettings
) -> pa.Table:
    """Train on one shard and return the ``z`` and ``n`` deltas for the slots that changed."""
    rows = zip(shard["slots"], shard["values"], shard["label"].to_pylist(), strict=True)
    examples = [
        (slots.values.to_numpy(), values.values.to_numpy(), label)
        for slots, values, label in rows
    ]
    z, n = initial_z.copy(), initial_n.copy()
    for index in np.tile(np.argsort(shard["turn"].to_numpy()), ftrl.passes):
        ftrl.update(z, n, *examples[index])
    updated_slots = np.flatnonzero((z != initial_z) | (n != initial_n))
    return pa.table(
        {
            "slot": updated_slots,
            "z": (z - initial_z)[updated_slots],
            "n": (n - initial_n)[updated_slots],
        }
    )


def _code(token: str) -> int:
    """Hash the lowercased token and store its word shape in the lowest bits."""
    shape = next(
        (index for index, predicate in enumerate(_SHAPES) if predicate(token)),
        len(_SHAPES),
    )
    return zlib.crc32(token.lower().encode()) & ~_SHAPE_MASK | shape


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
