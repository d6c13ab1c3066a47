"""Bounded, reproducible samples of labelled texts for training classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.errors import ConfigError
from riskframe.llm.batches import map_texts
from riskframe.llm.minhash import hash_shingles, word_shingles
from riskframe.llm.shuffles import (
    checkpoint_and_release_shuffles,
    checkpoint_with_salt,
    with_group_aggregates,
)

# The sampled ids are broadcast, at about 50 bytes each.
MAX_SAMPLE_DOCS = 1_000_000
# A document's fingerprints are its smallest shingle hashes (a bottom-k sketch).
FINGERPRINTS_PER_DOC = 16
FINGERPRINT_WORDS = 5


def draw(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per id, resolving conflicts to 1. Other labels and null ids are dropped."""
    binary_df = labels.selectExpr(
        "doc_id", "try_cast(label AS double) AS label"
    ).filter("label IN (0, 1)")
    return (
        binary_df.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return a checkpointed sample of ``doc_id``, ``label`` and ``text`` for at most ``max_docs`` labelled ids.

    Ids are sampled by hash before any text is read. If an id has several texts, the lexicographically
    greatest is kept.
    """
    if not 1 <= max_docs <= MAX_SAMPLE_DOCS:
        raise ConfigError(f"a training sample holds 1 to {MAX_SAMPLE_DOCS} documents")
    # Downsample first to limit the rows that tasks send to the final top-k.
    candidates_df = labels.filter(draw("doc_id") * labels.count() < 2 * max_docs + 100)
    sampled_df = candidates_df.orderBy(draw("doc_id"), "doc_id", "label").limit(
        max_docs
    )
    texts_df = docs.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    return checkpoint_and_release_shuffles(
        texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Remove exact and near duplicates with the same label from a ``sample_labelled_docs`` result.

    A document is dropped if more than half of its fingerprints also occur in documents with smaller ids.
    Blank texts are kept.
    """

    def compute_fingerprints(text: bytes) -> tuple[np.ndarray]:
        return (
            np.sort(hash_shingles(word_shingles(text, FINGERPRINT_WORDS)))[
                :FINGERPRINTS_PER_DOC
            ],
        )

    key_cols = ["doc_id", "label"]
    fingerprints_df = (
        map_texts(
            sample_df, compute_fingerprints, "hashes array<bigint>", keep=key_cols
        )
        .selectExpr(*key_cols, "explode(hashes) AS hash")
        .selectExpr(*key_cols, "xxhash64(label, hash) AS mark")
    )
    with_min_id_df = with_group_aggregates(
        checkpoint_with_salt(fingerprints_df), "mark", owner="min(doc_id)"
    )
    overlap_df = with_min_id_df.groupBy(*key_cols).agg(
        F.expr("avg(int(owner < doc_id)) AS share")
    )
    duplicates_df = checkpoint_and_release_shuffles(
        overlap_df.filter("share > 0.5").select(*key_cols)
    )
    return sample_df.join(F.broadcast(duplicates_df), key_cols, "left_anti")
