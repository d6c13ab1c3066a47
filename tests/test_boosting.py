"""Tests for boosted trees: correctness on the full dataset, Spark job count and memory usage."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from riskframe.models import binned, boosting
from riskframe.models.base import TrainingData
from riskframe.models.boosting import BoostedTrees, BoostingSettings
from riskframe.models.trees import Tree, assign_leaves
from riskframe.sources.scratch import materialize
from tests.support import make_df, sigmoid

RNG = np.random.default_rng(0)
X = np.column_stack(
    [RNG.normal(size=(2000, 3)), RNG.integers(0, 3, 2000), np.ones(2000)]
)
LABELS = (RNG.random(2000) < sigmoid(X[:, 0] + X[:, 1] * X[:, 2] + X[:, 3] - 3)).astype(
    int
)
WEIGHTS = np.where(LABELS == 1, (LABELS == 0).sum() / LABELS.sum(), 1)
SETTINGS = BoostingSettings(
    20, depth=4, learning_rate=0.05, min_leaf_share=0.02, stop_on="valid"
)


@pytest.fixture(scope="module")
def data(spark):
    df = materialize(
        make_df(spark, payment_id=range(len(X)), y_true=LABELS, features=X.tolist())
    )
    return TrainingData(df, df, list("vwxyz"), 42)


@pytest.fixture(scope="module")
def model(spark, data):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        return BoostedTrees.fit(data, SETTINGS)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def reference_leaves(tree):
    leaves = np.zeros(len(X), int)
    for new_leaf, (leaf, feature, threshold) in enumerate(tree.splits, start=1):
        leaves[(leaves == leaf) & (X[:, feature] > threshold)] = new_leaf
    return leaves


def test_fit_runs_about_one_job_per_tree_regardless_of_depth(spark, model):
    assert model.n_trees == 20
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 50


def test_leaf_margins_match_scaled_mean_residuals(data, model):
    log_odds = np.zeros(len(X))
    for tree_index, tree in enumerate(model.trees):
        leaves = reference_leaves(tree)
        leaf_weights = np.bincount(leaves, WEIGHTS)
        mean_residuals = (
            np.bincount(leaves, WEIGHTS * (LABELS - sigmoid(log_odds))) / leaf_weights
        )
        np.testing.assert_allclose(
            tree.margins, (8 * 0.05 if tree_index else 4) * mean_residuals, atol=1e-6
        )
        assert len(leaf_weights) <= 2**4 and leaf_weights.min() >= 0.02 * WEIGHTS.sum()
        log_odds += np.take(tree.margins, leaves)
    scored = model.score(data.train, "p").orderBy("payment_id").toPandas()
    np.testing.assert_allclose(scored["p"], sigmoid(log_odds))


def test_shard_block_and_checkpoint_settings_do_not_affect_trees(
    data, model, monkeypatch
):
    monkeypatch.setattr(boosting, "ROWS_PER_SHARD", (400, 400))
    for limit in (
        "BLOCKS_PER_SUM",
        "TREES_PER_CACHE",
        "CACHES_PER_CHECKPOINT",
        "MOST_SHARDS_ADDED_AT_ONCE",
    ):
        monkeypatch.setattr(binned, limit, 2)
    monkeypatch.setattr(binned, "BLOCK_ROWS", 100)
    assert (
        BoostedTrees.fit(data, replace(SETTINGS, max_trees=6)).trees == model.trees[:6]
    )


def test_subsampling_changes_trees_deterministically(data, model):
    first, second = (
        BoostedTrees.fit(data, replace(SETTINGS, max_trees=1, subsample=0.5))
        for _ in range(2)
    )
    assert first.trees == second.trees != model.trees[:1]


def test_histograms_of_many_features_are_exact_with_bounded_peak_memory():
    bins = np.random.default_rng(1).integers(0, 32, (100, 500), np.int16)
    bit_layout = binned._places([list(range(31))] * len(bins))
    codes = np.zeros((50, 500), np.int16)
    for col, (code_index, bit_offset, _) in zip(bins, bit_layout, strict=True):
        codes[code_index] |= col << bit_offset
    leaf_per_bin = Tree([(leaf, 0, leaf) for leaf in range(31)], [0.0] * 32)
    block = (1, codes, np.zeros(500, np.float32), np.empty(0, np.uint64))
    tracemalloc.start()
    try:
        (packed,) = binned._build_histograms(
            iter([block]), bit_layout, [], [leaf_per_bin], 0, 1.0
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    counts, errors = binned._unpack_histogram(packed)
    expected = np.hstack(
        [
            np.bincount(32 * bins[0] + col, minlength=32 * 32).reshape(32, 32)
            for col in bins
        ]
    )
    np.testing.assert_array_equal(counts, [0 * expected, expected])
    np.testing.assert_array_equal(errors, counts * binned.ERROR_UNITS // 2)
    assert peak_bytes < 2 * packed.nbytes


def test_cached_split_mask_uses_one_bit_per_row():
    bins = np.random.default_rng(2).integers(0, 32, (1, 1001), np.int16)
    split_predicate = binned._make_split_predicate(
        bins, binned._places([list(range(31))])
    )
    leaf_per_bin = Tree([(leaf, 0, leaf) for leaf in range(31)], [0.0] * 32)
    np.testing.assert_array_equal(
        assign_leaves(leaf_per_bin, 1001, split_predicate), bins[0]
    )
    assert split_predicate(0, 7).nbytes == 126


def test_histograms_are_compressed_and_merge_without_overflow():
    n_rows, n_shards = binned.BLOCK_ROWS, 20
    block = (
        1,
        np.full((1, n_rows), 9, np.int16),
        np.zeros(n_rows, np.float32),
        np.empty(0, np.uint64),
    )
    (payload,) = binned._compress_histograms(
        (binned._places([list(range(254))]), [], [Tree()], 0, 1.0), [block]
    )
    expected = np.zeros((2, 2, 1, 256), np.int64)
    expected[:, 1, 0, 9] = (
        n_shards * n_rows,
        n_shards * n_rows * binned.ERROR_UNITS // 2,
    )
    np.testing.assert_array_equal(
        binned._merge_histograms([payload] * n_shards), expected
    )
    assert len(payload[1]) < expected[0].nbytes / 10
