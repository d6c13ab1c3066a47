"""Tests that batched tree evaluation exactly matches scoring each tree individually."""

import numpy as np
import pytest

from riskframe.models import trees
from riskframe.models.trees import Forest, Tree


def random_tree(rng, n_splits):
    splits = [
        (rng.integers(i + 1), rng.integers(3), rng.integers(9)) for i in range(n_splits)
    ]
    return Tree(splits, rng.normal(size=n_splits + 1).tolist())


def reference_margin(tree, row):
    current_leaf = 0
    for new_leaf, (leaf, feature, threshold) in enumerate(tree.splits, start=1):
        if current_leaf == leaf and not row[feature] <= threshold:
            current_leaf = new_leaf
    return tree.margins[current_leaf]


@pytest.mark.parametrize("n_rows", [1, 8, 101])
def test_batched_scoring_sums_leaf_margins_of_mixed_size_trees(n_rows, monkeypatch):
    monkeypatch.setattr(trees, "TREES_PER_GROUP", 3)
    rng = np.random.default_rng(n_rows)
    deep_tree = Tree(
        [(leaf, 0, 4.0) for leaf in range(300)], rng.normal(size=301).tolist()
    )
    ensemble = [
        deep_tree,
        *(random_tree(rng, n_splits) for n_splits in (0, 7, 1, 31, 4, 0)),
    ]
    rows = rng.choice([*range(10), np.nan, np.inf], (n_rows, 3))
    expected = np.cumsum(
        [[reference_margin(tree, row) for row in rows] for tree in ensemble], axis=0
    )[-1]
    np.testing.assert_array_equal(Forest(ensemble).log_odds(rows), expected)
