"""Vectorized inference for the regression trees of a gradient-boosted model."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

TREES_PER_GROUP = 32

# Maps (feature, threshold) to a packed bitmask of the rows above the threshold.
SplitPredicate = Callable[[int, float], np.ndarray]


class Tree(NamedTuple):
    """A regression tree stored as ``(leaf, feature, threshold)`` splits and per-leaf log-odds margins.

    All rows start in leaf 0. The n-th split moves the rows of its leaf that exceed the threshold to leaf n.
    """

    splits: Sequence[tuple[int, int, float]] = ()
    margins: Sequence[float] = (0.0,)


def assign_leaves(
    tree: Tree, n_rows: int, split_predicate: SplitPredicate
) -> np.ndarray:
    """Return the leaf index of each row, using the smallest dtype that fits."""
    leaf_masks = np.full((len(tree.splits) + 1, (n_rows + 7) // 8), 255, np.uint8)
    for new_leaf, (leaf, feature, threshold) in enumerate(tree.splits, start=1):
        leaf_masks[leaf] ^= np.bitwise_and(
            leaf_masks[leaf],
            split_predicate(feature, threshold),
            out=leaf_masks[new_leaf],
        )
    return _decode_leaf_masks(leaf_masks, n_rows)


def lookup_leaf_margins(margins: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return each row's leaf margin. Indices are always in range; wrap mode only skips a slow bounds check."""
    return margins.take(leaves, mode="wrap")


def _decode_leaf_masks(leaf_masks: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert per-leaf row bitmasks to leaf indices. The first axis of ``leaf_masks`` is the leaf."""
    leaf_ids = np.arange(len(leaf_masks))
    max_leaf_id = len(leaf_masks) - 1
    leaves = np.zeros(
        (*leaf_masks.shape[1:-1], n_rows), np.min_scalar_type(max_leaf_id)
    )
    for bit in reversed(range(max_leaf_id.bit_length())):
        bit_plane = np.bitwise_or.reduce(leaf_masks[(leaf_ids >> bit) % 2 == 1])
        leaves += leaves
        leaves += np.unpackbits(bit_plane, axis=-1, count=n_rows)
    return leaves


class Forest:
    """A tree ensemble optimized for small batches: each step applies the next split of every tree in a group."""

    def __init__(self, trees: Sequence[Tree]):
        self._cuts = sorted(
            {
                (feature, threshold)
                for tree in trees
                for _, feature, threshold in tree.splits
            }
        )
        # Condition 0 matches no rows and pads the steps of trees with fewer splits.
        condition_ids = {
            condition: condition_id
            for condition_id, condition in enumerate(self._cuts, start=1)
        }
        self._groups = []
        for start in range(0, len(trees), TREES_PER_GROUP):
            group = trees[start : start + TREES_PER_GROUP]
            steps = np.zeros(
                (max(len(tree.splits) for tree in group), 2, len(group)), np.int32
            )
            for tree_index, tree in enumerate(group):
                for step, (leaf, feature, threshold) in enumerate(tree.splits):
                    steps[step, :, tree_index] = leaf, condition_ids[feature, threshold]
            self._groups.append((steps, [np.array(tree.margins) for tree in group]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row by summing its leaf margins in tree order."""
        columns = np.ascontiguousarray(features.T)
        total = np.zeros(len(features))
        split_masks = np.zeros((len(self._cuts) + 1, (len(total) + 7) // 8), np.uint8)
        for condition_id, (feature, threshold) in enumerate(self._cuts, start=1):
            split_masks[condition_id] = ~np.packbits(columns[feature] <= threshold)
        for steps, margins in self._groups:
            for tree_margins, leaves in zip(
                margins,
                _assign_group_leaves(steps, len(total), split_masks),
                strict=True,
            ):
                total += lookup_leaf_margins(tree_margins, leaves)
        return total


def _assign_group_leaves(
    steps: np.ndarray, n_rows: int, split_masks: np.ndarray
) -> np.ndarray:
    """Compute ``assign_leaves`` for a group of trees at once, with one output row per tree."""
    tree_indices = np.arange(steps.shape[-1])
    leaf_masks = np.full(
        (len(steps) + 1, len(tree_indices), split_masks.shape[1]), 255, np.uint8
    )
    for new_leaf, (parents, condition_ids) in enumerate(steps, start=1):
        masks = leaf_masks[parents, tree_indices]
        leaf_masks[parents, tree_indices] = masks ^ np.bitwise_and(
            masks, split_masks[condition_ids], out=leaf_masks[new_leaf]
        )
    return _decode_leaf_masks(leaf_masks, n_rows)
