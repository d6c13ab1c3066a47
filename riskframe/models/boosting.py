"""Histogram-based gradient-boosted trees on binned features, trained on all rows with early stopping.

MLlib's boosting runs a shuffle for every level of every tree, and supports neither patience nor resuming.
Here trees are pipelined: one Spark job adds a level to several consecutive trees and completes the oldest.
A tree's upper splits therefore use residuals from partially grown predecessors, while its last splits and
all leaf values use the completed ones. Only fixed-size histograms are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.concurrency import compute_task_count
from riskframe.errors import ConfigError, MissingArtifact
from riskframe.models.base import Model, TrainingData, as_matrix
from riskframe.models.binned import ERROR_UNITS, BinnedRows, fit_bin_edges
from riskframe.models.trees import Forest, Tree
from riskframe.operators.runs.importance import NATIVE

HOLDOUT_ONE_IN = 10
MAX_BINS = 2**15
GAP_TOLERANCE = 1e-12

# The evaluation set is first scanned after at most this many trees, then only when training could stop.
FIRST_GUESS_TREES = 24

# Log-odds per unit of a leaf's mean residual, as in MLlib. The first tree ignores the learning rate.
FIRST_STEP, LATER_STEP = 4.0, 8.0

# Every tree is a Spark job, so task startup overhead would dominate on small shards.
ROWS_PER_SHARD = (150_000, 1_900_000)

# A tree whose split thresholds are bin indices, and the gain of each split.
TreeWithGains = tuple[Tree, list[float]]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    Loss is evaluated on a 10% holdout of TRAIN (``stop_on`` 'holdout') or on VALID ('valid'). Training
    stops after ``patience`` trees without improvement and keeps the trees up to the best iteration.
    ``min_leaf_share`` is the minimum fraction of total weight per leaf, which stops deep trees from
    overfitting individual fraud cases. ``shards`` caps the cores used and does not affect the trees.
    """

    max_trees: int
    depth: int
    learning_rate: float
    bins: int = 32
    min_leaf_share: float = 0.0
    subsample: float = 1.0
    balanced: bool = True
    stop_on: str = "holdout"
    patience: int = 20
    shards: int = 256

    def __post_init__(self) -> None:
        if (
            self.stop_on not in ("holdout", "valid")
            or min(self.max_trees, self.patience, self.shards) < 1
        ):
            raise ConfigError(
                "stop_on must be holdout or valid, and all counts at least 1"
            )
        if not (
            0 < self.learning_rate <= 1
            and 0 < self.subsample <= 1
            and 0 <= self.min_leaf_share < 0.5
        ):
            raise ConfigError(
                "learning_rate and subsample must lie in (0, 1], min_leaf_share in [0, 0.5)"
            )
        if self.depth < 0 or not 2 <= self.bins <= MAX_BINS:
            raise ConfigError(
                f"depth cannot be negative, and bins must be 2 to {MAX_BINS}"
            )


@dataclass(frozen=True)
class BoostedTrees(Model):
    """Boosted trees truncated at the best iteration, with gain-based feature importances."""

    trees: list[Tree]
    importances: list[float]

    @classmethod
    def fit(cls, data: TrainingData, settings: BoostingSettings) -> Self:
        """Grow trees until the evaluation loss has not improved for ``patience`` iterations."""
        balance = data.train_balance
        balance.require(1, "TRAIN")
        train_df, eval_df, n_eval_rows = _split_train_and_eval(data, settings)
        fraud_weight = balance.ratio if settings.balanced else 1.0
        bin_edges = fit_bin_edges(
            train_df, balance.n_rows, fraud_weight, settings.bins, data.seed
        )
        total_cores = train_df.sparkSession.sparkContext.defaultParallelism
        cores = min(math.ceil(total_cores * data.core_share), settings.shards)

        def bin_rows(df: DataFrame, n_rows: int, subsample: float = 1.0) -> BinnedRows:
            return BinnedRows(
                df,
                bin_edges,
                compute_task_count(cores, n_rows, *ROWS_PER_SHARD),
                data.seed,
                subsample,
            )

        with bin_rows(train_df, balance.n_rows, settings.subsample) as train_rows:
            tree_iter = _grow_trees(train_rows, settings, fraud_weight)
            if n_eval_rows:
                with bin_rows(eval_df, n_eval_rows) as eval_rows:
                    best_trees = _apply_early_stopping(
                        tree_iter, eval_rows, settings, fraud_weight
                    )
            else:
                # Without evaluation rows no improvement can be measured, so keep only the first tree.
                best_trees = [next(tree_iter)]
        trees = [
            Tree([(leaf, i, bin_edges[i][b]) for leaf, i, b in t.splits], t.margins)
            for t, _ in best_trees
        ]
        return cls(trees, _compute_feature_importances(best_trees, len(bin_edges)))

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def score(self, df: DataFrame, output: str) -> DataFrame:
        forest = Forest(self.trees)

        @F.arrow_udf("double")
        def boosted_score(features: pa.Array) -> pa.Array:
            return pa.array(
                np.exp(-np.logaddexp(0, -forest.log_odds(as_matrix(features))))
            )

        return df.withColumn(output, boosted_score("features"))

    def details(self, epoch: str) -> dict:
        return {"best_iteration": self.n_trees}

    def feature_weights(self) -> tuple[str, list[float]]:
        return NATIVE, self.importances

    def export(self, spark: SparkSession, folder: str) -> dict:
        trees = [tree._asdict() for tree in self.trees]
        return self.details(self.best_epoch) | {
            "importances": self.importances,
            "trees": trees,
        }

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> Self:
        if "trees" not in state:
            raise MissingArtifact(
                f"the trees in {folder} are in MLlib's format; train the model again"
            )
        trees = [
            Tree([*map(tuple, tree["splits"])], tree["margins"])
            for tree in state["trees"]
        ]
        return cls(trees, state["importances"])


def best_iteration(losses: Sequence[float], patience: int) -> int:
    """Return the tree count with the lowest loss, stopping after ``patience`` trees without improvement."""
    best = 1
    for iteration, loss in enumerate(losses, start=1):
        if iteration - best <= patience and loss < losses[best - 1]:
            best = iteration
    return best


def _grow_trees(
    train_rows: BinnedRows, settings: BoostingSettings, fraud_weight: float
) -> Iterator[TreeWithGains]:
    """Yield completed trees indefinitely. The first takes a full step, so it finishes before others start."""
    in_progress: list[tuple[Tree, list[float], int]] = []
    is_first = True
    while True:
        if not (is_first and in_progress):
            in_progress.append((Tree(), [], 0))
        step = FIRST_STEP if is_first else LATER_STEP * settings.learning_rate
        histograms = train_rows.sums([tree for tree, _, _ in in_progress])
        for i, ((tree, gains, depth), histogram) in enumerate(
            zip(in_progress, histograms, strict=True)
        ):
            new_tree, new_gains = _split_leaves(
                tree, histogram, train_rows.columns, settings, fraud_weight, step
            )
            in_progress[i] = (new_tree, gains + new_gains, depth + 1)
        if in_progress[0][2] >= settings.depth:
            tree, gains, _ = in_progress.pop(0)
            train_rows.add([tree])
            is_first = False
            yield tree, gains


def _split_leaves(
    tree: Tree,
    histogram: np.ndarray,
    columns: list[tuple[int, int]],
    settings: BoostingSettings,
    fraud_weight: float,
    step: float,
) -> TreeWithGains:
    """Apply the split that most reduces each leaf's squared residuals, and recompute all leaf values."""

    def node_stats(
        counts: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weight = counts[0] + fraud_weight * counts[1]
        return weight, (fraud_weight * errors[1] - errors[0]) / (
            ERROR_UNITS * np.where(weight, weight, 1)
        )

    (w_left, left_mean), (w_right, right_mean) = node_stats(*histogram), node_stats(
        *(histogram[..., -1:] - histogram)
    )
    w_parent = w_left[:, -1:]
    w_min = np.minimum(w_left, w_right)
    gap = np.abs(left_mean - right_mean)
    is_valid_split = (
        (w_min > 0)
        & (w_min >= settings.min_leaf_share * w_parent.sum())
        & (gap > GAP_TOLERANCE)
    )
    gain = np.divide(
        w_left * w_right * gap * gap,
        w_parent,
        out=np.zeros_like(w_left),
        where=is_valid_split,
    )

    splits = list(tree.splits)
    margins = (step * left_mean[:, -1]).tolist()
    gains = []
    for leaf, best_split in enumerate(gain.argmax(axis=1)):
        if settings.depth and gain[leaf, best_split] > 0:
            splits.append((leaf, *columns[best_split]))
            margins[leaf] = float(step * left_mean[leaf, best_split])
            margins.append(float(step * right_mean[leaf, best_split]))
            gains.append(float(gain[leaf, best_split]))
    return Tree(splits, margins), gains


def _apply_early_stopping(
    tree_iter: Iterator[TreeWithGains],
    eval_rows: BinnedRows,
    settings: BoostingSettings,
    fraud_weight: float,
) -> list[TreeWithGains]:
    trees, losses, best = [], [], 1
    target_count = min(FIRST_GUESS_TREES, best + settings.patience, settings.max_trees)
    while len(trees) < target_count:
        trees += islice(tree_iter, target_count - len(trees))
        new_trees = [tree for tree, _ in trees[len(losses) :]]
        losses += eval_rows.losses(new_trees, fraud_weight)
        eval_rows.add(new_trees)
        best = best_iteration(losses, settings.patience)
        target_count = min(best + settings.patience, settings.max_trees)
    return trees[:best]


def _compute_feature_importances(
    trees: list[TreeWithGains], n_features: int
) -> list[float]:
    """Return each feature's fraction of a tree's gain, averaged over trees with at least one split."""
    importances = np.zeros(n_features)
    for tree, gains in trees:
        if gains:
            importances += np.bincount(
                [feature for _, feature, _ in tree.splits], gains, n_features
            ) / sum(gains)
    return (importances / (importances.sum() or 1)).tolist()


def _split_train_and_eval(
    data: TrainingData, settings: BoostingSettings
) -> tuple[DataFrame, DataFrame, int]:
    """Return the training set, the evaluation set for early stopping, and the evaluation row count."""
    if settings.stop_on == "valid":
        return data.train, data.valid, data.valid_balance.n_rows
    is_holdout = (
        f"pmod(xxhash64('holdout', {data.seed}, payment_id), {HOLDOUT_ONE_IN}) = 0"
    )
    eval_df = data.train.filter(is_holdout)
    if (n_eval_rows := eval_df.count()) == data.train_balance.n_rows:
        return data.train, eval_df.limit(0), 0
    return data.train.filter(f"NOT ({is_holdout})"), eval_df, n_eval_rows
