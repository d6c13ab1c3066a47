"""Cache labelled rows across the cluster as blocks of bin indices and build histograms for boosting.

All sums are integers, so they do not depend on row order, partitioning or the number of cores.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, chain, islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskframe.functions.sql import to_named_columns
from riskframe.models.base import as_lists, as_matrix
from riskframe.models.trees import (
    SplitPredicate,
    Tree,
    assign_leaves,
    lookup_leaf_margins,
)
from riskframe.models.workers import tune_worker_memory
from riskframe.sources.scratch import shared_root

MIN_BINNING_SAMPLE_ROWS = 10_000
BLOCK_ROWS = 2**18
CODE_BITS = 10
SPLIT_CACHE_SIZE = 128
TREES_PER_CACHE = 8
CACHES_PER_CHECKPOINT = 20
MOST_SHARDS_ADDED_AT_ONCE = 64

# Pack a count and a residual sum into 64 bits so that one addition updates both.
COUNT_BITS, ERROR_UNITS = 21, 2**20
BLOCKS_PER_SUM = 2**COUNT_BITS // BLOCK_ROWS - 1
LOSS_SCALE = 2**30

# ``np.bincount`` is fastest with doubles. With residuals centred on their midpoint, a double's 53-bit
# significand holds the count and residual sum of a slice of rows exactly.
SLICE_COUNT_BITS = 17
SLICE_ROWS = 2**SLICE_COUNT_BITS - 1

# Rows of one class: label, codes (shape: codes x rows), current log-odds and hashes for subsampling.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]

# Location of a feature's bin index: code index, bit offset and bit width.
FeatureLayout = tuple[int, int, int]

# A feature within its code: bit offset, bit width and first histogram column.
BitField = tuple[int, int, int]

# A packed histogram returned by a task: shape and compressed bytes.
CompressedHistogram = tuple[tuple[int, ...], bytes]

_ENCODED_ROW_SCHEMA = "fraud boolean, draw long, codes array<short>"
_BLOCK_SCHEMA = "label int, n int, codes binary, draws binary"


def fit_bin_edges(
    df: DataFrame, n_rows: int, fraud_weight: float, max_bins: int, seed: int
) -> list[list[float]]:
    """Compute each feature's ascending edges for at most ``max_bins`` bins of roughly equal weight.

    As in MLlib, the target sample size is ``max_bins`` squared, and at least ``MIN_BINNING_SAMPLE_ROWS``.
    """

    def compute_edges(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("value")
        values = counts["value"].to_numpy()
        cut_indices = np.arange(len(values) - 1)
        if len(values) > max_bins:
            cum_weights = np.cumsum(
                counts["legitimate"].to_numpy()
                + fraud_weight * counts["frauds"].to_numpy()
            )
            midpoints = (cum_weights[:-2] + cum_weights[1:-1]) / 2
            cut_indices = np.unique(
                np.searchsorted(
                    midpoints, cum_weights[-1] * np.arange(1, max_bins) / max_bins
                )
            )
        cuts = values[cut_indices] / 2 + values[cut_indices + 1] / 2
        return pa.table(
            {"feature": counts["feature"][:1], "cuts": as_lists(cuts[None])}
        )

    stride = max(n_rows // max(max_bins**2, MIN_BINNING_SAMPLE_ROWS), 1)
    edges_df = (
        df.filter(f"pmod(xxhash64('bins', {seed}, payment_id), {stride}) = 0")
        .selectExpr("y_true", "posexplode(features) AS (feature, value)")
        .groupBy("feature", "value")
        .agg(
            *to_named_columns(
                legitimate="count_if(y_true <> 1)", frauds="count_if(y_true = 1)"
            )
        )
        .groupBy("feature")
        .applyInArrow(compute_edges, "feature int, cuts array<double>")
    )
    return [cuts for _, cuts in sorted(edges_df.collect())]


class BinnedRows:
    """Cached binned rows and their log-odds under the current ensemble. Unpersisted on context manager exit.

    The bin indices of several features are bit-packed into one code, so one joint histogram covers them all.
    Trees must use bin indices as split thresholds. ``columns`` holds the (feature, bin) pair for each
    column of ``sums``.
    """

    def __init__(
        self,
        df: DataFrame,
        cuts: list[list[float]],
        n_shards: int,
        seed: int,
        subsample: float = 1.0,
    ):
        shared_root(df.sparkSession)
        self._places = _places(cuts)
        self._shards = n_shards
        self._subsample = subsample
        self.columns = [
            (i, b)
            for i, (_, _, bits) in enumerate(self._places)
            for b in range(2**bits)
        ]
        self._later_starts = [
            i for i, (feature, b) in enumerate(self.columns) if feature and not b
        ]
        places = self._places
        edges = [np.array(feature_cuts) for feature_cuts in cuts]
        blocks_df = (
            df.selectExpr(
                "y_true = 1 AS fraud",
                f"xxhash64({seed}, payment_id) AS draw",
                "features",
            )
            .mapInArrow(
                lambda batches: _encode_bins(batches, edges, places),
                _ENCODED_ROW_SCHEMA,
            )
            .repartition(n_shards, "draw")
            .mapInArrow(
                lambda batches: _serialize_blocks(batches, subsample), _BLOCK_SCHEMA
            )
        )
        self._blocks = blocks_df.rdd.map(_deserialize_block).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._replaced: list[RDD] = []
        self._recent: list[Tree] = []
        self._n_trees = self._n_caches = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._replaced.append(self._blocks)
        self._free_replaced()

    def add(self, trees: Sequence[Tree]) -> None:
        """Add fitted trees, refreshing the cached log-odds once ``TREES_PER_CACHE`` trees are pending."""
        self._recent += trees
        self._n_trees += len(trees)
        if len(self._recent) >= TREES_PER_CACHE:
            self._replaced.append(self._blocks)
            updated_rdd = self._blocks.map(
                partial(_update_block_margins, places=self._places, trees=self._recent)
            )
            self._blocks, self._recent = (
                updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER),
                [],
            )
            self._n_caches += 1
            if self._n_caches % CACHES_PER_CHECKPOINT == 0:
                self._blocks.checkpoint()

    def sums(self, trees: Sequence[Tree]) -> list[np.ndarray]:
        """Compute cumulative histograms of row counts and residuals for each of the next trees, in one job.

        A residual is the absolute difference between the label and the probability predicted by all earlier
        trees, scaled by ``ERROR_UNITS``. The axes are: statistic (count or residual), class, leaf and column.
        """
        job = (self._places, self._recent, list(trees), self._n_trees, self._subsample)
        partials_rdd = self._blocks.mapPartitions(partial(_compress_histograms, job))
        if self._shards <= MOST_SHARDS_ADDED_AT_ONCE:
            histogram = _merge_histograms(partials_rdd.collect())
        else:
            histogram = partials_rdd.map(
                lambda compressed: _merge_histograms([compressed])
            ).treeReduce(np.add, depth=3)
        self._free_replaced()
        # Each feature counts every row once, so subtracting the leaf total resets the cumulative sum per feature.
        histogram[..., self._later_starts] -= histogram[
            ..., : 2 ** self._places[0][2]
        ].sum(-1, keepdims=True)
        cumulative = histogram.cumsum(axis=-1, out=histogram)
        return np.split(
            cumulative, np.cumsum([len(tree.margins) for tree in trees])[:-1], axis=2
        )

    def losses(self, trees: Sequence[Tree], fraud_weight: float) -> list[float]:
        """Compute the total weighted log loss after each of the next trees, in one job."""
        loss_fn = partial(
            _compute_block_losses,
            places=self._places,
            recent=self._recent,
            trees=list(trees),
        )
        depth = 1 if self._shards <= MOST_SHARDS_ADDED_AT_ONCE else 2
        legitimate_losses, fraud_losses = self._blocks.map(loss_fn).treeReduce(
            np.add, depth
        )
        self._free_replaced()
        return ((legitimate_losses + fraud_weight * fraud_losses) / LOSS_SCALE).tolist()

    def _free_replaced(self) -> None:
        while self._replaced:
            self._replaced.pop().unpersist()


def _places(cuts: list[list[float]]) -> list[FeatureLayout]:
    """Assign each feature a bit field within a code using first-fit decreasing packing."""
    widths = [max(len(feature_cuts).bit_length(), 1) for feature_cuts in cuts]
    used_bits, places = [0] * len(cuts), {}
    for feature, bits in sorted(enumerate(widths), key=lambda entry: -entry[1]):
        code = next(
            i
            for i, n_used in enumerate(used_bits)
            if not n_used or n_used + bits <= CODE_BITS
        )
        places[feature] = (code, used_bits[code], bits)
        used_bits[code] += bits
    return [places[feature] for feature in range(len(cuts))]


def _encode_bins(
    batches: Iterable[pa.RecordBatch],
    edges: list[np.ndarray],
    places: list[FeatureLayout],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.zeros((max(places)[0] + 1, len(batch)), np.int16)
        for values, feature_edges, (code, shift, _) in zip(
            as_matrix(batch["features"]).T, edges, places, strict=True
        ):
            codes[code] |= (
                np.searchsorted(feature_edges, values).astype(np.int16) << shift
            )
        yield batch.select(["fraud", "draw"]).append_column("codes", as_lists(codes.T))


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], subsample: float
) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    partition = pa.concat_batches(batch_list)
    is_fraud = partition["fraud"].to_numpy(zero_copy_only=False)
    hashes = partition["draw"].to_numpy()
    codes = as_matrix(partition["codes"])
    for label in (0, 1):
        class_indices = np.flatnonzero(is_fraud == label)
        for start in range(0, len(class_indices), BLOCK_ROWS):
            row_indices = class_indices[start : start + BLOCK_ROWS]
            yield pa.record_batch(
                {
                    "label": np.int32([label]),
                    "n": np.int32([len(row_indices)]),
                    "codes": [codes[row_indices].T.tobytes()],
                    "draws": [hashes[row_indices].tobytes() if subsample < 1 else b""],
                }
            )


def _deserialize_block(stored: tuple[int, int, bytes, bytes]) -> Block:
    label, n_rows, code_bytes, hash_bytes = stored
    codes = np.frombuffer(code_bytes, np.int16).reshape(-1, n_rows)
    return (
        label,
        codes,
        np.zeros(n_rows, np.float32),
        np.frombuffer(hash_bytes, np.uint64),
    )


def _make_split_predicate(
    codes: np.ndarray, places: list[FeatureLayout]
) -> SplitPredicate:
    """Build a predicate that returns a bitmask of the block's rows above a feature's bin threshold.

    Results are cached because successive trees share most of their splits.
    """

    @lru_cache(SPLIT_CACHE_SIZE)
    def is_above(feature: int, threshold_bin: int) -> np.ndarray:
        code, shift, bits = places[feature]
        return np.packbits(
            (codes[code] & ((2**bits - 1) << shift)) > (threshold_bin << shift)
        )

    return is_above


def _accumulate_margins(
    margins: np.ndarray, trees: list[Tree], predicate: SplitPredicate
) -> np.ndarray:
    for tree in trees:
        margins = margins + lookup_leaf_margins(
            np.float32(tree.margins), assign_leaves(tree, len(margins), predicate)
        )
    return margins


def _update_block_margins(
    block: Block, places: list[FeatureLayout], trees: list[Tree]
) -> Block:
    label, codes, margins, hashes = block
    return (
        label,
        codes,
        _accumulate_margins(margins, trees, _make_split_predicate(codes, places)),
        hashes,
    )


def _build_histograms(
    blocks: Iterator[Block],
    places: list[FeatureLayout],
    recent: list[Tree],
    trees: list[Tree],
    n_fitted_trees: int,
    subsample: float,
) -> Iterator[np.ndarray]:
    """Yield packed histograms by class, leaf and column, capped at ``BLOCKS_PER_SUM`` blocks to avoid overflow."""
    *leaf_starts, n_leaves = accumulate(
        (len(tree.margins) for tree in trees), initial=0
    )
    *column_starts, n_columns = accumulate(
        (2**bits for _, _, bits in places), initial=0
    )
    fields: list[list[BitField]] = [[] for _ in range(max(places)[0] + 1)]
    for (code, shift, bits), column in sorted(
        zip(places, column_starts, strict=True), reverse=True
    ):
        fields[code].append((shift, bits, column))
    for first_block in blocks:
        histogram = np.zeros((2, n_leaves, n_columns), np.int64)
        for label, codes, margins, hashes in _slice_blocks(
            chain([first_block], islice(blocks, BLOCKS_PER_SUM - 1))
        ):
            predicate = _make_split_predicate(codes, places)
            index_buffer = np.empty(len(margins), np.intp)
            margins = _accumulate_margins(margins, recent, predicate)
            for tree_index, (tree, start) in enumerate(
                zip(trees, leaf_starts, strict=True), start=n_fitted_trees
            ):
                packed_residuals = _pack_residuals(margins, label)
                if subsample < 1:
                    multiplier = (
                        np.random.default_rng(tree_index).integers(
                            2**64, dtype=np.uint64
                        )
                        | 1
                    )
                    packed_residuals *= hashes * multiplier < int(subsample * 2**64)
                leaves = assign_leaves(tree, len(margins), predicate)
                margins = margins + lookup_leaf_margins(
                    np.float32(tree.margins), leaves
                )
                tree_histogram = histogram[label, start : start + len(tree.margins)]
                _accumulate_histogram(
                    tree_histogram,
                    leaves,
                    codes,
                    fields,
                    packed_residuals,
                    index_buffer,
                )
        yield histogram


def _slice_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Split each block into evenly sized slices of at most ``SLICE_ROWS`` rows."""
    for label, *arrays in blocks:
        n_slices = math.ceil(arrays[0].shape[1] / SLICE_ROWS)
        for slices in zip(
            *(np.array_split(array, n_slices, axis=-1) for array in arrays), strict=True
        ):
            yield label, *slices


def _pack_residuals(margins: np.ndarray, label: int) -> np.ndarray:
    """Pack each row's midpoint-centred residual, scaled by ``ERROR_UNITS``, with a count of 1 in the low bits."""
    residuals = np.minimum(margins if label else -margins, 80)
    np.exp(residuals, out=residuals)
    residuals += 1
    np.rint(np.divide(ERROR_UNITS, residuals, out=residuals), out=residuals)
    residuals -= ERROR_UNITS // 2
    residuals *= 2**SLICE_COUNT_BITS
    return np.add(residuals, 1, dtype=np.float64)


def _accumulate_histogram(
    histogram: np.ndarray,
    leaves: np.ndarray,
    codes: np.ndarray,
    fields: list[list[BitField]],
    packed_residuals: np.ndarray,
    index_buffer: np.ndarray,
) -> None:
    """Add a slice of rows in place to one tree's histogram, indexed by leaf and column.

    Joint histograms are built one code at a time so that they stay in the CPU cache. Each code's features
    are marginalized out from the highest bits down.
    """
    n_leaves = len(histogram)
    width = max(shift + bits for (shift, bits, _), *_ in fields)
    index_dtype = np.promote_types(np.min_scalar_type(n_leaves << width), np.uint16)
    offsets = leaves.astype(index_dtype) << width
    slice_histogram = np.empty_like(histogram)
    for code, code_fields in zip(codes.view(np.uint16), fields, strict=True):
        np.copyto(index_buffer, offsets + code)
        joint = np.bincount(index_buffer, packed_residuals, n_leaves << width).reshape(
            n_leaves, -1
        )
        for shift, bits, column in code_fields:
            joint = marginal = joint[:, : 2 ** (shift + bits)]
            if shift:
                joint = joint.reshape(n_leaves, 2**bits, 2**shift)
                marginal = np.einsum("lhr->lh", joint)
                joint = np.einsum("lhr->lr", joint)
            slice_histogram[:, column : column + 2**bits] = marginal
    for total, increment in zip(histogram, slice_histogram, strict=True):
        counts = increment & (2**SLICE_COUNT_BITS - 1)
        residuals = (increment >> SLICE_COUNT_BITS) + counts * (ERROR_UNITS // 2)
        total += (residuals << COUNT_BITS) + counts


def _compress_histograms(
    job: tuple, blocks: Iterable[Block]
) -> Iterator[CompressedHistogram]:
    """Build a partition's histograms and compress them, since many bins are empty in each leaf."""
    tune_worker_memory()
    for packed in _build_histograms(iter(blocks), *job):
        yield packed.shape, pa.compress(packed, "lz4", asbytes=True)


def _merge_histograms(histograms: list[CompressedHistogram]) -> np.ndarray:
    """Merge compressed histograms into counts and residual sums, keeping them packed until a count could overflow."""
    shape = histograms[0][0]
    total = 0
    packed = np.zeros(shape, np.int64)
    count_bound = 0
    for _, payload in histograms:
        histogram = np.frombuffer(
            pa.decompress(payload, packed.nbytes, "lz4"), np.int64
        ).reshape(shape)
        max_count = (histogram.astype(np.uint32) & (2**COUNT_BITS - 1)).max().item()
        if count_bound + max_count >= 2**COUNT_BITS:
            total = total + _unpack_histogram(packed)
            packed = np.zeros_like(packed)
            count_bound = 0
        packed += histogram
        count_bound += max_count
    return total + _unpack_histogram(packed)


def _unpack_histogram(packed: np.ndarray) -> np.ndarray:
    return np.stack([packed & (2**COUNT_BITS - 1), packed >> COUNT_BITS])


def _compute_block_losses(
    block: Block, places: list[FeatureLayout], recent: list[Tree], trees: list[Tree]
) -> np.ndarray:
    """Sum a block's log loss by class and tree, using Python integers to avoid overflow."""
    label, codes, margins, _ = block
    predicate = _make_split_predicate(codes, places)
    loss_sums = np.zeros((2, len(trees)), object)
    margins = _accumulate_margins(margins, recent, predicate)
    for tree_index, tree in enumerate(trees):
        margins = _accumulate_margins(margins, [tree], predicate)
        losses = np.maximum(-margins if label else margins, 0) + np.log1p(
            np.exp(-np.abs(margins))
        )
        loss_sums[label, tree_index] = int((losses * LOSS_SCALE).astype(np.int64).sum())
    return loss_sums
