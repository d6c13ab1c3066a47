"""Tests that a benchmark's many short training jobs have low overhead and produce exact results."""

import gc
import threading

import numpy as np
import pytest

from riskframe.models import binned
from riskframe.models.trees import Tree


def test_boosting_task_leaves_few_gc_tracked_objects_on_worker(spark):
    block = (
        1,
        np.zeros((1, 5), np.int16),
        np.zeros(5, np.float32),
        np.empty(0, np.uint64),
    )
    task_args = (binned._places([[0.5]]), [], [Tree()], 0, 1.0)
    compress_histograms = binned._compress_histograms

    def count_objects_after_task(_):
        long_lived_objects = [[] for _ in range(50_000)]
        list(compress_histograms(task_args, [block]))
        return len(gc.get_objects()), len(long_lived_objects)

    ((n_tracked, n_long_lived),) = (
        spark.sparkContext.parallelize([0], 1).map(count_objects_after_task).collect()
    )
    assert n_tracked < n_long_lived / 10


@pytest.mark.parametrize("n_rows", [2**17 - 1, 2**17, binned.BLOCK_ROWS])
@pytest.mark.parametrize("margin, error", [(-100, binned.ERROR_UNITS), (100, 0)])
def test_full_histogram_bin_sums_extreme_errors_exactly(n_rows, margin, error):
    block = (
        1,
        np.ones((1, n_rows), np.int16),
        np.full(n_rows, margin, np.float32),
        np.empty(0, np.uint64),
    )
    (packed_histogram,) = binned._build_histograms(
        iter([block]), binned._places([[0.5]]), [], [Tree()], 0, 1.0
    )
    assert binned._unpack_histogram(packed_histogram)[:, 1, 0].tolist() == [
        [0, n_rows],
        [0, n_rows * error],
    ]
