"""Reduce per-task overhead in reused Python workers that run thousands of short tasks."""

import gc

import numpy as np
from pyspark import TaskContext

MAX_GC_OBJECTS = 20_000
REUSED_BYTES = 30 * 2**20


def tune_worker_memory() -> None:
    """Reduce garbage collection and allocation overhead. Call at the start of a repeated training task.

    Spark runs garbage collection in the worker after every task, which traverses all objects of the
    imported libraries unless they are frozen. The C allocator also returns large arrays to the OS,
    causing page faults in the next task, until freeing an even larger one raises its mmap threshold.

    This does not affect results and is a no-op outside a task.
    """
    if TaskContext.get() and len(gc.get_objects()) > MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()
        np.empty(REUSED_BYTES, np.uint8)
