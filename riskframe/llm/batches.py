"""Apply Python functions to text columns inside Spark tasks, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
MEMO_ENTRIES = 2**18
MAX_CACHE_KEY_LENGTH = 64


class BoundedCache(dict):
    """Memoize a function as ``cache[key]``. Only short keys are stored, and the cache is cleared when full."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key: str | bytes) -> object:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self.function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary so that even invalid UTF-8 can reach Python. Nulls become empty bytes."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a column list such as ``"id bigint, text string"``."""
    return to_arrow_schema(StructType.fromDDL(columns))


def map_texts(
    df: DataFrame,
    func: Callable[[bytes], tuple],
    columns: str,
    keep: Sequence[str] = ("doc_id",),
    source: str = "text",
) -> DataFrame:
    """Apply ``func`` to each row's text and return the ``keep`` columns followed by the output ``columns``."""
    texts = df.select(*keep, to_utf8_bytes(source).alias("_text"))
    result_schema = arrow_schema(columns)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "_text"):
            results = zip(*map(func, batch["_text"].to_pylist()), strict=True)
            batch = batch.drop_columns("_text")
            for field, values in zip(result_schema, results, strict=True):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    return texts.mapInArrow(
        map_batches, StructType([*texts.schema[:-1], *StructType.fromDDL(columns)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``SLICE_BYTES`` of text in ``column``, plus one row."""
    for batch in filter(len, batches):
        slice_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // SLICE_BYTES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer column to about ``target_rows`` rows without splitting a group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_keys = pending[column].to_numpy()
        while (
            len(group_keys) > target_rows
            and group_keys[target_rows - 1] != group_keys[-1]
        ):
            end = np.searchsorted(group_keys, group_keys[target_rows - 1], side="right")
            yield pending.slice(0, end)
            pending = pending.slice(end)
            group_keys = group_keys[end:]
    if pending is not None and len(pending):
        yield pending
