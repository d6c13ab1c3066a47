"""Exact substring deduplication using longest-previous-factor (LPF) arrays over a bucketed suffix array.

1. A scan assigns each suffix to a bucket by its anchor (see ``anchors``). A suffix in a singleton bucket
   has no duplicate, so text is fetched only for the remaining suffixes.
2. Tasks sort the suffixes of entire buckets bytewise. A suffix whose longest previous factor is at least
   ``min_bytes`` duplicates an earlier occurrence.
3. An oversized bucket is sorted in parts. The first occurrences from each part move to another round with
   finer-grained buckets, until every bucket fits. Each task holds only a bounded block at a time.

Hashes are used only for partitioning. Every match is found by comparing bytes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.errors import ConfigError
from riskframe.llm.anchors import (
    MAX_MIN_BYTES,
    SuffixRun,
    iter_anchored_runs,
    count_anchor_offsets,
    split_run_by_anchor_offset,
)
from riskframe.llm.batches import slice_batches, to_utf8_bytes, rebatch_by_group
from riskframe.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    join_on_doc_key,
    select_keyed_rows,
)
from riskframe.llm.shuffles import (
    checkpoint_and_release_shuffles,
    checkpoint_with_salt,
    with_group_aggregates,
)
from riskframe.llm.suffix_order import longest_previous_factors, sort_suffixes

BUCKET_RUNS = 256
BLOCK_BYTES = 2**20
BUCKET_SPLIT_FACTOR = 8

_RUN_SCHEMA = f"doc_key {DOC_KEY_TYPE}, start int, n_starts int, lead int, bucket bigint, text binary"
_RUN_ARROW_TYPES = pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove all bytes covered by a substring of ``min_bytes`` bytes that also starts at an earlier position.

    Positions are ordered by document id, then by offset. If ``keep_first`` is false, the first occurrence
    is removed too. Substrings are matched against the original input and never cross document boundaries.

    Output columns are ``document`` (the input row as a struct), ``removed_spans`` (maximal byte ranges, end
    exclusive), ``kept_bytes``, and ``kept_text``, which also drops characters split by a span boundary.

    Null text yields empty ``kept_bytes`` and a null ``kept_text``. Rows with the same id and text are treated
    as one document and get the same result. Other rows that share an id are ordered by text hash, and
    null ids sort last.
    """
    spans_df = checkpoint_and_release_shuffles(
        find_repeated_spans(docs, min_bytes, keep_first)
    )
    return join_on_doc_key(select_keyed_rows(docs), spans_df, "left").select(
        "document",
        F.coalesce("spans", F.array()).alias("removed_spans"),
        F.coalesce(
            _remove_spans(whole_characters=False), to_utf8_bytes("document.text")
        ).alias("kept_bytes"),
        F.coalesce(
            _remove_spans(whole_characters=True).cast("string"), "document.text"
        ).alias("kept_text"),
    )


def deduplicate_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Apply ``remove_repeated_substrings`` to each row's text and drop rows that become blank.

    If present, ``n_chars`` is recomputed where the text changed. All other columns are unchanged.
    """
    is_modified = F.size("removed_spans") > 0
    updated_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    deduplicated_df = remove_repeated_substrings(docs, min_bytes).select(
        F.when(is_modified, updated_doc).otherwise(F.col("document")).alias("document"),
        (is_modified & ~F.col("kept_text").rlike(r"\S")).alias("is_emptied"),
    )
    # Drop rows by giving inline nothing to expand; a filter would be pushed down and run span removal twice.
    return deduplicated_df.select(
        F.inline(F.when(~F.col("is_emptied"), F.array("document")))
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, keep_first: bool = True
) -> DataFrame:
    """Return ``doc_key`` and sorted ``spans`` for each document that ``remove_repeated_substrings`` modifies."""
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ConfigError(f"min_bytes must lie between 1 and {MAX_MIN_BYTES}")
    texts_df = docs.select(
        doc_key(docs).alias("doc_key"), to_utf8_bytes("text").alias("text")
    )
    round_dfs = [
        checkpoint_with_salt(_extract_anchored_runs(texts_df, min_bytes, keep_first))
    ]
    candidates_df = _with_text(
        _filter_shared_buckets(round_dfs[0]), texts_df, min_bytes
    )
    n_anchor_offsets = count_anchor_offsets(min_bytes)
    while True:
        round_dfs.append(
            checkpoint_with_salt(
                _run_sort_round(candidates_df, min_bytes, n_anchor_offsets, keep_first)
            )
        )
        if round_dfs[-1].filter("bucket IS NOT NULL").isEmpty():
            break
        candidates_df = _filter_shared_buckets(round_dfs[-1])
        n_anchor_offsets = math.ceil(n_anchor_offsets / BUCKET_SPLIT_FACTOR)
    repeats_df = reduce(DataFrame.unionByName, round_dfs).filter("bucket IS NULL")
    return _merge_byte_ranges(
        repeats_df.selectExpr(
            "doc_key", "start", f"start + n_starts + {min_bytes - 1} AS end"
        )
    )


def _extract_anchored_runs(
    texts_df: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            indexed_texts = enumerate(batch["text"].to_pylist())
            runs = [
                (row, run)
                for row, text in indexed_texts
                for run in iter_anchored_runs(text, min_bytes, keep_first)
            ]
            yield _build_run_batch(batch, runs)

    return texts_df.mapInArrow(extract_runs, _RUN_SCHEMA)


def _filter_shared_buckets(runs: DataFrame) -> DataFrame:
    """Keep runs in buckets with multiple runs, adding the number of ``parts`` to sort each bucket in."""
    pending_df = runs.filter("bucket IS NOT NULL")
    parts_expr = f"if(count(*) > 1, ceil(count(*) / {BUCKET_RUNS}), 0)"
    return with_group_aggregates(
        pending_df, "bucket", having="parts > 0", parts=parts_expr
    )


def _with_text(runs: DataFrame, texts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Attach each run's text slice, reading each document once for all of its runs."""
    run_struct = F.struct("start", "n_starts", "lead", "bucket", "parts")
    runs_by_doc_df = runs.groupBy("doc_key").agg(
        F.collect_set(run_struct).alias("runs")
    )

    def attach_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts, parent_indices = (
                batch["text"].to_pylist(),
                pc.list_parent_indices(batch["runs"]).to_pylist(),
            )
            *columns, parts = batch["runs"].flatten().flatten()
            run_metadata = zip(
                parent_indices, *(column.to_pylist() for column in columns), strict=True
            )
            runs_with_text = [
                (
                    row,
                    SuffixRun(
                        start,
                        n_starts,
                        *anchor_fields,
                        texts[row][start : start + n_starts + min_bytes - 1],
                    ),
                )
                for row, start, n_starts, *anchor_fields in run_metadata
            ]
            yield _build_run_batch(batch, runs_with_text).append_column("parts", parts)

    joined_df = texts_df.dropDuplicates(["doc_key"]).join(runs_by_doc_df, "doc_key")
    return joined_df.mapInArrow(attach_text, f"{_RUN_SCHEMA}, parts bigint")


def _run_sort_round(
    runs: DataFrame, min_bytes: int, n_anchor_offsets: int, keep_first: bool
) -> DataFrame:
    """Return the repeats found in each part of a bucket, plus the unresolved runs for the next round."""
    runs_per_block = max(BLOCK_BYTES // min_bytes, 1)

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_group(batches, "part", runs_per_block):
            block = _sort_by_corpus_order(block)
            yield _build_run_batch(
                block,
                list(
                    _find_block_repeats(block, min_bytes, n_anchor_offsets, keep_first)
                ),
            )

    keyed_df = runs.withColumn(
        "part", F.expr("xxhash64(bucket, pmod(xxhash64(doc_key, start), parts))")
    )
    return (
        keyed_df.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(find_repeats, _RUN_SCHEMA)
    )


def _sort_by_corpus_order(block: pa.RecordBatch) -> pa.RecordBatch:
    sort_keys = pa.table(
        [*block["doc_key"].flatten(), block["start"]], ["doc_id", "text_hash", "start"]
    )
    return block.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _find_block_repeats(
    block: pa.RecordBatch, min_bytes: int, n_anchor_offsets: int, keep_first: bool
) -> Iterator[tuple[int, SuffixRun]]:
    """The repeats of a block, then the first copies from its crowded buckets, each with its row."""
    runs = list(
        map(SuffixRun, *(block[name].to_pylist() for name in SuffixRun._fields))
    )
    grid, start_mask = _align_runs(runs, min_bytes, n_anchor_offsets)
    suffixes, lcp = sort_suffixes(grid, start_mask)
    match_lengths, match_positions = longest_previous_factors(suffixes, lcp)

    repeat_mask = np.zeros_like(start_mask)
    repeat_mask.ravel()[suffixes[match_lengths >= min_bytes]] = True
    unresolved_mask = (
        start_mask & ~repeat_mask & (block["parts"].to_numpy() > 1)[:, None]
    )
    if not keep_first:
        repeat_mask.ravel()[match_positions[match_lengths >= min_bytes]] = True

    for row, offset, n_starts in _iter_marked_spans(repeat_mask, start_mask):
        yield row, SuffixRun(runs[row].start + offset, n_starts)
    for row, offset, n_starts in _iter_marked_spans(unresolved_mask, start_mask):
        run = runs[row]
        unresolved_run = SuffixRun(
            run.start + offset, n_starts, run.lead - offset, text=run.text[offset:]
        )
        yield from (
            (row, subrun)
            for subrun in split_run_by_anchor_offset(
                unresolved_run,
                min_bytes,
                math.ceil(n_anchor_offsets / BUCKET_SPLIT_FACTOR),
            )
        )


def _align_runs(
    runs: list[SuffixRun], min_bytes: int, n_anchor_offsets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs' texts as a byte grid aligned by anchor offset, and a mask of suffix start positions."""
    left_pads = [n_anchor_offsets - 1 - run.lead % n_anchor_offsets for run in runs]
    width = n_anchor_offsets + min_bytes - 1
    padded_rows = (
        (bytes(left_pad) + run.text).ljust(width)
        for left_pad, run in zip(left_pads, runs, strict=True)
    )
    grid = np.frombuffer(b"".join(padded_rows), np.uint8).reshape(len(runs), width)
    offsets = (
        np.arange(n_anchor_offsets, dtype=np.int32)
        - np.array(left_pads, np.int32)[:, None]
    )
    return grid, (offsets >= 0) & (
        offsets < np.array([run.n_starts for run in runs], np.int32)[:, None]
    )


def _iter_marked_spans(
    mask: np.ndarray, start_mask: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the row, offset from the row's first suffix start, and length of each contiguous span in ``mask``."""
    rows, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    rows = rows[::2]
    starts = edges[::2]
    ends = edges[1::2]
    offsets = starts - start_mask.argmax(axis=1)[rows]
    return zip(rows.tolist(), offsets.tolist(), (ends - starts).tolist(), strict=True)


def _build_run_batch(
    source: pa.RecordBatch, runs: list[tuple[int, SuffixRun]]
) -> pa.RecordBatch:
    """Build a ``_RUN_SCHEMA`` batch from runs paired with their row indices in ``source``."""
    doc_keys = source["doc_key"].take(pa.array([row for row, _ in runs], pa.int32()))
    columns = [
        pa.array([run[field_index] for _, run in runs], arrow_type)
        for field_index, arrow_type in enumerate(_RUN_ARROW_TYPES)
    ]
    return pa.record_batch([doc_keys, *columns], ["doc_key", *SuffixRun._fields])


def _merge_byte_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent byte ranges within each document."""
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.distinct()
        .withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(whole_characters: bool) -> Column:
    """Return the bytes outside ``spans``. Documents without spans yield null to avoid sending text to Python."""

    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        segments = (
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        if whole_characters:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist(), strict=True)
        return pa.array(
            (
                doc_spans and remove_from_text(text.as_py(), doc_spans)
                for text, doc_spans in rows
            ),
            pa.binary(),
        )

    return remove_spans_udf(
        F.when(F.col("spans").isNotNull(), to_utf8_bytes("document.text")), "spans"
    )
