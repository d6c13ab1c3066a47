"""Partition a text's suffixes so that matching ones share a bucket, without emitting a row per byte.

The *anchor* of a suffix is its minimizer (Roberts et al., 2004): the short substring with the smallest
hash in its first ``min_bytes`` bytes. Suffixes that match on those bytes have the same anchor at the same
offset (``lead``). Adjacent suffixes usually share an anchor and are grouped into a single *run*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

_POSITION_BITS = 24
_STARTS_PER_CHUNK = 2**16
_ODD_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(b"%d" % i) | 1 for i in range(256 + 32)], np.uint64
)
_BYTE_HASHES = _ODD_HASHES[:256]
_MULTIPLIERS = _ODD_HASHES[256:]

MAX_MIN_BYTES = 2**_POSITION_BITS - _STARTS_PER_CHUNK


class SuffixRun(NamedTuple):
    """A run of ``n_starts`` consecutive suffixes. A run with no ``bucket`` is a known duplicate."""

    start: int
    n_starts: int
    lead: int | None = None
    bucket: int | None = None
    text: bytes | None = None


def count_anchor_offsets(min_bytes: int) -> int:
    """Count the possible anchor offsets. Anchor length is ``min_bytes / 4`` rounded down to a power of two."""
    return min_bytes - 2 ** (max(min_bytes // 4, 1).bit_length() - 1) + 1


def iter_anchored_runs(
    text: bytes, min_bytes: int, keep_first: bool
) -> Iterator[SuffixRun]:
    """Yield the runs of consecutive suffixes that share an anchor.

    Periodic text, such as a single repeated word, produces a short run per period. Runs that repeat the
    previous period are merged and reported directly as duplicates, with the first period representing them.
    """
    prev_bucket = prev_anchor = repeat_run = None
    for start, n_starts, anchor, bucket in _iter_minimizers(text, min_bytes):
        source = start - (anchor - prev_anchor) if bucket == prev_bucket else start
        prev_bucket, prev_anchor = bucket, anchor
        if 0 <= source < start and text.startswith(
            text[start : start + n_starts + min_bytes - 1], source
        ):
            if (
                repeat_run
                and repeat_run.start + repeat_run.n_starts == start
                and repeat_run.start <= source
            ):
                repeat_run = SuffixRun(repeat_run.start, repeat_run.n_starts + n_starts)
                continue
            if repeat_run:
                yield repeat_run
            if not keep_first:
                yield SuffixRun(source, n_starts)
            repeat_run = SuffixRun(start, n_starts)
        else:
            yield SuffixRun(start, n_starts, anchor - start, bucket)
    if repeat_run:
        yield repeat_run


def split_run_by_anchor_offset(
    run: SuffixRun, min_bytes: int, offsets_per_bucket: int
) -> Iterator[SuffixRun]:
    """Split a run into finer buckets wherever its anchor offset crosses a multiple of ``offsets_per_bucket``.

    Each new bucket hashes all bytes shared by the suffixes in that offset range. Smaller ranges are more
    selective; with one offset per bucket, a bucket contains only matching suffixes.
    """
    pos = 0
    while pos < run.n_starts:
        offset = run.lead - pos
        min_offset = offset - offset % offsets_per_bucket
        max_offset = (
            min(min_offset + offsets_per_bucket, count_anchor_offsets(min_bytes)) - 1
        )
        n_starts = min(offset - min_offset + 1, run.n_starts - pos)
        shared_bytes = run.text[
            run.lead - min_offset : run.lead - max_offset + min_bytes
        ]
        bucket = xxhash.xxh3_64_intdigest(shared_bytes, min_offset) - 2**63
        yield SuffixRun(
            run.start + pos,
            n_starts,
            offset,
            bucket,
            run.text[pos : pos + n_starts + min_bytes - 1],
        )
        pos += n_starts


def _iter_minimizers(
    text: bytes, min_bytes: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the start position, suffix count, anchor position and anchor hash of each run."""
    n_offsets = count_anchor_offsets(min_bytes)
    for offset in range(0, len(text) - min_bytes + 1, _STARTS_PER_CHUNK):
        chunk = text[offset : offset + _STARTS_PER_CHUNK + min_bytes - 1]
        hashes = _BYTE_HASHES.take(np.frombuffer(chunk, np.uint8))
        for level in range((min_bytes - n_offsets).bit_length()):
            hashes = hashes[: -(2**level)] * _MULTIPLIERS[level] + hashes[2**level :]
        # Pack the position into the low bits so the sliding minimum identifies the leftmost smallest hash.
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_size = 1
        while step := min(window_size, n_offsets - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size += step
        bounds = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
        )
        starts = bounds[:-1]
        anchors = minima[starts].view(np.int64) & (2**_POSITION_BITS - 1)
        columns = (
            starts + offset,
            bounds[1:] - starts,
            anchors + offset,
            hashes[anchors].view(np.int64),
        )
        yield from zip(*(column.tolist() for column in columns), strict=True)
