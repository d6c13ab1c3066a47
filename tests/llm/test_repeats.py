"""Tests for passage deduplication: suffix arrays, and the full operator against a brute-force reference."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.errors import ConfigError
from riskframe.llm import repeats
from riskframe.llm.anchors import iter_anchored_runs
from riskframe.llm.queries import repeated_passages
from riskframe.llm.repeats import deduplicate_passages, remove_repeated_substrings
from riskframe.llm.suffix_order import longest_previous_factors, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    reference_substring_dedup,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)


def kept_bytes(docs, *options):
    deduplicated_df = remove_repeated_substrings(docs, *options).orderBy(
        "document.doc_id"
    )
    return [bytes(row.kept_bytes) for row in deduplicated_df.collect()]


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(1, 6), st.integers(1, 5))
def test_factors_are_longest_matches_with_earlier_rows(seed, n_rows, n_columns, depth):
    rng = np.random.default_rng(seed)
    grid = rng.choice(np.uint8([0, 1, 255]), (n_rows, n_columns + depth - 1))
    mask = rng.random((n_rows, n_columns)) < 0.7
    mask[0, 0] = True
    suffixes, lcp = sort_suffixes(grid, mask)

    def suffix_key(position):
        row, column = divmod(position, n_columns)
        return [column, *grid[row, column : column + depth]]

    def common_prefix_length(a, b):
        return max(len(os.path.commonprefix([suffix_key(a), suffix_key(b)])) - 1, 0)

    assert list(map(suffix_key, suffixes)) == sorted(
        map(suffix_key, np.flatnonzero(mask))
    )
    assert lcp.tolist() == [0, *map(common_prefix_length, suffixes, suffixes[1:])]
    for position, length, source in zip(
        suffixes, *longest_previous_factors(suffixes, lcp), strict=True
    ):
        assert length == max(
            (
                common_prefix_length(position, other)
                for other in suffixes
                if other < position
            ),
            default=0,
        )
        assert length == 0 or (
            source < position and common_prefix_length(position, source) == length
        )


@settings(deadline=None)
@given(st.text("ab", max_size=120), st.integers(1, 20))
def test_equal_substrings_share_a_bucket_and_unbucketed_runs_are_repeats(
    text, min_bytes
):
    data = text.encode()
    anchors_by_substring = defaultdict(set)
    starts = []
    for run in iter_anchored_runs(data, min_bytes, keep_first=True):
        for offset in range(run.n_starts):
            substring = data[run.start + offset :][:min_bytes]
            starts.append(run.start + offset)
            if run.bucket is None:
                assert data.find(substring) < run.start + offset
            else:
                anchors_by_substring[substring].add((run.bucket, run.lead - offset))
    assert sorted(starts) == list(range(len(data) - min_bytes + 1))
    assert all(len(anchors) == 1 for anchors in anchors_by_substring.values())


def test_periodic_text_yields_few_runs():
    assert len(list(iter_anchored_runs(b"again " * 50_000, 400, keep_first=False))) < 20


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_runs", [256, 4], ids=["one round", "crowded buckets"])
def test_substring_removal_matches_brute_force(
    spark, monkeypatch, bucket_runs, keep_first
):
    monkeypatch.setattr(repeats, "BUCKET_RUNS", bucket_runs)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 400)
    passage = generate_text(1, 20, "ru")
    line = generate_text(2)[:39]
    texts = [
        f"{generate_text(i, 9)}{passage[i % 7 :]}{generate_text(-i, 5)}{line}{i}"
        for i in range(10, 50)
    ]
    texts += [generate_text(3)] * 9 + [
        replace_words(generate_text(3), 6, seed) for seed in range(4)
    ]
    texts += [
        "ab" * 70,
        "x" + "ab" * 21,
        "a" * 41,
        "b" * 40,
        line,
        "",
        generate_text(4, 30) * 2,
    ]
    assert kept_bytes(
        documents(spark, texts), 40, keep_first
    ) == reference_substring_dedup(texts, 40, keep_first)


def test_matches_never_cross_document_boundaries(spark):
    full_text = generate_text(1)[:60]
    texts = [full_text[:30], full_text[30:], full_text]
    assert kept_bytes(documents(spark, texts).coalesce(1), 40) == [
        text.encode() for text in texts
    ]


def test_deduplication_yields_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(1)[:80]
    texts = [f"{passage}é", f"start {passage}è end", passage, None]
    docs = documents(spark, texts).selectExpr("*", "7L AS n_chars")
    assert [
        row[:] for row in deduplicate_passages(docs, 40).orderBy("doc_id").collect()
    ] == [
        (0, f"{passage}é", "en", 7),
        (1, "start  end", "en", 10),
        (3, None, "en", 7),
    ]


def test_edge_case_rows_keep_schema_and_duplicate_rows_keep_their_text(spark):
    docs = make_edge_case_documents(spark)
    result_df = deduplicate_passages(docs)
    assert result_df.dtypes == docs.dtypes
    expected = [(row[0], "x" if row[0] == 10 else row[1]) for row in EDGE_CASE_ROWS]
    assert sorted((row[:2] for row in result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
    with pytest.raises(ConfigError):
        remove_repeated_substrings(docs, 0)


def test_deduplication_prefers_non_null_id(spark):
    docs = documents(spark, [(None, generate_text(1)), (7, generate_text(1))])
    assert [row.doc_id for row in deduplicate_passages(docs).collect()] == [7]


def test_report_hashes_text_after_removing_all_occurrences(spark, tmp_path):
    passage = generate_text(1)[:400]
    texts = [f"<{passage}>", f"[{passage}]{passage}", passage[1:], None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    unhashed_rows = [
        (402, 400, 1, "<>"),
        (802, 800, 2, "[]"),
        (399, 0, 0, passage[1:]),
        (0, 0, 0, ""),
    ]
    expected = {
        i: (i, *row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for i, row in enumerate(unhashed_rows)
    }
    expected = {
        i: (*expected[i], text)
        for i, text in enumerate(["<>", "[]", passage[1:], None])
    }
    assert collect_by_id(repeated_passages(spark, str(tmp_path))) == expected
