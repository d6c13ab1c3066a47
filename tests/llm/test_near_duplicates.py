"""Tests for near-duplicate detection against an all-pairs comparison, and for MinHash pruning bounds."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskframe.errors import ConfigError
from riskframe.llm import near_duplicates
from riskframe.llm.minhash import MinHasher, fewest_matches
from riskframe.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskframe.llm.shuffles import checkpoint_with_salt
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_words,
    brute_force_duplicate_clusters,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)


def make_mixed_corpus():
    """Build two similar clusters, truncated copies, a chain of edits, exact duplicates and non-duplicates."""
    edit_chain = [generate_text(2, 200)]
    similar_text = replace_words(generate_text(1), 4, 99)
    for seed in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 2, seed))
    cluster_texts = [
        replace_words(base, seed % 5, seed)
        for base in (generate_text(1), similar_text)
        for seed in range(45)
    ]
    cluster_texts += [
        " ".join(text.split()[: 121 - i]) for i, text in enumerate(cluster_texts[:30])
    ]
    return [
        *cluster_texts,
        *edit_chain,
        *[generate_text(3)] * 40,
        *(f"{generate_text(4)} {generate_text(seed, 25)}" for seed in range(10, 30)),
    ]


@pytest.mark.parametrize(
    "block_weight", [None, 4000], ids=["whole neighbourhoods", "many blocks"]
)
def test_groups_match_brute_force(spark, monkeypatch, stored_plans, block_weight):
    if block_weight:
        monkeypatch.setattr(near_duplicates, "PIVOT_BLOCK_WEIGHT", block_weight)
        monkeypatch.setattr(near_duplicates, "CIRCLE_BLOCK_WEIGHT", block_weight)
    texts = make_mixed_corpus()
    results = find_near_duplicate_groups(documents(spark, texts), 0.85).collect()
    assert {
        row.doc_id: row.component_id for row in results
    } == brute_force_duplicate_clusters(texts, "0.85")
    assert all(row.kept == (row.doc_id == row.component_id) for row in results)
    assert not [
        plan for plan in stored_plans if "Cartesian" in plan or "NestedLoop" in plan
    ]


def test_similar_members_share_a_block_pair_regardless_of_pivot(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CIRCLE_BLOCK_WEIGHT", 3000)
    rng, pivot = random.Random(0), set(range(12))
    extra_shingles = (rng.sample(range(12, 18), i % 5) for i in range(150))
    shingle_sets = [
        {*rng.sample(range(12), rng.randint(6, 12)), *extra} for extra in extra_shingles
    ]
    rows = [
        ((-1,), (i,), i % 3 == 0, len(shingles), list(shingles - pivot))
        for i, shingles in enumerate(shingle_sets)
    ]
    members_df = spark.createDataFrame(
        rows, ["pivot", "doc_key", "attached", "n_shingles", "beyond_pivot"]
    )
    block_pairs_by_doc = [set() for _ in shingle_sets]
    candidates_df = near_duplicates._assign_candidate_groups(
        checkpoint_with_salt(members_df), Fraction(3, 4)
    )
    for row in near_duplicates._assign_block_pairs(candidates_df).collect():
        block_pairs_by_doc[row.doc_key[0]].add(repr(row.meeting))
    pairs = [(a, b) for a, b in combinations(range(150), 2) if a % 3 or b % 3]
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 300 and all(
        block_pairs_by_doc[a] & block_pairs_by_doc[b] for a, b in similar_pairs
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(104)]
    overlapping_texts = [" ".join(words), " ".join(words[:89]), " ".join(words[-88:])]
    short_texts = ["A\tb É", "a B\x0bÉ", "a b é", "a b"]
    results = collect_by_id(
        find_near_duplicate_groups(
            documents(spark, overlapping_texts + short_texts), 0.85
        )
    )
    assert [results[i][1:3] for i in range(7)] == [
        (100, 0),
        (85, 0),
        (84, 2),
        (1, 3),
        (1, 3),
        (1, 5),
        (1, 6),
    ]


def test_grouping_handles_edge_case_rows(spark):
    results = collect_edge_case_results(
        find_near_duplicate_groups(make_edge_case_documents(spark))
    )
    assert all(results[doc_id][1:] == (0, doc_id, True) for doc_id in (1, 2, 3))
    assert results[4][1:] == (1, 4, True)
    assert results[None][2:] == (None, True)
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    duplicate_df = documents(spark, [(20, generate_text(6).upper())])
    docs = make_edge_case_documents(spark).unionByName(
        duplicate_df, allowMissingColumns=True
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == {
        row[:2]: 1 for row in EDGE_CASE_ROWS
    }


def test_pruning_bound_matches_posterior_tail():
    similarity = np.linspace(0, 1, 200_001)

    def tail_probability(n_matches):
        density = similarity**n_matches * (1 - similarity) ** (64 - n_matches)
        return density[similarity >= 0.85].sum() / density.sum()

    bound = fewest_matches(64, 0.85, 1e-4)
    assert tail_probability(bound - 1) < 1e-4 <= tail_probability(bound)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    hasher = MinHasher(0.8, 5, 1e-4)
    rng = np.random.default_rng(0)
    for _ in range(300):
        hashes = rng.integers(-(2**63), 2**63, 140)
        signatures = np.stack(
            [hasher.signature(hashes[start : start + 90]) for start in (0, 10, 40)]
        )
        assert (hasher.buckets(signatures[0]) == hasher.buckets(signatures[1])).any()
        assert hasher.survivors(signatures, 0, np.array([2, 1])).tolist() == [1]
    with pytest.raises(ConfigError):
        MinHasher(0.0, 5, 1e-6)
