"""Tests for benchmark decontamination against a brute-force comparison of every window and item."""

import random
import re
from collections import Counter

import pytest
import xxhash

from riskframe.llm.decontamination import (
    MatchSettings,
    detect_contamination,
    drop_contaminated,
    join_within_hamming_radius,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_words,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)
from tests.support import get_executed_plan, force_large_input_paths

# Synthetic benchmark items; the first three share a boilerplate prefix.
COMMON_PREFIX = "which of the following statements is true about"
BENCHMARK_ITEMS = [
    f"{COMMON_PREFIX} {generate_text(100 + size, size)}" for size in (12, 50, 50 + 9)
] + [generate_text(200, 80), generate_text(201, 5)]


def items(spark, rows=None):
    rows = list(enumerate(BENCHMARK_ITEMS)) if rows is None else rows
    return spark.createDataFrame(rows, "item_id bigint, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.upper())
    hashes = []
    for start in range(len(words) - 4):
        hashes.append(42)
        for word in words[start : start + 5]:
            hashes[-1] = xxhash.xxh64_intdigest(word.encode(), hashes[-1])
    return hashes


def brute_force_best_matches(text, matching):
    """Scan all windows and return (item ID, word offset, similarity, distance) for each item's best match."""
    item_frequencies = Counter(
        shingle for item in BENCHMARK_ITEMS for shingle in set(shingles(item))
    )

    def compute_weighted_counts(hashes):
        weights = {
            shingle: (
                len(BENCHMARK_ITEMS) // item_frequencies.get(shingle, 1)
            ).bit_length()
            for shingle in hashes
        }
        return Counter(
            {shingle: n * weights[shingle] for shingle, n in Counter(hashes).items()}
        )

    def compute_simhash(weights):
        votes = (
            sum(weight for shingle, weight in weights.items() if shingle >> bit & 1)
            for bit in range(64)
        )
        return [2 * vote > weights.total() for vote in votes]

    doc_shingles, best_matches = shingles(text), []
    for item_id, item_shingles in enumerate(map(shingles, BENCHMARK_ITEMS)):
        matches = []
        for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
            a, b = compute_weighted_counts(
                doc_shingles[start : start + len(item_shingles)]
            ), compute_weighted_counts(item_shingles)
            if (similarity := (a & b).total() / (a | b).total()) >= matching.threshold:
                matches.append(
                    (
                        item_id,
                        start,
                        similarity,
                        sum(
                            x != y
                            for x, y in zip(compute_simhash(a), compute_simhash(b))
                        ),
                    )
                )
        within_radius = [match for match in matches if match[3] <= matching.radius]
        best_matches += (
            [max(within_radius, key=lambda match: match[2])] if within_radius else []
        )
    return best_matches


@pytest.mark.parametrize(
    "matching",
    [MatchSettings(), MatchSettings(threshold=0.6, radius=7)],
    ids=["broadcast", "shuffled"],
)
def test_detection_matches_brute_force(spark, monkeypatch, stored_plans, matching):
    if matching != MatchSettings():
        force_large_input_paths(monkeypatch)
    leaks = [
        replace_words(item, n_edits, n_edits)
        for item in BENCHMARK_ITEMS
        for n_edits in range(4)
    ]
    texts = [
        f"{generate_text(i, i % 4 * 9)} {leak} {generate_text(-i - 1, i % 3 * 9)}"
        for i, leak in enumerate(leaks)
    ]
    texts += [
        " ".join(BENCHMARK_ITEMS[3].split()[:72]),
        f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[0]}",
        f"{COMMON_PREFIX} {generate_text(50)}",
    ]
    result_df = detect_contamination(documents(spark, texts), items(spark), matching)
    results = collect_by_id(result_df)
    assert [results[i].matches for i in range(len(texts))] == [
        brute_force_best_matches(text, matching) for text in texts
    ]
    assert (results[21].item_ids, results[22].contaminated) == ([0, 1], False)
    assert any(
        match.similarity < 1 for row in results.values() for match in row.matches
    )
    plans = "".join([*stored_plans, get_executed_plan(result_df)])
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


def test_detection_ignores_case_punctuation_and_whitespace(spark):
    benchmark_df = items(
        spark,
        [(1, "Die Straße ist heute nass, oder etwa nicht?"), (2, "今天的天气非常好")],
    )
    texts = [
        "so: DIE STRASSE\nIST -- HEUTE  NASS ODER ETWA NICHT!",
        "他说今天的天气非常好啊",
        "Die Straße ist heute leer",
    ]
    assert [
        row.doc_id
        for row in drop_contaminated(documents(spark, texts), benchmark_df).collect()
    ] == [2]


@pytest.mark.parametrize("radius", [0, 5, 17])
def test_hamming_join_finds_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    evenly_spaced_bits = [64 * step // radius for step in range(radius)]
    bit_flips = [
        *(rng.sample(range(64), radius + extra) for extra in (0, 1) * 90),
        *[evenly_spaced_bits] * 20,
    ]
    probes = {
        rng.choice(fingerprints) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    windows_df = spark.createDataFrame(
        [(9, value - 2**63) for value in probes], "size int, fingerprint bigint"
    )
    index_df = spark.createDataFrame(
        [(9, value - 2**63) for value in fingerprints], ["size", "item_fingerprint"]
    )
    actual = (
        join_within_hamming_radius(windows_df, index_df, radius)
        .select("fingerprint", "item_fingerprint")
        .collect()
    )
    expected = [
        (a - 2**63, b - 2**63)
        for a in probes
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(expected)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    long_doc_suffix = " ".join(generate_text(9, 60_000).split()[-30:])
    edge_case_items = [
        (8, generate_text(7)),
        (3, generate_text(7)),
        (3, generate_text(7)),
        (None, long_doc_suffix),
        (4, None),
        (5, "two words"),
    ]
    results = detect_contamination(
        make_edge_case_documents(spark), items(spark, edge_case_items)
    ).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert {row.doc_id: row.item_ids for row in results if row.contaminated} == {
        None: [3],
        9: [None],
    }


def test_empty_benchmark_or_corpus_yields_no_matches(spark):
    docs = make_edge_case_documents(spark)
    clean_df = drop_contaminated(docs, items(spark, []))
    assert clean_df.dtypes == docs.dtypes
    collect_edge_case_results(clean_df)
    assert detect_contamination(documents(spark, []), items(spark)).isEmpty()
