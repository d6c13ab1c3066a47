"""Tests for base quality metrics against a Python reference, and for the character and word distance filters."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskframe.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)
from tests.support import get_executed_plan


def base_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    counts = (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def jensen_shannon(counts, reference):
    p, q = (np.array(histogram) / sum(histogram) for histogram in (counts, reference))
    return np.sqrt(
        sum(x[x > 0] @ np.log2(2 * x[x > 0] / (p + q)[x > 0]) for x in (p, q)) / 2
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        "A",
        "#<",
        "\xa0",
        "\U0001f9fa",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments[: 3 + size % 9], k=size)) for size in range(150)
    ]
    unique_words = [f"w{i}" for i in range(45)]
    texts += [" ".join(unique_words[:size] + unique_words[:5]) for size in (44, 45)]
    results = collect_by_id(evaluate_quality(documents(spark, texts)))
    assert [results[i][1:7] for i in range(len(texts))] == list(
        map(base_measures, texts)
    )
    assert (results[150].base_failed, results[151].base_failed) == (True, False)


def test_distances_match_jensen_shannon_definition(spark):
    texts = [generate_text(seed, 150) for seed in range(12)] + [
        generate_text(20, 150).replace("er", "E7#")
    ]
    words_by_doc = [text.split() for text in texts]
    common_words = [
        word
        for word, _ in Counter(
            w for words in words_by_doc for w in words if w.isalpha()
        ).most_common(8)
    ]
    word_counts = np.array(
        [
            [*map(words.count, common_words), sum(w not in common_words for w in words)]
            for words in words_by_doc
        ]
    )
    char_classes = ("[a-z]", "E", "7", r"\.", "#")
    char_counts = np.array(
        [[len(re.findall(pattern, text)) for pattern in char_classes] for text in texts]
    )
    results = collect_by_id(
        evaluate_quality(documents(spark, texts), QualityRules(common_words=8))
    )
    # The last text is deliberately corrupted, so it is scored but excluded from the reference distribution.
    for i in range(len(texts)):
        expected = [
            jensen_shannon(counts[i], counts[:-1].sum(axis=0))
            for counts in (char_counts, word_counts)
        ]
        assert [results[i].char_distance, results[i].word_distance] == pytest.approx(
            expected
        )


def test_drops_low_quality_and_keeps_multilingual_text_without_python_udfs(
    spark, stored_plans
):
    languages = enumerate(["en", "es", "ru"] * 30)
    clean_rows = [
        (seed, generate_text(seed, 20 + 5 * seed, lang), lang)
        for seed, lang in languages
    ]
    # Synthetic, deliberately corrupted text.
    keywords = " ".join(word for word in generate_text(3, 300).split() if len(word) > 5)
    low_quality_texts = [
        generate_text(1).upper(),
        generate_text(2).replace(" ", "### "),
        keywords,
    ]
    insufficient_data_rows = [
        (100, generate_text(4, 15).upper()),
        (101, generate_text(5).upper(), "rare"),
    ]
    filtered_df = drop_low_quality(
        documents(
            spark,
            [*clean_rows, *enumerate(low_quality_texts, 90), *insufficient_data_rows],
        )
    )
    assert set(collect_by_id(filtered_df)) == {*range(90), 100, 101}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*stored_plans, get_executed_plan(filtered_df)]),
    )


def test_quality_rules_handle_edge_case_rows(spark, as_if_huge):
    docs = make_edge_case_documents(spark)
    results = collect_edge_case_results(evaluate_quality(docs))
    assert {results[doc_id][1:] for doc_id in (1, 2, 3)} == {
        (0, 0, 0, 0, 0, True, False, None, None)
    }
    assert (results[9].n_words, results[9].kept, results[10].word_chars) == (
        60_000,
        True,
        70_000,
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == {5: 3, None: 1, 9: 1}
    assert evaluate_quality(documents(spark, [])).isEmpty()


# Synthetic, deliberately corrupted text.
SPAM_CORPORA = {
    "copies in capitals": [generate_text(1, 400).upper()] * 20,
    "copies of a word list": [
        " ".join(random.Random(0).choices([*"bcdfghjklmnpqrstvwxz"], k=600))
    ]
    * 20,
    "one huge table of numbers": [" ".join(map(str, range(20_000)))],
}


@pytest.mark.parametrize("flood", SPAM_CORPORA)
def test_bulk_spam_does_not_skew_reference_distribution(spark, flood):
    clean_texts = [generate_text(seed, 150) for seed in range(100, 140)]
    assert set(
        collect_by_id(
            drop_low_quality(documents(spark, clean_texts + SPAM_CORPORA[flood]))
        )
    ) == set(range(40))
