"""Tests for the quality, toxicity and language models: holdout accuracy, label leakage and edge cases."""

import random
import zlib
from functools import partial

import numpy as np
import pandas as pd
import pytest

from riskframe.concurrency import run_in_parallel
from riskframe.llm import quality_classifier, queries
from riskframe.llm.language_id import fit_language_model, fit_svm
from riskframe.llm.quality_classifier import FtrlSettings, fit_quality_model
from riskframe.llm.toxicity import fit_toxicity_model, windows
from riskframe.llm.training_sample import (
    resolve_binary_labels,
    sample_labelled_docs,
    deduplicate_sample,
)
from tests.llm.support import (
    LANGUAGES,
    collect_by_id,
    documents,
    replace_words,
    make_labels_df,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)

# Label column -> (query, number of folds, holdout fold, prediction column).
LEARNERS = {
    "quality": (queries.quality_scores, 5, 0, "predicted"),
    "toxic": (queries.toxicity_scores, 3, 1, "predicted"),
    "lang": (queries.document_languages, 5, 0, "lang_pred"),
}
EDGE_CASE_LABELS = [
    (1, 0),
    (5, 1),
    (5, 0),
    (5, 1),
    (None, 1),
    (4, None),
    (9, 7),
    (77, 1),
]


def generate_toxic_text(seed):
    """Return synthetic text with three insults inserted at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for insult in rng.sample(
        ["blockhead", "nincompoop", "dunce", "buffoon", "numbskull"], 3
    ):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.mark.parametrize("column", LEARNERS)
def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, data_root, tmp_path, column
):
    query, n_folds, holdout_fold, prediction_col = LEARNERS[column]
    sample_dir = data_root / "sf0.01"
    tables = {
        name: pd.read_parquet(sample_dir / f"{name}.parquet")
        for name in ("documents", "labels")
    }
    for name, table in tables.items():
        table["expected_out"] = [
            zlib.crc32(b"%d" % doc_id) % n_folds == holdout_fold
            for doc_id in table["doc_id"]
        ]
        corrupted = table.copy()
        if column in table:
            corrupted.loc[table["expected_out"], column] = table[column].iloc[0]
        corrupted.to_parquet(tmp_path / f"{name}.parquet")
    runs = run_in_parallel(
        spark,
        [partial(query, spark, str(data_dir)) for data_dir in (sample_dir, tmp_path)],
    )
    result, corrupted_result = (df.orderBy("doc_id").toPandas() for df in runs)
    pd.testing.assert_frame_equal(result, corrupted_result)
    assert (
        len(result) == len(tables["documents"]) and result["score"].between(0, 1).all()
    )

    labelled = result.merge(tables["documents" if column == "lang" else "labels"])
    assert labelled["held_out"].equals(labelled["expected_out"])
    held_out = labelled[labelled["held_out"]]
    is_correct = held_out[prediction_col] == held_out[column]
    assert (
        is_correct.mean() >= 0.95
        and is_correct.groupby(held_out[column]).mean().min() >= 0.7
    )


def test_unregularized_ftrl_matches_adaptive_gradient_descent():
    ftrl = FtrlSettings(alpha=0.3, beta=1.0, l1=0.0, l2=0.0)
    rng = np.random.default_rng(0)
    z, n, weights, squared_grad_sums = np.zeros((4, 6))
    for label in rng.integers(0, 2, 50):
        indices = rng.choice(6, 3, replace=False)
        values = rng.normal(size=3)
        ftrl.update(z, n, indices, values, label)
        gradient = (1 / (1 + np.exp(-weights[indices] @ values)) - label) * values
        squared_grad_sums[indices] += gradient**2
        weights[indices] -= 0.3 / (1 + np.sqrt(squared_grad_sums[indices])) * gradient
    np.testing.assert_allclose(ftrl.weights(z, n), weights)
    assert not FtrlSettings(l1=np.abs(z).max()).weights(z, n).any()


def test_sharded_quality_training_is_accurate_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "SHARD_ENTRIES", 5000)
    repetitive_texts = [
        " ".join(word for word in generate_text(seed, 15).split() for _ in range(8))
        for seed in range(200)
    ]
    docs = documents(
        spark,
        [
            generate_text(seed) if seed % 4 else repetitive_texts[seed]
            for seed in range(200)
        ],
    )
    labels = make_labels_df(spark, [(seed, int(seed % 4 > 0)) for seed in range(150)])
    model = fit_quality_model(docs, labels)
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 > 0) for row in model.score(docs).collect()
    )
    repartitioned_model = fit_quality_model(docs.repartition(3), labels)
    np.testing.assert_allclose(repartitioned_model.weights, model.weights, atol=1e-6)


def test_flags_single_insult_at_end_of_long_text(spark):
    docs = documents(
        spark,
        [
            generate_text(seed) if seed % 5 else generate_toxic_text(seed)
            for seed in range(400)
        ],
    )
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [(seed, int(seed % 5 == 0)) for seed in range(300)])
    )
    assert all(
        (row.score >= 0.7) == (row.doc_id % 5 == 0)
        for row in model.score(docs).collect()
    )
    results = collect_by_id(
        model.score(
            documents(
                spark,
                [generate_text(500, 20_000), f"{generate_text(500, 20_000)} BUFFOON!!"],
            )
        )
    )
    assert (
        results[1].n_flagged == results[0].n_flagged + 1
        and results[1].score > results[0].score
    )


def test_heavily_duplicated_toxic_post_does_not_mask_other_toxicity(spark):
    texts = [
        generate_text(seed) if seed % 5 else generate_toxic_text(seed)
        for seed in range(400)
    ]
    near_duplicates = [
        replace_words(f"{generate_toxic_text(999)} {generate_text(998, 300)}", 2, seed)
        for seed in range(200)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)] + [
        (seed, 1) for seed in range(400, 600)
    ]
    model = fit_toxicity_model(
        documents(spark, texts + near_duplicates), make_labels_df(spark, labels)
    )
    scores = model.score(documents(spark, texts)).collect()
    assert {row.doc_id for row in scores if row.score >= 0.7} == set(range(0, 400, 5))


def test_sample_is_deduplicated_within_each_label(spark):
    duplicates = [
        (doc_id, 1, replace_words(generate_text(1, 300), doc_id % 3, doc_id))
        for doc_id in range(20)
    ]
    distinct_rows = [
        (20, 0, generate_text(1, 300)),
        (21, 1, f"{generate_text(1, 30)} {generate_text(2)}"),
        (22, 1, None),
        (23, 1, " "),
    ]
    sample_df = spark.createDataFrame(
        duplicates + distinct_rows, "doc_id bigint, label int, text string"
    )
    assert set(collect_by_id(deduplicate_sample(sample_df))) == {0, 20, 21, 22, 23}


def test_windows_slide_over_words():
    assert windows("Él, said: no".encode(), 2) == ["él said".encode(), b"said no"]
    assert (windows(b"one", 3), windows(b" ", 3)) == ([b"one"], [])


def test_language_model_classifies_family_then_language(spark):
    def make_corpus(seeds, n_words):
        rows = [
            (generate_text(seed, n_words, lang), lang)
            for seed in seeds
            for lang in LANGUAGES
        ]
        return documents(spark, [(i, *row) for i, row in enumerate(rows)])

    model = fit_language_model(make_corpus(range(30), 100), docs_per_language=20)
    assert model.families == [("en", "nl"), ("es", "pt"), ("ru",)]
    assert len(model.machines) == 3 + 2
    holdout_df = make_corpus(range(100, 140), 15)
    assert (
        holdout_df.join(model.predict(holdout_df), "doc_id")
        .where("lang != lang_pred")
        .count()
        <= 2
    )
    assert model.predict(documents(spark, ["12 + 3 = ½ Ⅳ"])).first()[1:] == ("und", 0.0)


def test_svm_maximizes_margin():
    examples = [
        (np.array([0, 1]), np.array(point))
        for point in ([0.8, 0.6], [-0.8, 0.6], [1.0, 0.0])
    ]
    assert fit_svm(examples, [1, -1, 1])[:2] == pytest.approx([1.25, 0], abs=1e-4)


def test_sample_has_bounded_size_and_unique_ids(spark):
    assert sorted(
        resolve_binary_labels(make_labels_df(spark, EDGE_CASE_LABELS)).collect()
    ) == [(1, 0), (5, 1), (77, 1)]
    docs = documents(spark, [(i % 500, "text") for i in range(1500)])
    labels = spark.range(500)
    assert (
        sample_labelled_docs(
            docs, labels.selectExpr("id AS doc_id", "1 AS label"), 40
        ).count()
        == 40
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scoring_handles_edge_case_rows_with_invalid_or_missing_labels(spark, fit):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    results = collect_edge_case_results(
        fit(docs, make_labels_df(spark, EDGE_CASE_LABELS)).score(docs)
    )
    assert all(0 <= row.score <= 1 for row in results.values())
    assert results[1].score == results[2].score == results[3].score
    untrained_model = fit(empty_df, make_labels_df(spark, []))
    assert len({row.score for row in untrained_model.score(docs).collect()}) == 1
    assert untrained_model.score(empty_df).isEmpty()


def test_language_model_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    results = collect_edge_case_results(fit_language_model(docs).predict(docs))
    assert [results[doc_id][1:] for doc_id in (1, 2, 3, 4, 9)] == [("und", 0.0)] * 3 + [
        ("en", 1.0)
    ] * 2
    untrained_model = fit_language_model(empty_df)
    assert {row.lang_pred for row in untrained_model.predict(docs).collect()} == {"und"}
    assert untrained_model.predict(empty_df).isEmpty()
