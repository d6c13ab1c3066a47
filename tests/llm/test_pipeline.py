"""End-to-end pipeline tests: each stage takes effect and clean documents pass through unchanged."""

import pytest

import corpus_pipeline
from riskframe.llm.sentence_pieces import decode
from riskframe.llm.shuffles import checkpoint_and_release_shuffles
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)

ITEM = generate_text(900, 30)
PASSAGE = generate_text(901, 55)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, folder, vocabulary):
    clean_texts = {doc_id: generate_text(doc_id) for doc_id in range(20)} | {
        20: f"{generate_text(20)}\n{PASSAGE}"
    }
    dirty_texts = {
        30: "too short",
        31: generate_text(31).upper(),
        32: generate_text(1),
        33: replace_words(generate_text(2), 1, 0),
        34: f"{PASSAGE}\t{generate_text(34)}",
        35: f"{generate_text(35)} {ITEM} {generate_text(36)}",
    }
    docs = documents(spark, list((clean_texts | dirty_texts).items()))
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        input_ids = set(collect_by_id(docs))
        docs = checkpoint_and_release_shuffles(stage(spark, docs, folder))
        removed_by_stage.append(input_ids - set(collect_by_id(docs)))
    assert removed_by_stage == [{30, 31}, {32, 33}, set(), {35}, set()]
    assert dict(decode(docs, vocabulary).collect()) == clean_texts | {
        34: f"\t{generate_text(34)}"
    }


def test_pipeline_handles_edge_case_rows(spark, folder):
    make_edge_case_documents(spark).write.parquet(f"{folder}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, folder).orderBy("doc_id")
    assert encoded_df.select("doc_id", "lossless").collect() == [
        (doc_id, True) for doc_id in (None, 5, 5, 9)
    ]


def test_empty_corpus_yields_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
