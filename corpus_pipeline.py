"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is
written as Parquet to the shared checkpoint directory, so executor loss never recomputes an earlier stage.
All stages except the last preserve the input columns and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import sentence_pieces
from riskframe.llm.corpus import read_corpus_table
from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.quality_rules import drop_low_quality
from riskframe.llm.repeats import deduplicate_passages
from riskframe.llm.shuffles import checkpoint_and_release_shuffles
from riskframe.llm.vocabulary import read_sentencepiece
from riskframe.session import build_session
from riskframe.sources.scratch import IntermediateTableTracker

# About 50 words at 5 bytes per word.
MIN_DUPLICATE_BYTES = 250


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical for its language."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Rows with blank text or a null id are kept."""
    return drop_near_duplicates(docs, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence. Drop documents left empty, but keep null texts."""
    return deduplicate_passages(docs, MIN_DUPLICATE_BYTES)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece sampling and verify the round trip. Null text yields no ids."""
    return sentence_pieces.encode(docs, read_sentencepiece())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the encoded corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with IntermediateTableTracker(spark) as intermediate_tables:
            result = stage(spark, docs, sf_dir)
        docs = checkpoint_and_release_shuffles(result)
        intermediate_tables.free()
    return docs


def main() -> None:
    """Encode a corpus from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
