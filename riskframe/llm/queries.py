"""Queries that run each operator with its production settings, given a Spark session and a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import sentence_pieces
from riskframe.llm.corpus import fold, read_corpus_table
from riskframe.llm.decontamination import detect_contamination
from riskframe.llm.language_id import fit_language_model
from riskframe.llm.main_text import extract_main_text
from riskframe.llm.near_duplicates import find_near_duplicate_groups
from riskframe.llm.quality_classifier import fit_quality_model
from riskframe.llm.quality_rules import evaluate_quality
from riskframe.llm.repeats import remove_repeated_substrings
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.toxicity import fit_toxicity_model
from riskframe.llm.vocabulary import read_sentencepiece, read_word_pieces


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the matched items and their positions."""
    docs = read_corpus_table(spark, folder, "documents")
    return detect_contamination(docs, read_corpus_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's remaining text after removing all occurrences of repeated 400-byte substrings."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs, min_bytes=400, keep_first=False).selectExpr(
        "document.doc_id",
        "bigint(coalesce(octet_length(document.text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "kept_text AS text",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out the labels of one of five folds."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = fold(5) == 0
    model = fit_quality_model(
        docs, _read_labels(spark, folder, "quality").filter(~held_out)
    )
    prediction = F.expr("int(score >= 0.3D) AS predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", prediction
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out the labels of one of three folds."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = fold(3) == 1
    model = fit_toxicity_model(
        docs, _read_labels(spark, folder, "toxic").filter(~held_out)
    )
    prediction = F.expr("int(score >= 0.7D) AS predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", prediction
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, at 0.85 similarity on five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), threshold=0.85
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy WordPiece tokenization."""
    return count_tokens(
        read_corpus_table(spark, folder, "documents"), read_word_pieces(tokenizer)
    )


def sampled_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Sample a SentencePiece encoding of each document and check that it round-trips."""
    docs = read_corpus_table(spark, folder, "documents")
    return sentence_pieces.encode(docs, read_sentencepiece(tokenizer))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = fold(5) == 0
    predictions_df = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, distances from its language's reference, and keep flag."""
    return evaluate_quality(read_corpus_table(spark, folder, "documents"))


def _read_labels(spark: SparkSession, folder: str, label_column: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )
