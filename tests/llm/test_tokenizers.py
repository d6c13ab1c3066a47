"""Tests for greedy token counts against backtracking, and subword sampling against lattice enumeration."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from riskframe.errors import ConfigError
from riskframe.llm import piece_lattice
from riskframe.llm.piece_lattice import PieceSampler
from riskframe.llm.sentence_pieces import decode, encode
from riskframe.llm.token_counts import LongestMatchAutomaton, count_tokens
from riskframe.llm.vocabulary import (
    PieceVocabulary,
    default_model_path,
    read_word_pieces,
)
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)


@pytest.fixture(scope="module")
def sampler(vocabulary):
    return PieceSampler(vocabulary, alpha=0.5)


@pytest.fixture(scope="module")
def published_decoder():
    return SentencePieceProcessor(model_file=default_model_path())


def count_greedy_tokens(word, pieces):
    remaining, count = " " + word, 0
    while remaining:
        match_length = max(
            (len(piece) for piece in pieces if remaining.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.from_regex(" ?[abc]{0,4}", fullmatch=True), max_size=25),
    st.text("abc", min_size=1, max_size=12),
)
def test_automaton_matches_backtracking(pieces, word):
    for piece_set in (pieces, pieces | set(" abc")):
        assert LongestMatchAutomaton(piece_set).count(word) == count_greedy_tokens(
            word, piece_set
        )


def test_token_counts_match_hugging_face_wordpiece(spark, tmp_path):
    common_pieces = {piece.strip() for piece in read_word_pieces()[:3000]}
    stems = sorted(filter(str.isalpha, common_pieces | set("aeiostn")))
    lines = ["[UNK]", *stems, *(f"##{stem}" for stem in stems)]
    (tmp_path / "vocab.txt").write_text("\n".join(lines), encoding="utf-8")
    reference_tokenizer = WordPiece(
        {line: token_id for token_id, line in enumerate(lines)}, unk_token="[UNK]"
    )
    texts = [generate_text(1, 200, lang) for lang in LANGUAGES]
    results = collect_by_id(
        count_tokens(
            documents(spark, texts), read_word_pieces(str(tmp_path / "vocab.txt"))
        )
    )
    for i, text in enumerate(texts):
        ids = [
            token.id
            for word in text.split()
            for token in reference_tokenizer.tokenize(word)
        ]
        assert results[i][1:] == (200, len(ids), ids.count(0))
    assert 0 < results[0].n_unknown < 200


def test_token_counts_handle_edge_case_rows(spark):
    results = collect_edge_case_results(
        count_tokens(make_edge_case_documents(spark), [" x", "xxx", " two"])
    )
    assert [results[doc_id][1:] for doc_id in (1, 2, 3, 4, 10)] == [(0, 0, 0)] * 3 + [
        (2, 2, 1),
        (1, 23_334, 0),
    ]
    assert count_tokens(documents(spark, []), []).isEmpty()


@pytest.mark.parametrize("alpha", [0.0, 0.7])
def test_sampled_segmentations_match_exact_probabilities(alpha):
    scores = {
        " ": -2.0,
        "a": -1.0,
        "b": -1.5,
        " a": -2.2,
        "ab": -2.0,
        "ba": -3.0,
        "aba": -2.5,
    }
    piece_bytes = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in scores
    ]
    small_vocabulary = PieceVocabulary(
        piece_bytes, dict(enumerate(scores.values(), 256)), list(range(256))
    )

    def enumerate_segmentations(text):
        prefixes = (piece for piece in scores if text.startswith(piece))
        paths = [
            (piece, *rest)
            for piece in prefixes
            for rest in enumerate_segmentations(text[len(piece) :])
        ]
        return paths if text else [()]

    weights = {
        path: math.exp(alpha * sum(map(scores.get, path)))
        for path in enumerate_segmentations(" abab a")
    }
    seeds = np.random.default_rng(0).integers(0, 2**62, 40_000)
    samples = PieceSampler(small_vocabulary, alpha).encode([b"abab a"] * 40_000, seeds)
    observed_counts = Counter(
        tuple(piece_bytes[token_id].decode() for token_id in ids)
        for ids in samples.to_pylist()
    )
    expected = {
        path: weight / sum(weights.values()) for path, weight in weights.items()
    }
    assert {path: n / 40_000 for path, n in observed_counts.items()} == pytest.approx(
        expected, abs=0.006
    )


@settings(deadline=None)
@given(
    st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t▁the<s>")))
)
def test_sentencepiece_decoder_restores_any_text(sampler, published_decoder, text):
    (ids,) = sampler.encode([text.encode()], np.array([7])).to_pylist()
    assert published_decoder.decode(ids) == text


def test_sampling_is_independent_of_batching_and_block_size(sampler, monkeypatch):
    texts = [
        generate_text(seed, 200, lang).encode() for seed, lang in enumerate(LANGUAGES)
    ]
    seeds = np.arange(len(texts)) * 10**9
    batched_ids = sampler.encode(texts, seeds).to_pylist()
    monkeypatch.setattr(piece_lattice, "_BLOCK_BYTES", 100)
    assert batched_ids == [
        sampler.encode([text], seeds[[i]])[0].as_py() for i, text in enumerate(texts)
    ]


def test_sampling_is_determined_by_row_key_and_seed(spark, vocabulary):
    docs = documents(spark, [generate_text(1)] * 6)
    baseline = collect_by_id(encode(docs, vocabulary))
    assert len({tuple(row.token_ids) for row in baseline.values()}) == 6
    assert (
        collect_by_id(encode(docs.orderBy(-docs.doc_id).coalesce(1), vocabulary))
        == baseline
    )
    assert collect_by_id(encode(docs, vocabulary, seed=1))[0] != baseline[0]


def test_edge_case_rows_round_trip(spark, vocabulary):
    encoded_df = encode(make_edge_case_documents(spark), vocabulary)
    results = collect_edge_case_results(encoded_df)
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) for row in results.values()
    )
    assert results[1].token_ids == results[2].token_ids == []
    decoded = Counter(map(tuple, decode(encoded_df, vocabulary).collect()))
    assert decoded == Counter((row[0], row[1] or "") for row in EDGE_CASE_ROWS)
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_decoding_skips_special_and_invalid_token_ids(spark, vocabulary):
    token_id = vocabulary.texts.index(b" the")
    rows = [(0, None), (1, [1, token_id, None, -1, 10**6, token_id, 2])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert dict(decode(encoded_df, vocabulary).collect()) == {0: None, 1: "the the"}
    with pytest.raises(ConfigError, match="byte fallback"):
        PieceSampler(PieceVocabulary([b"a"], {0: 0.0}, []), 1.0)
