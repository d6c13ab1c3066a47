"""Encode text as SentencePiece ids with reproducible sampling, and decode it losslessly."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import slice_batches, to_utf8_bytes
from riskframe.llm.piece_lattice import PieceSampler
from riskframe.llm.vocabulary import PieceVocabulary


def encode(
    docs: DataFrame, vocabulary: PieceVocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless`` (the text round-trips) for each row.

    The segmentation is sampled from all those the vocabulary allows: uniformly when ``alpha`` is 0, and
    increasingly favouring the most likely as it grows. Sampling depends only on ``seed``, id and text, so it is
    stable across partitioning and retries. Change the seed to resample for each epoch. Null ids share one seed.

    Text is not normalised. Out-of-vocabulary characters and a literal "▁" fall back to byte pieces. Null
    or empty text yields no ids.
    """
    sampler = PieceSampler(vocabulary, alpha)
    piece_texts = pa.array(vocabulary.texts, pa.binary())

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids = sampler.encode(
                batch["text"].to_pylist(), batch["seed"].to_numpy()
            )
            is_lossless = pc.equal(
                _decode_pieces(token_ids, piece_texts), batch["text"]
            )
            n_tokens = token_ids.value_lengths().cast(pa.int64())
            columns = {
                "token_ids": token_ids,
                "n_tokens": n_tokens,
                "lossless": is_lossless,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    doc_id = F.col("doc_id").cast("long")
    seeded_df = docs.select(
        doc_id,
        F.xxhash64(F.lit(seed), doc_id).alias("seed"),
        to_utf8_bytes("text").alias("text"),
    )
    return seeded_df.mapInArrow(
        encode_batches,
        "doc_id bigint, token_ids array<int>, n_tokens bigint, lossless boolean",
    )


def decode(encoded_df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null list decodes to null. Control ids, null ids and out-of-vocabulary ids are ignored.
    """
    piece_texts = pa.array(vocabulary.texts, pa.binary())

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode_pieces(token_ids, piece_texts)

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(piece_texts) - 1)
    )
    return encoded_df.select(
        "doc_id", decode_udf(valid_ids).cast("string").alias("text")
    )


def _decode_pieces(token_ids: pa.ListArray, piece_texts: pa.Array) -> pa.Array:
    """Concatenate the pieces and strip the leading space added during encoding."""
    pieces = pa.ListArray.from_arrays(
        token_ids.offsets, piece_texts.take(token_ids.values), mask=token_ids.is_null()
    )
    joined = pc.binary_join(pieces, pa.scalar(b""))
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, b""), joined
    )
