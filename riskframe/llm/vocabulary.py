"""Load the vocabulary of a pretrained tokenizer. A leading space in a piece marks the start of a word."""

import math
import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from riskframe.errors import ConfigError

DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceVocabulary:
    """The text of each piece id, the log probability of each normal piece, and the 256 byte-fallback ids."""

    texts: list[bytes]
    log_probabilities: dict[int, float]
    byte_ids: list[int]


def default_model_path() -> str:
    """Return the path of the default SentencePiece model under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def read_sentencepiece(path: str | None = None) -> PieceVocabulary:
    """Read the vocabulary of a SentencePiece model. Control pieces have empty text.

    Unigram scores are already log probabilities. BPE scores are integer merge ranks, so BPE probabilities
    are estimated from each piece's position in the vocabulary using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path or default_model_path())
    texts, scores, byte_ids = [], {}, {}
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            texts.append(bytes.fromhex(piece[3:5]))
            byte_ids[texts[-1]] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            scores[piece_id] = model.get_score(piece_id)
    if all(score.is_integer() for score in scores.values()):
        normalizer = sum(1 / (piece_id + 1) for piece_id in scores)
        scores = {
            piece_id: -math.log((piece_id + 1) * normalizer) for piece_id in scores
        }
    return PieceVocabulary(texts, scores, [byte_ids[byte] for byte in sorted(byte_ids)])


def read_word_pieces(path: str | None = None) -> list[str]:
    """Read pieces from a SentencePiece model or a WordPiece ``.txt`` file, where ``##`` marks continuations."""
    if path and path.endswith(".txt"):
        lines = Path(path).read_text(encoding="utf-8").split()
        return [
            line[2:] if line.startswith("##") and line[2:] else f" {line}"
            for line in lines
        ]
    vocabulary = read_sentencepiece(path)
    return [
        vocabulary.texts[piece_id].decode() for piece_id in vocabulary.log_probabilities
    ]
