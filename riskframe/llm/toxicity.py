"""Score toxicity by how much better a text's windows compress with a toxic than an ordinary dictionary.

Most of a toxic document is ordinary text, and dictionaries trained on whole documents differ by little but
noise. So the toxic Zstandard dictionary is trained on the windows that toxic documents hold far more often
than others, and the ordinary one on the commonest windows of the rest. Each fold of the documents is
measured with a trial pair of dictionaries that has not seen it. That sets the two length thresholds that
flag a window and the curve that turns flags into a probability. The final pair is trained on all folds.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.concurrency import run_in_parallel
from riskframe.llm.batches import BoundedCache, map_texts
from riskframe.llm.shuffles import checkpoint_and_release_shuffles
from riskframe.llm.training_sample import (
    resolve_binary_labels,
    draw,
    sample_labelled_docs,
    deduplicate_sample,
)

DICTIONARY_BYTES = 2**16
CALIBRATION_FOLDS = 4
# Training text per dictionary: so many windows of so many bytes, each repeated once per document.
TRAINING_WINDOWS = 20_000
TRAINING_WINDOW_BYTES = 256
TRAINING_REPEATS = 8
# A telling window is this many times likelier in toxic documents, with this log-likelihood ratio or more.
# Tens of thousands of windows are tried, so weaker evidence lets dozens of them in by chance.
MIN_LIFT = 16
MIN_EVIDENCE = 8.0

# A deep search in large tables, so that a length tells what the dictionary holds and not what was overlooked.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "hash_log": 18,
    "chain_log": 18,
    "search_log": 6,
    "min_match": 5,
}
# Zstandard seeks no match that starts in the last sixteen bytes of its input.
_PADDING_SUFFIX = bytes(range(16))

# The calibration curve starts from these coefficients; see ``_evidence``.
_PRIOR_COEFFICIENTS = np.array([-3.0, 2.0, 2.0])
_PRIOR_STRENGTH = 0.25
_BLANK_ASCII_SYMBOLS = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


class Thresholds(NamedTuple):
    """A flagged window takes ``max_toxic_bytes`` at most, and ``min_saving`` more as ordinary text."""

    max_toxic_bytes: int
    min_saving: int


class DictionaryCodec:
    """Measures compressed lengths under one dictionary. It travels to tasks as the dictionary alone.

    Only the dictionary's content is used: its entropy tables would make partial matches look like whole ones.
    """

    def __init__(self, dictionary: bytes):
        self.dictionary = dictionary
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, write_content_size=0, **_ZSTD_SEARCH_PARAMS
        )
        content = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        content.precompute_compress(compression_params=settings)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=content, compression_params=settings
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.dictionary,)

    def length(self, window: bytes) -> int:
        """The bytes that a window compresses to."""
        return len(self._compressor.compress(_pad_window(window) + _PADDING_SUFFIX))

    def whole_match_length(self) -> int:
        """The least length of a window that the dictionary holds, or 0 if it is empty."""
        held = filter(None, map(bytes.strip, self.dictionary.split(_pad_window(b""))))
        return min(map(self.length, held), default=0)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the thresholds that flag a window, and the curve from flags to a probability."""

    toxic: DictionaryCodec
    ordinary: DictionaryCodec
    window_words: int
    thresholds: Thresholds
    curve: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``score`` (the probability of label 1), ``n_windows`` and ``n_flagged`` for every row.

        A null or blank text has no windows and scores like any text without a flag.
        """
        flags = BoundedCache(self._is_flagged)

        def judge(text: bytes) -> tuple[float, int, int]:
            own = windows(text, self.window_words)
            flagged = sum(map(flags.__getitem__, own))
            return (
                float(
                    _sigmoid(
                        _build_calibration_features(flagged, len(own)) @ self.curve
                    )
                ),
                len(own),
                flagged,
            )

        return map_texts(
            docs, judge, "score double, n_windows bigint, n_flagged bigint"
        )

    def _is_flagged(self, window: bytes) -> bool:
        most, saving = self.thresholds
        as_toxic = self.toxic.length(window)
        return as_toxic <= most and self.ordinary.length(window) >= as_toxic + saving


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 30_000, window_words: int = 1
) -> ToxicityModel:
    """Fit on the whole texts of at most ``max_docs`` documents that have a ``label`` of 0 or 1.

    Windows of one word suit abuse that lies in single words; wider ones learn phrases and need more labels.
    Null labels and ids are ignored. Repeated rows, copies and near copies count once, or else every word
    of a much copied toxic post would look toxic. If nothing tells the classes apart, as when one is absent,
    no window is ever flagged and all texts score the same.
    """
    sample = deduplicate_sample(
        sample_labelled_docs(docs, resolve_binary_labels(labels), max_docs)
    )
    sample = sample.withColumn(
        "fold", F.floor(draw("doc_id", F.lit("calibration")) * CALIBRATION_FOLDS)
    )
    counts = _count_windows(sample, window_words)
    thresholds, curve = _fit_calibration(sample, counts, window_words)
    return ToxicityModel(*_train_codecs(counts), window_words, thresholds, curve)


def windows(text: bytes, window_words: int) -> list[bytes]:
    """Every run of so many words, in lower case and without ASCII symbols; a shorter text is one window."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_BLANK_ASCII_SYMBOLS)
        .split()
    )
    shifted = (words[start:] for start in range(min(window_words, len(words))))
    return (
        words
        if window_words == 1
        else list(map(b" ".join, zip(*shifted, strict=False)))
    )


def train_dictionary(counts: dict[bytes, int]) -> bytes:
    """A dictionary for windows with these counts, commonest first.

    Text that fits is kept whole, with the commonest windows last, where a match costs least. From more
    text, Zstandard's trainer selects the segments.
    """
    whole = b"".join(map(_pad_window, reversed(counts)))
    if len(whole) <= DICTIONARY_BYTES:
        return whole
    turns = range(TRAINING_REPEATS)
    samples = [
        _pad_window(window)
        for turn in turns
        for window, count in counts.items()
        if count > turn
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def _pad_window(window: bytes) -> bytes:
    """Blanks mark both ends of a window, and make even the shortest worth a match."""
    return b" " + window + b" " * 9


def _count_windows(sample: DataFrame, window_words: int) -> DataFrame:
    """Per ``window`` and ``fold``, the ``toxic`` and ``ordinary`` documents that hold it."""

    def distinct_windows(text: bytes) -> tuple[list[bytes]]:
        own = set(windows(text, window_words))
        return ([window for window in own if len(window) <= TRAINING_WINDOW_BYTES],)

    return checkpoint_and_release_shuffles(
        map_texts(
            sample, distinct_windows, "windows array<binary>", keep=["label", "fold"]
        )
        .withColumn("window", F.explode("windows"))
        .groupBy("window", "fold")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    )


def _select_training_windows(
    counts: DataFrame,
) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """The telling windows of toxic documents and the common ones of others, with their document counts."""
    all_toxic, all_ordinary = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not (all_toxic and all_ordinary):
        return {}, {}

    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    expected_share = (toxic + ordinary) / (all_toxic + all_ordinary)
    evidence = sum(
        F.when(seen > 0, seen * F.log(seen / total / expected_share)).otherwise(0.0)
        for seen, total in ((toxic, all_toxic), (ordinary, all_ordinary))
    )
    is_telling = (toxic * all_ordinary >= MIN_LIFT * ordinary * all_toxic) & (
        evidence >= MIN_EVIDENCE
    )

    totals = counts.groupBy("window").agg(
        F.sum(toxic).alias("toxic"), F.sum(ordinary).alias("ordinary")
    )

    def commonest(wanted: Column, count: str) -> dict[bytes, int]:
        seen = totals.filter(wanted & (F.col(count) > 0))
        top = seen.orderBy(F.desc(count), "window").limit(TRAINING_WINDOWS)
        return {bytes(window): n for window, n in top.select("window", count).collect()}

    return commonest(is_telling, "toxic"), commonest(~is_telling, "ordinary")


def _train_codecs(counts: DataFrame) -> list[DictionaryCodec]:
    """The toxic and the ordinary codec."""
    return [
        DictionaryCodec(train_dictionary(text))
        for text in _select_training_windows(counts)
    ]


def _fit_calibration(
    sample: DataFrame, counts: DataFrame, window_words: int
) -> tuple[Thresholds, np.ndarray]:
    """The thresholds and the curve that predict the labels best from the flags of the trial pairs."""
    rests = (counts.filter(f"fold != {fold}") for fold in range(CALIBRATION_FOLDS))
    trials = run_in_parallel(
        sample.sparkSession, [partial(_train_codecs, rest) for rest in rests]
    )
    shortest = max(toxic.whole_match_length() for toxic, _ in trials)
    grid = [
        Thresholds(shortest + slack, saving)
        for slack, saving in product(range(1, 5), (5, 4, 3, 2))
    ]
    folds = (
        _count_flagged_windows(
            sample.filter(f"fold = {fold}"), *codecs, window_words, grid
        )
        for fold, codecs in enumerate(trials)
    )
    table = reduce(DataFrame.union, folds).toArrow().sort_by("doc_id")
    labels = table["label"].to_numpy()
    sizes = table["n"].to_numpy()
    flagged = np.array(table["flagged"].to_pylist()).reshape(len(table), len(grid))
    fits = [
        _fit_calibration_curve(_build_calibration_features(column, sizes), labels)
        for column in flagged.T
    ]
    thresholds, (_, curve) = min(
        zip(grid, fits, strict=True), key=lambda choice: choice[1][0]
    )
    return thresholds, curve


def _count_flagged_windows(
    sample: DataFrame,
    toxic: DictionaryCodec,
    ordinary: DictionaryCodec,
    window_words: int,
    grid: list[Thresholds],
) -> DataFrame:
    """Each document's ``n`` windows, and how many are ``flagged`` under each pair of thresholds."""
    most, saving = np.array(grid).T
    loosest = int(most.max())

    def lengths_if_suspect(window: bytes) -> tuple[int, int] | None:
        as_toxic = toxic.length(window)
        return (as_toxic, ordinary.length(window)) if as_toxic <= loosest else None

    lengths = BoundedCache(lengths_if_suspect)

    def count_flags(text: bytes) -> tuple[int, np.ndarray]:
        own = windows(text, window_words)
        both = np.array(
            list(filter(None, map(lengths.__getitem__, own))), np.int32
        ).reshape(-1, 2)
        as_toxic, as_ordinary = both[:, :1], both[:, 1:]
        return len(own), ((as_toxic <= most) & (as_ordinary - as_toxic >= saving)).sum(
            axis=0
        )

    return map_texts(
        sample, count_flags, "n bigint, flagged array<bigint>", ["doc_id", "label"]
    )


def _build_calibration_features(
    flagged: np.ndarray | int, n_windows: np.ndarray | int
) -> np.ndarray:
    """The inputs of the curve: a constant, and the logarithms of the number and the percentage of flags."""
    percent = 100 * flagged / np.maximum(n_windows, 1)
    return np.stack(
        [np.ones_like(percent), np.log1p(flagged), np.log1p(percent)], axis=-1
    )


def _fit_calibration_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Logistic regression that is drawn towards the prior curve, by Newton steps of the best length."""
    # Most documents have no flag, and so the same evidence.
    cases, copies = np.unique(
        np.column_stack([evidence, labels]), axis=0, return_counts=True
    )
    evidence, labels = cases[:, :-1], cases[:, -1]

    def loss(curve: np.ndarray) -> float:
        misfit = copies @ np.logaddexp(0, (1 - 2 * labels) * (evidence @ curve))
        return misfit + _PRIOR_STRENGTH / 2 * np.sum((curve - _PRIOR_COEFFICIENTS) ** 2)

    curve = _PRIOR_COEFFICIENTS
    for _ in range(20):
        chance = _sigmoid(evidence @ curve)
        slope = evidence.T @ (copies * (chance - labels)) + _PRIOR_STRENGTH * (
            curve - _PRIOR_COEFFICIENTS
        )
        spread = copies * chance * (1 - chance)
        curvature = evidence.T * spread @ evidence + _PRIOR_STRENGTH * np.eye(
            len(curve)
        )
        step = np.linalg.solve(curvature, slope)
        curve = min((curve - share * step for share in 0.25 ** np.arange(12)), key=loss)
    return loss(curve), curve


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
