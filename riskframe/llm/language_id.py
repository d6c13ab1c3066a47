"""Identify languages in two steps: first the family, then the language within it.

Both steps use one-versus-one voting among linear SVMs on hashed character n-grams. Each classifier is
fitted in its own task by dual coordinate descent (Hsieh et al., 2008). Classifiers are trained on short
passages, which are the hard cases; a text's n-gram counts are the sum of its passages' counts.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import UnfitData
from riskframe.llm.batches import map_texts, to_utf8_bytes
from riskframe.llm.hashed_ngrams import ngram_hashes, sparse_counts
from riskframe.llm.shuffles import checkpoint_and_release_shuffles
from riskframe.llm.training_sample import MAX_SAMPLE_DOCS, draw, sample_labelled_docs

UNDETERMINED = "und"
HASH_BITS = 16
LONGEST_NGRAM = 4
PASSAGE_WORDS = 8
SVM_COST = 1.0
SVM_EPOCHS = 6
# Every scoring task receives all classifiers, at 256 kB each.
MAX_CLASSIFIERS = 1000

# ISO 639-1 codes by family. Unlisted languages are grouped into one additional family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_BLANK_ASCII_NON_LETTERS = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

# One class of a binary classifier: the languages of a family, or a single language.
LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family and each classifier's weights. A positive margin favours the first class."""

    families: list[LanguageGroup]
    machines: dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 that increases with the minimum margins.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
        Ties are broken by the largest minimum margin, then alphabetically.
        """
        return map_texts(docs, self._identify, "lang_pred string, score double")

    def _identify(self, text: bytes) -> tuple[str, float]:
        if not self.families or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0
        features = character_ngrams(text)
        family, family_score = self._vote(self.families, *features)
        (language,), language_score = self._vote(
            [(language,) for language in family], *features
        )
        return language, family_score * language_score

    def _vote(
        self, groups: list[LanguageGroup], indices: np.ndarray, values: np.ndarray
    ) -> tuple[LanguageGroup, float]:
        margins = {group: [math.inf] for group in groups}
        for first, second in combinations(groups, 2):
            margin = float(self.machines[first, second][indices] @ values)
            margins[first].append(margin)
            margins[second].append(-margin)
        votes = {
            group: sum(margin > 0 for margin in margins[group]) for group in groups
        }
        winner = max(groups, key=lambda group: (votes[group], min(margins[group])))
        return winner, 0.5 + 0.5 * math.tanh(min(margins[winner]))


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    passages_per_class: int = 10_000,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel:
    """Train on every ``lang`` among the rows that have an id, a language and at least one letter of text.

    The sample averages at most ``docs_per_language`` documents per language. Documents are split into
    passages, and each classifier is trained on at most ``2 * passages_per_class`` of them.
    """
    has_letter = F.col("text").rlike(r"\p{L}")
    labels = checkpoint_and_release_shuffles(
        docs.filter(has_letter)
        .selectExpr("doc_id", "lang AS label")
        .dropna()
        .distinct()
    )
    doc_counts = _compute_language_sizes(labels)
    # Oversample by a constant so that a rare language does not end up with an empty sample.
    balanced = labels.join(F.broadcast(doc_counts), "label").filter(
        draw("doc_id", "label") * F.col("size") < docs_per_language + 30
    )
    max_docs = min(max(docs_per_language * doc_counts.count(), 1), MAX_SAMPLE_DOCS)
    sample = sample_labelled_docs(docs, balanced.drop("size"), max_docs)
    passage_array = F.regexp_extract_all(
        "text", F.lit(rf"(?:\S{{1,64}}+\s{{0,8}}+){{1,{PASSAGE_WORDS}}}"), 0
    )
    exploded = sample.select(
        "doc_id", "label", F.posexplode(passage_array).alias("place", "text")
    )
    passages = checkpoint_and_release_shuffles(exploded.filter(has_letter))

    passage_counts = dict(_compute_language_sizes(passages).collect())
    family_groups = _group_by_family(sorted(passage_counts), families)
    language_pairs = [
        ((a,), (b,)) for family in family_groups for a, b in combinations(family, 2)
    ]
    pairs = [*combinations(family_groups, 2), *language_pairs]
    if len(pairs) > MAX_CLASSIFIERS:
        raise UnfitData(
            f"{len(pairs)} machines are more than {MAX_CLASSIFIERS}; name smaller families"
        )
    weights = _fit_binary_classifiers(
        passages, passage_counts, pairs, passages_per_class
    )
    return LanguageModel(family_groups, dict(zip(pairs, weights, strict=True)))


def character_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of n-gram counts, ignoring case and ASCII digits and punctuation."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_BLANK_ASCII_NON_LETTERS)
        .split()
    )
    code_points = np.frombuffer(
        b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), np.uint32
    )
    indices, counts = sparse_counts(ngram_hashes(code_points, LONGEST_NGRAM), HASH_BITS)
    return indices, counts / math.sqrt(counts @ counts)


def fit_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int]
) -> np.ndarray:
    """Fit weights that minimise the hinge loss plus an L2 penalty on sparse, unit-length examples."""
    weights = np.zeros(2**HASH_BITS)
    duals = [0.0] * len(examples)
    for _ in range(SVM_EPOCHS):
        for i, ((indices, values), label) in enumerate(
            zip(examples, labels, strict=True)
        ):
            dual = min(
                max(duals[i] + 1 - label * (weights.take(indices) @ values), 0.0),
                SVM_COST,
            )
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * label * values
                duals[i] = dual
    return weights


def _compute_language_sizes(labelled: DataFrame) -> DataFrame:
    counts = checkpoint_and_release_shuffles(
        labelled.groupBy("label").agg(F.count("*").alias("size"))
    )
    if counts.count() > MAX_CLASSIFIERS:
        raise UnfitData(f"lang has more than {MAX_CLASSIFIERS} values")
    return counts


def _group_by_family(
    languages: list[str], families: Mapping[str, tuple[str, ...]]
) -> list[LanguageGroup]:
    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    groups: dict[str | None, LanguageGroup] = {}
    for language in languages:
        family = family_by_language.get(language)
        groups[family] = (*groups.get(family, ()), language)
    return list(groups.values())


def _fit_binary_classifiers(
    passages: DataFrame,
    counts: dict[str, int],
    pairs: list[tuple[LanguageGroup, LanguageGroup]],
    n_per_class: int,
) -> np.ndarray:
    """Fit one row of weights per class pair, sampling passages equally from the languages in each class."""
    rate_rows = [
        (pair_id, language, sign, n_per_class / len(group) / counts[language])
        for pair_id, pair in enumerate(pairs)
        for group, sign in zip(pair, (1, -1), strict=True)
        for language in group
    ]
    schema = "contest int, label string, sign int, rate double"
    sampling_rates = passages.sparkSession.createDataFrame(rate_rows, schema)
    sampled = passages.join(F.broadcast(sampling_rates), "label").filter(
        draw("doc_id", "place") < F.col("rate")
    )
    sort_key = draw("place", "doc_id").alias("turn")
    examples = sampled.select(
        "contest", "sign", to_utf8_bytes("text").alias("text"), sort_key
    )

    def fit_classifier(table: pa.Table) -> pa.Table:
        table = table.sort_by([("turn", "ascending"), ("sign", "ascending")]).slice(
            0, 2 * n_per_class
        )
        features = list(map(character_ngrams, table["text"].to_pylist()))
        coefficients = fit_svm(features, table["sign"].to_pylist()).astype(np.float32)
        return pa.table(
            {"contest": table["contest"][:1], "weights": [coefficients.tobytes()]}
        )

    # An explicit partition count keeps Spark from coalescing these small but slow groups into one task.
    grouped = examples.repartition(4 * len(pairs) + 1, "contest").groupBy("contest")
    weights = np.zeros((len(pairs), 2**HASH_BITS), np.float32)
    for row in grouped.applyInArrow(
        fit_classifier, "contest int, weights binary"
    ).collect():
        weights[row.contest] = np.frombuffer(row.weights, np.float32)
    return weights
