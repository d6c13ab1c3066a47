"""Synthetic text generators and brute-force reference implementations of the operators."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic languages: their stop words, and the syllables used to generate all other words.
LANGUAGES = {
    "en": ("the of and to in is that it", "th er on an re he ing ed st ly wh ou"),
    "nl": ("de het een van en dat is niet", "ge er en aa ij oo sch ver st te lijk ui"),
    "es": ("el la de que los en por una", "ci ón ar es ado ra ll ue ez ta ñ os"),
    "pt": ("o a de que os em por uma", "ção ar es ado ra lh ão ei ta nh os in"),
    "ru": ("и в не на что он как это", "ст но то ов ен ра ко ни ал пр ой ый"),
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc_key document spans kept kept_text score words start size bucket _salt _text unwanted_key label seed"
).split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate text in a synthetic language. Texts with different seeds share no passages."""
    rng = random.Random(f"{seed} {lang}")
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])
    words = (
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from texts (assigned IDs from 0), or from (id, text) or (id, text, lang) tuples."""
    records = [
        (*row, "en")[:3] if isinstance(row, tuple) else (i, row, "en")
        for i, row in enumerate(rows)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records], schema)
    )


def make_labels_df(spark: SparkSession, labels: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, label) tuples."""
    return spark.createDataFrame(labels, "doc_id bigint, label int")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in CLASHING_NAMES if name not in df.columns}
    )


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, ""),
    (3, " \t\n\x0b"),
    (4, "two words"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (5, generate_text(6), None),
    (None, generate_text(7)),
    (None, None),
    (-8, "ñ \U0001f9fa\x00 a b ▁ 漢字"),
    (9, generate_text(9, 60_000)),
    (10, "x" * 70_000),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and very long texts, duplicate rows and IDs, and name collisions."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def collect_edge_case_results(df: DataFrame) -> dict:
    """Collect the results for ``EDGE_CASE_ROWS`` by ID, asserting one output row per input row."""
    results = df.collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    return {row.doc_id: row for row in results}


def reference_substring_dedup(
    texts: list[str], min_bytes: int, keep_first: bool
) -> list[bytes]:
    """Remove duplicate substrings from each text by counting all byte n-grams of length ``min_bytes``."""
    encoded = [text.encode() for text in texts]
    ngrams = [
        [text[i : i + min_bytes] for i in range(len(text) - min_bytes + 1)]
        for text in encoded
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    seen = set()
    deduplicated = []
    for text, doc_ngrams in zip(encoded, ngrams, strict=True):
        duplicate_offsets = set()
        for start, ngram in enumerate(doc_ngrams):
            if ngram in seen or (counts[ngram] > 1 and not keep_first):
                duplicate_offsets.update(range(start, start + min_bytes))
            seen.add(ngram)
        deduplicated.append(
            bytes(
                byte
                for offset, byte in enumerate(text)
                if offset not in duplicate_offsets
            )
        )
    return deduplicated


def smallest_reachable(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            node: low if label == high else label
            for node, label in component_ids.items()
        }
    return component_ids


def brute_force_duplicate_clusters(texts: list[str], threshold: str) -> dict[int, int]:
    """Return each text's connected component, using all-pairs Jaccard similarity on five-word shingles."""
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    pairs = (pair for pair in combinations(range(len(texts)), 2) if shingles[pair[0]])
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= min_jaccard * len(shingles[a] | shingles[b])
    ]
    return smallest_reachable(list(range(len(texts))), edges)
