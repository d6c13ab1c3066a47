"""Find benchmark items inside documents with SimHash over item-sized windows, using only Spark SQL.

A *window* is a span of a document with the same number of word shingles as some item. Windows and items
are bags of shingles, weighted by inverse item frequency to downweight common phrases.

1. A single scan looks up every shingle's weight. Windows that share too few shingles with items of the
   same size cannot reach the threshold and are pruned before fingerprinting.
2. Each remaining window gets a 64-bit SimHash. Fingerprints within ``radius`` bits of each other differ
   in at most ``radius // SIMHASH_BLOCKS`` bits of some block, so an equi-join with an index of the items'
   blocks and their bit-flipped variants finds all such pairs (Norouzi, Punjani and Fleet, 2012).
3. Each candidate is verified with the exact weighted Jaccard similarity.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.errors import ConfigError
from riskframe.llm.corpus import select_keyed_rows, select_keyed_texts
from riskframe.llm.shuffles import checkpoint_and_release_shuffles
from riskframe.operators.lookup import Lookup

SIMHASH_BITS = 64
SIMHASH_BLOCKS = 6

# A word is a single kana or Chinese character, or a run of other letters and digits.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD = rf"[A-Z\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]++|[{_CJK_RANGES}]"

_WINDOW_KEYS = ["doc_key", "start", "size"]
_BLOCK_BOUNDS = list(
    pairwise(
        SIMHASH_BITS * block // SIMHASH_BLOCKS for block in range(SIMHASH_BLOCKS + 1)
    )
)


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a window to a benchmark item.

    A match must be within Hamming distance ``radius`` and reach a weighted Jaccard similarity of ``threshold``.
    At a similarity of 0.8, fingerprints differ in 10 bits on average, and in over 17 less than 1% of the time.
    """

    threshold: float = 0.8
    radius: int = 17
    shingle_words: int = 5

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 <= self.radius <= SIMHASH_BITS
            and self.shingle_words >= 1
        ):
            raise ConfigError(
                f"need 0 < threshold <= 1, 0 <= radius <= {SIMHASH_BITS} and shingle_words >= 1"
            )


def detect_contamination(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted matching ``item_ids`` and their ``matches`` for every row.

    ``items`` has ``item_id`` and ``text``. Case, punctuation and whitespace are ignored. Each match reports the
    first word, similarity and Hamming distance of the item's most similar window, the leftmost on ties.

    Texts that are null or have fewer than ``shingle_words`` words have no shingles and never match. A
    document shorter than an item is compared in full. Items with the same words are deduplicated to their
    smallest id, or null if they have none. If ``items`` is empty, no document is contaminated.
    """
    match = F.struct(
        "item_id", F.col("start").alias("first_word"), "similarity", "distance"
    )
    matches_by_doc = (
        _find_matches(docs, items, settings)
        .groupBy("doc_key", "item")
        .agg(F.min_by(match, F.struct(-F.col("similarity"), "start")).alias("match"))
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
    return (
        Lookup(matches_by_doc, ["doc_key"])
        .join(select_keyed_texts(docs), "left")
        .selectExpr(
            "doc_key.doc_id",
            "matches IS NOT NULL AS contaminated",
            "coalesce(array_distinct(matches.item_id), array()) AS item_ids",
            "coalesce(matches, array()) AS matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags and return the rest unchanged."""
    contaminated_keys = Lookup(
        _find_matches(docs, items, settings).select("doc_key").distinct(), ["doc_key"]
    )
    return contaminated_keys.join(select_keyed_rows(docs), "left_anti").select(
        "document.*"
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Return the distinct window-item pairs of equal ``size`` within Hamming distance ``radius``.

    ``windows`` needs a ``fingerprint`` column and ``items`` an ``item_fingerprint``. Adds a ``distance`` column.
    """
    max_flips = radius // SIMHASH_BLOCKS
    masks = ", ".join(
        f"array({', '.join(_build_bit_flip_masks(high - low, max_flips))})"
        for low, high in _BLOCK_BOUNDS
    )
    index = (
        items.select(
            "*", F.posexplode(_blocks(F.col("item_fingerprint"))).alias("block", "bits")
        )
        .withColumn("flip", F.expr(f"explode(array({masks})[block])"))
        .withColumn("bits", F.expr("bits ^ flip"))
    )
    probes = windows.select(
        "*", F.posexplode(_blocks(F.col("fingerprint"))).alias("block", "bits")
    )
    differing_bits = F.expr("fingerprint ^ item_fingerprint")
    pairs = Lookup(index.drop("flip"), ["size", "block", "bits"]).join(probes)
    pairs = pairs.withColumn("distance", F.bit_count(differing_bits)).filter(
        F.col("distance") <= radius
    )
    return pairs.drop("block", "bits").distinct()


def _find_matches(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return one row per matching window-item pair."""
    distinct_items = checkpoint_and_release_shuffles(
        _extract_shingles(items, "item_id", settings)
        .groupBy("shingles")
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr(
            "xxhash64(shingles) AS item",
            "item_id",
            "size(shingles) AS size",
            "shingles",
        )
    ).filter("size > 0")
    n_items = distinct_items.count()
    item_shingles = _explode_shingle_hashes(distinct_items, "item", "item_id", "size")
    # IDF weight: the bit length of (all items / items with the shingle). Integer weights keep all sums exact.
    weight = F.expr(f"length(bin({n_items} div count(DISTINCT item)))").alias("weight")
    shingle_stats = item_shingles.groupBy("shingle").agg(
        weight, F.collect_set("size").alias("sizes")
    )
    vocabulary = Lookup(shingle_stats, ["shingle"])

    def build_bags(shingles: DataFrame, keys: list[str]) -> DataFrame:
        mass = F.sum(F.coalesce("weight", F.lit(n_items.bit_length()))).alias("mass")
        return checkpoint_and_release_shuffles(
            vocabulary.join(shingles, "left").groupBy(*keys, "shingle").agg(mass)
        )

    item_keys = ["item", "item_id", "size"]
    item_bags = build_bags(item_shingles, item_keys)
    window_bags = build_bags(
        _explode_window_shingles(select_keyed_texts(docs), vocabulary, settings),
        _WINDOW_KEYS,
    )
    item_hashes = _compute_simhashes(item_bags, item_keys).toDF(
        *item_keys, "item_total", "item_fingerprint"
    )
    candidates = join_within_hamming_radius(
        _compute_simhashes(window_bags, _WINDOW_KEYS), item_hashes, settings.radius
    )

    item_weights = item_bags.selectExpr("item", "shingle", "mass AS item_mass")
    return (
        Lookup(item_weights, ["item", "shingle"], stored=True)
        .join(candidates.join(window_bags, _WINDOW_KEYS))
        .groupBy(*_WINDOW_KEYS, "item", "item_id", "distance", "total", "item_total")
        .agg(F.sum(F.least("mass", "item_mass")).alias("shared"))
        .withColumn("similarity", F.expr("shared / (total + item_total - shared)"))
        .filter(F.col("similarity") >= settings.threshold)
    )


def _extract_shingles(df: DataFrame, key: str, settings: MatchSettings) -> DataFrame:
    """Return ``key`` and each text's ordered ``shingles`` as word structs. Uppercasing folds the sharp s to SS."""
    words = F.regexp_extract_all(
        F.upper(F.coalesce("text", F.lit(""))), F.lit(_WORD), 0
    )
    n_shingles = F.greatest(F.size("words") - settings.shingle_words + 1, F.lit(0))
    shifted_words = (
        F.slice("words", offset + 1, n_shingles)
        for offset in range(settings.shingle_words)
    )
    return df.select(key, words.alias("words")).select(
        key, F.arrays_zip(*shifted_words).alias("shingles")
    )


def _explode_shingle_hashes(df: DataFrame, *keys: str) -> DataFrame:
    """Explode to ``position`` and ``shingle`` hash. Per-row hashing uses codegen, unlike an array lambda."""
    # An outer explode keeps Spark from inferring a filter that would tokenize every text a second time.
    exploded = df.select(
        *keys, F.posexplode_outer("shingles").alias("position", "shingle")
    )
    return exploded.filter("position IS NOT NULL").withColumn(
        "shingle", F.xxhash64("shingle")
    )


def _explode_window_shingles(
    texts: DataFrame, vocabulary: Lookup, settings: MatchSettings
) -> DataFrame:
    """Return one row per shingle of each candidate window. Only candidate documents are tokenized again."""
    windows = Lookup(_find_candidate_windows(texts, vocabulary, settings), ["doc_key"])
    candidate_docs = windows.join(texts).dropDuplicates(["doc_key"])
    window_shingles = (
        _extract_shingles(
            candidate_docs.withColumn("suspect", F.struct("doc_key", "windows")),
            "suspect",
            settings,
        )
        .selectExpr("suspect.doc_key", "shingles", "inline_outer(suspect.windows)")
        .filter("start <= greatest(size(shingles) - size, 0)")
        .selectExpr(*_WINDOW_KEYS, "slice(shingles, start + 1, size) AS shingles")
    )
    return _explode_shingle_hashes(window_shingles, *_WINDOW_KEYS)


def _find_candidate_windows(
    texts: DataFrame, vocabulary: Lookup, settings: MatchSettings
) -> DataFrame:
    """Find each document's ``windows`` where a ``threshold`` fraction of shingles occurs in items of that size.

    Out-of-vocabulary shingles have the highest weight, so no other window can reach the threshold.
    """
    hits = (
        vocabulary.join(
            _explode_shingle_hashes(
                _extract_shingles(texts, "doc_key", settings), "doc_key"
            )
        )
        .selectExpr("doc_key", "position", "explode(sizes) AS size")
        .groupBy("doc_key", "size")
        .agg(F.sort_array(F.collect_set("position")).alias("hits"))
    )
    min_ratio = Fraction(settings.threshold).limit_denominator(10**6)
    extra_hits = (
        f"int((bigint(size) * {min_ratio.numerator} - 1) div {min_ratio.denominator})"
    )
    # Start positions of the windows that have this hit as their first and contain enough additional hits.
    min_start = f"greatest(coalesce(get(hits, i - 1) + 1, 0), hits[i + {extra_hits}] - size + 1)"
    starts = f"if(get(hits, i + {extra_hits}) - hit < size, sequence({min_start}, hit), array())"
    return (
        hits.withColumn(
            "start", F.expr(f"explode(flatten(transform(hits, (hit, i) -> {starts})))")
        )
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    )


def _compute_simhashes(bags: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each bag's ``total`` weight and SimHash, setting each bit by weighted majority vote."""
    votes = [
        F.expr(f"sum(mass * getbit(shingle, {bit})) AS vote_{bit}")
        for bit in range(SIMHASH_BITS)
    ]
    fingerprint_sql = " | ".join(
        f"shiftleft(bigint(2 * vote_{bit} > total), {bit})"
        for bit in range(SIMHASH_BITS)
    )
    vote_totals = bags.groupBy(*keys).agg(F.sum("mass").alias("total"), *votes)
    return vote_totals.selectExpr(*keys, "total", f"{fingerprint_sql} AS fingerprint")


def _blocks(fingerprint: Column) -> Column:
    blocks = (
        F.shiftright(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
        for low, high in _BLOCK_BOUNDS
    )
    return F.array(*blocks)


def _build_bit_flip_masks(width: int, max_flips: int) -> list[str]:
    """Return SQL literals for all ``width``-bit masks with at most ``max_flips`` bits set."""
    bit_sets = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return [str(sum(1 << bit for bit in bits)) for bits in bit_sets]
