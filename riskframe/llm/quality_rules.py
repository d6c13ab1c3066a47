"""Filter out documents whose distributions diverge from their language's, using only Spark SQL.

Each document gets two histograms: one of character classes, and one of its language's most common words
with a final bin for all other words. A language's *reference* distributions sum these histograms over its
*typical* documents, which pass the base rules and are close to the language's medians. Documents with
enough text are then filtered on their Jensen-Shannon distance to the reference.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.corpus import doc_key, join_on_doc_key, select_keyed_rows
from riskframe.llm.shuffles import checkpoint_and_release_shuffles
from riskframe.operators.lookup import Lookup

REPEAT_WINDOW = 5
# Round proportions before taking medians to bound the number of distinct values each task counts.
MEDIAN_DECIMALS = 3

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_PLAIN_LETTERS = r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Uppercase letters, digits and prose punctuation. Plain letters and all other characters add two more classes.
_CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}。、，]""",
)
_CHAR_BINS = len(_CHAR_CLASS_PATTERNS) + 2

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and both distances (0 to 1), and the minimum lengths for distance checks.

    Documents within ``max_typical_distance`` of their language's median form its reference distributions.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.3
    min_chars_to_judge: int = 200
    max_word_distance: float = 0.3
    min_words_to_judge: int = 100
    min_reference_words: int = 1000
    common_words: int = 24
    max_typical_distance: float = 0.15


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row of ``doc_id``, ``text`` and ``lang``.

    Words are split on ASCII whitespace. Output columns are ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words
    in 5-grams that occur more than once), ``base_failed`` (too short or too repetitive), ``kept``,
    ``char_distance`` and ``word_distance``.

    If the document or its language's reference is too short, the distance is null and its check is skipped.
    Null or blank text has no words and fails the base rules. Rows without a language share one reference.
    """
    evaluated_df = _apply_quality_rules(docs, rules)
    result_columns = ("base_failed", "kept", "char_distance", "word_distance")
    return evaluated_df.select("doc_key.doc_id", *_METRIC_COLUMNS, *result_columns)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop rows that fail ``evaluate_quality``, and any with the same id and text. Other rows are unchanged."""
    rejected_keys_df = checkpoint_and_release_shuffles(
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .select("doc_key")
        .distinct()
    )
    return join_on_doc_key(
        select_keyed_rows(docs), rejected_keys_df, "left_anti"
    ).select("document.*")


def jensen_shannon_distance(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the distance in [0, 1] between a histogram with a positive ``total`` and a distribution."""

    def entropy(prob: Column) -> Column:
        return F.when(prob > 0, -prob * F.log2(prob)).otherwise(0.0)

    def divergence(count: Column, prob: Column) -> Column:
        return (
            entropy((count / total + prob) / 2)
            - (entropy(count / total) + entropy(prob)) / 2
        )

    terms = F.zip_with(counts, reference_probs, divergence)
    total_divergence = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return F.sqrt(F.greatest(total_divergence, F.lit(0.0)))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts_df = docs.select(
        doc_key(docs).alias("doc_key"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    common_words_lookup = Lookup(
        checkpoint_and_release_shuffles(_find_common_words(texts_df, rules)),
        ["lang"],
        stored=True,
    )
    metrics_df = checkpoint_and_release_shuffles(
        _compute_text_metrics(common_words_lookup.join(texts_df, "left"), rules)
    )

    def compute_distance(feature: str, total_column: str, min_total: int) -> Column:
        counts = F.col(f"{feature}_counts")
        reference_probs = F.col(f"{feature}_shares")
        has_enough_data = (
            F.col(total_column) >= max(min_total, 1)
        ) & reference_probs.isNotNull()
        return F.when(
            has_enough_data,
            jensen_shannon_distance(counts, F.col(total_column), reference_probs),
        )

    exceeds_max_distance = (F.col("char_distance") > rules.max_char_distance) | (
        F.col("word_distance") > rules.max_word_distance
    )
    return (
        Lookup(
            _build_reference_distributions(
                _filter_typical_docs(metrics_df, rules), rules
            ),
            ["lang"],
        )
        .join(metrics_df, "left")
        .withColumn(
            "char_distance",
            compute_distance("char", "word_chars", rules.min_chars_to_judge),
        )
        .withColumn(
            "word_distance",
            compute_distance("word", "n_words", rules.min_words_to_judge),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & ~F.coalesce(exceeds_max_distance, F.lit(False)),
        )
    )


def _extract_words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD), 0)


def _find_common_words(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's most frequent alphabetic words, comma-separated. Ties break alphabetically."""
    word_counts_df = (
        texts_df.select("lang", F.explode(_extract_words()).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Apply the regex in the count expression rather than a filter, so it runs only once per distinct word.
    frequency = F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    top_words_df = (
        word_counts_df.withColumn("uses", frequency)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
    )
    joined_words = F.array_join(F.sort_array(F.collect_list("word")), ",")
    return (
        top_words_df.filter("uses IS NOT NULL")
        .groupBy("lang")
        .agg(joined_words.alias("common"))
    )


def _compute_text_metrics(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the base metrics and both histograms independently for each row."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    features_df = (
        _with_repeat_words(texts_df.withColumn("words", _extract_words()))
        .withColumns(
            {
                "n_words": F.size("words"),
                "letters": F.array_join("words", ""),
                "lines": lines,
            }
        )
        .withColumn("word_chars", F.length("letters"))
        .withColumn("marked", F.regexp_replace("letters", _PLAIN_LETTERS, ""))
        .withColumn(
            "ranks",
            F.expr(
                "array_remove(transform(words, w -> nvl(find_in_set(w, common), 0)), 0)"
            ),
        )
        .withColumn("n_symbols", F.regexp_count("marked", F.lit(_SYMBOL)))
        .withColumn("n_dup_lines", F.expr("size(lines) - size(array_distinct(lines))"))
        .withColumn(
            "classed",
            F.array(
                *(
                    F.regexp_count("marked", F.lit(pattern))
                    for pattern in _CHAR_CLASS_PATTERNS
                )
            ),
        )
    )
    other_char_count = "aggregate(classed, length(marked), (rest, n) -> rest - n)"
    common_word_counts = f"transform(sequence(1, {rules.common_words}), r -> size(ranks) - size(array_remove(ranks, r)))"
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    base_failed = f"n_words < {rules.min_words} OR {is_repetitive}"
    return features_df.selectExpr(
        "doc_key",
        "lang",
        *(f"bigint({name}) AS {name}" for name in _METRIC_COLUMNS),
        f"concat(array(word_chars - length(marked)), classed, array({other_char_count})) AS char_counts",
        f"concat({common_word_counts}, array(n_words - size(ranks))) AS word_counts",
    ).withColumn("base_failed", F.expr(base_failed))


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. N-gram strings are built and sorted only for rows with duplicate n-gram hashes."""
    n_ngrams = f"greatest(size(words) - {REPEAT_WINDOW - 1}, 0)"
    ngram_words = ", ".join(
        ["word", *(f"words[i + {offset}]" for offset in range(1, REPEAT_WINDOW))]
    )

    def map_ngrams(expr: str) -> str:
        return f"transform(slice(words, 1, {n_ngrams}), (word, i) -> {expr})"

    all_distinct = (
        f"size(array_distinct({map_ngrams(f'xxhash64({ngram_words})')})) = {n_ngrams}"
    )
    ngrams = map_ngrams(f"struct(concat_ws(' ', {ngram_words}) AS phrase, i AS start)")
    is_duplicate = (
        "w.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)"
    )
    # Count each repeated n-gram's words only up to the start of the next, to avoid double-counting overlaps.
    covered_word_counts = f"transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WINDOW}))"
    return (
        df.withColumn(
            "windows", F.expr(f"if({all_distinct}, array(), sort_array({ngrams}))")
        )
        .withColumn(
            "starts",
            F.expr(f"sort_array(filter(windows, (w, i) -> {is_duplicate}).start)"),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(f"aggregate({covered_word_counts}, 0, (total, n) -> total + n)"),
        )
    )


def _filter_typical_docs(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Keep valid documents near their language's median character-class and common-word proportions.

    A plain sum can be dominated by high-volume content, such as a million copies of a spam page, which makes
    prose look like an outlier. Medians are robust as long as most documents are prose.
    """
    other_word_count = f"word_counts[{rules.common_words}]"
    valid_df = metrics_df.filter("NOT base_failed AND n_words > 0").selectExpr(
        "*", f"array(n_words - {other_word_count}, {other_word_count}) AS common_counts"
    )
    medians, is_typical = [], F.lit(True)
    for feature, n_bins, total_column in (
        ("char", _CHAR_BINS, "word_chars"),
        ("common", 2, "n_words"),
    ):
        counts = F.col(f"{feature}_counts")
        proportions = (
            F.round(counts[bin_index] / F.col(total_column), MEDIAN_DECIMALS)
            for bin_index in range(n_bins)
        )
        medians.append(F.array(*map(F.median, proportions)).alias(f"{feature}_medians"))
        distance = jensen_shannon_distance(
            counts, F.col(total_column), F.col(f"{feature}_medians")
        )
        is_typical &= distance <= rules.max_typical_distance
    return (
        Lookup(valid_df.groupBy("lang").agg(*medians), ["lang"])
        .join(valid_df)
        .filter(is_typical)
    )


def _build_reference_distributions(
    typical_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Build character and word distributions for each language with enough words in typical documents."""

    def build_distribution(feature: str, n_bins: int, total_column: str) -> Column:
        bin_exprs = (
            f"sum({feature}_counts[{bin_index}]) / sum({total_column})"
            for bin_index in range(n_bins)
        )
        return F.expr(f"array({', '.join(bin_exprs)}) AS {feature}_shares")

    references_df = typical_df.groupBy("lang").agg(
        build_distribution("char", _CHAR_BINS, "word_chars"),
        build_distribution("word", rules.common_words + 1, "n_words"),
        F.sum("n_words").alias("reference_words"),
    )
    return references_df.filter(F.col("reference_words") >= rules.min_reference_words)
