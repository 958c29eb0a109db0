"""Quality filtering based on repetition counts and the distance between a text's histograms and its language's.

Two histograms are compared by Jensen-Shannon distance. The character-class histogram detects all-caps text, markup and
numeric tables; the common-word histogram detects navigation menus and keyword lists, which lack the language's most
frequent words. Everything uses Spark built-in functions, and texts are shuffled only if a lookup table is too large to
broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.llm.corpus import WORD, text_or_empty, normalize_whitespace, split_words
from logstrata.llm.expressions import (
    array_sum,
    nested_literal,
    let,
    with_columns_evaluated_once,
)
from logstrata.llm.workspace import workspace
from logstrata.operators.lookup import lookup_join
from logstrata.sources.scratch import materialize

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Letters of caseless scripts and combining marks count as lowercase.
CHARACTER_CLASSES = ("lower", "space", "upper", "digit", "punctuation", "other")
_SPACE = CHARACTER_CLASSES.index("space")
_LOWER = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_UPPER = r"\p{Lu}\p{Lt}"
_DIGIT = r"\p{N}"
_PUNCTUATION = r""".,;:!?'"()¿¡…。，、！？\p{Pd}\p{Pi}\p{Pf}"""

# Minimum relative frequency of a common word, which limits each language to a few hundred of them.
_COMMON_SHARE = 0.004

# Below this whitespace ratio, a script is assumed not to separate words with spaces.
_UNSPACED_SHARE = 0.05

_REFERENCES_SCHEMA = "array<struct<lang:string, class_shares:array<double>, words:array<string>, word_shares:array<double>>>"
_REPORT_COLUMNS = """
doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept class_distance word_distance reason
""".split()


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. ``word_shares`` has one entry per word, then one for all other words."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


# A materialized DataFrame with the ``LanguageReference`` fields and one row per ``lang``, or manually defined references.
References = DataFrame | Sequence[LanguageReference]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy.

    Each histogram check applies only to texts with a minimum word count. Its squared threshold is also relaxed by
    ``noise * bins / words`` to allow for sampling noise in short texts.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    max_class_distance: float = 0.18
    max_word_distance: float = 0.18
    min_words_for_classes: int = 15
    min_words_for_common_words: int = 40
    noise: float = 0.3


def build_language_references(
    docs: DataFrame, common_words: int = 12, min_documents: int = 10
) -> DataFrame:
    """Materialize a ``LanguageReference`` row for each ``lang`` with at least ``min_documents`` distinct texts.

    Texts without words are ignored, and duplicates count once. Character-class shares are medians across texts, and
    common words must be alphabetic, so references are robust to junk in the corpus. An extra row with a null ``lang``
    and no common words holds the character-class distribution of the whole corpus.
    """
    texts = docs.select("lang", text_or_empty(), _join_salt()).withColumn(
        "fingerprint", F.xxhash64("text")
    )
    char_stats = with_columns_evaluated_once(
        texts, classes=_class_histogram(F.col("text")), length=F.length("text")
    )
    n_spaces = F.col("classes")[_SPACE]
    # Round to per mille so the exact median only has to hold about a thousand distinct values in memory.
    per_mille = F.transform(
        "classes", lambda count: F.round(count * 1000.0 / F.col("length")).cast("int")
    )
    profiles = char_stats.filter(n_spaces < F.col("length")).select(
        "lang",
        "fingerprint",
        per_mille.alias("per_mille"),
        (n_spaces + 1).alias("most_words"),
    )
    medians = F.array(
        *[F.median(F.col("per_mille")[i]) for i in range(len(CHARACTER_CLASSES))]
    ).alias("classes")
    aggregates = (
        F.count("*").alias("n"),
        F.sum("most_words").alias("most_words"),
        medians,
    )

    with workspace(docs.sparkSession) as scratch:
        distinct_profiles = scratch.store(
            profiles.groupBy(*profiles.columns).agg(F.count("*").alias("copies"))
        )
        labelled = distinct_profiles.filter(F.isnotnull("lang"))
        languages = scratch.store(
            labelled.groupBy("lang")
            .agg(*aggregates)
            .filter(F.col("n") >= min_documents)
        )
        duplicates = labelled.filter("copies > 1").select(
            "lang", "fingerprint", "copies"
        )
        texts = lookup_join(
            texts, languages.select("lang", "most_words"), ["lang"], ["spread"]
        )
        texts = lookup_join(
            texts.filter(F.isnotnull("most_words")),
            duplicates,
            ["lang", "fingerprint"],
            ["spread"],
        )

        class_shares = _normalize_counts(F.col("classes")).alias("class_shares")
        per_language = languages.join(_common_words(texts, common_words), "lang")
        empty_word_columns = (nested_literal([], "array<string>"), F.array(F.lit(1.0)))
        overall = (
            distinct_profiles.agg(*aggregates)
            .filter("n > 0")
            .select(F.lit(None).cast("string"), class_shares, *empty_word_columns)
        )
        return materialize(
            per_language.select("lang", class_shares, "words", "word_shares").union(
                overall
            )
        )


def evaluate_quality(
    docs: DataFrame, references: References, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a pass/fail result for each row (``doc_id``, ``text``, ``lang``), including duplicates.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by any repeated 5-gram. ``base_failed`` flags texts that are too short or
    too repetitive, ``reason`` names the first failed rule, and ``kept`` is true if all rules passed.

    A null text is treated as empty and fails as too short. If ``lang`` is null or has no reference, or the words do not
    match its reference, the nearest one is used; word distance only considers references that can distinguish the text
    from a menu. A distance is null if it cannot be computed. Other columns are ignored; empty input produces no rows.
    """
    return _with_quality_checks(
        docs.select("doc_id", "lang", text_or_empty(), _join_salt()), references, rules
    ).select(*_REPORT_COLUMNS)


def filter_by_quality(
    docs: DataFrame, references: References, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    evaluated = _with_quality_checks(
        docs.select("lang", text_or_empty(), _join_salt()), references, rules
    )
    rejected = materialize(
        evaluated.filter("NOT kept").select("digest", "reason").distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), _content_hash(), _join_salt())
    return (
        lookup_join(rows, rejected, ["digest"], ["spread"])
        .filter(F.isnull("reason"))
        .select("row.*")
    )


def jensen_shannon(counts: Column, total: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) from ``shares`` to ``counts`` summing to ``total``; null if that is 0."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        counts,
        shares,
        lambda count, share: kl_term(count / total, share)
        + kl_term(share, count / total),
    )
    return F.when(total > 0, F.sqrt(F.greatest(array_sum(terms) / 2, F.lit(0.0))))


def _normalize_counts(counts: Column) -> Column:
    return F.transform(
        counts, lambda count: count / F.greatest(array_sum(counts), F.lit(1.0))
    )


def _content_hash() -> Column:
    """Hash the columns that determine a row's quality result: ``lang`` (which may be null) and ``text``."""
    return F.unhex(
        F.sha2(F.concat(F.to_json(F.array("lang")), text_or_empty()), 256)
    ).alias("digest")


def _join_salt() -> Column:
    """Return a salt that distributes rows with the same language or text across join tasks to avoid skew."""
    return F.xxhash64(F.struct("*").cast("string")).alias("spread")


def _common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return ``words`` and ``word_shares`` per language. Weighting by 1 / ``copies`` avoids a deduplication shuffle."""
    words = texts.select(
        "lang", "most_words", "copies", F.explode(split_words("text")).alias("word")
    )
    weighted_count = F.round(F.sum(1 / F.coalesce("copies", F.lit(1))))
    counts = words.groupBy("lang", "most_words", "word").agg(
        weighted_count.alias("count")
    )
    count, word = F.col("count"), F.col("word")
    is_common = (count >= _COMMON_SHARE * F.col("most_words")) & word.rlike(
        r"^[\p{L}\p{M}]{1,64}\z"
    )
    # Aggregate all other words of a language under a null key.
    counts = counts.groupBy("lang", F.when(is_common, word).alias("word")).agg(
        F.sum(count).alias("count")
    )
    ranked = F.sort_array(
        F.collect_list(
            F.when(word.isNotNull(), F.struct((-count).alias("order"), word, count))
        )
    )
    top_words = counts.groupBy("lang").agg(
        F.slice(ranked, 1, top_n).alias("top"), F.sum(count).alias("total")
    )
    histogram = F.array_append(
        "top.count", F.col("total") - array_sum(F.col("top.count"))
    )
    return top_words.select(
        "lang",
        F.col("top.word").alias("words"),
        _normalize_counts(histogram).alias("word_shares"),
    )


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Count the occurrences of each of ``common_words``, with a final bin for all other words."""

    def build_histogram(matches: Column) -> Column:
        counts = F.transform(
            common_words,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )
        return F.array_append(counts, F.size(words) - F.size(matches))

    return let(
        F.filter(words, lambda word: F.array_contains(common_words, word)),
        build_histogram,
    )


def _with_quality_checks(
    docs: DataFrame, references: References, rules: QualityRules
) -> DataFrame:
    if not isinstance(references, DataFrame):
        references_literal = nested_literal(
            [asdict(reference) for reference in references], _REFERENCES_SCHEMA
        )
        references = docs.sparkSession.range(1).select(F.inline(references_literal))
    word_bins = references.agg(F.max(F.size("words"))).first()[0] or 0
    text = F.col("text")
    n_words = F.col("counted.n_words")
    has_reference = F.col("has_own")
    char_columns = {"classes": _class_histogram(text), "length": F.length(text)}
    class_distance = jensen_shannon(
        F.col("classes"), F.col("length"), F.col("class_shares")
    )
    word_distance = jensen_shannon(
        F.col("counted.histogram"), n_words, F.col("word_shares")
    )

    def build_word_stats(words: Column, *extra_fields: Column) -> Column:
        histogram = _word_histogram(words, F.col("words"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            histogram.alias("histogram"),
            *extra_fields,
        )

    def exceeds_threshold(
        distance: Column, threshold: float, bins: int, min_words: int
    ) -> Column:
        return (n_words >= min_words) & (
            distance
            > F.sqrt(threshold**2 + F.try_divide(F.lit(rules.noise * bins), n_words))
        )

    def fails_class_check(distance: Column) -> Column:
        return exceeds_threshold(
            distance,
            rules.max_class_distance,
            len(CHARACTER_CLASSES),
            rules.min_words_for_classes,
        )

    def fails_word_check(distance: Column) -> Column:
        return exceeds_threshold(
            distance,
            rules.max_word_distance,
            word_bins,
            rules.min_words_for_common_words,
        )

    def is_eligible_reference() -> Column:
        """Check that the word distance is informative: a reference with few common words is close to every menu."""
        other_share = F.element_at("word_shares", -1)
        menu_distance = jensen_shannon(
            F.array(F.lit(0), F.lit(1)), F.lit(1), F.array(1 - other_share, other_share)
        )
        n_common = n_words - F.element_at("counted.histogram", -1)
        is_usable = (
            (n_words < rules.min_words_for_common_words)
            | fails_word_check(menu_distance)
            | (2 * n_common >= (1 - other_share) * n_words)
        )
        space_share = F.greatest(
            F.col("class_shares")[_SPACE],
            F.try_divide(F.col("classes")[_SPACE], "length"),
        )
        return ((menu_distance > rules.max_word_distance) & is_usable) | (
            ~has_reference & (space_share < _UNSPACED_SHARE)
        )

    docs = lookup_join(docs, references, ["lang"], ["spread"]).withColumn(
        "has_own", F.isnotnull("class_shares")
    )
    word_stats = let(
        split_words(text),
        lambda words: build_word_stats(
            words, _count_repeated_words(words).alias("n_repeat_words")
        ),
    )
    docs = with_columns_evaluated_once(docs, counted=word_stats, **char_columns)
    docs = with_columns_evaluated_once(
        docs,
        class_distance=F.when(has_reference, class_distance),
        word_distance=F.when(has_reference, word_distance),
    )
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    docs = docs.withColumns(
        {
            "digest": _content_hash(),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ).cast("long"),
        }
    )
    # Materialize only the texts that need comparing with all references: those that lack one or fail its word check.
    docs = docs.withColumn(
        "text", F.when(~has_reference | fails_word_check(F.col("word_distance")), text)
    )
    docs = materialize(docs.drop("class_shares", "words", "word_shares"))

    unmatched = with_columns_evaluated_once(
        docs.filter(text.isNotNull()), found=split_words(text)
    ).drop("lang", "text", "counted")
    pairs = with_columns_evaluated_once(
        unmatched.crossJoin(references), counted=build_word_stats(F.col("found"))
    )
    nearest = pairs.groupBy("digest").agg(
        F.min(class_distance).alias("nearest_classes"),
        F.min(F.when(is_eligible_reference(), word_distance)).alias("nearest_words"),
    )
    metrics = lookup_join(
        docs, materialize(nearest), ["digest"], ["spread"]
    ).withColumns(
        {
            "class_distance": F.coalesce("class_distance", "nearest_classes"),
            "word_distance": F.least("word_distance", "nearest_words"),
        }
    )
    is_short = n_words < rules.min_words
    is_repetitive = (
        100 * F.col("counted.n_repeat_words") > rules.max_repeated_percent * n_words
    )
    reason = (
        F.when(is_short, "short")
        .when(is_repetitive, "repetitive")
        .when(fails_class_check(F.col("class_distance")), "characters")
        .when(fails_word_check(F.col("word_distance")), "common_words")
    )
    return metrics.select("*", n_words, "counted.n_repeat_words").withColumns(
        {
            "word_chars": (F.col("length") - F.col("classes")[_SPACE]).cast("long"),
            "base_failed": is_short | is_repetitive,
            "kept": F.isnull(reason),
            "reason": reason,
        }
    )


def _class_histogram(text: Column) -> Column:
    """Count characters per class. Prose is mostly spaces and lowercase, so stripping those first leaves little to scan."""

    def count_classes(non_space: Column, remainder: Column) -> Column:
        regex_counts = [
            F.length(F.regexp_replace(remainder, f"[^{char_class}]+", ""))
            for char_class in (_UPPER, _DIGIT, _PUNCTUATION)
        ]
        class_counts = F.array(
            F.length(non_space) - F.length(remainder),
            F.length(text) - F.length(non_space),
            *regex_counts,
        )
        return let(
            class_counts,
            lambda counts: F.array_append(
                counts, F.length(text) - array_sum(counts, "int")
            ),
        )

    def strip_lowercase_and_count(non_space: Column) -> Column:
        return let(
            F.regexp_replace(non_space, _LOWER, ""),
            lambda remainder: count_classes(non_space, remainder),
        )

    return let(
        F.replace(normalize_whitespace(text), F.lit(" ")), strip_lowercase_and_count
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams by sorting. Only the few n-grams with duplicate hashes are sorted as text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_matches(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda entry, i: key(entry).isin(
                    *[key(F.get(ordered, i + offset)) for offset in (-1, 1)]
                ),
            )

        return let(F.sort_array(entries), keep_adjacent_matches)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return array_sum(increments, "long")

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1)
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda ngram_hash, start: F.shiftleft(ngram_hash, 31) + start
        )
        candidates = find_duplicates(packed, lambda entry: F.shiftright(entry, 31))
        repeated = find_duplicates(
            F.transform(candidates, unpack_ngram), lambda entry: entry["text"]
        )
        has_duplicate_hashes = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicate_hashes,
            let(F.sort_array(repeated["start"]), count_covered_words),
        ).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.xxhash64(*get_ngram(start)),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(hashes, count_from_hashes)
    ).otherwise(0)
