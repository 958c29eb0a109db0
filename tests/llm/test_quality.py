"""Test quality metrics against a pure Python reference, and verdicts on clean and low-quality texts."""

from collections import Counter
from math import log2, sqrt
from random import Random

import pytest
from pyspark.sql import DataFrame

from logstrata.llm.quality import (
    LanguageReference,
    evaluate_quality,
    filter_by_quality,
    build_language_references,
)
from logstrata.operators import lookup
from logstrata.session import default_setting
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    STOPWORDS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)

LOW_QUALITY_CASES = {
    prose(1).upper(): "characters",
    prose(2).replace(" ", "$$$ "): "characters",
    " ".join(map(str, range(1000, 1200))): "characters",
    " ".join(
        word for word in prose(3, 300).split() if word not in STOPWORDS["en"]
    ): "common_words",
    f"{prose(4, 30)} " * 4: "repetitive",
    prose(5, 9): "short",
    None: "short",
}
CLEAN_SAMPLES = [
    (prose(seed, 200, lang), lang) for lang in STOPWORDS for seed in range(40)
]


@pytest.fixture(scope="module")
def references(spark) -> DataFrame:
    clean_samples = [
        (prose(seed, 200, lang), lang) for lang in STOPWORDS for seed in range(40)
    ]
    texts, langs = zip(
        *clean_samples,
        *[(text, "en") for text in LOW_QUALITY_CASES],
        (prose(0), None),
        (prose(0), "rare"),
    )
    return build_language_references(
        with_conflicting_columns(documents(spark, texts, lang=langs)), common_words=8
    )


def make_keyword_list(seed: int, lang: str = "en") -> str:
    """Generate a synthetic keyword list by removing stopwords from prose."""
    return " ".join(
        word for word in prose(seed, 300, lang).split() if word not in STOPWORDS[lang]
    )


def make_unspaced_text(seed: int) -> str:
    """Generate lines of random CJK characters with no spaces."""
    rng = Random(seed)
    return "\n".join(
        "".join(chr(0x4E00 + rng.randrange(900)) for _ in range(60)) + "。"
        for _ in range(50)
    )


def make_labelled_documents(spark, rows: list[tuple]) -> DataFrame:
    return documents(spark, [row[0] for row in rows], lang=[row[1] for row in rows])


def assert_reasons(spark, references, cases: list[tuple]) -> None:
    """Assert the rejection reason for each ``(text, lang, expected_reason)`` case."""
    verdicts_df = evaluate_quality(make_labelled_documents(spark, cases), references)
    assert_rows_equal(
        verdicts_df.select("doc_id", "reason"),
        enumerate(reason for _, _, reason in cases),
    )


def plain_counts(doc_id: int, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * repeated_count > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


def test_counts_match_python_reference(spark, references):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "\n", "\r\n", "#|", "  "], k=size))
        for size in range(120)
    ]
    boundary_texts = [f"a b c d e {prose(1, size)} a b c d e" for size in (39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_CASES,
        *random_texts,
        *boundary_texts,
        "x " * 5,
        "x " * 6,
        f"{prose(2, 40_000)}\n" * 2,
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    verdicts_df = evaluate_quality(
        with_conflicting_columns(documents(spark, texts, doc_id=doc_ids)), references
    )
    assert_rows_equal(
        verdicts_df.select(verdicts_df.columns[:7]), map(plain_counts, doc_ids, texts)
    )


def test_references_contain_common_words_per_language(references):
    references, expected = references.collect(), {
        lang: set(stopwords) for lang, stopwords in STOPWORDS.items()
    }
    assert {ref.lang: set(ref.words) for ref in references} == expected | {None: set()}
    assert all(
        sum(ref.word_shares) == pytest.approx(1) == sum(ref.class_shares)
        for ref in references
    )


def test_drops_low_quality_texts_and_keeps_clean_texts(spark, references):
    clean_samples = [
        (prose(100 + size, size, lang), lang)
        for lang in STOPWORDS
        for size in range(10, 400, 5)
    ]
    clean_samples += [
        (prose(7, 300, "de"), lang) for lang in (None, "en", "unheard of")
    ]
    texts, langs = zip(*clean_samples, *[(text, "en") for text in LOW_QUALITY_CASES])
    docs = with_conflicting_columns(documents(spark, texts, lang=langs))
    expected_reasons = [None] * len(clean_samples) + list(LOW_QUALITY_CASES.values())
    assert_rows_equal(
        evaluate_quality(docs, references).select("doc_id", "reason"),
        enumerate(expected_reasons),
    )
    assert_rows_equal(
        filter_by_quality(docs, references),
        docs.filter(f"doc_id < {len(clean_samples)}"),
    )


def test_distances_are_jensen_shannon(spark):
    def jensen_shannon_distance(counts: list[int], shares: list[float]) -> float:
        pairs = [(count / sum(counts), share) for count, share in zip(counts, shares)]
        return sqrt(
            sum(p * log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
        )

    reference = LanguageReference(
        "en", [0.7, 0.2, 0.05, 0, 0.05, 0], ["the", "of"], [0.2, 0.1, 0.7]
    )
    row = evaluate_quality(
        documents(spark, ["the Ünit, the 42 #é"]), [reference]
    ).first()
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance([10, 4, 1, 2, 1, 1], reference.class_shares)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([2, 0, 3], reference.word_shares)
    )


def test_duplicate_spam_documents_do_not_skew_references(spark):
    spam = (make_keyword_list(1, "de"), "de")
    baseline_refs, duplicate_refs = (
        build_language_references(
            make_labelled_documents(spark, CLEAN_SAMPLES + [spam] * copies)
        )
        for copies in (1, 700)
    )
    assert {row.lang: row for row in duplicate_refs.collect()} == {
        row.lang: row for row in baseline_refs.collect()
    }
    assert_reasons(
        spark,
        duplicate_refs,
        [
            (*spam, "common_words"),
            (make_keyword_list(2), "en", "common_words"),
            (*CLEAN_SAMPLES[-1], None),
        ],
    )


def test_rejects_keyword_lists_despite_languages_with_few_common_words(spark):
    low_stopword_samples = [(make_unspaced_text(seed), "zh") for seed in range(10)]
    low_stopword_samples += [
        (make_keyword_list(seed, "de") + " og" * 17, "xx") for seed in range(10)
    ]
    references_df = build_language_references(
        make_labelled_documents(spark, CLEAN_SAMPLES + low_stopword_samples),
        common_words=8,
    )
    keyword_cases = [
        (make_keyword_list(50), lang, "common_words") for lang in ("en", "de", None)
    ]
    clean_cases = [
        (make_unspaced_text(50), "zh", None),
        (make_unspaced_text(50), None, None),
        (prose(50, 300, "de"), "en", None),
    ]
    assert_reasons(spark, references_df, keyword_cases + clean_cases)


def test_language_without_reference_is_treated_as_null(spark, references):
    cases = {**LOW_QUALITY_CASES, prose(60): None, prose(61, lang="de"): None}
    assert_reasons(
        spark,
        references,
        [
            (text, lang, reason)
            for text, reason in cases.items()
            for lang in ("rare", None)
        ],
    )


def test_small_corpus_falls_back_to_overall_character_distribution(spark):
    cases = [
        *((prose(seed), "en", None) for seed in range(5)),
        (prose(6).upper(), "en", "characters"),
    ]
    assert_reasons(
        spark, build_language_references(make_labelled_documents(spark, cases)), cases
    )


def test_builds_reference_for_every_language_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    langs = [f"l{i:03}" for i in range(520)]
    texts = [prose(seed, 40) for seed in range(10)]
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        references_df = build_language_references(
            make_labelled_documents(
                spark, [(text, lang) for lang in langs for text in [*texts, texts[0]]]
            )
        )
        assert {row.lang for row in references_df.collect()} == {*langs, None}
        cases = {
            texts[0]: None,
            prose(20).upper(): "characters",
            make_keyword_list(21): "common_words",
        }
        assert_reasons(
            spark,
            references_df,
            [
                (text, lang, reason)
                for text, reason in cases.items()
                for lang in (langs[-1], None)
            ],
        )
