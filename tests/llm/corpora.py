"""Small corpora. All texts are made up for the tests, the damaged ones too."""

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STOPWORDS = {
    "en": "the of and to a in is it".split(),
    "de": "der die und den von zu das mit".split(),
}
SYLLABLES = {
    "en": "th er on an ing ed ble sh".split(),
    "de": "sch ung keit ä ü pf ver lich".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One  two\tTHREE",
    "ÄÖÜ äöü ß İ 日本語のテキスト 🙂🙂 👩‍👩‍👧 é",
    "no break  wide　 \u0085 \x1c\x00 nul",
    "it's they'll 'tis ''s x'd 'S\n\n  \nend  ",
    "<|endoftext|> a<|endoftext|><|endoftext|> <|endof",
    "a" * 700,
    "ab " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
row id order group node weight words length classes residue named kept reason start stop count hash budget source_key
passes threshold size shard position virtual_slot n_tokens n_bytes fingerprint col unit entry pattern at
""".split()

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWERCASE_MAP))


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = Random(seed)

    def generate_word() -> str:
        is_stopword = rng.random() < 0.3
        return (
            rng.choice(STOPWORDS[lang])
            if is_stopword
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )

    return " ".join(generate_word() for _ in range(n_words)).capitalize() + "."


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    n_partitions: int = 3,
    **columns: list
) -> DataFrame:
    """Build a multi-partition documents DataFrame with rows in reverse order (descending IDs by default)."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.table(
        {name: list(values)[::-1] for name, values in (defaults | columns).items()},
        schema,
    )
    return (
        spark.createDataFrame(table)
        .withColumn("n_chars", F.length("text").cast("long"))
        .coalesce(n_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, "dotted.name")]
    )
