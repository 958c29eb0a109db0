"""Corpus table schemas, and the ID and word-splitting conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.text import ColumnOrName
from logstrata.sources.files import Folder
from logstrata.sources.scratch import materialize
from logstrata.sources.tables import input_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
}

# Only ASCII whitespace separates words.
WORD = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory using its declared schema.

    A single small file has one row group and would be processed by one task, so it is repartitioned across cores.
    """
    path = input_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.schema(TABLES[name]).parquet(path)
    size_mb = Folder(spark, path).size() // 2**20 if len(df.inputFiles()) == 1 else 0
    return (
        df.repartition(min(parallelism, size_mb), df.columns[0])
        if 1 < size_mb < 128
        else df
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select a 64-bit ``doc_id`` and a non-null ``text``."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def split_words(text: ColumnOrName) -> Column:
    """Split text into words, in order. Splitting on one character is three times as fast as matching ``WORD``."""
    return F.array_remove(F.split(normalize_whitespace(text), " "), "")


def word_count() -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return F.size(split_words(text_or_empty())).cast("long")


def dedup_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate by ID, keeping the row with the lowest ``content_col``, nulls last. All rows with a null ID are kept.

    Only the IDs and the rows with duplicate IDs are shuffled.
    """
    counts = df.filter(F.isnotnull(id_col)).groupBy(F.col(id_col).alias("id")).count()
    duplicate_ids = materialize(counts.filter("count > 1").select("id"))
    if duplicate_ids.isEmpty():
        return df
    sort_key = F.struct(
        F.isnull(content_col), content_col, F.struct("*").cast("string")
    )
    packed = df.select(
        F.col(id_col).alias("id"), F.struct("*").alias("row"), sort_key.alias("order")
    )
    deduplicated = (
        packed.join(duplicate_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.min_by("row", "order").alias("row"))
    )
    return (
        packed.join(duplicate_ids, "id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
