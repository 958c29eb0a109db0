"""Predefined queries that run each operator with its production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.byte_bpe import encode, load_ranks
from logstrata.llm.class_model import train_class_model
from logstrata.llm.corpus import load, text_or_empty
from logstrata.llm.mixing import SourceMixer, round_robin_weights
from logstrata.llm.near_duplicates import near_duplicate_groups
from logstrata.llm.pieces import tokenizer_file
from logstrata.llm.quality import evaluate_quality, build_language_references
from logstrata.llm.repeats import find_repeats
from logstrata.llm.sharding import SlotMapStore, assign_shards, record_size
from logstrata.llm.token_counts import MergeTable, count_tokens
from logstrata.llm.vector_duplicates import vector_duplicate_groups
from logstrata.sources.scratch import materialize, new_temp_path

MERGES_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS, MIX_BUDGET = (3, 1, 2), 1.5
SHARDS = 16


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on the corpus with a 10% holdout."""
    docs = load(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    ).eqNullSafe(0)
    model = train_class_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), MergeTable(tokenizer_file(MERGES_FILE))
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return (
        SourceMixer(
            load(spark, data_dir, "documents"),
            round_robin_weights(SOURCE_WEIGHTS),
            [MIX_BUDGET],
        )
        .report()
        .drop("budget")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to byte-balanced shards, with their position (``slot``) and a checksum for verification."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    doc_sizes = materialize(
        load(spark, data_dir, "documents").select(
            "doc_id", record_size().alias("size"), checksum
        )
    )
    slot_maps = SlotMapStore(spark, new_temp_path(spark, "slot-maps"))
    id_or_checksum = F.coalesce("doc_id", "text_crc32")
    assigned = assign_shards(
        doc_sizes, slot_maps, SHARDS, F.col("size"), key=id_or_checksum
    )
    return assigned.select(
        *doc_sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag the one to keep in each group."""
    return near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result, using language references built from the corpus."""
    docs = load(spark, data_dir, "documents")
    return evaluate_quality(docs, build_language_references(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100+ bytes that occur earlier in the corpus, and hash the remaining text."""
    deduplicated = find_repeats(load(spark, data_dir, "documents"), min_bytes=100)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and group embeddings within each label at 0.98 cosine similarity, and flag the one to keep in each group."""
    return vector_duplicate_groups(load(spark, data_dir, "embeddings"), threshold=0.98)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    tokenizer = load_ranks(tokenizer_file(RANKS_FILE))
    encoded = encode(
        load(spark, data_dir, "documents"), tokenizer, ["packed_ids", "decoded"]
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)
