"""Turn raw documents into training tokens: quality filtering, fuzzy and exact deduplication, mixing and tokenisation.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. See the operators' docstrings for how null texts and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.byte_bpe import encode, load_ranks
from logstrata.llm.corpus import load, text_or_empty
from logstrata.llm.mixing import SourceMixer, round_robin_weights
from logstrata.llm.near_duplicates import drop_near_duplicates
from logstrata.llm.pieces import tokenizer_file
from logstrata.llm.quality import filter_by_quality, build_language_references
from logstrata.llm.queries import MIX_BUDGET, RANKS_FILE, SOURCE_WEIGHTS
from logstrata.llm.repeats import remove_repeats
from logstrata.llm.stages import run_stages
from logstrata.sources.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return filter_by_quality(docs, build_language_references(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove later occurrences of any 100-byte substring, drop documents left empty, and recompute ``n_chars``."""
    return remove_repeats(docs, min_bytes=100).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Upsampled copies keep their id."""
    return SourceMixer(
        docs, round_robin_weights(SOURCE_WEIGHTS), [MIX_BUDGET]
    ).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as token ids, with a ``round_trip`` flag for whether they decode to the original text."""
    hashed = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    tokenizer = load_ranks(tokenizer_file(RANKS_FILE))
    encoded = encode(
        hashed, tokenizer, ["token_ids", "decoded"], keep=hashed.drop("text").columns
    )
    return encoded.withColumn(
        "round_trip", F.xxhash64("decoded") == F.col("text_hash")
    ).drop("decoded", "text_hash")


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materialising intermediate results as Parquet."""
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    docs = load(spark, data_dir, "documents")
    with Scratch(spark) as scratch:
        for stage in initial_stages:
            docs = scratch.store(stage(spark, docs, data_dir))
        docs = materialize(penultimate_stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write each stage's result to the output directory. Reruns skip completed stages."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that all executors can reach")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    for stats in run_stages(spark, STAGES, args.corpus, args.output):
        print(
            f"{stats.stage:20}{stats.rows:>16,} rows{stats.stored_bytes:>22,} bytes  {args.output}/{stats.folder}"
        )


if __name__ == "__main__":
    main()
