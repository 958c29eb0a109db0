"""Ingestion jobs that validate input and quarantine invalid records, plus a data generator for load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.errors import check_row_count
from logstrata.operators.amplify import (
    COPIES_PER_UNIT,
    perturb,
    replicate,
    rewrite_lines,
)
from logstrata.operators.parse import validate_lines, repartition_if_needed
from logstrata.schemas import LOG_LINES, RAW
from logstrata.session import run_concurrently
from logstrata.sources.csv import read_csv_checked
from logstrata.sources.files import Folder
from logstrata.sources.scratch import Scratch
from logstrata.sources.tables import write_parquet
from logstrata.sources.text import write_lines


def quarantine_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write valid log lines as a raw layer, quarantine invalid ones with a reason, and return the quarantined rows.

    A single write overwrites both ``path/verdict=accepted`` and ``path/verdict=rejected``. In each partition, the
    other's columns are null. The job fails if their combined row count differs from the input's.
    """
    spark = lines_df.sparkSession
    is_rejected = F.col("reason").isNotNull()
    validated_df = validate_lines(repartition_if_needed(lines_df)).withColumn(
        "id", F.col("line_id")
    )
    validated_df = validated_df.select(
        *[F.when(~is_rejected, F.col(name)).alias(name) for name in RAW.names],
        *[F.when(is_rejected, F.col(name)).alias(name) for name in LOG_LINES.names],
        "reason",
    )
    verdict = F.when(is_rejected, "rejected").otherwise("accepted")
    validated_df.withColumn("verdict", verdict).write.parquet(
        path, "overwrite", partitionBy="verdict"
    )

    def read_or_create_partition(verdict: str) -> DataFrame:
        if not Folder(spark, path).has(f"verdict={verdict}"):
            return write_parquet(validated_df.limit(0), f"{path}/verdict={verdict}")
        return spark.read.schema(validated_df.schema).parquet(
            f"{path}/verdict={verdict}"
        )

    raw_df = read_or_create_partition("accepted")
    quarantine_df = read_or_create_partition("rejected")
    check_row_count(
        "accepted and rejected lines",
        *run_concurrently(spark, raw_df.union(quarantine_df).count, lines_df.count),
    )
    return quarantine_df.select(*LOG_LINES.names, "reason")


def import_raw_csv(
    spark: SparkSession, csv_path: str, raw_path: str, quarantine_path: str
) -> DataFrame:
    """Import a raw-layer CSV folder as Parquet, quarantine its malformed lines, and return the valid rows."""
    with Scratch(spark) as scratch:
        valid_df, malformed_df = read_csv_checked(scratch, csv_path, RAW)
        raw_df, _ = run_concurrently(
            spark,
            lambda: write_parquet(valid_df, raw_path),
            lambda: write_parquet(malformed_df, quarantine_path),
        )
    return raw_df


def replicate_log(
    lines_df: DataFrame, path: str, units: int = 1, seed: int | None = None
) -> DataFrame:
    """Write 1,000 copies of a log per unit as text files, and return the generated lines.

    Without a seed the copies are exact. With one, some hosts, methods and timestamps vary between copies.
    """
    num_copies = units * COPIES_PER_UNIT
    replicated_df = (
        replicate(lines_df, num_copies)
        if seed is None
        else rewrite_lines(perturb(lines_df, num_copies, seed))
    )
    write_lines(replicated_df, path)
    return replicated_df
