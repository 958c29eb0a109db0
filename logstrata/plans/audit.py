"""Reconciliation checks between the published layers, and between each table and its copies."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.errors import DataCheckError, check_row_count
from logstrata.functions.clock import (
    day_hour_label,
    day_of,
    day_of_label,
    parse_log_time,
)
from logstrata.functions.measures import METHOD_COLUMNS, row_count, sum_columns
from logstrata.operators.relational import sum_counts_by_key, union_all
from logstrata.plans.publish import DAY_PARTITIONING, Destination
from logstrata.schemas import (
    CLEANSED_TABLE,
    CURATED_TABLE,
    PER_HOST_TABLE,
    RAW_TABLE,
    TOTALS_TABLE,
)
from logstrata.session import run_concurrently
from logstrata.sources.partitioning import by_day
from logstrata.sources.scratch import materialize


def reconcile(
    raw: DataFrame, cleansed: DataFrame, per_host: DataFrame, totals: DataFrame
) -> DataFrame:
    """Reconcile daily row counts across the raw layer, the cleansed layer and both aggregates.

    Each count is computed from its own table. Raises ``DataCheckError`` if ``row_id`` has nulls or duplicates, if an
    aggregate does not match the cleansed layer, or if a day has no cleansed rows or more cleansed rows than raw rows.
    """
    is_other_method = ~F.col("method").isin(*METHOD_COLUMNS.values())
    daily_counts = sum_counts_by_key(
        ["day"],
        raw.groupBy(day_of(parse_log_time()).alias("day")).agg(row_count("raw_rows")),
        cleansed.groupBy(day_of().alias("day")).agg(
            row_count("cleansed_rows"),
            F.count_if(is_other_method).alias("other_methods"),
        ),
        per_host.groupBy(day_of_label().alias("day")).agg(
            F.sum("count_of_records").alias("per_host_total")
        ),
        totals.groupBy(day_of_label().alias("day")).agg(
            F.sum("no_of_clients").alias("hourly_total")
        ),
    )
    num_cleansed = F.col("cleansed_rows")
    num_dropped = (F.col("raw_rows") - num_cleansed).alias("dropped_rows")
    daily_counts = daily_counts.select(
        "day",
        "raw_rows",
        num_cleansed,
        num_dropped,
        "per_host_total",
        "hourly_total",
        "other_methods",
    )
    id_counts = cleansed.agg(F.count_distinct("row_id"), F.count("*"))
    report, (num_distinct_ids, num_rows) = run_concurrently(
        raw.sparkSession, lambda: materialize(daily_counts), id_counts.first
    )

    check_row_count(
        "cleansed rows with a row_id of their own", num_distinct_ids, num_rows
    )
    is_consistent = (
        num_cleansed.between(1, F.col("raw_rows"))
        & (num_cleansed == F.col("per_host_total"))
        & (num_cleansed == F.col("hourly_total"))
    )
    if mismatch := report.filter(~is_consistent).first():
        raise DataCheckError(f"the layers disagree, for example on {mismatch.asDict()}")
    return report


def count_rows_by_day(
    spark: SparkSession, destination: Destination, tables: Iterable[str]
) -> DataFrame:
    """Count rows per ``day`` in the given published tables. For aggregate tables, sum the request counts instead."""
    agg_exprs = {
        RAW_TABLE: row_count("raw_rows"),
        CLEANSED_TABLE: row_count("cleansed_rows"),
        CURATED_TABLE: row_count("curated_rows"),
        PER_HOST_TABLE: F.sum("count_of_records").alias("per_host_total"),
        TOTALS_TABLE: F.sum("no_of_clients").alias("hourly_total"),
    }

    def count_by_day(table: str) -> DataFrame:
        return (
            destination.read(spark, table)
            .groupBy(F.expr(DAY_PARTITIONING[table].expression).alias("day"))
            .agg(agg_exprs[table])
        )

    return sum_counts_by_key(["day"], *map(count_by_day, tables))


def count_rows_by_hour(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and request counts per ``day_hour`` across the five tables."""
    return sum_counts_by_key(
        ["day_hour"],
        tables[RAW_TABLE]
        .groupBy(day_hour_label(parse_log_time()).alias("day_hour"))
        .agg(row_count("raw_rows")),
        tables[CLEANSED_TABLE]
        .groupBy(day_hour_label().alias("day_hour"))
        .agg(row_count("cleansed_rows")),
        tables[CURATED_TABLE]
        .groupBy(day_hour_label().alias("day_hour"))
        .agg(row_count("curated_rows")),
        tables[TOTALS_TABLE].select("day_hour", "no_of_clients"),
        tables[PER_HOST_TABLE]
        .groupBy("day_hour")
        .agg(row_count("host_rows"), *sum_columns(*METHOD_COLUMNS)),
    )


def summarize_rewritten_days(
    before: DataFrame, after: DataFrame, rewritten_days: Iterable[str]
) -> DataFrame:
    """Report a layer's row counts per ``day`` before and after a job, and whether that day was ``rewritten``."""
    daily_counts = sum_counts_by_key(
        ["day"],
        before.groupBy(day_of().alias("day")).agg(row_count("rows_before")),
        after.groupBy(day_of().alias("day")).agg(row_count("rows_after")),
    )
    return daily_counts.withColumn(
        "rewritten", by_day("day").of_row().isin(list(rewritten_days))
    )


def compare_copies(
    spark: SparkSession, destination: Destination, tables: Iterable[str]
) -> DataFrame:
    """Report the ``row_count`` of each table ``copy`` and whether its content ``matches`` the Parquet files.

    Row counts alone miss strings truncated or timestamps shifted by a warehouse. Copies are therefore compared by a
    checksum, the sum of their row hashes, which is order-independent and takes one scan without shuffling any rows.
    """
    summaries = [
        _compute_checksum(df).withColumns(
            {"table_name": F.lit(table), "copy": F.lit(copy_name)}
        )
        for table in tables
        for copy_name, df in destination.copies(spark, table).items()
    ]
    actual = F.struct("row_count", "checksum")
    expected = F.max(F.when(F.col("copy") == "parquet", actual)).over(
        Window.partitionBy("table_name")
    )
    return union_all(*summaries).select(
        "table_name", "copy", "row_count", (actual == expected).alias("matches")
    )


def _compute_checksum(df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20)")
    return df.agg(
        row_count("row_count"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("checksum")
    )
