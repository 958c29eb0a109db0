"""Read and write directories of plain-text log files.

A log file is identified by its path relative to the directory. Spark writes each log file as a ``source_file=NAME``
partition of part files, so that a large one can be written in parallel; it is read back as ``NAME``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstrata.functions.measures import row_count
from logstrata.functions.text import first_match
from logstrata.operators.lookup import lookup_join
from logstrata.session import limit_listing_parallelism
from logstrata.sources.files import Folder
from logstrata.sources.scratch import materialize

# The partition value Spark writes for an empty file name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ZONE_BITS = 52


def list_log_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``source_file`` of each non-empty file under ``path`` without opening any files."""
    with limit_listing_parallelism(spark):
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.filter("length > 0").select(_source_file(spark, path)).distinct()


def read_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read each line under ``path`` as ``source_file``, ``value`` and ``position``, decompressing files as needed.

    If ``file_names`` is given, only those files are opened. Positions are unique and increase within a file, but depend
    on how Spark splits the files: ``stretch`` identifies an input split, within which ``row`` numbers are consecutive.
    """
    with limit_listing_parallelism(spark):
        lines = spark.read.text(path, recursiveFileLookup=True)
    if file_names is not None:
        lines = lines.filter(_source_file(spark, path).isin(file_names))
    part = F.coalesce(
        first_match("_metadata.file_name", r"^part-(\d+)").try_cast("int"), F.lit(0)
    ).alias("part")
    input_split = F.struct(
        part, "_metadata.file_path", "_metadata.file_block_start"
    ).alias("stretch")
    position = F.struct(
        input_split, F.monotonically_increasing_id().alias("row")
    ).alias("position")
    return lines.select(_source_file(spark, path), "value", position)


def read_numbered_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Materialize the lines and return their ``line_id``, ``source_file``, ``value`` and 1-based ``line_no``.

    A file's IDs are sequential, starting from a hash of its URI and first line. They are therefore stable regardless
    of input splits, other files read or appended lines, and separate loads get distinct IDs. If the ID ranges of two
    files in one load would overlap, the later range is shifted up.
    """
    lines = materialize(
        read_lines(spark, path, file_names).select("source_file", "value", "position.*")
    )
    first_hash = F.min_by(F.xxhash64("stretch.file_path", "value"), "row").alias(
        "opening"
    )
    splits = lines.groupBy("source_file", "stretch").agg(
        F.min("row").alias("first"), row_count("size"), first_hash
    )

    file_window = Window.partitionBy("source_file").orderBy("stretch")
    size = F.col("size")
    # The high bits select an ID bucket (zone). Clear the next bit so a file's IDs cannot overflow into another bucket.
    base_id = (
        F.first("opening")
        .over(file_window)
        .bitwiseAND(2**63 - 1 - 2 ** (_ZONE_BITS - 1))
    )
    splits = splits.withColumns(
        {"before": F.sum(size).over(file_window) - size, "origin": base_id}
    )
    bucket_window = Window.partitionBy(F.shiftright("origin", _ZONE_BITS)).orderBy(
        "origin", "source_file", "stretch"
    )
    splits = splits.withColumn("taken", F.sum(size).over(bucket_window) - size)
    first_id = (
        F.col("taken") + F.max(F.col("origin") - F.col("taken")).over(bucket_window)
    ).alias("first_id")
    splits = materialize(splits.select("stretch", "first", "before", first_id))
    return lookup_join(lines, splits, ["stretch"], spread_by=["row"]).selectExpr(
        "first_id + (row - first) AS line_id",
        "source_file",
        "value",
        "before + (row - first) + 1 AS line_no",
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``line_id``, ``source_file`` and ``value``, with the stable IDs from ``read_numbered_lines``."""
    return read_numbered_lines(spark, path).drop("line_no")


def watch_log_files(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    max_age_days: int = 36500,
) -> DataFrame:
    """Return a streaming DataFrame of ``source_file`` and ``value`` for files arriving under ``path``.

    Spark tracks processed files by name and skips those over ``max_age_days`` older than the newest. Log shippers
    preserve modification times, so the default skips none. ``plans.nightly`` tracks its processed files in a table.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("maxFileAge", f"{max_age_days}d")
        .text(path)
        .select(_source_file(spark, path), "value")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``value`` column as text, one file per task, overwriting ``path``."""
    lines.select("value").write.mode("overwrite").text(path)


def write_log_files(lines: DataFrame, path: str) -> None:
    """Write lines as text, partitioned by ``source_file`` and sorted by ``line_id``. ``path`` must not exist yet."""
    sort_keys = "source_file", "line_id"
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_lines.select("source_file", "value").write.partitionBy("source_file").text(
        path
    )


def _source_file(spark: SparkSession, path: str) -> Column:
    """Derive ``source_file`` from the file URI. This runs once per line, so the URI is trimmed before decoding."""
    uri = F.col("_metadata.file_path")
    parent_dir = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    # Partition values are percent-encoded twice: in the directory name and in the URI. Most only need slashes decoded.
    escaped = F.replace(
        F.substring_index(parent_dir, "=", -1), F.lit("%252F"), F.lit("/")
    )
    partition_value = F.when(
        escaped.contains("%"), _unescape(_unescape(escaped))
    ).otherwise(escaped)
    root_uri = Folder(spark, path).uri().rstrip("/") + "/"
    relative_path = F.when(
        uri.startswith(root_uri), F.substr(uri, F.lit(len(root_uri) + 1))
    ).otherwise(uri)
    name = F.when(parent_dir.startswith("source_file="), partition_value).otherwise(
        _unescape(relative_path)
    )
    return F.replace(name, F.lit(_HIVE_DEFAULT_PARTITION)).alias("source_file")


def _unescape(name: Column) -> Column:
    return F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
