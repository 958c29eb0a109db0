"""Read and write CSV directories, the format used to exchange layers with other tools.

Fields are quoted where needed, a backslash escapes a quote or a backslash, and whitespace is preserved. Nulls are
written as empty fields and empty strings as ``""``, so data round-trips exactly through ``write_csv`` and ``read_csv``.
"""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from logstrata.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from logstrata.session import limit_listing_parallelism
from logstrata.sources.scratch import Scratch
from logstrata.sources.text import read_lines

_DIALECT = {
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, so the files are not splittable. Cap the rows per file to keep read tasks small.
WRITE_OPTIONS = _DIALECT | {
    "header": "true",
    "lineSep": "\n",
    "maxRecordsPerFile": "500000",
}

# Matches one CSV field: quoted, unquoted or empty.
_FIELD = r'(?>"(?:[^"\\]++|\\.)*+"|[^,"][^,]*+|)'


class _ColumnType(NamedTuple):
    """An inferable column type: the regex for its values, its Spark type, and the narrower types it also accepts."""

    pattern: str
    type: DataType
    also_holds: tuple[str, ...] = ()


# Ordered from narrowest to widest. Anything else falls back to string.
_COLUMN_TYPES = {
    "integer": _ColumnType(r"[+-]?\d++", LONG),
    "number": _ColumnType(
        r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
        DOUBLE,
        also_holds=("integer",),
    ),
    "timestamp": _ColumnType(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)?", TIME
    ),
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers in parallel, overwriting ``path``."""
    rows.write.options(**WRITE_OPTIONS).csv(path, "overwrite")


def write_single_csv(rows: DataFrame, path: str) -> None:
    """Write a single CSV file with a header, overwriting the directory at ``path``.

    The rows are computed in parallel but written by one task, so use this for summaries rather than whole layers.
    """
    rows.repartition(1).write.options(**WRITE_OPTIONS).option(
        "maxRecordsPerFile", 0
    ).csv(path, "overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory written by ``write_csv``. Without a schema, all columns are strings.

    Fails on a malformed row, or on a header that does not match the schema's column names and order.
    """
    with limit_listing_parallelism(spark):
        return _reader(spark).csv(
            path, schema, header=True, multiLine=True, lineSep="\n", mode="FAILFAST"
        )


def read_csv_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_csv``, but requires one row per line, so a large file can be split across tasks."""
    return _reader(spark).csv(path, schema, header=True, mode="FAILFAST")


def _reader(spark: SparkSession) -> DataFrameReader:
    # nullValue defaults to the empty string, which would make Spark read "" as null too.
    unused_null_marker = uuid4().hex
    return spark.read.options(
        **_DIALECT,
        nullValue=unused_null_marker,
        enforceSchema=False,
        recursiveFileLookup=True,
    )


def read_csv_checked(
    scratch: Scratch, path: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read and validate external CSV files, returning the valid rows and the malformed lines.

    A row is valid if it has one field per column, each of the declared type, and its first field is not null. Empty
    fields are read as null. Blank lines are skipped, as is each file's header (its first non-blank line). Malformed
    lines are returned unchanged in ``value``, with their ``source_file`` and a rejection ``reason``.
    """
    lines = (
        read_lines(scratch.spark, path)
        .filter(~_is_blank())
        .withColumn("head", _leading_fields(len(schema)))
    )
    options = _DIALECT | {"columnNameOfCorruptRecord": "_unparsed"}
    fields = F.from_csv(
        "head", build_schema(schema, _unparsed=TEXT).simpleString(), options
    )
    is_malformed = F.isnotnull("fields._unparsed") | (F.col("head") != F.col("value"))
    reason = F.when(is_malformed, "bad_fields").when(
        F.isnull(f"fields.{schema.names[0]}"), "no_id"
    )
    parsed_df = lines.withColumn("fields", fields).select(
        "source_file",
        "position",
        "fields",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
    )
    parsed_df = scratch.store(parsed_df)
    headers_df = scratch.store(
        parsed_df.groupBy("source_file").agg(F.min("position").alias("position"))
    )
    records_df = parsed_df.join(headers_df, "position", "left_anti")
    valid_df = (
        records_df.filter(F.isnull("reason")).select("fields.*").drop("_unparsed")
    )
    return valid_df, records_df.filter(F.isnotnull("reason")).select(
        "source_file", "value", "reason"
    )


def read_csv_by_position(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Parse non-blank lines, headers included, as strings ``_c0``, ..., truncated or padded to ``num_columns``."""
    lines = read_lines(spark, path).filter(~_is_blank())
    ddl = ", ".join(f"_c{position} string" for position in range(num_columns))
    return lines.select(
        F.from_csv(_leading_fields(num_columns), ddl, _DIALECT).alias("fields")
    ).select("fields.*")


def infer_column_types(spark: SparkSession, path: str) -> DataFrame:
    """Infer the column types of a directory of CSV files with headers.

    Returns each column's ``ordinal``, the narrowest ``kind`` that fits all its non-empty values (``integer``,
    ``number``, ``timestamp`` or ``string``) and their count, ``filled_rows``. Types and counts take a single pass.
    """
    raw_df = read_csv(spark, path)
    value = F.col("value")
    cells = raw_df.select(F.posexplode(F.array("*")).alias("position", "value")).filter(
        value != ""
    )
    cell_type = _first_matching_type(
        {name: value.rlike(rf"\A{t.pattern}\z") for name, t in _COLUMN_TYPES.items()}
    )
    counts = cells.groupBy("position", cell_type).count()

    type_checks = {
        name: F.bool_and(F.col("kind").isin(name, *t.also_holds))
        for name, t in _COLUMN_TYPES.items()
    }
    header = spark.range(1).select(
        F.posexplode(F.lit(raw_df.columns)).alias("position", "column_name")
    )
    columns = header.join(counts, "position", "left").groupBy(
        "column_name", (F.col("position") + 1).alias("ordinal")
    )
    return columns.agg(
        _first_matching_type(type_checks),
        F.coalesce(F.sum("count"), F.lit(0)).alias("filled_rows"),
    )


def infer_csv_schema(spark: SparkSession, path: str) -> StructType:
    """Build a schema for ``read_csv`` from the result of ``infer_column_types``."""
    types = {name: t.type for name, t in _COLUMN_TYPES.items()}
    columns = sorted(
        infer_column_types(spark, path).collect(), key=lambda column: column.ordinal
    )
    return build_schema(
        **{column.column_name: types.get(column.kind, TEXT) for column in columns}
    )


def _first_matching_type(checks: dict[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(check, name) for name, check in checks.items()], F.lit("string")
    ).alias("kind")


def _leading_fields(count: int) -> Column:
    """Truncate the line to its first ``count`` fields, because the CSV parser fails on very wide lines."""
    return F.regexp_extract(
        "value", rf"(?s)\A{_FIELD}(?:,{_FIELD}){{0,{count - 1}}}+", 0
    )


def _is_blank() -> Column:
    return F.trim("value") == ""
