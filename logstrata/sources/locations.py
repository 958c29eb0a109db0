"""Input locations and formats for jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logstrata.sources.csv import read_csv, read_csv_lines
from logstrata.sources.files import Folder
from logstrata.sources.text import read_log_files
from logstrata.sources.versioned import VersionedTable

FORMATS = ("parquet", "csv", "csv-lines", "text", "versioned", "table")


@dataclass(frozen=True)
class Source:
    """A job input: a directory of Parquet, CSV (with headers) or text logs, a versioned table, or a catalog table.

    The ``csv`` format supports multiline values and so needs one task per file. ``csv-lines`` requires one row per
    line and is splittable.
    """

    location: str
    format: str = "parquet"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the input with the job's declared schema."""
        match self.format:
            case "parquet":
                return _read_parquet(spark, self.location, schema)
            case "csv":
                return read_csv(spark, self.location, schema)
            case "csv-lines":
                return read_csv_lines(spark, self.location, schema)
            case "text":
                return read_log_files(spark, self.location).select(*schema.names)
            case "versioned":
                return (
                    VersionedTable.open(spark, self.location)
                    .read()
                    .select(*schema.names)
                )
            case "table":
                return spark.table(self.location).select(*schema.names).to(schema)
        raise ValueError(f"unknown format {self.format!r}, expected one of {FORMATS}")

    def is_in_days(self, spark: SparkSession) -> bool:
        """Return whether the input is a directory partitioned by day."""
        return (
            self.format != "table" and Folder(spark, self.location).count("day=*") > 0
        )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    folder = Folder(spark, path)
    # An empty table partitioned by day has no data files to infer a schema from.
    if folder.has("_SUCCESS") and not folder.count("[!_.]*"):
        return spark.read.schema(schema).parquet(path)
    # Cast from the stored schema so that a wrong path fails; passing our schema to the reader would give null rows.
    return spark.read.parquet(path).select(*schema.names).to(schema)
