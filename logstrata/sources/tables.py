"""Read and write Parquet directories and catalog tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logstrata.operators.relational import union_all
from logstrata.schemas import INPUT_TABLES
from logstrata.sources.files import Folder


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_table(
    rows: DataFrame, name: str, path: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Save a catalog table as Parquet and return it. Without ``path``, the catalog manages the table's location."""
    # Qualify the path, or the catalog would resolve a relative one against its own directory.
    options = {"path": Folder(rows.sparkSession, path).qualified_path()} if path else {}
    rows.write.saveAsTable(name, format="parquet", mode=mode, **options)
    return rows.sparkSession.table(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Select all rows of a catalog table using SQL."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", {"name": name})


def preview_table(
    spark: SparkSession, name: str, order_by: str, rows: int = 10
) -> DataFrame:
    """Return a catalog table's first rows by ``order_by``. Each task keeps only its top N, avoiding a full sort."""
    query = "SELECT * FROM IDENTIFIER(:name) ORDER BY IDENTIFIER(:order_by) LIMIT :rows"
    return spark.sql(query, {"name": name, "order_by": order_by, "rows": rows})


def count_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each given catalog table."""
    query = "SELECT substring_index(:name, '.', -1) AS table_name, count(*) AS row_count FROM IDENTIFIER(:name)"
    return union_all(*[spark.sql(query, {"name": name}) for name in names])
