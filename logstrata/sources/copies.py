"""The two copies of a published table stored under its root: Parquet registered in the catalog, and CSV."""

from collections.abc import Sequence, Set
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logstrata.session import limit_listing_parallelism
from logstrata.sources.csv import WRITE_OPTIONS, read_csv
from logstrata.sources.files import Folder
from logstrata.sources.partitioning import Partitioning
from logstrata.sources.versioned import VersionedTable, partition_of
from logstrata.sources.warehouse import FolderWarehouse


@dataclass(frozen=True)
class CsvFolders(FolderWarehouse):
    """One folder of headered CSV files per table. ``spark.logstrata.csv.compression`` overrides ``compression``."""

    format: str = "csv"
    compression: str = "none"

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return read_csv(spark, f"{self.root}/{table}", schema)

    def load(
        self, rows: DataFrame, table: str, partitioning: Partitioning | None = None
    ) -> None:
        """Overwrite the table without re-parsing it for a row count, since Spark commits each task's files once."""
        self.overwrite(rows, table, partitioning)

    def _save(
        self,
        rows: DataFrame,
        folder: str,
        partitioning: Partitioning | None,
        mode: str,
        **options: str,
    ) -> None:
        compression = rows.sparkSession.conf.get(
            "spark.logstrata.csv.compression", self.compression
        )
        options |= {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
        super()._save(rows, folder, partitioning, mode, **WRITE_OPTIONS, **options)


@dataclass(frozen=True)
class CatalogTables(FolderWarehouse):
    """External Parquet tables registered in a catalog ``database``, with day or hour as the partition column."""

    database: str | None = None

    def name_of(self, table: str) -> str:
        """Return the table's catalog name, qualified with the database if one is set."""
        return f"{self.database}.{table}" if self.database else table

    def load(
        self, rows: DataFrame, table: str, partitioning: Partitioning | None = None
    ) -> None:
        """Overwrite the data files, then drop and recreate the catalog table."""
        self.overwrite(rows, table, partitioning)
        rows.sparkSession.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": self.name_of(table)}
        )
        self._create(
            rows.sparkSession, table, rows.schema, partitioning and partitioning.name
        )

    def refresh(self, layer: VersionedTable, table: str, partitions: Set[str]) -> None:
        super().refresh(layer, table, partitions)
        self._announce(layer, table, partitions)

    def extend(self, layer: VersionedTable, table: str, folders: Sequence[str]) -> None:
        super().extend(layer, table, folders)
        self._announce(layer, table, set(map(partition_of, folders)))

    def partition_column(self, spark: SparkSession, table: str) -> str | None:
        """Infer the partition column name from the table's partition directories, if it has any."""
        partition_dir = Folder(spark, f"{self.root}/{table}").last_name("*=*")
        return partition_dir and partition_dir.partition("=")[0]

    def attach(
        self, spark: SparkSession, table: str, fallback_schema: StructType
    ) -> None:
        """Register a stored table in the catalog, using its files' schema, or ``fallback_schema`` if it has no files.

        Does nothing if it is already registered at this location. Raises ``ValueError`` if another table has the name.
        """
        if self._is_attached(spark, table):
            return
        if spark.catalog.tableExists(self.name_of(table)):
            raise ValueError(
                f"the catalog has another table called {self.name_of(table)}"
            )
        data_files = self.read(spark, table, fallback_schema).inputFiles()
        schema = (
            spark.read.parquet(data_files[0]).schema if data_files else fallback_schema
        )
        self._create(spark, table, schema, self.partition_column(spark, table))

    def _is_attached(self, spark: SparkSession, table: str) -> bool:
        if not spark.catalog.tableExists(self.name_of(table)):
            return False
        details = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name_of(table)}
        ).collect()
        locations = [
            Folder(spark, value).uri()
            for name, value, _ in details
            if name == "Location"
        ]
        return locations == [Folder(spark, f"{self.root}/{table}").uri()]

    def _create(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        partition_column: str | None,
    ) -> None:
        if self.database:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)",
                {"name": self.database},
            )
        partition_clause = (
            f"PARTITIONED BY ({partition_column} string)" if partition_column else ""
        )
        sql_args = {
            "name": self.name_of(table),
            "folder": Folder(spark, f"{self.root}/{table}").qualified_path(),
        }
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :folder",
            sql_args,
        )
        if partition_column:
            with limit_listing_parallelism(spark):
                self._add_partitions(
                    spark,
                    table,
                    Folder(spark, sql_args["folder"]).names(f"{partition_column}="),
                )

    def _announce(
        self, layer: VersionedTable, table: str, partitions: Set[str]
    ) -> None:
        """Register changed partitions, or recreate the table if a non-persistent catalog lost it on job restart."""
        if self._is_attached(layer.spark, table):
            self._add_partitions(
                layer.spark,
                table,
                [f"{layer.partitioning.name}={value}" for value in partitions],
            )
        elif not layer.spark.catalog.tableExists(self.name_of(table)):
            self._create(layer.spark, table, layer.schema, layer.partitioning.name)

    def _add_partitions(
        self, spark: SparkSession, table: str, partition_dirs: Sequence[str]
    ) -> None:
        if specs := " ".join(
            "PARTITION ({} = '{}')".format(*name.split("=")) for name in partition_dirs
        ):
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {specs}",
                {"name": self.name_of(table)},
            )
        spark.catalog.refreshTable(self.name_of(table))
