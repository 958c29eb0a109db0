"""Warehouse sinks for published tables. The caller selects the sink type and supplies all locations and credentials."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence, Set
from contextlib import closing, nullcontext
from dataclasses import dataclass, field
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstrata.errors import DataCheckError, check_row_count
from logstrata.functions.measures import row_count
from logstrata.schemas import LONG
from logstrata.session import run_concurrently, limit_listing_parallelism
from logstrata.sources.partitioning import (
    Partitioning,
    use_small_tasks,
    sortable_splits,
)
from logstrata.sources.versioned import VersionedTable, partition_of

log = logging.getLogger(__name__)

_CONFIG_PREFIX = "spark.logstrata.warehouse."
_MAX_LOAD_RETRIES = 2

# Partition key in database tables: the digits of the row's day or hour partition, or 0 if there are none.
_PERIOD_COLUMN = "period_no"


class Warehouse(ABC):
    """An external sink that stores typed copies of the pipeline's tables."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table from the warehouse."""

    @abstractmethod
    def overwrite(
        self, rows: DataFrame, table: str, partitioning: Partitioning | None = None
    ) -> None:
        """Create or replace a table. Pass ``partitioning`` to allow partition-level updates later."""

    @abstractmethod
    def refresh(self, layer: VersionedTable, table: str, partitions: Set[str]) -> None:
        """Overwrite the given day or hour partitions from ``layer``, clearing any that are empty in the layer.

        The operation is idempotent and writes no rows outside these partitions.
        """

    @abstractmethod
    def extend(self, layer: VersionedTable, table: str, folders: Sequence[str]) -> None:
        """Append the rows in ``folders``, which must cover everything added to those partitions of ``layer``."""

    def count(self, spark: SparkSession, table: str, schema: StructType) -> int:
        """Return the row count of a warehouse table."""
        return self.read(spark, table, schema).count()

    def load(
        self, rows: DataFrame, table: str, partitioning: Partitioning | None = None
    ) -> None:
        """Overwrite a table with materialized rows and validate its row count against the number written."""

        def overwrite_and_validate() -> None:
            observation = Observation()
            self.overwrite(
                rows.observe(observation, row_count("rows")), table, partitioning
            )
            check_row_count(
                f"warehouse table {table}",
                self.count(rows.sparkSession, table, rows.schema),
                observation.get["rows"],
            )

        _load_with_retries(overwrite_and_validate)


@dataclass(frozen=True)
class FolderWarehouse(Warehouse):
    """A file-based warehouse that stores each table as a directory of plain Parquet or ORC files.

    If set, ``file_bytes`` is the target file size for refreshed partitions.
    """

    root: str
    format: str = "parquet"
    file_bytes: int | None = None

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        with limit_listing_parallelism(spark):
            return spark.read.load(
                f"{self.root}/{table}", self.format, schema, recursiveFileLookup=True
            )

    def overwrite(
        self, rows: DataFrame, table: str, partitioning: Partitioning | None = None
    ) -> None:
        self._save(
            rows, table, partitioning, "overwrite", partitionOverwriteMode="static"
        )

    def refresh(self, layer: VersionedTable, table: str, partitions: Set[str]) -> None:
        if non_empty := sorted(partitions & layer.partitions):
            df = (
                self._in_files(layer, non_empty)
                if self.file_bytes
                else layer.read(non_empty)
            )
            self._save(
                df,
                table,
                layer.partitioning,
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        empty_paths = [
            f"{table}/{layer.partitioning.name}={partition}"
            for partition in partitions - layer.partitions
        ]
        empty_df = layer.read([])
        run_concurrently(
            layer.spark,
            *[
                partial(self._save, empty_df, path, None, "overwrite")
                for path in empty_paths
            ],
        )

    def extend(self, layer: VersionedTable, table: str, folders: Sequence[str]) -> None:
        self._save(layer.read_folders(folders), table, layer.partitioning, "append")

    def _save(
        self,
        rows: DataFrame,
        folder: str,
        partitioning: Partitioning | None,
        mode: str,
        **options: str,
    ) -> None:
        writer = (
            partitioning.label(rows).write.partitionBy(partitioning.name)
            if partitioning
            else rows.write
        )
        with use_small_tasks(rows.sparkSession), (
            sortable_splits(rows.sparkSession) if partitioning else nullcontext()
        ):
            writer.save(f"{self.root}/{folder}", self.format, mode, **options)

    def _in_files(self, layer: VersionedTable, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions and repartition them into one task per output file."""
        map_entries, num_tasks = [], 0
        for partition in partitions:
            num_files = ceil(layer.size_of(layer.folders[partition]) / self.file_bytes)
            map_entries += [F.lit(partition), F.lit([num_tasks, num_files])]
            num_tasks += num_files
        task_range = F.create_map(*map_entries)[layer.partitioning.of_row()]
        return layer.read(partitions).repartitionById(
            num_tasks,
            task_range[0] + F.pmod(F.hash(*layer.schema.names), task_range[1]),
        )


@dataclass(frozen=True)
class ConnectorWarehouse(Warehouse):
    """A warehouse backed by any Spark connector that takes the table name as its ``dbtable`` option.

    Changed rows are loaded idempotently into a staging table. The SQL statements in ``swap`` then apply them to the
    target table. They are passed to the warehouse through the connector option named by ``statements_option``.
    """

    options: Mapping[str, str] = field(repr=False)
    format: str
    swap: str = (
        "BEGIN; DELETE FROM {table} WHERE {replaced}; INSERT INTO {table} SELECT * FROM {staging}; COMMIT"
    )
    statements_option: str = "postactions"

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return self._fetch(spark, table).to(schema)

    def overwrite(
        self, rows: DataFrame, table: str, partitioning: Partitioning | None = None
    ) -> None:
        if partitioning:
            digits = F.concat(
                F.lit("0"), F.regexp_replace(partitioning.of_row(), r"\D", "")
            )
            rows = rows.withColumn(_PERIOD_COLUMN, digits.cast("long"))
        self._send(rows, table, "overwrite")

    def refresh(self, layer: VersionedTable, table: str, partitions: Set[str]) -> None:
        self._change(layer, table, layer.folders_of(partitions), partitions)

    def extend(self, layer: VersionedTable, table: str, folders: Sequence[str]) -> None:
        try:
            self._change(layer, table, folders, set())
        except DataCheckError as error:
            log.warning("replacing the partitions instead: %s", error)
            self.refresh(layer, table, set(map(partition_of, folders)))

    def _change(
        self,
        layer: VersionedTable,
        table: str,
        folders: Sequence[str],
        replaced_partitions: Set[str],
    ) -> None:
        """Apply changes through a staging table, then validate the affected partitions' row count against ``layer``."""
        spark = layer.spark
        staging_table = f"{table}_staging"
        changed_partitions = {*replaced_partitions, *map(partition_of, folders)}
        if not changed_partitions:
            return
        self.load(layer.read_folders(folders), staging_table, layer.partitioning)
        statements = self.swap.format(
            table=table,
            staging=staging_table,
            replaced=self._in(spark, replaced_partitions),
        )
        self._execute(spark, staging_table, statements)
        actual_count = self._count_where(
            spark, table, self._in(spark, changed_partitions)
        )
        check_row_count(
            f"changed partitions of warehouse table {table}",
            actual_count,
            layer.read(changed_partitions).count(),
        )

    def _in(self, spark: SparkSession, partitions: Set[str]) -> str:
        periods = sorted(
            int("0" + "".join(filter(str.isdigit, partition)))
            for partition in partitions
        )
        return (
            f"{self._quoted(spark, _PERIOD_COLUMN)} IN ({', '.join(map(str, periods))})"
            if periods
            else "1 = 0"
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return column

    def _count_where(self, spark: SparkSession, table: str, condition: str) -> int:
        return self._fetch(spark, table).filter(condition).count()

    def _execute(
        self, spark: SparkSession, staging_table: str, statements: str
    ) -> None:
        self._send(
            self._fetch(spark, staging_table).limit(0),
            staging_table,
            "append",
            **{self.statements_option: statements},
        )

    def _fetch(self, spark: SparkSession, table: str, **options: object) -> DataFrame:
        return spark.read.load(format=self.format, **self._options_for(table) | options)

    def _send(self, rows: DataFrame, table: str, mode: str, **options: str) -> None:
        rows.write.save(
            format=self.format, mode=mode, **self._options_for(table) | options
        )

    def _options_for(self, table: str) -> dict[str, str]:
        return {**self.options, "dbtable": table}


@dataclass(frozen=True)
class JdbcWarehouse(ConnectorWarehouse):
    """A JDBC warehouse. ``options`` are Spark JDBC options such as ``url``, ``user`` and ``password``.

    Each write task opens its own connection; ``numPartitions`` limits the number of concurrent connections. The
    ``swap`` statements run in a single transaction, so readers never see a partially replaced partition.
    """

    format: str = "jdbc"
    swap: str = (
        "DELETE FROM {table} WHERE {replaced}; INSERT INTO {table} SELECT * FROM {staging}"
    )

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table in parallel, partitioning on the long column with the widest value range."""
        long_columns = [
            self._quoted(spark, column.name)
            for column in schema
            if column.dataType == LONG
        ]
        bounds = {
            name: self._ask(
                spark, f"MIN({name}) AS lowest, MAX({name}) AS highest", table
            )
            for name in long_columns
        }
        ranges = [
            (high - low, name, low, high)
            for name, (low, high) in bounds.items()
            if low is not None
        ]
        if not ranges:
            return super().read(spark, table, schema)
        _, name, low, high = max(ranges)
        partition_options = {
            "partitionColumn": name,
            "lowerBound": low,
            "upperBound": high,
        }
        return self._fetch(
            spark,
            table,
            numPartitions=spark.sparkContext.defaultParallelism,
            **partition_options,
        ).to(schema)

    def count(self, spark: SparkSession, table: str, schema: StructType) -> int:
        return self._count_where(spark, table, "1 = 1")

    def _count_where(self, spark: SparkSession, table: str, condition: str) -> int:
        return self._ask(spark, "COUNT(*) AS total", f"{table} WHERE {condition}")[0]

    def _options_for(self, table: str) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", **super()._options_for(table)}

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        ).quoteIdentifier(column)

    def _ask(self, spark: SparkSession, aggregates: str, from_clause: str) -> Row:
        """Push a single-row aggregation down to the database to avoid transferring the underlying rows."""
        return self._fetch(
            spark, f"(SELECT {aggregates} FROM {from_clause}) answer"
        ).first()

    def _execute(
        self, spark: SparkSession, staging_table: str, statements: str
    ) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.putAll({name: str(value) for name, value in self.options.items()})
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(
                self.options["url"], properties
            )
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in filter(str.strip, statements.split(";")):
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()


def configured_warehouse(
    spark: SparkSession, default_folder: str | None = None
) -> Warehouse | None:
    """The warehouse that the session's ``spark.logstrata.warehouse.*`` settings describe.

    ``folder`` names a folder of tables. Otherwise ``format`` names the connector, ``jdbc`` by default; ``swap`` and
    ``statements_option`` are as in ``ConnectorWarehouse``, and all other settings are the connector's options. Without
    any setting, the result is a warehouse in ``default_folder``, or none.
    """
    settings = {
        name.removeprefix(_CONFIG_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(_CONFIG_PREFIX)
    }
    if not settings:
        return FolderWarehouse(default_folder) if default_folder else None
    if "folder" in settings:
        return FolderWarehouse(settings["folder"], settings.get("format", "parquet"))
    kwargs = {
        name: settings.pop(name)
        for name in ("format", "swap", "statements_option")
        if name in settings
    }
    return (
        JdbcWarehouse if kwargs.get("format", "jdbc") == "jdbc" else ConnectorWarehouse
    )(settings, **kwargs)


def _load_with_retries(load_fn: Callable[[], None]) -> None:
    """Retry a load on a row count mismatch, which can occur when an executor is lost after committing."""
    for _ in range(_MAX_LOAD_RETRIES):
        try:
            return load_fn()
        except DataCheckError as error:
            log.warning("loading again: %s", error)
    return load_fn()
