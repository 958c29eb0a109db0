"""Output destinations for the tables published by the layer jobs."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logstrata.schemas import (
    CLEANSED_TABLE,
    CURATED_TABLE,
    PER_HOST_TABLE,
    PUBLISHED_TABLES,
    RAW_TABLE,
    TOTALS_TABLE,
)
from logstrata.session import run_concurrently
from logstrata.sources.copies import CatalogTables, CsvFolders
from logstrata.sources.files import Folder
from logstrata.sources.partitioning import BY_LOGGED_DAY, Partitioning, by_day
from logstrata.sources.scratch import new_temp_path
from logstrata.sources.versioned import VersionedTable
from logstrata.sources.warehouse import Warehouse, configured_warehouse

log = logging.getLogger(__name__)

# Subfolder where a job that updates a root incrementally stores its own tables.
LIVE_FOLDER = "live"

DAY_PARTITIONING = {
    RAW_TABLE: BY_LOGGED_DAY,
    CLEANSED_TABLE: by_day(),
    CURATED_TABLE: by_day(),
    PER_HOST_TABLE: by_day("day_hour"),
    TOTALS_TABLE: by_day("day_hour"),
}


@dataclass(frozen=True)
class Destination:
    """An output folder, with an optional warehouse and catalog database.

    Table NAME is stored as Parquet in ``root/tables/NAME``, which backs the catalog table of the same name, and as
    CSV with a header in ``root/csv/NAME``. Job metrics are written to ``root/reports``. With ``by_day``, every copy
    is partitioned by day, so queries can prune partitions and the ``upkeep`` jobs can overwrite them. Because those
    jobs repeatedly rewrite whole partitions, the CSV files of a partitioned root are gzipped.
    """

    root: str
    warehouse: Warehouse | None = None
    database: str | None = None
    by_day: bool = False

    @property
    def catalog(self) -> CatalogTables:
        """The Parquet folders and their catalog entries."""
        return CatalogTables(f"{self.root}/tables", database=self.database)

    @property
    def exports(self) -> dict[str, Warehouse]:
        """The export targets by name: CSV and, if configured, the warehouse."""
        csv = CsvFolders(
            f"{self.root}/csv", compression="gzip" if self.by_day else "none"
        )
        return {"csv": csv} | ({"warehouse": self.warehouse} if self.warehouse else {})

    @property
    def targets(self) -> list[Warehouse]:
        """The catalog and all export targets."""
        return [self.catalog, *self.exports.values()]

    def table_path(self, table: str) -> str:
        """Return the path of the table's Parquet folder."""
        return f"{self.root}/tables/{table}"

    def csv_path(self, table: str) -> str:
        """Return the path of the table's CSV folder."""
        return f"{self.root}/csv/{table}"

    def publish(self, df: DataFrame, table: str, in_days: bool = False) -> DataFrame:
        """Overwrite a table in every target and return the stored rows. ``df`` is evaluated only once."""
        stored_df = self.store(df, table, in_days=in_days)
        self.export(stored_df, table)
        return stored_df

    def store(
        self,
        df: DataFrame,
        table: str,
        final_transform: Callable | None = None,
        in_days: bool = False,
    ) -> DataFrame:
        """Overwrite the catalog table and its files, and return the rows. ``final_transform`` runs in the write tasks.

        Set ``in_days`` to skip the shuffle when the input files are already partitioned by day.
        """
        # Each log file covers about one day, so raw rows can be partitioned by day without a shuffle.
        if self.by_day and table != RAW_TABLE and not in_days:
            df = DAY_PARTITIONING[table].gather(df).select(*df.columns)
        self.catalog.load(
            final_transform(df) if final_transform else df, table, self._layout(table)
        )
        if self.has_pending_days(df.sparkSession, table):
            stale_pending = self.pending(df.sparkSession, table)
            stale_pending.commit(replacing=stale_pending.partitions, notes={"days": []})
        return self.read(df.sparkSession, table)

    def export(self, stored_df: DataFrame, table: str) -> None:
        """Overwrite the CSV and warehouse copies of a stored table."""
        load_tasks = [
            partial(target.load, stored_df, table, self._layout(table))
            for target in self.exports.values()
        ]
        run_concurrently(stored_df.sparkSession, *load_tasks)

    def report(
        self, spark: SparkSession, name: str, metrics: Mapping[str, int]
    ) -> None:
        """Log a job's metrics and write them to ``root/reports/NAME.json``."""
        log.info("%s: %s", name, metrics)
        Folder(spark, f"{self.root}/reports").write_text(
            f"{name}.json", json.dumps(metrics)
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a stored table."""
        return self.catalog.read(spark, table, PUBLISHED_TABLES[table])

    def copies(self, spark: SparkSession, table: str) -> dict[str, DataFrame]:
        """Read every copy of a published table, keyed by target name."""
        exported = {
            name: target.read(spark, table, PUBLISHED_TABLES[table])
            for name, target in self.exports.items()
        }
        return {"parquet": self.read(spark, table)} | exported

    def holds(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table's Parquet and CSV folders both have a ``_SUCCESS`` marker."""
        return all(
            Folder(spark, path).has("_SUCCESS")
            for path in (self.table_path(table), self.csv_path(table))
        )

    def pending(self, spark: SparkSession, table: str) -> VersionedTable:
        """Return the staging table that holds new rows for the ``days`` in its notes until every target is updated."""
        return VersionedTable(
            spark,
            f"{self.root}/_pending/{table}",
            PUBLISHED_TABLES[table],
            DAY_PARTITIONING[table],
        )

    def has_pending_days(self, spark: SparkSession, table: str) -> bool:
        """Return whether an ``upkeep`` job was interrupted while overwriting partitions of the table."""
        return bool(self.pending(spark, table).notes.get("days"))

    def _layout(self, table: str) -> Partitioning | None:
        return DAY_PARTITIONING[table] if self.by_day else None


def configured_destination(
    spark: SparkSession, by_day: bool = False, throwaway: bool = False
) -> Destination:
    """Where a ready-made query publishes: ``spark.logstrata.output`` and ``spark.logstrata.database``, if they are set.

    Otherwise, or if the query must start from nothing, the files last only as long as the application. A lasting
    catalog then gets them in a database of their own, so that no real table is left pointing at nothing.
    """
    root = None if throwaway else spark.conf.get("spark.logstrata.output", None)
    database = spark.conf.get("spark.logstrata.database", None)
    if not root:
        root = new_temp_path(spark, "layers")
        database = (
            None
            if spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
            else "logstrata_scratch"
        )
    return Destination(
        root,
        configured_warehouse(spark, default_folder=f"{root}/warehouse"),
        database,
        by_day,
    )
