"""Nightly job that incrementally loads newly landed log files into all five tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.operators.lookup import lookup_join
from logstrata.operators.ordering import with_global_row_number
from logstrata.operators.parse import parse_lines, repartition_if_needed
from logstrata.plans.batches import read_added_rows, is_applied, write_idempotent
from logstrata.plans.live import DerivedLayers, PartitioningFactory, publishing
from logstrata.schemas import LONG, RAW, RAW_TABLE, TEXT, build_schema
from logstrata.sources.partitioning import BY_LOGGED_DAY, by_day
from logstrata.sources.text import list_log_files, read_numbered_lines
from logstrata.sources.versioned import VersionedTable
from logstrata.sources.warehouse import Warehouse

# Number of low bits in a row ID that hold the line number. The high bits hold the file number.
_LINE_BITS = 36


def file_load_order() -> list:
    """Return the sort keys for files within a run: the base name, which contains the date, then the path."""
    return [F.substring_index("source_file", "/", -1), "source_file"]


class LogFileLoader:
    """Load log files into five tables under ``root``, track them in a manifest, and sync the tables to ``targets``.

    A file is identified by its path relative to the landing folder, and must be complete when it lands. Each file is
    permanently assigned the next sequence number, so IDs increase across runs and deduplication keeps a request's
    first occurrence. Nightly files cover whole days, so the partitioning ``unit`` defaults to daily.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        targets: Sequence[Warehouse] = (),
        unit: PartitioningFactory = by_day,
    ):
        self._spark, self._targets = spark, targets
        self.files = VersionedTable(
            spark, f"{root}/files", build_schema(source_file=TEXT, file_no=LONG)
        )
        self.raw = VersionedTable(spark, f"{root}/{RAW_TABLE}", RAW, BY_LOGGED_DAY)
        self.layers = DerivedLayers(spark, root, unit=unit)

    def load(self, landing_path: str) -> int:
        """Resume any interrupted run, load the files not yet in the manifest, and return the number of new files."""
        run_id = self.files.notes.get("batch", 0)
        if run_id > self.files.notes.get("finished", 0):
            self._carry_through(landing_path, run_id)

        new_files_df = list_log_files(self._spark, landing_path).join(
            self.files.read(), "source_file", "left_anti"
        )
        new_files_df = with_global_row_number(new_files_df, file_load_order(), "place")
        loaded_count = self.files.notes.get("files", 0)
        if new_count := new_files_df.count():
            write_idempotent(
                self.files,
                new_files_df.withColumn("file_no", F.col("place") + loaded_count),
                run_id + 1,
                files=loaded_count + new_count,
            )
            self._carry_through(landing_path, run_id + 1)
        return new_count

    def traced(self, df: DataFrame, id_column: str = "row_id") -> DataFrame:
        """Add the ``source_file`` and ``line_no`` lineage columns, decoded from each row's ID."""
        id_parts = {
            "file_no": F.shiftright(id_column, _LINE_BITS),
            "line_no": F.col(id_column) % 2**_LINE_BITS,
        }
        return lookup_join(
            df.withColumns(id_parts), self.files.read(), ["file_no"]
        ).drop("file_no")

    def _carry_through(self, landing_path: str, run_id: int) -> None:
        with publishing(
            {RAW_TABLE: self.raw, **self.layers.tables}, self._targets, run_id
        ):
            if not is_applied(self.raw, run_id):
                write_idempotent(
                    self.raw,
                    parse_lines(
                        self._lines(landing_path, read_added_rows(self.files, run_id))
                    ),
                    run_id,
                )
            self.layers.apply(read_added_rows(self.raw, run_id), run_id)
        self.files.commit(notes={"finished": run_id})

    def _lines(self, landing_path: str, files_df: DataFrame) -> DataFrame:
        # The driver already holds the path of every file it plans to read, so collecting one run's paths is cheap.
        lines_df = read_numbered_lines(
            self._spark, landing_path, [row.source_file for row in files_df.collect()]
        )
        line_id = (F.shiftleft("file_no", _LINE_BITS) + F.col("line_no")).alias(
            "line_id"
        )
        return repartition_if_needed(
            lookup_join(
                lines_df, files_df, ["source_file"], spread_by=["line_no"]
            ).select(line_id, "value")
        )
