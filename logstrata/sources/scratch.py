"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Lineage is cut by writing Parquet there. Such a cut survives the loss of any executor, and it tells Spark the true
size of the data, so a side is broadcast only when it is measured to be small and is shuffled otherwise.
"""

import tempfile
from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from logstrata.functions.measures import row_count
from logstrata.sources.files import OwnedFolder
from logstrata.sources.tables import write_parquet


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logstrata-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory that is deleted when the application exits."""
    folder = OwnedFolder(spark, shared_folder(spark), "logstrata")
    folder.create()
    folder.remove_at_exit()
    return f"{folder.path}/{label}"


class Scratch:
    """Context manager that stores a step's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = OwnedFolder(spark, shared_folder(spark), "logstrata-scratch")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. Partitioning by ``split_by`` enables partition pruning."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        df.write.parquet(path, partitionBy=split_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def size(self) -> int:
        """Return the total size in bytes of the tables stored so far."""
        return self._folder.size()

    def store_measured(
        self, df: DataFrame, *metrics: Column, split_by: str | None = None
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also return aggregate metrics observed during the write.

        Spark counts each write task once, so the metrics stay exact when tasks are retried.
        """
        observation = Observation()
        return self.store(df.observe(observation, *metrics), split_by), observation.get

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the row count."""
        stored_df, metrics = self.store_measured(df, row_count("rows"))
        return stored_df, metrics["rows"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back. The files are kept until the application exits."""
    return write_parquet(df, new_temp_path(df.sparkSession, "result"))
