"""Scratch storage for multi-stage corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from logstrata.session import default_setting
from logstrata.sources.scratch import Scratch


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space in the shared directory. Each step's shuffle files are deleted once its result is stored."""
    with default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        with Scratch(spark) as scratch:
            yield scratch
