"""SparkSession helpers. The library makes no permanent changes to the configuration of a caller's session."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 16


def local_session(
    base_dir: str,
    cores: int | str = "*",
    settings: Mapping[str, str] | None = None,
    task_attempts: int = 1,
) -> SparkSession:
    """Get or create a local-mode session for development and testing, with its warehouse directory under ``base_dir``.

    Without its native library, Hadoop spawns a process for every local file and another for its checksum file. To cut
    that overhead, this session uses vfork on Linux and disables checksum files; Parquet pages have their own checksums.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": f"{base_dir}/catalog",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
    }
    if sys.platform == "linux":
        defaults["spark.driver.extraJavaOptions"] = (
            "-Djdk.lang.Process.launchMechanism=VFORK"
        )
    builder = SparkSession.builder.master(f"local[{cores},{task_attempts}]").appName(
        "logstrata"
    )
    spark = builder.config(map={**defaults, **(settings or {})}).getOrCreate()
    spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    ).setWriteChecksum(False)
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a Spark config value for the duration of a ``with`` block, unless the user has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core. Spark defaults to one per directory, and tables have thousands."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, config_key, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure in argument order, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
