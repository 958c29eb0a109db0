"""Tests for warehouse targets. JDBC tests use an in-memory Derby database embedded in the Spark JVM."""

from datetime import datetime
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from logstrata.errors import DataCheckError
from logstrata.functions.clock import DAY
from logstrata.schemas import CLEANSED
from logstrata.sources.partitioning import UNDATED, by_day, by_hour
from logstrata.sources.tables import load
from logstrata.sources.versioned import VersionedTable
from logstrata.sources.warehouse import (
    ConnectorWarehouse,
    FolderWarehouse,
    JdbcWarehouse,
    configured_warehouse,
)
from tests.compare import assert_rows_equal
from tests.samples import make_dataframe, request


class PostActionsConnector(ConnectorWarehouse):
    """Test double that uses Spark's JDBC source to emulate a connector that runs `postactions` SQL after a write."""

    def _send(self, rows, table, mode, postactions=""):
        super()._send(rows, table, mode)
        JdbcWarehouse(self.options)._execute(
            rows.sparkSession, table, postactions.replace("period_no", '"period_no"')
        )


@pytest.fixture(params=["parquet", "orc", "jdbc", "connector"])
def warehouse(request, spark, tmp_path):
    if request.param in ("parquet", "orc"):
        return FolderWarehouse(f"{tmp_path}/warehouse", request.param)
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    options = {"url": f"jdbc:derby:memory:{uuid4().hex};create=true"}
    if request.param == "jdbc":
        return JdbcWarehouse(options)
    return PostActionsConnector(
        options | {"preferTimestampNTZ": "true"}, "jdbc", JdbcWarehouse.swap
    )


def test_load_overwrites_table_and_preserves_values_and_types(
    spark, awkward_dir, warehouse
):
    long_request_df = make_dataframe(
        spark, CLEANSED, [request(-1, request="é" * 40_000)]
    )
    source_df = load(spark, awkward_dir, "cleansed_requests").union(long_request_df)
    warehouse.load(source_df.limit(5), "requests")
    warehouse.load(source_df, "requests")
    loaded_df = warehouse.read(spark, "requests", CLEANSED)
    assert loaded_df.dtypes == source_df.dtypes
    assert_rows_equal(loaded_df, source_df)


@pytest.mark.parametrize(
    ("unit", "suffix"), [(by_day, ""), (by_hour, "T00")], ids=["days", "hours"]
)
def test_refresh_syncs_with_layer_and_is_idempotent(
    spark, tmp_path, warehouse, unit, suffix
):
    layer = VersionedTable(spark, f"{tmp_path}/layer", CLEANSED, unit())
    boundary_rows = [
        request(1, timestamp=datetime(2024, 3, 5, 23, 59, 59)),
        request(2, timestamp=datetime(2024, 3, 7)),
    ]
    replaced_rows = [
        request(3, timestamp=datetime(2024, 3, 6)),
        request(4, timestamp=None),
    ]
    layer.write(
        make_dataframe(
            spark,
            CLEANSED,
            [
                *boundary_rows,
                *replaced_rows,
                request(0, timestamp=datetime(2024, 3, 1)),
            ],
        )
    )
    warehouse.load(layer.read(), "requests", layer.partitioning)

    changed_partitions = {f"2024-03-06{suffix}", UNDATED, f"2024-03-01{suffix}"}
    layer.write(
        make_dataframe(
            spark, CLEANSED, [request(5, DAY // 2), request(6, timestamp=None)]
        ),
        replacing=changed_partitions,
    )
    for partitions in (changed_partitions, changed_partitions, set()):
        warehouse.refresh(layer, "requests", partitions)
    assert_rows_equal(warehouse.read(spark, "requests", CLEANSED), layer.read())
    assert layer.read().count() == 4

    folders = layer.stage(
        make_dataframe(spark, CLEANSED, [request(7, DAY // 2), request(8, 9 * DAY)])
    )
    layer.commit(folders)
    warehouse.extend(layer, "requests", folders)
    assert_rows_equal(warehouse.read(spark, "requests", CLEANSED), layer.read())


@pytest.mark.parametrize("warehouse", ["jdbc"], indirect=True)
def test_duplicate_append_is_repaired_and_failed_swap_rolls_back(
    spark, tmp_path, warehouse
):
    layer = VersionedTable(spark, f"{tmp_path}/layer", CLEANSED, by_day())
    layer.write(make_dataframe(spark, CLEANSED, [request(1), request(2, DAY)]))
    warehouse.load(layer.read(), "requests", layer.partitioning)
    warehouse.extend(layer, "requests", layer.folders["2024-03-06"])
    failing_warehouse = JdbcWarehouse(
        warehouse.options,
        swap="DELETE FROM {table} WHERE {replaced}; DELETE FROM absent",
    )
    with pytest.raises(Py4JJavaError):
        failing_warehouse.refresh(layer, "requests", layer.partitions)
    assert_rows_equal(warehouse.read(spark, "requests", CLEANSED), layer.read())


def test_load_fails_when_rows_are_duplicated(spark, tmp_path):
    class DuplicatingWarehouse(FolderWarehouse):
        def overwrite(self, rows, table, partitioning=None):
            super().overwrite(rows.selectExpr("*", "explode(array(1, 2))"), table)

    with pytest.raises(DataCheckError, match="found 2 rows, expected 1"):
        DuplicatingWarehouse(str(tmp_path)).load(
            make_dataframe(spark, CLEANSED, [request(1)]), "requests"
        )


def test_load_recovers_from_duplicate_task_write(spark, tmp_path):
    copies_per_attempt = iter([2, 1])

    class FlakyWarehouse(FolderWarehouse):
        def overwrite(self, rows, table, partitioning=None):
            super().overwrite(
                rows.selectExpr(
                    "*", f"explode(sequence(1, {next(copies_per_attempt)})) AS copy"
                ),
                table,
            )

    warehouse = FlakyWarehouse(str(tmp_path))
    warehouse.load(make_dataframe(spark, CLEANSED, [request(1)]), "requests")
    assert warehouse.count(spark, "requests", CLEANSED) == 1


@pytest.mark.parametrize("warehouse", ["jdbc"], indirect=True)
def test_jdbc_read_is_partitioned_and_handles_empty_table(spark, warehouse):
    df = make_dataframe(spark, CLEANSED, [request(row_id) for row_id in range(50)])
    warehouse.load(df, "requests")
    assert (
        warehouse.read(spark, "requests", CLEANSED)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    warehouse.load(df.filter("row_id < 0"), "requests")
    assert_rows_equal(warehouse.read(spark, "requests", CLEANSED), [])


def test_warehouse_is_built_from_spark_conf_and_repr_hides_password(spark):
    session = spark.newSession()
    assert configured_warehouse(session) is None
    assert configured_warehouse(session, "/lake") == FolderWarehouse("/lake")

    # The URL and password are dummy values for this test.
    options = {"url": "jdbc:postgresql://db.example/logs", "password": "not-a-secret"}
    for name, value in options.items():
        session.conf.set(f"spark.logstrata.warehouse.{name}", value)
    assert configured_warehouse(session, "/lake") == JdbcWarehouse(options)
    assert options["password"] not in repr(configured_warehouse(session))
    session.conf.set("spark.logstrata.warehouse.format", "other")
    assert configured_warehouse(session) == ConnectorWarehouse(options, "other")
