"""Join skew tests: with broadcast joins disabled, no single task processes all rows for a hot key."""

import pytest
from pyspark.sql import functions as F

from logstrata.models.routes import learn_path_templates
from logstrata.operators import graph
from logstrata.reports.content import broken_links
from tests.plans import largest_join_tasks

NUM_SPOKES = 3000

JOBS = {
    "page_rank": lambda df: graph.page_rank(
        df.selectExpr("0L AS source", "id AS target", "1 AS weight"), 1
    ),
    "hop_distances": lambda df: graph.hop_distances(
        df.selectExpr("0L AS source", "id AS target"), df.filter("id = 0").toDF("node")
    ),
    "trace_roots": lambda df: graph.trace_roots(
        df.selectExpr("id node", "nullif(0L, id) parent", "1 label")
    ),
    "connected_components": lambda df: graph.connected_components(
        df.selectExpr("-1L AS source", "id target")
    ),
    "learn_path_templates": lambda df: learn_path_templates(
        df.selectExpr(
            "'/product/name-' || id AS request", "'200' AS status_code", "'1' AS size"
        )
    ),
    "broken_links": lambda df: broken_links(
        df.selectExpr(
            "'/gone' request",
            "string(id) referer",
            "if(id = 0, 200, 404) status_code",
            "'h' host",
        ).withColumn("timestamp", F.localtimestamp())
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_hot_key_is_distributed_across_join_tasks(spark, name):
    with largest_join_tasks(spark) as largest_task_sizes:
        JOBS[name](spark.range(0, NUM_SPOKES, 1, 4))
    assert NUM_SPOKES / 5 < max(largest_task_sizes) < 0.8 * NUM_SPOKES
