"""K-means clustering of hosts by request behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstrata.functions.measures import row_count
from logstrata.functions.web import has_host, is_refused
from logstrata.sources.scratch import materialize
from logstrata.sources.tables import write_parquet

FEATURES = ("log_requests", "post_share", "referer_share", "refused_share")

# A smaller standard deviation is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12
_HOSTS_PER_TASK, _LEAST_TASKS = 500_000, 8


def cluster_hosts(
    requests: DataFrame, summary_path: str, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster known hosts by behaviour and assign each a ``cluster_no``.

    The features are the log request count and the fractions of requests that are POSTs, have a referer and are
    refused. Cluster sizes and feature means are written to ``summary_path``. The result is deterministic for the same
    data and seed.
    """
    request_count = F.count("*")
    features = (
        requests.filter(has_host())
        .groupBy("host")
        .agg(
            F.ln(request_count).alias("log_requests"),
            (F.count_if(F.col("method") == "POST") / request_count).alias("post_share"),
            (F.count_if(F.col("referer_present_y_n") == "Y") / request_count).alias(
                "referer_share"
            ),
            (F.count_if(is_refused()) / request_count).alias("refused_share"),
        )
    )
    assigned = _assign_clusters(materialize(features), num_clusters, seed)
    summary = assigned.groupBy("cluster_no").agg(
        row_count("hosts"), *[F.avg(name).alias(name) for name in FEATURES]
    )
    write_parquet(summary, summary_path)
    return assigned


def _assign_clusters(features: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means on the non-constant features, scaled to unit variance."""
    num_hosts, *stddevs = features.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    scaled = [
        F.col(name) / stddev
        for name, stddev in zip(FEATURES, stddevs)
        if num_hosts and stddev > _MIN_STDDEV
    ]
    if not scaled:
        return features.withColumn("cluster_no", F.lit(0))

    points = features.withColumn("point", array_to_vector(F.array(*scaled)))
    # Initial centroids are sampled per partition, so partitioning and row order must be deterministic.
    partitioned = points.repartition(
        _LEAST_TASKS + num_hosts // _HOSTS_PER_TASK, "host"
    ).sortWithinPartitions("host")
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        featuresCol="point",
        predictionCol="cluster_no",
    )
    return k_means.fit(partitioned).transform(points).drop("point")
