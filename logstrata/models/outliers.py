"""Outlier detection on hourly request volume and HTTP method mix per host."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.measures import METHOD_COLUMNS, method_counts, row_count
from logstrata.functions.web import has_host
from logstrata.operators.hourly import aggregate_by_hour
from logstrata.sources.scratch import materialize

# Added to the diagonal to keep the covariance matrix invertible when a feature is constant.
_RIDGE = 0.001


def score_host_hour_outliers(requests: DataFrame, threshold: float = 20) -> DataFrame:
    """Score how far each host-hour deviates from the typical volume and method mix.

    The features are ``log1p`` of the four hourly counts. ``score`` is the squared Mahalanobis distance from the mean of
    all host-hours, so an anomalous mix is detected even at normal volume. Rows scoring above ``threshold`` are flagged
    as ``unusual``.
    """
    hourly = aggregate_by_hour(
        requests.filter(has_host()),
        ["host"],
        row_count("count_of_records"),
        *method_counts()
    )
    hourly = materialize(hourly)
    features = [F.log1p(name) for name in ("count_of_records", *METHOD_COLUMNS)]
    return hourly.withColumn("score", _fit_mahalanobis(hourly, features)).withColumn(
        "unusual", F.col("score") > threshold
    )


def _fit_mahalanobis(df: DataFrame, features: list[Column]) -> Column:
    """Estimate the mean and covariance of ``features`` in one pass, and return the squared Mahalanobis distance."""
    num_features = len(features)
    index_pairs = list(combinations_with_replacement(range(num_features), 2))
    stats = df.agg(
        *map(F.avg, features),
        *[F.covar_pop(features[i], features[j]) for i, j in index_pairs]
    ).first()
    moments = [value or 0.0 for value in stats]
    covariance = np.zeros((num_features, num_features))
    for (i, j), value in zip(index_pairs, moments[num_features:]):
        covariance[i, j] = covariance[j, i] = value

    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(num_features))
    )
    centred = [value - mean for value, mean in zip(features, moments)]
    whitened = [
        sum(value * float(weight) for value, weight in zip(centred, weights))
        for weights in whitening
    ]
    return sum(component * component for component in whitened)
