"""Bot detection using logistic regression on the behavioural features of labelled hosts."""

import json
import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.functions.clock import HOUR, time_bucket
from logstrata.functions.measures import row_count
from logstrata.functions.web import (
    agent_kind,
    has_host,
    matches_endpoint,
    is_file,
    is_refused,
)
from logstrata.operators.relational import union_all
from logstrata.schemas import MISSING
from logstrata.sources.files import Folder
from logstrata.sources.scratch import materialize

log = logging.getLogger(__name__)


def classify_bots(requests: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    """Train a model, save it to ``output_dir/model``, and score every known host with the saved model.

    Holdout metrics are logged and written to ``output_dir/quality.json``.
    """
    features = materialize(behaviour_features(requests))
    train_bot_model(features, labels).write().overwrite().save(f"{output_dir}/model")
    scores = score_hosts(features, f"{output_dir}/model")
    metrics = evaluate_holdout(scores, labels)
    Folder(requests.sparkSession, output_dir).write_text(
        "quality.json", json.dumps(metrics)
    )
    log.info("bot model on held-out hosts: %s", metrics)
    return scores


def behaviour_features(requests: DataFrame) -> DataFrame:
    """Compute request volume, hourly activity and the rate of each behavioural indicator per known ``host``."""
    indicators = {
        "posts": F.col("method") == "POST",
        "heads": F.col("method") == "HEAD",
        "follows_links": F.col("referer_present_y_n") == "Y",
        "is_refused": is_refused(),
        "loads_files": is_file(),
        "reads_robots": matches_endpoint("GET", "/robots.txt"),
        "logs_in": matches_endpoint("POST", "/login"),
        "declares_crawler": agent_kind() == "crawler",
        "hides_agent": F.col("user_agent") == MISSING,
    }
    hourly = requests.filter(has_host()).groupBy("host", time_bucket(HOUR))
    hourly = hourly.agg(
        row_count(),
        *[F.count_if(condition).alias(name) for name, condition in indicators.items()],
    )
    return hourly.groupBy("host").agg(
        F.ln(F.sum("requests")).alias("log_requests"),
        F.ln(F.max("requests")).alias("log_busiest_hour"),
        F.ln(F.count("*")).alias("log_active_hours"),
        *[(F.sum(name) / F.sum("requests")).alias(name) for name in indicators],
    )


def train_bot_model(features: DataFrame, labels: DataFrame) -> LogisticRegressionModel:
    """Fit the model on non-null labels outside the holdout set, using balanced class weights."""
    train_df = features.join(
        labels.filter("NOT holdout AND is_bot IS NOT NULL"), "host"
    )
    num_bots, num_humans = train_df.agg(
        F.count_if("is_bot"), F.count_if(~F.col("is_bot"))
    ).first()
    weight = F.try_divide(
        F.lit(num_bots + num_humans),
        F.when(F.col("is_bot"), num_bots).otherwise(num_humans),
    )
    train_df = train_df.withColumns(
        {"label": F.col("is_bot").cast("double"), "weight": weight}
    )
    # A weak prior for each class keeps the fit well-defined when one or both classes have no labels.
    prior = features.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.01D AS weight"
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-5, family="binomial"
    )
    return regression.fit(
        union_all(train_df, prior)
        .fillna(0.0)
        .select("label", "weight", _assemble_features(features))
    )


def score_hosts(features: DataFrame, model_path: str) -> DataFrame:
    """Score each host with a saved model, returning ``bot_score`` (0 to 1) and ``predicted_bot`` (score >= 0.5)."""
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    scored = LogisticRegressionModel.load(model_path).transform(
        features.select("host", _assemble_features(features))
    )
    return scored.select("host", score.alias("bot_score")).withColumn(
        "predicted_bot", F.col("bot_score") >= 0.5
    )


def evaluate_holdout(scores: DataFrame, labels: DataFrame) -> dict[str, float | None]:
    """Return per-class counts, per-class recall and balanced accuracy on the holdout set."""
    is_bot = F.col("is_bot")
    is_correct = (F.col("predicted_bot") == is_bot).cast("double")
    bot_recall = F.avg(F.when(is_bot, is_correct))
    person_recall = F.avg(F.when(~is_bot, is_correct))
    metrics = scores.join(labels.filter("holdout"), "host").agg(
        F.count_if(is_bot).alias("bots"),
        F.count_if(~is_bot).alias("people"),
        bot_recall.alias("bot_recall"),
        person_recall.alias("person_recall"),
        ((bot_recall + person_recall) / 2).alias("balanced_accuracy"),
    )
    return metrics.first().asDict()


def _assemble_features(features: DataFrame) -> Column:
    return array_to_vector(F.array(*features.drop("host").columns)).alias("features")
