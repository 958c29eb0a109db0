"""Test that results are unchanged when tasks fail after emitting rows and are retried."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from logstrata.llm import queries
from logstrata.llm.class_model import train_class_model
from logstrata.llm.corpus import TABLES, load
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, prose


@contextmanager
def dying_tasks(spark: SparkSession, graves: Path) -> Iterator[None]:
    """Fail partition 0's first attempt at the end of every ``mapInArrow``, writing a marker file to ``graves``."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df: DataFrame, func: Callable, schema) -> DataFrame:
        def fail_first_attempt(batches):
            yield from func(batches)
            context = TaskContext.get()
            if context.partitionId() == context.attemptNumber() == 0:
                (graves / str(context.taskAttemptId())).touch()
                raise ConnectionError("a failure made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
        yield


@pytest.fixture(scope="module")
def corpus_with_copies(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    passage = prose(99, 60)
    texts = [
        *(prose(seed % 20, 150 + seed // 20) for seed in range(50)),
        *(f"{prose(n)} {passage}" for n in (60, 61)),
    ]
    documents(spark, texts).repartition(3).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    vectors = [(i, [1.0, float(i % 5), i / 500], 0) for i in range(60)]
    spark.createDataFrame(vectors, TABLES["embeddings"]).coalesce(3).write.parquet(
        f"{corpus_dir}/embeddings.parquet"
    )
    return str(corpus_dir)


def briefly_trained_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs_df = load(spark, data_dir, "documents")
    return train_class_model(docs_df, n_classes=4, sweeps=1).score(docs_df)


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.embedding_duplicates, briefly_trained_scores]
)
def test_task_retries_do_not_change_results(spark, corpus_with_copies, tmp_path, job):
    expected = collect_rows(job(spark, corpus_with_copies))
    with dying_tasks(spark, tmp_path):
        assert_rows_equal(job(spark, corpus_with_copies), expected)
    assert expected and any(tmp_path.iterdir())
