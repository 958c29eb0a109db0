"""Test that a staged job reuses completed stages, reruns the rest and rejects checkpoints from different input."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from logstrata.llm.stages import read_stage, run_stages
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, prose


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    documents(spark, map(prose, range(12))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def failing(spark, docs, data_dir):
    return docs.withColumn(
        "text", F.raise_error("a failure made up for the test").cast("string")
    )


def test_resumed_job_reruns_only_incomplete_stages(spark, corpus, tmp_path):
    output_dir = tmp_path / "output"
    with pytest.raises(PySparkException, match="made up"):
        run_stages(
            spark,
            [("low", make_filter_stage("doc_id < 6")), ("high", failing)],
            corpus,
            str(output_dir),
        )
    assert [path.name for path in output_dir.glob("*.json")] == ["01-low.json"]

    manifests = run_stages(
        spark,
        [("low", failing), ("high", make_filter_stage("doc_id > 3"))],
        corpus,
        str(output_dir),
    )
    assert [(manifest.stage, manifest.rows) for manifest in manifests] == [
        ("low", 6),
        ("high", 2),
    ]
    assert_rows_equal(
        read_stage(spark, str(output_dir), manifests[-1]).select("doc_id"), [(4,), (5,)]
    )


def test_rejects_checkpoints_from_different_input(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "output")
    stages = [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))]
    assert [
        manifest.rows for manifest in run_stages(spark, stages, corpus, output_dir)
    ] == [0, 0]
    with pytest.raises(ValueError, match="stage all .* other input"):
        run_stages(
            spark,
            [("low", make_filter_stage("doc_id < 6")), stages[1]],
            corpus,
            output_dir,
        )
    documents(spark, [prose(20)]).write.mode("append").parquet(
        f"{corpus}/documents.parquet"
    )
    with pytest.raises(ValueError, match="stage none .* other input"):
        run_stages(spark, stages, corpus, output_dir)


def test_cli_reports_row_count_and_output_path_per_stage(
    spark, corpus, tmp_path, capsys
):
    corpus_pipeline.main([corpus, str(tmp_path / "output")])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [line[0] for line in lines] == [name for name, _ in corpus_pipeline.STAGES]
    assert [int(line[1]) for line in lines] == [12, 12, 12, 18, 18]
    assert spark.read.parquet(lines[-1][-1]).filter("round_trip").count() == 18
