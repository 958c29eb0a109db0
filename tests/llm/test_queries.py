"""Test the built-in queries and the pipeline on the sample corpus and on empty tables."""

import re
import zlib
from inspect import isfunction

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logstrata.llm import queries, sql
from logstrata.llm.corpus import TABLES
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan, recorded_plans

QUERIES = [
    member
    for member in vars(queries).values()
    if isfunction(member) and member.__module__ == queries.__name__
]


def assert_matches(
    result_df, data_dir: str, statement: str, **tables: pa.Table
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(statement)
        assert_rows_equal(result_df.select(expected.columns), expected.fetchall())


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    assert_matches(
        queries.near_duplicates(spark, sample_dir), sample_dir, sql.SHINGLE_GROUPS
    )


def test_scores_match_reference_sql_and_beat_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    scores_df = queries.class_model_scores(spark, sample_dir)
    rows = scores_df.collect()
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 10 == 0]
    assert held_out == [row for row in rows if row.held_out]
    assert_matches(
        scores_df,
        sample_dir,
        sql.UNIGRAM_SCORES,
        held_out=pa.table({"id": [row.doc_id for row in held_out]}),
    )
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_quality_verdicts_agree_with_unseen_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        collect_rows(
            labelled_df.where("NOT base_failed")
            .groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.source_mix, queries.balanced_shards]
)
def test_plans_contain_no_python_operators(spark, sample_dir, query):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(query(spark, sample_dir)))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = [prose(seed, 150) for seed in range(40)]
    passage = prose(99, 60)
    injected_texts = [
        clean_texts[0],
        clean_texts[1] + " More.",
        clean_texts[2].upper(),
        f"{prose(50)}\n{passage}",
        f"{passage} {prose(51)}",
    ]
    texts = [*clean_texts, *injected_texts, *EDGE_CASE_TEXTS[:5]]
    docs = with_conflicting_columns(
        documents(spark, texts, source=["ab"[i % 2] for i in range(len(texts))])
    )
    docs, columns, results = docs.union(docs.where("doc_id = 3")), docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    filtered, deduplicated, trimmed, mixed, encoded = results.values()
    assert {row.doc_id for row in filtered} == {*range(42), 43, 44}
    assert [row.doc_id for row in deduplicated] == [*range(40), 43, 44]
    assert [(row.text, row.n_chars) for row in trimmed] == [
        (t, len(t)) for t in (*clean_texts, injected_texts[3], f" {prose(51)}")
    ]
    assert sum(row.source == "a" for row in mixed) == 2 * sum(
        row.source == "a" for row in trimmed
    )
    assert [(row.doc_id, row.round_trip) for row in encoded] == [
        (row.doc_id, True) for row in mixed
    ]
