"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from refinery.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_label_table,
    make_labelled_corpus,
    make_prose,
    with_clashing_columns,
)
from tests.support import collect_tuples

ORIGINAL = make_prose(200, "original")
QUESTION = make_prose(30, "question")
INJECTED_DOCS = {
    1000: f"A footer line\n{ORIGINAL}",
    1001: f"A footer line\n{ORIGINAL}",
    1002: ORIGINAL[:600] + ORIGINAL[600:].replace(" ", "\n", 1),
    1003: f"{make_prose(80, 'answer')} {QUESTION}",
    1004: f"{make_prose(80, 'own')}\nA footer line.",
}


def as_documents(df):
    columns = {"lang": lit("en"), "source": lit(None).cast("string")}
    return df.withColumns(columns).withColumn("n_chars", length("text").cast("long"))


def collect_doc_ids(df) -> set[int | None]:
    return {row[0] for row in collect_tuples(df.select("doc_id"))}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts, labels = make_labelled_corpus(150)
    corpus = dict(enumerate(texts)) | INJECTED_DOCS
    tables = {
        "documents": as_documents(documents(spark, corpus.values(), list(corpus))),
        "labels": make_label_table(spark, enumerate(labels)),
        "benchmark": spark.createDataFrame([(1, QUESTION)], ["item_id", "text"]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, apply), removed_ids in zip(
        corpus_pipeline.STAGES, [range(0, 150, 3), [1001], [1002], [1003]]
    ):
        result = stage(apply(spark, docs, folder)).rows
        assert result.dtypes == docs.dtypes
        assert collect_doc_ids(docs) - collect_doc_ids(result) == set(removed_ids)
        docs = result
    body = make_prose(80, "own")
    assert collect_tuples(docs.filter("doc_id = 1004").select("text", "n_chars")) == [
        (body, len(body))
    ]
    assert collect_doc_ids(corpus_pipeline.run(spark, folder)) == collect_doc_ids(docs)


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, apply):
    texts = [*EDGE_CASE_TEXTS, make_prose(50_000, 0), ORIGINAL, ORIGINAL, ORIGINAL]
    ids = [*range(200, 208), 207, None]
    docs = with_clashing_columns(as_documents(documents(spark, texts, ids)))
    assert collect_doc_ids(apply(spark, docs, folder)) == set(
        ids[:-1] if name == "line_dedup" else ids
    )
    assert apply(spark, docs.limit(0), folder).isEmpty()
