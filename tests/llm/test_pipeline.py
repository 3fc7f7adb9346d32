"""Test each stage of the corpus pipeline. The email address in the test data is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from rateio.llm.steps import materialize_step
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept INT, size INT, row INT"


def write_corpus(spark, data_dir, records: list[tuple]) -> str:
    document_rows = [
        (doc_id, text, None, source, len(text or ""), 0, 0, 0)
        for doc_id, text, source in records
    ]
    spark.createDataFrame(document_rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, 1, None) for doc_id in range(0, 60, 2)] + [(None, None, None)]
    spark.createDataFrame(
        labels, "doc_id BIGINT, quality INT, toxic INT"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        (doc_id, generate_text(doc_id, 200 + doc_id), ["a", "b", None][doc_id % 3])
        for doc_id in range(60)
    ]
    clean_docs += [
        (60, generate_text(60, 3000), "a"),
        (None, generate_text(61, 200), "a"),
    ]
    pii_doc = (
        70,
        f"{generate_text(70, 100)} someone@mail.example {generate_text(71, 100)}",
        "a",
    )
    low_quality_doc = (71, "### ".join(generate_text(72, 200).split()), "a")
    duplicate_docs = [
        clean_docs[0],
        (72, clean_docs[1][1], "b"),
        (73, f"{clean_docs[2][1]} more", "b"),
    ]
    edge_case_docs = [
        (80 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_docs, pii_doc, low_quality_doc, *duplicate_docs, *edge_case_docs],
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_step(stage, spark, stage_dfs[-1], data_dir))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed = (
        Counter(rows(df, "doc_id", "text", "source")) for df in stage_dfs[1:-1]
    )
    assert filtered == Counter([*clean_docs, pii_doc, *duplicate_docs])
    assert deduplicated == Counter([*clean_docs, pii_doc])
    assert redacted == Counter(
        [*clean_docs, (70, pii_doc[1].replace("someone@mail.example", "[EMAIL]"), "a")]
    )
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()

    def count_words(docs: Counter) -> int:
        return sum(len(text.split()) for _, text, _ in docs.elements())

    assert set(mixed) <= set(redacted)
    assert count_words(mixed) == pytest.approx(1.5 * count_words(redacted), rel=0.02)
    assert rows(stage_dfs[-1].filter("piece = 0"), "doc_id") == rows(
        stage_dfs[-2], "doc_id"
    )
    assert (
        stage_dfs[-1]
        .filter("offset + length > 2048 OR octet_length(ids) != 4 * length")
        .isEmpty()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
