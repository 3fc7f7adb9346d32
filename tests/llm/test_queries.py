"""Test the corpus queries on the sample tables against reference SQL or Python implementations from other tests."""

import hashlib
import zlib

import duckdb
import pytest

from rateio.llm import queries, sql
from tests.helpers import final_plan, rows
from tests.llm import test_licenses, test_pii, test_quality, test_repeated_passages


@pytest.fixture(scope="module")
def database(sample_tables):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_tables}/{table}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def texts(database) -> list[str]:
    """Return the sample texts as a list indexed by `doc_id`."""
    return [
        text
        for text, in database.sql(
            "SELECT text FROM documents ORDER BY doc_id"
        ).fetchall()
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS_SQL),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["nearest_embeddings", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, sample_tables, database, query, statement):
    result_df = query(spark, sample_tables)
    expected = database.sql(statement)
    assert result_df.columns == expected.columns
    assert rows(result_df) == sorted(expected.fetchall())


def test_language_model_scores(spark, sample_tables, database):
    result_df = queries.language_model_scores(spark, sample_tables)
    expected = database.sql(sql.UNIGRAM_SCORES_SQL)
    actual = rows(result_df, *expected.columns, "score")
    assert [row[:-1] for row in actual] == [
        (*row[:-1], pytest.approx(row[-1])) for row in sorted(expected.fetchall())
    ]
    assert (
        sum(
            score - base_score
            for _, held_out, *_, base_score, score in actual
            if held_out
        )
        > 0
    )


def test_personal_data(spark, sample_tables, texts):
    actual = rows(queries.personal_data(spark, sample_tables))
    for (_, *counts, digest, spans), text in zip(actual, texts, strict=True):
        matches = test_pii.find_reference_spans(text)
        expected_spans = [":".join(map(str, span)) for span in matches]
        assert counts == [
            sum(span[0] == pii_type for span in matches)
            for pii_type in test_pii.PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans).encode())
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
    assert sum(
        bool(spans) and not any(counts) for _, *counts, _, spans in actual
    ) <= 0.002 * len(actual)


def test_document_quality(spark, sample_tables, texts):
    actual = rows(
        queries.document_quality(spark, sample_tables),
        "doc_id",
        *test_quality.METRIC_COLUMNS,
    )
    assert actual == [
        (doc_id, *test_quality.compute_expected_metrics(text))
        for doc_id, text in enumerate(texts)
    ]


def test_repeated_passages_digests_match_brute_force(spark, sample_tables, texts):
    assert rows(queries.repeated_passages(spark, sample_tables)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, removed_spans, retained_bytes in test_repeated_passages.brute_force_repeated_passages(
            texts, 400
        )
    ]


def test_license_matches(spark, sample_tables, texts):
    result_df = queries.license_matches(spark, sample_tables)
    assert rows(
        result_df, "doc_id", "template", "n_shared", "first_word"
    ) == test_licenses.brute_force_license_matches(texts)


@pytest.mark.parametrize("query", [queries.source_mix, queries.license_matches])
def test_query_runs_entirely_in_jvm(spark, sample_tables, query, written_frames):
    plans = "".join(map(final_plan, [query(spark, sample_tables), *written_frames]))
    assert written_frames
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if node in plans
    ]
