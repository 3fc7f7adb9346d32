"""Test the quality rules against a pure Python reference and on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rateio.llm.quality import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    filter_quality_documents,
)
from rateio.llm.tables import read_table
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    half_repeated = " ".join(map(str, [*range(15), *range(15), *range(100, 130)]))
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a",
        "a a a",
        "a a a a",
        "<#>\r\n<#>\n<#>",
        half_repeated,
        half_repeated[:-4],
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 900, vocabulary=9),
        generate_text(3, 400_000),
        generate_text(1, 50),
    ]
    quality_df = evaluate_quality(
        documents(spark, texts, clashing="kept N_WORDS fields"), np.zeros(8)
    )
    assert rows(quality_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert all(
        row.kept != row.base_failed and row.fields == "in the way"
        for row in quality_df.drop("text").collect()
    )


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    texts = [
        "the cat sat, the cat ran.",
        "the dog sat",
        "buy!! now!! buy!! the",
        "the cat",
    ]
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_counts = Counter(extract_ngrams(texts[0]) + extract_ngrams(texts[1]))
    ratios = {
        ngram: (target_counts[ngram] + 4)
        / (count * target_counts.total() / raw_counts.total() + 4)
        for ngram, count in raw_counts.items()
    }
    docs_df = documents(spark, texts, clashing="trusted")
    trusted_df = spark.createDataFrame(
        [(0,), (1,), (1,), (None,), (99,)], "doc_id BIGINT"
    )
    quality_by_doc_id = collect_by_doc_id(
        evaluate_quality(docs_df, fit_log_ratios(docs_df, trusted_df))
    )
    for doc_id, text in enumerate(texts):
        assert quality_by_doc_id[doc_id].log_ratio == pytest.approx(
            np.mean([math.log(ratios[ngram]) for ngram in extract_ngrams(text)])
        )


def test_classifies_held_out_documents_correctly(spark, sample_tables):
    docs_df, labels_df = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        docs_df,
        fit_log_ratios(docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")),
    )
    outcomes = rows(
        quality_df.filter("NOT base_failed AND doc_id % 2 = 1").join(
            labels_df, "doc_id"
        ),
        "quality",
        "kept",
    )
    assert set(outcomes) == {(0, False), (1, True)}


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs_df = documents(
        spark,
        [generate_text(1, 80), generate_text(1, 80), None, "short"],
        ids=[7, 7, None, 8],
        clashing="kept row",
    )
    log_ratios = fit_log_ratios(docs_df, docs_df.limit(0))
    assert not log_ratios.any()
    assert rows(
        filter_quality_documents(docs_df, log_ratios, QualityRules(min_log_ratio=0))
    ) == rows(docs_df.filter("doc_id = 7"))


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert rows(evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df))) == []
