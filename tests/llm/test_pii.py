"""Test PII detection and redaction. All names, numbers and addresses are fictitious."""

import itertools
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rateio.llm.pii import crf
from rateio.llm.pii.features import SKIP_NEIGHBOURS, TokenizedTexts
from rateio.llm.pii.patterns import find_pattern_spans
from rateio.llm.pii.tagger import Tagger, detect_pii, fit_tagger, redact
from rateio.llm.pii.weak_labels import generate_weak_labels
from rateio.llm.texts import TextBatch
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (_é0٣",
    "1.",
    "255.",
    "256",
    "007",
    "b.c",
    "4111111111111111",
    "000000",
    "+1 555",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
            return 12 <= len(digits) <= 19 and sum(digits[0::2] + doubled) % 10 == 0
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return fit_tagger(
        generate_weak_labels(
            documents(
                spark,
                [*EDGE_CASE_TEXTS, *(generate_text(seed, 150) for seed in range(300))],
            )
        )
    )


def tag_text(tagger: Tagger, text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span, _ in tagger.tag(TextBatch.of([text]))[0]
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@example(
    "a@b.c_d@e.f @a.b@c.d x@y@b.c 1.2.3.256.1.1.1.1 0001.2.3.4@b.c +4111 1111 1111 1111"
)
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_long_character_runs_take_linear_time():
    assert (
        find_pattern_spans(
            " ".join(
                [
                    "a" * 10**6 + "@",
                    "9" * 10**6 + ".1.1.1",
                    "+1" + "(" * 10**6,
                    "@a" * 10**5,
                ]
            )
        )
        == []
    )


def test_labels_propagate_to_distant_mentions_only_through_skip_edges(tagger):
    continuation = f"{generate_text(7, 400)}. Nobody expected Hartwell to stay. {generate_text(8, 400)}. But Hartwell did."
    text = f"Yesterday Dr. Olivia Hartwell gave a talk. {continuation}"
    assert tag_text(tagger, text) == [
        ("person", "Olivia Hartwell"),
        ("person", "Hartwell"),
        ("person", "Hartwell"),
    ]
    assert tag_text(tagger, continuation) == []
    chain_only_weights = crf.Weights(
        tagger.weights.features, tagger.weights.chain, 0 * tagger.weights.skip
    )
    assert tag_text(Tagger(tagger.known_features, chain_only_weights), text) == [
        ("person", "Olivia Hartwell")
    ]


def test_pattern_label_propagates_to_similar_number(tagger):
    text = (
        "👍 Ring +1 415-555-0188 now. If busy try 415.555.0188 again or 415.555.0199."
    )
    assert tag_text(tagger, text) == [
        ("phone", "+1 415-555-0188"),
        ("phone", "415.555.0188"),
    ]


def test_batched_texts_are_tagged_independently(tagger):
    texts = [
        "We asked Dr.",
        "Hartwell",
        None,
        "Mr. Hartwell agreed.",
        "",
        "Nobody expected Hartwell to stay.",
    ]
    assert tagger.tag(TextBatch.of(texts)) == [
        tagger.tag(TextBatch.of([text]))[0] for text in texts
    ]


def test_held_out_precision_and_recall_with_no_false_positives_on_clean_text(
    spark, tagger
):
    clean_df = documents(
        spark,
        [
            *(generate_text(seed, 150) for seed in range(1000, 1200)),
            generate_text(1, 300_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert detect_pii(clean_df, tagger).filter("size(spans) > 0").count() == 0
    examples_df = generate_weak_labels(clean_df, n_examples=200, seed=1).selectExpr(
        "*", "spans AS truth"
    )
    results = detect_pii(examples_df, tagger).collect()
    predicted, expected = (
        {(row.text, *span[:3]) for row in results for span in row[column]}
        for column in ("spans", "truth")
    )
    assert len(predicted & expected) >= 0.95 * len(predicted)
    assert len(predicted & expected) >= 0.9 * len(expected)


def test_redaction_replaces_only_pii(spark, tagger):
    texts = [
        "é a@b.example é",
        "é a@b.example é",
        "1.2.3.4@b.example",
        "at 9.9.9.9 4111111111111111.",
        None,
        "",
        "ok",
    ]
    redacted_df = redact(
        documents(spark, texts, ids=[0, 0, 1, 2, 3, 4, None], clashing="spans"), tagger
    )
    assert redacted_df.columns == ["doc_id", "text", "spans"]
    assert rows(redacted_df, "doc_id", "text") == [
        (None, "ok"),
        (0, "é [EMAIL] é"),
        (0, "é [EMAIL] é"),
        (1, "[EMAIL]"),
        (2, "at [IP] [CARD]."),
        (3, None),
        (4, ""),
    ]


def test_untrained_tagger_detects_only_pattern_matches(spark):
    empty_df = documents(spark, [])
    untrained_tagger = fit_tagger(generate_weak_labels(empty_df, n_examples=1).limit(0))
    assert tag_text(untrained_tagger, "Mr. Quill has q@b.example") == [
        ("email", "q@b.example")
    ]
    assert rows(detect_pii(empty_df, untrained_tagger)) == []


def test_skip_edge_count_is_bounded_for_repeated_name():
    skip_edges = TokenizedTexts(TextBatch.of(["Quill and " * 5000])).skips()
    assert 5000 <= sum(len(left) for left, _ in skip_edges) <= 5000 * SKIP_NEIGHBOURS


@pytest.mark.parametrize(("skips", "tolerance"), [([], 1e-5), ([(0, 3), (1, 5)], 0.02)])
def test_marginals_match_brute_force_enumeration(skips, tolerance):
    rng = np.random.default_rng(0)
    weights = crf.Weights(
        *(
            rng.normal(0, 0.7, shape).astype(np.float32)
            for shape in ((6, 3), (3, 3), (3, 3))
        )
    )
    exact = np.zeros((3, 6))
    for labels in itertools.product(range(3), repeat=6):
        score = (
            weights.features[range(6), labels].sum()
            + weights.chain[labels[:-1], labels[1:]].sum()
        )
        exact[labels, range(6)] += np.exp(
            score + sum(weights.skip[labels[a], labels[b]] for a, b in skips)
        )
    graph = crf.Graph(
        np.arange(6)[None], np.array([], int), [np.array(skips, int).reshape(-1, 2).T]
    )
    assert crf.compute_marginals(graph, weights) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )
