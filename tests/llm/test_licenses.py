"""Test license detection against brute-force matching of every template and document."""

import random
import re

import pytest

from rateio.llm.license_templates import GRANTS, NOTICES, TEMPLATES, Template
from rateio.llm.licenses import BANDINGS, scan_licenses
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def shingles(text: str | None) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def brute_force_license_matches(texts: list) -> list[tuple]:
    template_shingle_sets = [set(shingles(template.text)) for template in TEMPLATES]
    return [
        (doc_id, template_id, len(shared), min(map(doc_shingles.index, shared)))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for template_id, template_shingles in enumerate(template_shingle_sets)
        if 5 * len(shared := template_shingles.intersection(doc_shingles))
        >= 4 * len(template_shingles)
    ]


def test_matches_templates_at_any_offset_with_word_substitutions(spark):
    rng, texts = random.Random(0), list(EDGE_CASE_TEXTS)
    for template in TEMPLATES * 6:
        tokens = template.text.split()
        for position in rng.sample(
            range(len(tokens)), rng.randint(0, len(tokens) // 10)
        ):
            tokens[position] = "other"
        prefix, suffix = (
            generate_text(len(texts) + seed_offset, rng.choice([0, 1, 2, 3, 50]))
            for seed_offset in (0, 999)
        )
        texts.append(
            f"{prefix} {rng.choice([' ', '\n# ']).join(tokens).swapcase()} {suffix}"
        )
    texts += [
        "all rights",
        "rights reserved all",
        f"{generate_text(1, 100_000)} All rights reserved",
    ]
    matches_df = scan_licenses(
        documents(spark, texts, clashing="words shingles template band start doc")
    )
    assert rows(
        matches_df, "doc_id", "template", "n_shared", "first_word"
    ) == brute_force_license_matches(texts)


def test_flags_best_match_per_family_and_deduplicates_rows(spark):
    bsd_2_clause, bsd_3_clause = (
        grant.text for grant in GRANTS if grant.family == "BSD"
    )
    texts = [
        bsd_2_clause,
        bsd_2_clause,
        f"All rights reserved. {bsd_3_clause}",
        "Under the MIT License.",
    ]
    assert rows(
        scan_licenses(documents(spark, texts, ids=[1, 1, 2, None])),
        "doc_id",
        "license",
        "is_best",
    ) == [
        (None, "MIT", True),
        (1, "BSD-2-Clause", True),
        (2, "BSD-2-Clause", False),
        (2, "BSD-3-Clause", True),
        (2, "LicenseRef-Proprietary", True),
    ]


@pytest.mark.parametrize("banding", BANDINGS)
def test_best_window_meets_banding_similarity_threshold(banding):
    rng = random.Random(0)
    for size in banding.sizes[:40]:
        similarity = banding.least_similarity(size, 80)
        assert (1 - similarity**banding.rows) ** banding.bands_needed(
            size, 80, 1e-4
        ) <= 1e-4
        template_windows = [
            set(range(size)[start : start + banding.width])
            for start in range(max(size - banding.width, 0) + 1)
        ]
        for prefix_length in range(2 * banding.width):
            replaced = rng.sample(range(size), size // 5)
            text = [
                position + 0.5 * (position in replaced)
                for position in range(-prefix_length, size + banding.width)
            ]
            doc_windows = [
                set(text[start : start + banding.width])
                for start in range(0, len(text), banding.stride)
            ]
            assert (
                max(
                    len(a & b) / len(a | b)
                    for a in doc_windows
                    for b in template_windows
                )
                >= similarity
            )


def test_empty_input_returns_no_rows(spark):
    assert rows(scan_licenses(documents(spark, []), NOTICES)) == []


@pytest.mark.parametrize("templates", [[], [Template("X", "X", "two words")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="emplate"):
        scan_licenses(documents(spark, []), templates)
