"""Test the Kneser-Ney language model against a pure-Python reference implementation."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from rateio import storage
from rateio.llm import hash_arrays, kneser_ney, ngram_counts
from rateio.llm.hash_arrays import HashArrays, write_shard
from rateio.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    fit_model,
    score_documents,
)
from tests.helpers import final_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)

START, END = 0, 1
TRAINING_TEXTS = [
    *(generate_text(seed, 300, vocabulary=400) for seed in range(40)),
    *EDGE_CASE_TEXTS,
    generate_text(0, 300, vocabulary=400),
]
HELD_OUT_TEXTS = [
    generate_text(99, 200, vocabulary=400),
    "never seen words",
    generate_text(98, 500_000),
]


class ReferenceKneserNey:
    """Non-vectorized reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.weights = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        for context, next_word_counts in self.followers.items():
            discount_mass = sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in next_word_counts.values()
            )
            self.weights[context] = sum(next_word_counts.values()), discount_mass

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, *FALLBACK_DISCOUNTS]

    def grams(self, text: str | None):
        tokens = [START] * (self.order - 1) + words(text, lower=True) + [END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.weights:
            return lower_order_prob
        (total, discount_mass), count = self.weights[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total


@pytest.mark.parametrize(("order", "n_passes"), [(1, 1), (2, 2), (3, 4), (5, 1)])
def test_scores_match_reference_model(spark, order, n_passes):
    model = fit_model(documents(spark, TRAINING_TEXTS), order=order, n_passes=n_passes)
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    texts = TRAINING_TEXTS + HELD_OUT_TEXTS[: 3 if order == 3 else 2]
    scored = collect_by_doc_id(
        score_documents(documents(spark, texts, clashing="score n_tokens"), model).drop(
            "text"
        )
    )
    counts = Counter(
        ngram[-1] for text in TRAINING_TEXTS for ngram in reference.grams(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert model.train_tokens == counts.total()
    for doc_id, text in enumerate(texts):
        ngrams, row = list(reference.grams(text)), scored[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((counts[ngram[-1]] + 1) / smoothed_total) for ngram in ngrams
            )
        )
        assert row.score == pytest.approx(
            sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(ngrams)))


def test_reference_model_estimates_discounts_and_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRAINING_TEXTS, 3)
    assert all(
        tuple(discounts[1:]) != FALLBACK_DISCOUNTS
        for discounts in reference.discounts.values()
    )
    for context in [(START, START), ("lo", "lo"), ("never", "lo"), ("never", "seen")]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.followers[()], "unknown"]
        )
        assert total == pytest.approx(1)


def test_saved_model_scores_held_out_text_higher_than_reversed_text(spark, tmp_path):
    phrases = [
        "the cat sat down",
        "a dog ran home",
        "some birds flew south",
        "my friend came late",
    ]
    texts = [
        f"{first} and {second}"
        for first in phrases
        for second in phrases
        if first != second
    ]
    fit_model(documents(spark, ["an earlier model"]), str(tmp_path), n_passes=1)
    fit_model(documents(spark, texts[1:]), str(tmp_path), n_passes=1)
    held_out_df = documents(spark, [texts[0], " ".join(reversed(texts[0].split()))])
    original_row, reversed_row = collect_by_doc_id(
        score_documents(held_out_df, KneserNeyModel.load(spark, str(tmp_path)))
    ).values()
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert 5 * original_row.perplexity < reversed_row.perplexity


def test_each_trigram_is_shuffled_once(spark, monkeypatch):
    captured_dfs = []
    map_texts = ngram_counts.map_texts
    monkeypatch.setattr(
        ngram_counts,
        "map_texts",
        lambda *args: captured_dfs.append(map_texts(*args)) or captured_dfs[-1],
    )
    fit_model(documents(spark, ["a b c a b c"]), n_passes=1)
    # Five distinct bigrams and six distinct trigrams, including the start and end tokens.
    assert rows(captured_dfs[0].selectExpr("n", "length(context) DIV 8")) == [
        (1, 5),
        (2, 6),
    ]


def test_runs_one_task_per_shard_and_order(spark, written_frames):
    model = fit_model(documents(spark, TRAINING_TEXTS), n_passes=1, shard_bytes=1 << 14)
    (counts_df,) = written_frames
    plan = final_plan(counts_df).partition("MapInArrow")[0]
    _, records_exchange = (line for line in plan.splitlines() if "Exchange" in line)
    assert (
        "hashpartitioning" not in records_exchange
        and f", {2 * model.tables.n_shards})" in records_exchange
    )


def test_model_saved_without_suffix_sharding_gives_same_scores(
    spark, tmp_path, monkeypatch
):
    training_df = documents(spark, [*TRAINING_TEXTS, None, None, "", ""])
    suffix_model = fit_model(training_df, n_passes=2, shard_bytes=1 << 14)
    with monkeypatch.context() as patch:
        patch.setattr(
            kneser_ney,
            "NgramCounts",
            lambda *args, by_suffix: ngram_counts.NgramCounts(*args),
        )
        fit_model(training_df, str(tmp_path), n_passes=2, shard_bytes=1 << 14)
    metadata = json.loads((tmp_path / "model.json").read_text())
    del metadata["tables"]["by_suffix"]
    (tmp_path / "model.json").write_text(json.dumps(metadata))

    docs_df = documents(spark, TRAINING_TEXTS + HELD_OUT_TEXTS[:2])
    loaded_model = KneserNeyModel.load(spark, str(tmp_path))
    assert suffix_model.tables.n_shards > suffix_model.tables.n_passes
    assert rows(score_documents(docs_df, suffix_model)) == rows(
        score_documents(docs_df, loaded_model)
    )


def test_handles_empty_input(spark):
    model = fit_model(documents(spark, []), n_passes=1)
    assert rows(score_documents(documents(spark, []), model)) == []
    assert rows(score_documents(documents(spark, ["a b"], ids=[None]), model)) == [
        (None, "a b", 3, 0, 0, 0, 1)
    ]


@pytest.mark.parametrize(
    ("is_remote", "room", "n_held"),
    [(False, 1 << 20, 0), (True, 1 << 20, 2), (True, 200_000, 1), (True, 0, 0)],
)
def test_hash_arrays_round_trip(tmp_path, monkeypatch, is_remote, room, n_held):
    shard_cache = {}
    monkeypatch.setattr(hash_arrays, "_fetched", shard_cache)
    monkeypatch.setattr(hash_arrays, "FETCHED_BYTES", room)
    if is_remote:
        filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            storage,
            "locate",
            lambda uri: (filesystem, uri.removeprefix(f"file:{tmp_path}/")),
        )
    rng = np.random.default_rng(0)
    table_uri = f"file:{tmp_path}/table"
    keys = np.sort(rng.integers(0, 2**64, 40_000, np.uint64))
    counts = rng.integers(1, 2**40, (len(keys), 2))
    is_stored = (keys % 3 < 2) & (rng.random(len(keys)) < 0.5)
    for shard in (0, 1):
        shard_mask = is_stored & (keys % 3 == shard)
        write_shard(table_uri, shard, keys[shard_mask], counts[shard_mask])
    assert (
        HashArrays.open(table_uri, 3, width=2).look_up(keys)
        == counts * is_stored[:, None]
    ).all()
    assert len(shard_cache) == n_held
