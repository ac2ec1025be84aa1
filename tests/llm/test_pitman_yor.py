"""Test the Pitman-Yor sampler against exact seating distributions, and the model against its definition and held-out text."""

from __future__ import annotations

import itertools
import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from stridelake.llm.pitman_yor import SamplingConfig, score_documents
from stridelake.llm.seating import (
    sample_restaurant_rate,
    sample_table_counts,
    log_stirling,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, split

FAST_SAMPLER_PARAMS = {"burn_in": 1, "samples": 2}


def tokens(text: str | None) -> list[str]:
    return [
        *split(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        ),
        "",
    ]


def assert_counts_and_base_scores(
    scores_by_id: dict[int, dict], texts: dict[int, str | None], train_ids: set[int]
) -> None:
    train_counts = Counter(
        token for doc_id in train_ids for token in tokens(texts[doc_id])
    )
    total_tokens = train_counts.total()
    assert scores_by_id.keys() == texts.keys()
    for doc_id, row in scores_by_id.items():
        token_counts = [train_counts[token] for token in tokens(texts[doc_id])]
        actual_stats = (
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        )
        assert actual_stats == (
            doc_id not in train_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
        )
        expected_base_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(train_counts) + 1)))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(expected_base_score, rel=1e-12)


def test_gibbs_sampler_matches_chinese_restaurant_process_distribution():
    discount = 0.6
    concentration = 1.5
    parent_probs = np.array([0.3, 0.1])
    dishes = [0, 1, 0, 0, 1, 0]
    exact_weights = Counter()
    for new_table_flags in itertools.product([False, True], repeat=len(dishes)):
        seating_weight = 1.0
        customer_counts = [0, 0]
        table_counts = [0, 0]
        for dish, is_new_table in zip(dishes, new_table_flags):
            new_table_weight = (
                concentration + discount * sum(table_counts)
            ) * parent_probs[dish]
            seating_weight *= (
                new_table_weight
                if is_new_table
                else customer_counts[dish] - discount * table_counts[dish]
            )
            customer_counts[dish], table_counts[dish] = (
                customer_counts[dish] + 1,
                table_counts[dish] + is_new_table,
            )
        exact_weights[tuple(table_counts)] += seating_weight

    rng, n_chains = np.random.default_rng(1), 40_000
    table_counts = np.ones((n_chains, 2), int)
    for _ in range(8):
        rates = np.outer(
            sample_restaurant_rate(
                table_counts.sum(axis=1), discount, concentration, rng
            ),
            parent_probs,
        )
        table_counts = sample_table_counts(
            np.tile([4, 2], n_chains), rates.ravel(), discount, rng
        ).reshape(n_chains, 2)
    state_counts = Counter(map(tuple, table_counts.tolist()))
    assert all(
        abs(state_counts[state] / n_chains - weight / exact_weights.total()) < 0.01
        for state, weight in exact_weights.items()
    )


@pytest.mark.parametrize(
    ("discount", "rate"), [(0.5, 0.5), (0.8, 30.0), (0.9, 400.0), (0.3, 5000.0)]
)
def test_large_count_approximation_matches_exact_distribution(discount, rate):
    support = np.arange(1, 701)
    log_weights = log_stirling(discount, 700)[700, support] + support * math.log(rate)
    weights = np.exp(log_weights - log_weights.max())
    expected_mean = np.average(support, weights=weights)
    expected_std = np.average((support - expected_mean) ** 2, weights=weights) ** 0.5
    samples = sample_table_counts(
        np.full(20_000, 700), np.full(20_000, rate), discount, np.random.default_rng(1)
    )
    assert abs(samples.mean() - expected_mean) < max(1, 0.35 * expected_std)
    assert samples.std() == pytest.approx(expected_std, rel=0.25)


def generate_markov_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    states = itertools.accumulate(
        range(n_words), lambda state, _: (7 * state + rng.choice([1, 1, 1, 2, 5])) % 40
    )
    return " ".join(rng.choice("wW") + f"É{state}" for state in states)


def test_model_beats_unigram_baseline_on_held_out_text_regardless_of_partitioning(
    spark,
):
    texts = {
        doc_id: generate_markov_text(doc_id, 20_000 if doc_id == 1 else 60)
        for doc_id in range(1, 80)
    } | dict(enumerate(EDGE_CASE_TEXTS, 80))
    train_ids = set(texts)
    texts |= {-i: generate_markov_text(1000 + i, 60) for i in range(1, 20)}

    docs_df = make_documents_df(spark, texts)
    sampling_config = SamplingConfig(**FAST_SAMPLER_PARAMS, block_bytes=10_000)
    scores_by_id = collect_by_id(
        score_documents(docs_df, when(col("doc_id") > 0, True), sampling_config)
    )
    assert_counts_and_base_scores(scores_by_id, texts, train_ids)
    held_out_rows = [scores_by_id[-i] for i in range(1, 20)]
    assert all(
        row["base_score"] / 2 < row["score"] < 0 and row["perplexity"] < 4
        for row in held_out_rows
    )
    assert (
        collect_by_id(
            score_documents(docs_df.repartition(5), col("doc_id") > 0, sampling_config)
        )
        == scores_by_id
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    # With a one-word training vocabulary, every text is a sequence of that word and OOV tokens; long texts have negligible probability.
    texts = dict(enumerate(["a", "a a", *["a"] * 60, *[""] * 300], 1))
    enumerated_texts = [
        " ".join(words)
        for length in range(11)
        for words in itertools.product(["a", "?"], repeat=length)
    ]
    texts |= {-i: text for i, text in enumerate(enumerated_texts)}
    scores_by_id = collect_by_id(
        score_documents(
            make_documents_df(spark, texts),
            col("doc_id") > 0,
            SamplingConfig(**FAST_SAMPLER_PARAMS, concentration=0.5),
        )
    )
    assert sum(
        10 ** row["score"] for row in scores_by_id.values() if row["held_out"]
    ) == pytest.approx(1, abs=1e-4)


def test_empty_training_set_gives_zero_scores(spark):
    scores_by_id = collect_by_id(
        score_documents(
            make_documents_df(spark, {1: "a b a b", 2: None}),
            lit(False),
            SamplingConfig(0, 1),
        )
    )
    assert [
        (row["n_known"], row["base_score"], row["score"])
        for row in scores_by_id.values()
    ] == [(0, 0, 0)] * 2
