"""Tests for benchmark leak detection, using synthetic benchmark items."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from stridelake.llm.decontamination import (
    LeakSearchConfig,
    drop_leaking_documents,
    find_leaks,
    simhash,
    join_within_hamming_radius,
)
from stridelake.sources.tables import create_small_table
from tests.comparing import assert_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


def make_benchmark_df(spark, items):
    return create_small_table(spark, items, "item_id long, text string").withColumn(
        "words", lit("clashing")
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(broadcast_shingles=0)]
)
def test_finds_duplicates_and_near_duplicates_with_exact_similarity(spark, search):
    short_text = generate_text(1, 14)
    long_text = generate_text(2, 104)
    repetitive_text = "la di da " * 8
    words = long_text.split()
    items = [
        (1, short_text),
        (1, short_text),
        (2, long_text),
        (3, short_text.title()),
        (4, repetitive_text),
    ]
    items += [(None, generate_text(3, 5)), (5, None), (6, "x")]
    texts = {
        1: f"{generate_text(10, 30)} {short_text} {generate_text(11, 5)} {short_text}",
        2: "“" + ",\n".join(word.capitalize() for word in words) + "!”",
        3: " ".join([*words[:50], "other", *words[51:]]),
        4: " ".join([*words[:50], *words[51:], generate_text(12, 20)]),
        5: " ".join([generate_text(13, 7), *words[20:], generate_text(14, 30)]),
        6: " ".join(words[21:]),
        7: " ".join(reversed(words)),
        8: " ".join([*words[:52], generate_text(15, 40), *words[52:]]),
        9: f"{generate_text(16, 40_000)} {generate_text(3, 5)}",
        10: "la di da " * 30,
        11: "la di da " * 3,
        **dict(enumerate(EDGE_CASE_TEXTS, 20)),
    }
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), search
    )
    expected = [
        (1, 1, 30, 14, 1.0),
        (1, 3, 30, 14, 1.0),
        (2, 2, 0, 104, 1.0),
        (3, 2, 0, 104, 95 / 105),
        (4, 2, 0, 103, 95 / 104),
        (5, 2, 7, 84, 0.8),
        (9, None, 40_000, 5, 1.0),
        (10, 4, 0, 24, 1.0),
    ]
    assert_rows(leaks_df.drop("distance"), expected)
    assert all(
        (distance == 0) == (similarity == 1)
        for *_, similarity, distance in to_tuples(leaks_df)
    )


def test_template_shared_by_many_items_is_not_flagged_as_leak(spark):
    template = generate_text(1, 60)
    items = [
        (item_id, f"{template} {generate_text(item_id, 8)}")
        for item_id in range(10, 30)
    ]
    docs_df = make_documents_df(
        spark, {1: f"{template} {generate_text(2, 8)}", 2: items[3][1], 3: None}
    )
    assert [
        row[:2]
        for row in to_tuples(find_leaks(docs_df, make_benchmark_df(spark, items)))
    ] == [(2, 13)]
    cleaned_df = drop_leaking_documents(docs_df, make_benchmark_df(spark, items[:1]))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_by_id(cleaned_df).keys() == {3}


@pytest.mark.parametrize(("radius", "blocks"), [(17, 6), (3, 4)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius, blocks):
    rng = random.Random(1)
    targets = [rng.getrandbits(64) for _ in range(20)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 3 - 1))
        for i in range(300)
    ]
    probes = {rng.choice(targets) ^ mask for mask in masks}

    def to_int64(bits):
        return bits - (bits >> 63 << 64)

    items = [(item, 1, to_int64(bits)) for item, bits in enumerate(targets)]
    matches_df = join_within_hamming_radius(
        create_small_table(
            spark,
            [(size, to_int64(bits)) for bits in probes for size in (1, 2)],
            "size int, fingerprint long",
        ),
        create_small_table(spark, items, "item long, size int, fingerprint long"),
        radius,
        blocks,
    )
    pairs = [
        (1, to_int64(bits), item, (bits ^ target).bit_count())
        for bits in probes
        for item, target in enumerate(targets)
    ]
    assert_rows(matches_df, [pair for pair in pairs if pair[-1] <= radius])


def test_simhash_sets_each_bit_by_weighted_majority(spark):
    features = [
        [
            {"shingle": 0b0011, "weight": 3},
            {"shingle": 0b0101, "weight": 2},
            {"shingle": 0b1100, "weight": 2},
        ]
    ]
    df = create_small_table(
        spark, [features], "features array<struct<shingle: long, weight: long>>"
    )
    assert to_tuples(df.select(simhash(col("features")))) == [(0b0101,)]
