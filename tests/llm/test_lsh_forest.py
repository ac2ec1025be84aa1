"""Test the LSH Forest Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools

import pytest

from stridelake.llm import lsh_forest
from stridelake.llm.lsh_forest import (
    LshForestConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.comparing import to_tuples
from tests.llm.corpora import (
    mutate_text,
    collect_by_id,
    make_documents_df,
    build_corpus,
    generate_text,
    split,
)


def all_links(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split((text or "").lower())
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
    similar_pairs = {}
    for left_id, right_id in itertools.combinations(sorted(texts), 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        if (
            jaccard := intersection_size
            / (len(shingles[left_id]) + len(shingles[right_id]) - intersection_size)
        ) >= threshold:
            similar_pairs[left_id, right_id] = jaccard
    return similar_pairs


def expected_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    clusters, degrees = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(texts, 0)
    for edge in all_links(texts, threshold):
        merged_cluster = clusters[edge[0]] | clusters[edge[1]]
        clusters |= dict.fromkeys(merged_cluster, merged_cluster)
        for node in edge:
            degrees[node] += 1
    return sorted((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts)


def make_near_duplicate_corpus() -> dict[int, str | None]:
    original = generate_text(1, 200)
    long_text = generate_text(2, 70_000)
    words = generate_text(3, 400).split()
    return build_corpus(
        [
            *[mutate_text(original, seed, seed % 7) for seed in range(60)],
            *[
                original.upper(),
                original.replace(" ", "\n"),
                long_text,
                mutate_text(long_text, 1, 300),
            ],
            *[" ".join(words[start : start + 100]) for start in range(240, -1, -8)],
            *[" ".join(words[350 : 350 + count]) for count in (7, 8, 9)],
            *[
                "two words",
                "Two  words",
                "two words more",
                *[generate_text(seed, 50) for seed in range(10, 30)],
            ],
        ]
    )


@pytest.mark.parametrize(
    "forest",
    [
        LshForestConfig(),
        LshForestConfig(block_texts=6),
        LshForestConfig(threshold=0.5, trees=40),
    ],
)
def test_clusters_and_degrees_match_brute_force(spark, forest):
    texts = make_near_duplicate_corpus()
    assert sorted(
        to_tuples(cluster_near_duplicates(make_documents_df(spark, texts), forest))
    ) == expected_clusters(texts, forest.threshold)


def test_representative_pairs_and_membership_cover_all_similar_pairs(spark):
    texts = make_near_duplicate_corpus()
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, texts), LshForestConfig(block_texts=10)
    )
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    representative_by_id = {
        doc_id: row["representative"]
        for doc_id, row in collect_by_id(membership_df).items()
    }
    assert representative_by_id == {
        doc_id: min_id_by_text[text or ""] for doc_id, text in texts.items()
    }
    expected = all_links({doc_id: text for text, doc_id in min_id_by_text.items()})
    assert sorted(to_tuples(pairs_df)) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    assert 0.8 in expected.values()


def test_deduplication_keeps_min_id_per_cluster_and_preserves_schema(spark):
    docs_df = make_documents_df(
        spark,
        {
            3: generate_text(1, 99),
            1: generate_text(1, 100),
            2: generate_text(2, 100),
            5: None,
            4: "",
        },
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_by_id(deduplicated_df).keys() == {1, 2, 4}


@pytest.mark.parametrize(
    "forest", [LshForestConfig(block_texts=1), LshForestConfig(block_texts=6)]
)
def test_deduplication_finds_near_duplicates_across_blocks(spark, forest):
    texts = make_near_duplicate_corpus()
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, texts), forest)
    assert collect_by_id(deduplicated_df).keys() == {
        cluster_id for _, cluster_id, _ in expected_clusters(texts)
    }


def test_deduplication_limits_row_replication_for_large_clusters(spark, monkeypatch):
    original = generate_text(1, 200)
    input_row_counts = []
    map_groups = lsh_forest.map_groups
    outliers = [mutate_text(original, seed, 7) for seed in range(5)]
    texts = dict(
        enumerate(
            [*outliers, *[mutate_text(original, seed, 1) for seed in range(10, 610)]]
        )
    )

    def spy_map_groups(df, *args):
        input_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(lsh_forest, "map_groups", spy_map_groups)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, texts), LshForestConfig(block_texts=10)
    )
    assert collect_by_id(deduplicated_df).keys() == {
        cluster_id for _, cluster_id, _ in expected_clusters(texts)
    }
    # Comparing every pair of blocks would replicate each text to 60 comparison groups.
    assert sum(input_row_counts) < 8 * len(texts)


def test_shortest_prefix_adapts_to_recall_target():
    assert [
        LshForestConfig(threshold).shortest_prefix for threshold in (0.95, 0.8, 0.6)
    ] == [8, 6, 2]
    assert LshForestConfig(recall=0.99).shortest_prefix == 8
    with pytest.raises(ValueError, match="cannot reach"):
        LshForestConfig(threshold=0.1)
