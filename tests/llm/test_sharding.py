"""Test shard balance, slot assignment and edge cuts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import lit, spark_partition_id

from stridelake.llm import sharding
from stridelake.llm.sharding import shard_documents
from stridelake.llm.workspace import workspace
from stridelake.sources.tables import create_small_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    build_corpus,
    generate_text,
)


def assert_valid_sharding(
    actual: dict[int, dict],
    texts: dict[int, str | None],
    n_shards: int,
    slack: float = 0,
) -> None:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    metadata = {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in actual.items()
    }
    assert metadata == {
        doc_id: (len(content) + 8, zlib.crc32(content))
        for doc_id, content in encoded.items()
    }
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in actual.values():
        loads[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert loads.keys() <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(loads.values()) <= (1 + slack) * loads.total() / n_shards + max(
        size for size, _ in metadata.values()
    )


def test_duplicates_are_colocated_unless_shard_is_full(spark, configure, monkeypatch):
    hot_text = generate_text(0, 20)
    groups = [
        generate_text(seed, 10 + seed)
        for seed in range(1, 25)
        for _ in range(2 + seed % 4)
    ]
    texts = build_corpus(
        [
            *[hot_text] * 250,
            *groups,
            *[generate_text(seed, seed % 40) for seed in range(1001, 1400)],
        ]
    )
    actual = collect_by_id(shard_documents(make_documents_df(spark, texts), 6))
    assert_valid_sharding(actual, texts, 6)
    shards_by_text = defaultdict(Counter)
    for doc_id, row in actual.items():
        shards_by_text[texts[doc_id]][row["shard"]] += 1
    ((full_shard, n_colocated),) = shards_by_text[hot_text].most_common(1)
    assert n_colocated > 250 / 6 * 1.8
    assert all(
        len(shards_by_text[text]) == 1
        for text in groups
        if full_shard not in shards_by_text[text]
    )

    configure("spark.sql.shuffle.partitions", 9)
    monkeypatch.setattr(sharding, "_LINKS_WORTH_SPLITTING", 10)
    assert (
        collect_by_id(
            shard_documents(make_documents_df(spark, texts).repartition(2), 6)
        )
        == actual
    )


def test_skewed_join_spreads_hot_node_edges_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    ids = spark.range(20_001).toDF("doc_id")
    with workspace(spark) as ws:
        edges = ws.table(sharding._build_symmetric_edges(ids.withColumn("hub", lit(0))))
        hot_nodes = sharding._find_hot_nodes(ws, edges)
        for join_key in ("doc_id", "neighbour"):
            row_counts = dict(
                sharding._join_on_endpoint(edges, join_key, ids, hot_nodes)
                .groupBy(spark_partition_id())
                .count()
                .collect()
            )
            assert sum(row_counts.values()) == 40_000
            assert max(row_counts.values()) < 8_000


def test_label_propagation_reduces_edge_cut_of_supplied_graph(spark):
    rng = random.Random(1)
    texts = {doc_id: generate_text(doc_id, 10) for doc_id in range(400)}
    edges = [
        (doc_id, doc_id // 10 * 10 + rng.randrange(10))
        for doc_id in texts
        for _ in range(3)
    ]
    edges_df = create_small_table(
        spark,
        [*edges, (1, None), (2, 9999), (9998, 9999)],
        "neighbour long, doc_id int",
    )

    def count_cut_edges(passes: int) -> int:
        actual = collect_by_id(
            shard_documents(
                make_documents_df(spark, texts), 4, edges_df, slack=0.2, passes=passes
            )
        )
        assert_valid_sharding(actual, texts, 4, slack=0.2)
        return sum(actual[src]["shard"] != actual[dst]["shard"] for src, dst in edges)

    assert count_cut_edges(5) < 0.4 * count_cut_edges(0)


def test_handles_more_shards_than_documents_and_oversized_text(spark):
    texts = {1: "x" * 2_000_000, 2: None, 3: "y"}
    assert_valid_sharding(
        collect_by_id(shard_documents(make_documents_df(spark, texts), 24)), texts, 24
    )
