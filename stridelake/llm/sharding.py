"""Size-balanced sharding that co-locates linked documents, using balanced label propagation in pure Spark SQL.

Based on Ugander and Backstrom (2013). Linked documents start evenly distributed. In each pass, a document proposes a
move to the shard holding most of its neighbours, and each shard accepts the highest-gain proposals that fit its
remaining byte quota. Unlinked documents do not affect the edge cut, so they are assigned last to balance the shards.

The graph can be heavily skewed: one document may link to a third of all others. Such hot keys are salted in every join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    least,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stridelake.llm.corpus import digest, select_texts
from stridelake.llm.workspace import Workspace, workspace
from stridelake.operators.skew import HotKeys, lookup_join
from stridelake.sources.scratch import materialize

# Per-document overhead in a shard, for storing the id.
RECORD_BYTES = 8

# Documents with fewer links are never treated as hot keys, regardless of their share of all links.
_LINKS_WORTH_SPLITTING = 1_000


def _with_prefix_sum(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str] = (),
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` per group, ordered by `order_cols` and then a hash of `doc_id`.

    To avoid sending a whole group to one task, rows are split into bands by the leading hash bits, and only the band
    totals are combined.
    """
    band_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
    )
    banded_df = df.withColumns(
        {"value": value, "band": shiftright(xxhash64("doc_id"), 64 - band_bits)}
    )
    band_keys = [*group_cols, *order_cols, "band"]
    band_window = Window.partitionBy(*group_cols).orderBy(*order_cols, "band")
    row_window = Window.partitionBy(*band_keys).orderBy(xxhash64("doc_id"), "doc_id")
    totals_df = banded_df.groupBy(*band_keys).agg(F.sum("value").alias("total"))
    offsets_df = totals_df.select(
        *band_keys, (F.sum("total").over(band_window) - col("total")).alias("base")
    )
    prefix_sum = col("base") + F.sum("value").over(row_window) - col("value")
    return banded_df.join(offsets_df, band_keys).select(
        *df.columns, prefix_sum.alias("before")
    )


def _assign_by_water_filling(
    sizes_df: DataFrame, total_bytes: int, loads: list[int]
) -> DataFrame:
    """Assign each document a `shard`, spreading `total_bytes` so the least-loaded shards reach the same load."""
    target_load = min(
        (total_bytes + cum_load) / count
        for count, cum_load in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(0.0, target_load - load) for load in loads))
    midpoint = col("before") + col("size") / 2
    shard = least(
        F.size(F.filter(lit(boundaries), lambda end: end <= midpoint)),
        lit(len(loads) - 1),
    )
    return _with_prefix_sum(sizes_df, col("size")).select(
        "doc_id", "size", shard.alias("shard")
    )


def _collect_shard_loads(assignments_df: DataFrame, n_shards: int) -> list[int]:
    bytes_by_shard = dict(assignments_df.groupBy("shard").agg(F.sum("size")).collect())
    return [bytes_by_shard.get(shard, 0) for shard in range(n_shards)]


def _find_hot_nodes(work: Workspace, edges_df: DataFrame) -> HotKeys:
    degrees_df = work.table(
        edges_df.groupBy("doc_id").agg(F.count("*").alias("row_count"))
    )
    return HotKeys.among(degrees_df, ["doc_id"], _LINKS_WORTH_SPLITTING)


def _join_on_endpoint(
    edges_df: DataFrame, end: str, docs_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Inner join edges to documents on the endpoint column `end`, salting hot keys."""
    return lookup_join(
        edges_df,
        docs_df.withColumnRenamed("doc_id", end),
        [end],
        HotKeys((end,), hot_keys.pieces),
        "inner",
    )


def _propose_moves(
    assignments_df: DataFrame, edges_df: DataFrame, hot_keys: HotKeys, quotas: Column
) -> DataFrame:
    """Return documents whose move to a `target` shard with enough quota would reduce the edge cut, with the `gain`."""
    neighbours_df = _join_on_endpoint(
        edges_df,
        "neighbour",
        assignments_df.select("doc_id", col("shard").alias("target")),
        hot_keys,
    )
    votes = col("count")
    target = col("target")
    is_current_shard = col("target") == col("shard")
    candidate = when(
        ~is_current_shard & (col("size") <= quotas[target]),
        struct(votes, quotas[target], target),
    )
    return (
        neighbours_df.groupBy("doc_id", "target")
        .count()
        .join(assignments_df, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(candidate).alias("best"),
            F.sum(when(is_current_shard, votes).otherwise(0)).alias("home_votes"),
            F.sum(votes).alias("degree"),
        )
        .withColumn("gain", col("best.count") - col("home_votes"))
        .filter(col("gain") > 0)
        .select("doc_id", "size", "shard", "degree", "best.target", "gain")
    )


def _drop_conflicting_moves(
    proposals_df: DataFrame, edges_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Drop the higher-degree document's move when one neighbour targets the shard that the other is leaving.

    The remaining moves cannot cancel each other's gains, so every pass reduces the edge cut.
    """
    move = struct(
        "shard",
        "target",
        struct("degree", xxhash64("doc_id"), "doc_id").alias("inertia"),
    )
    own_move = col("own")
    other_move = col("other")
    proposal_edges_df = _join_on_endpoint(
        edges_df, "doc_id", proposals_df.select("doc_id", move.alias("own")), hot_keys
    )
    pairs_df = _join_on_endpoint(
        proposal_edges_df,
        "neighbour",
        proposals_df.select("doc_id", move.alias("other")),
        hot_keys,
    )
    is_conflict = (own_move["target"] == other_move["shard"]) | (
        other_move["target"] == own_move["shard"]
    )
    deferred_df = (
        pairs_df.filter(is_conflict & (own_move["inertia"] > other_move["inertia"]))
        .select("doc_id")
        .distinct()
    )
    return proposals_df.join(deferred_df, "doc_id", "anti")


def _propagate_labels(
    work: Workspace,
    assignments_df: DataFrame,
    edges_df: DataFrame,
    hot_keys: HotKeys,
    n_shards: int,
    capacity: int,
    passes: int,
) -> DataFrame:
    for _ in range(passes):
        quotas = lit(
            [capacity - load for load in _collect_shard_loads(assignments_df, n_shards)]
        )
        proposals_df = work.table(
            _propose_moves(assignments_df, edges_df, hot_keys, quotas)
        )
        if proposals_df.isEmpty():
            break
        moves_df = work.table(
            _drop_conflicting_moves(proposals_df, edges_df, hot_keys).withColumn(
                "rank", -col("gain")
            )
        )
        ranked_df = _with_prefix_sum(moves_df, col("size"), ["target"], ["rank"])
        accepted_df = ranked_df.filter(
            col("before") + col("size") <= quotas[col("target")]
        ).select("doc_id", "target")
        updated_df = assignments_df.join(accepted_df, "doc_id", "left")
        updated_df = work.table(
            updated_df.select(
                "doc_id", "size", coalesce("target", "shard").alias("shard")
            )
        )
        work.release(assignments_df, proposals_df, moves_df)
        assignments_df = updated_df
    return assignments_df


def _link_exact_duplicates(work: Workspace, metadata_df: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest `doc_id` with the same text, giving a star per group instead of all pairs."""
    groups_df = metadata_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("row_count")
    )
    duplicate_groups_df = work.table(groups_df.filter(col("row_count") > 1))
    hot_keys = HotKeys.among(duplicate_groups_df, ["digest"], _LINKS_WORTH_SPLITTING)
    members_df = lookup_join(
        metadata_df.select("doc_id", "digest"),
        duplicate_groups_df,
        ["digest"],
        hot_keys,
        "inner",
    )
    return members_df.select("doc_id", "first")


def _build_symmetric_edges(links: DataFrame) -> DataFrame:
    """Return deduplicated edges in both directions, excluding self-loops."""
    src, dst = (col(name).cast("long") for name in ("one", "other"))
    directed_edges = [
        struct(a.alias("doc_id"), b.alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    ]
    pairs_df = links.select(links[0].alias("one"), links[1].alias("other"))
    return pairs_df.filter(src != dst).select(inline(array(*directed_edges))).distinct()


def shard_documents(
    docs_df: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    slack: float = 0.03,
    passes: int = 10,
) -> DataFrame:
    """Assign each document to one of `n_shards` shards, balancing byte size while keeping the edge cut small.

    The first two columns of `links` are document ids; by default, exact duplicates are linked. Returns one row per
    document with `doc_id`, `size` (UTF-8 text bytes plus 8), `text_crc32`, `shard` and `slot` (a contiguous, 0-based
    index within the shard, in pseudorandom order). The result does not depend on how the input is partitioned.

    No shard exceeds the mean size by more than the largest document, plus `slack` times the mean if nearly all
    documents are linked, so groups too large for one shard are split. Propagation stops when no move has a positive
    gain, or after `passes` iterations.

    Null and empty texts are treated as equal and have size 8. Duplicate links, null links, self-loops and links to
    unknown documents are ignored. See `corpus` for how missing ids, duplicate ids and extra columns are handled.
    """
    if n_shards < 1 or slack < 0:
        raise ValueError("n_shards must be positive and slack must not be negative")
    with workspace(docs_df.sparkSession) as work:
        size = (octet_length("text").cast("long") + RECORD_BYTES).alias("size")
        checksums = crc32("text").alias("text_crc32"), digest("text").alias("digest")
        metadata_df = work.table(
            select_texts(docs_df).select("doc_id", size, *checksums)
        )
        edges_df = work.table(
            _build_symmetric_edges(
                _link_exact_duplicates(work, metadata_df) if links is None else links
            )
        )
        hot_keys = _find_hot_nodes(work, edges_df)
        if links is not None:
            edges_df = work.table(
                _join_on_endpoint(
                    edges_df, "neighbour", metadata_df.select("doc_id"), hot_keys
                )
            )

        linked_ids_df = edges_df.select("doc_id", lit(True).alias("linked")).distinct()
        sizes_df = work.table(
            metadata_df.select("doc_id", "size")
            .join(linked_ids_df, "doc_id", "left")
            .fillna({"linked": False})
        )
        byte_totals = {True: 0, False: 0} | dict(
            sizes_df.groupBy("linked").agg(F.sum("size")).collect()
        )
        capacity = math.ceil(
            max(sum(byte_totals.values()), byte_totals[True] * (1 + slack)) / n_shards
        )

        initial_df = work.table(
            _assign_by_water_filling(
                sizes_df.filter("linked"), byte_totals[True], [0] * n_shards
            )
        )
        linked_df = _propagate_labels(
            work, initial_df, edges_df, hot_keys, n_shards, capacity, passes
        )
        unlinked_df = _assign_by_water_filling(
            sizes_df.filter(~col("linked")),
            byte_totals[False],
            _collect_shard_loads(linked_df, n_shards),
        )
        assignments_df = work.table(
            linked_df.unionByName(unlinked_df).join(
                metadata_df.select("doc_id", "text_crc32"), "doc_id"
            )
        )
        indexed_df = _with_prefix_sum(assignments_df, lit(1), ["shard"])
        return materialize(
            indexed_df.select(
                "doc_id", "size", "text_crc32", "shard", col("before").alias("slot")
            )
        )
