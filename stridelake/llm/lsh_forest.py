"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each text has a label of `DEPTH` MinHash values per tree, and each tree is a prefix trie stored as a sorted label list.
A query matches on the full label first, then shortens the prefix across all trees in lockstep until it reaches the
target recall. Candidates are verified by exact Jaccard similarity on their shingles.

To distribute the work, identical texts are deduplicated and the rest are partitioned into bounded-size blocks with
their trie neighbours. Two blocks are compared only if they share a subtree. A large near-duplicate cluster is thus
split into many small tasks, each of which only needs to emit one row per text rather than per pair. Deduplication does
not need link counts, so it skips comparing texts already known to be connected, making its cost linear in cluster size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from stridelake.llm import arrays
from stridelake.llm.components import find_connected_components
from stridelake.llm.corpus import (
    digest,
    select_texts,
    broadcast_if_small,
    exclude_documents,
)
from stridelake.llm.tasks import Columns, map_groups, map_texts
from stridelake.llm.workspace import Workspace, workspace
from stridelake.sources.scratch import materialize

DEPTH = 8

_SYMBOL_BYTES = 2
_SHINGLES_PER_BATCH = 1 << 16
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold, target recall and block sizing for the LSH forest.

    Two texts are linked if their sets of shingles (`shingle_words` consecutive lowercased words) have a Jaccard
    similarity of at least `threshold`. A pair at the threshold is found with probability `recall`, higher if closer.
    A block holds about `block_texts` texts or `block_bytes` bytes; neither setting affects the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    block_texts: int = 256
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.trees, self.block_texts, self.block_bytes)
            < 1
        ):
            raise ValueError("threshold must lie in (0, 1], and sizes must be positive")
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of length `depth` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length at which every query has reached the target recall."""
        return next(
            depth
            for depth in range(DEPTH, 0, -1)
            if self.recall_at(depth) >= self.recall
        )


def _encode_shingles(
    texts: pa.ChunkedArray, width: int, encode_words: Callable, encode_windows: Callable
) -> tuple:
    """Return an integer code per shingle and the shingle count per text. Short texts are padded to one shingle."""
    words, word_counts = arrays.split_words(pc.utf8_lower(texts))
    word_codes = encode_words(words)
    offsets = arrays.lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(offsets[-1], word_codes.dtype)
    padded[arrays.concat_ranges(offsets[:-1], word_counts)] = word_codes
    n_shingles = np.diff(offsets) - width + 1
    return (
        encode_windows(padded, width)[arrays.concat_ranges(offsets[:-1], n_shingles)],
        n_shingles,
    )


def _compute_signatures(forest: LshForestConfig, texts: pa.Table) -> Columns:
    hashes, counts = _encode_shingles(
        texts["text"], forest.shingle_words, arrays.hash_strings, arrays.window_hashes
    )
    hashes, rows = (hashes >> 32).astype(np.uint32), arrays.lengths_to_segment_ids(
        counts
    )
    multipliers = arrays.mix64(np.arange(forest.trees * DEPTH)).astype(np.uint32) | 1
    minhashes = np.full(
        (len(multipliers), len(texts)), np.iinfo(np.uint32).max, np.uint32
    )
    # Process hashes in batches that stay in the CPU cache while all permutations are applied.
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        starts = np.flatnonzero(arrays.mark_run_starts(rows[batch]))
        permuted = np.empty_like(hashes[batch])
        batch_minhashes = [
            np.minimum.reduceat(
                np.multiply(hashes[batch], multiplier, out=permuted), starts
            )
            for multiplier in multipliers
        ]
        minhash_view = minhashes[:, rows[offset] : rows[offset] + len(starts)]
        np.minimum(minhash_view, batch_minhashes, out=minhash_view)
    symbols = np.ascontiguousarray(
        minhashes.T * np.uint32(0x9E3779B1) >> 16, ">u2"
    ).view(np.uint8)
    labels = arrays.binary_array(
        symbols.ravel(), np.arange(len(texts) + 1) * symbols.shape[1]
    )
    n_bytes = pc.binary_length(texts["text"])
    return {
        "doc_id": texts["doc_id"],
        "digest": texts["digest"],
        "n_bytes": n_bytes,
        "labels": labels,
    }


def _build_trie_paths(labels: pa.ChunkedArray, trees: int) -> np.ndarray:
    """Build one byte row per text and tree: the tree id followed by the label, so a single sort builds all tries."""
    symbols = arrays.flatten_bytes(labels)[0].reshape(-1, DEPTH * _SYMBOL_BYTES)
    tree_ids = (
        np.tile(np.arange(trees, dtype=">u2"), len(labels))
        .view(np.uint8)
        .reshape(-1, _SYMBOL_BYTES)
    )
    return np.hstack([tree_ids, symbols])


def _prefixes(paths: np.ndarray, depth: int) -> np.ndarray:
    width = (1 + depth) * _SYMBOL_BYTES
    return np.ascontiguousarray(paths[:, :width]).view(f"S{width}").ravel()


def _search_tries(
    forest: LshForestConfig,
    query_labels: pa.ChunkedArray,
    indexed_labels: pa.ChunkedArray,
) -> np.ndarray:
    """Return a candidate mask of queries by indexed texts. A query stops early once it matches every indexed text."""
    paths = _build_trie_paths(indexed_labels, forest.trees)
    order = np.argsort(_prefixes(paths, DEPTH))
    tries = paths[order]
    leaves = order // forest.trees
    query_paths = _build_trie_paths(query_labels, forest.trees)
    query_ids = np.repeat(np.arange(len(query_labels)), forest.trees)
    is_candidate = np.zeros((len(query_labels), len(indexed_labels)), bool)
    for depth in range(DEPTH, 0, -1):
        trie_prefixes = _prefixes(tries, depth)
        query_prefixes = _prefixes(query_paths, depth)
        match_starts = np.searchsorted(trie_prefixes, query_prefixes)
        match_counts = (
            np.searchsorted(trie_prefixes, query_prefixes, side="right") - match_starts
        )
        is_candidate[
            np.repeat(query_ids, match_counts),
            leaves[arrays.concat_ranges(match_starts, match_counts)],
        ] = True
        below_recall = (
            np.where(is_candidate.all(axis=1), 1.0, forest.recall_at(depth))[query_ids]
            < forest.recall
        )
        if not below_recall.any():
            break
        query_paths = query_paths[below_recall]
        query_ids = query_ids[below_recall]
    return is_candidate


def _compute_jaccard_matrix(
    texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left/right text pair by multiplying incidence matrices."""
    codes, counts = _encode_shingles(
        texts, width, lambda words: arrays.factorize(words)[0] + 1, arrays.window_codes
    )
    entries = np.sort(
        codes.astype(np.int64) << 32 | arrays.lengths_to_segment_ids(counts)
    )
    entries = entries[arrays.mark_run_starts(entries)]
    rows = entries & 0xFFFFFFFF
    set_sizes = np.bincount(rows, minlength=len(texts))
    _, doc_freq = arrays.find_runs(arrays.mark_run_starts(entries >> 32))
    rows = rows[np.repeat(doc_freq > 1, doc_freq)]
    columns = arrays.lengths_to_segment_ids(doc_freq[doc_freq > 1])

    intersection = np.zeros((len(left), len(right)))
    batch_width = max(1, _CELLS_PER_BATCH // len(texts))
    for start, count in zip(
        *arrays.find_runs(arrays.mark_run_starts(columns // batch_width))
    ):
        batch_columns = columns[start : start + count] % batch_width
        incidence = np.zeros((len(texts), batch_columns[-1] + 1), np.float32)
        incidence[rows[start : start + count], batch_columns] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)


def _find_verified_links(
    forest: LshForestConfig, meeting: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the similarity of each link in a block pair. A block may be paired with itself."""
    blocks = meeting["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == meeting[side][0].as_py()) for side in ("low", "high")
    )
    is_candidate = _search_tries(
        forest, meeting["labels"].take(left), meeting["labels"].take(right)
    )
    if left[0] == right[0]:
        is_candidate = np.triu(is_candidate, 1)
    similarity = _compute_jaccard_matrix(
        meeting["text"], left, right, forest.shingle_words
    )
    rows, columns = np.nonzero(is_candidate & (similarity >= forest.threshold))
    return left[rows], right[columns], similarity[rows, columns]


def _list_links(forest: LshForestConfig, meeting: pa.Table) -> Columns:
    left, right, similarity = _find_verified_links(forest, meeting)
    pair_ids = meeting["doc_id"].to_numpy()[np.stack([left, right])]
    return {
        "left_id": pair_ids.min(axis=0),
        "right_id": pair_ids.max(axis=0),
        "jaccard": similarity,
    }


def _summarise_links(forest: LshForestConfig, meeting: pa.Table) -> Columns:
    """Return each linked text's smallest connected id and its number of linked documents within this block pair."""
    meeting = meeting.sort_by("doc_id")
    left, right, _ = _find_verified_links(forest, meeting)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    roots = np.arange(len(meeting))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    link_counts = np.zeros(len(meeting), np.int64)
    np.add.at(link_counts, src, meeting["copies"].to_numpy()[dst])
    doc_ids = meeting["doc_id"].to_numpy()
    has_links = link_counts > 0
    return {
        "doc_id": doc_ids[has_links],
        "leader": doc_ids[roots[has_links]],
        "links": link_counts[has_links],
    }


def _find_shared_subtrees(
    work: Workspace, distinct: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return one row per text and `subtree` shared with another text, with the subtree's smallest id as `hub`."""
    label_bytes = DEPTH * _SYMBOL_BYTES
    prefix_bytes = forest.shortest_prefix * _SYMBOL_BYTES
    prefixes = [
        xxhash64(lit(tree), substring("labels", 1 + tree * label_bytes, prefix_bytes))
        for tree in range(forest.trees)
    ]
    leaves = distinct.select("doc_id", explode(array(*prefixes)).alias("subtree"))
    subtree_stats = leaves.groupBy("subtree").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("texts")
    )
    shared_subtrees = work.table(subtree_stats.filter(col("texts") > 1).drop("texts"))
    return work.table(leaves.join(shared_subtrees, "subtree"))


def _assign_block_pairs(
    work: Workspace, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Pair each `left` text and its `block` with every `right` block (as `other`) that shares a `subtree` with it."""
    subtree_blocks = work.table(
        right.select("subtree", col("block").alias("other")).distinct()
    )
    return left.join(subtree_blocks, "subtree").select("doc_id", "block", "other")


class _ForestIndex:
    """LSH forest index over the distinct texts in a set of documents.

    `members` is the output of `_find_shared_subtrees`. `membership` holds each document's `representative` and `copies`.
    """

    def __init__(self, work: Workspace, docs: DataFrame, forest: LshForestConfig):
        self._work = work
        self._forest = forest
        self._texts = select_texts(docs)
        schema = "doc_id long, digest binary, n_bytes long, labels binary"
        text_digest = digest("text").alias("digest")
        signatures = work.table(
            map_texts(
                self._texts.select("*", text_digest),
                partial(_compute_signatures, forest),
                schema,
            )
        )
        digest_groups = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        digest_groups = work.table(digest_groups)
        self._distinct = work.table(
            signatures.drop("digest").join(
                broadcast_if_small(digest_groups.drop("digest")), "doc_id"
            )
        )
        self.members = _find_shared_subtrees(work, self._distinct, forest)
        representatives = digest_groups.withColumnRenamed("doc_id", "representative")
        self.membership = (
            signatures.select("doc_id", "digest")
            .join(representatives, "digest")
            .drop("digest")
        )

    def blocks(self, members: DataFrame) -> DataFrame:
        """Group texts by smallest `hub` and split the groups by weight, returning each text's `block` and the `next`."""
        work, forest = self._work, self._forest
        weight = greatest(
            col("n_bytes") / forest.block_bytes, lit(1 / forest.block_texts)
        ).alias("weight")
        doc_hubs = members.groupBy("doc_id").agg(F.min("hub").alias("hub"))
        weighted_docs = work.table(
            doc_hubs.join(self._distinct.select("doc_id", weight), "doc_id")
        )
        bucket_counts = (
            weighted_docs.groupBy("hub")
            .agg(ceil(F.sum("weight")).alias("parts"))
            .filter(col("parts") > 1)
        )
        bucket = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
        return weighted_docs.join(work.table(bucket_counts), "hub", "left").select(
            "doc_id",
            xxhash64("hub", bucket).alias("block"),
            xxhash64("hub", bucket + 1).alias("next"),
        )

    def all_visits(self) -> DataFrame:
        """Return block-pair assignments covering every pair of texts that share a subtree."""
        member_blocks = self._work.table(
            self.members.join(self.blocks(self.members), "doc_id").drop("hub", "next")
        )
        return _assign_block_pairs(self._work, member_blocks, member_blocks)

    def chained_visits(self, blocks: DataFrame) -> DataFrame:
        """Return assignments pairing each block with itself and its two neighbours. These connect most of a cluster."""
        chain = blocks.select(
            "doc_id", "block", explode(array("block", "next")).alias("subtree")
        )
        return _assign_block_pairs(self._work, chain, chain)

    def visits_across_classes(self, members: DataFrame) -> DataFrame:
        """Return block-pair assignments covering every pair of `members` with the same subtree but a different `root`.

        At least one text in each such pair is outside the subtree's largest cluster. Large clusters get dedicated
        blocks; otherwise a few texts from other clusters in each block would force all blocks to be compared.
        """
        work, count = self._work, col("count")
        cluster_sizes = (
            members.select("doc_id", "root").distinct().groupBy("root").count()
        )
        large_clusters = work.table(
            cluster_sizes.filter(count > self._forest.block_texts)
        )
        blocking_key = when(count.isNull(), col("hub")).otherwise(xxhash64("root"))
        blocks = self.blocks(
            members.join(large_clusters, "root", "left").withColumn("hub", blocking_key)
        )

        subtree_clusters = members.groupBy("subtree", "root").count()
        dominant_clusters = subtree_clusters.groupBy("subtree").agg(
            max_by("root", struct(count, "root")).alias("main")
        )
        member_blocks = members.join(work.table(dominant_clusters), "subtree").join(
            blocks, "doc_id"
        )
        member_blocks = work.table(
            member_blocks.select(
                "doc_id", "subtree", "block", (col("root") == col("main")).alias("home")
            )
        )
        dominant_members = member_blocks.filter("home")
        other_members = member_blocks.filter(~col("home"))
        return _assign_block_pairs(work, other_members, member_blocks).union(
            _assign_block_pairs(work, dominant_members, other_members)
        )

    def meet(
        self, assignments: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        """Apply `compare_fn` to each block pair. `assignments` must be symmetric, with rows from both blocks."""
        assignments = self._work.table(assignments.distinct())
        assigned_ids = broadcast_if_small(
            self._work.table(assignments.select("doc_id").distinct())
        )
        block_pair_rows = (
            assignments.join(
                self._distinct.join(assigned_ids, "doc_id", "semi"), "doc_id"
            )
            .join(self._texts.join(assigned_ids, "doc_id", "semi"), "doc_id")
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
        )
        return map_groups(
            block_pair_rows, ["low", "high"], partial(compare_fn, self._forest), schema
        )

    def summaries(self, assignments: DataFrame) -> DataFrame:
        """Apply `_summarise_links` to each block pair and materialize the result."""
        return self._work.table(
            self.meet(
                assignments, _summarise_links, "doc_id long, leader long, links long"
            )
        )


def find_similar_pairs(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join, returning links between distinct texts and a document-to-representative mapping.

    The first DataFrame has `left_id` < `right_id` and `jaccard`; both ids are representatives (the smallest id with that
    text). The second has each `doc_id`, its `representative` and the number of `copies` of its text. Link count grows
    quadratically with cluster size, so prefer `cluster_near_duplicates`, which handles edge cases the same way.
    """
    with workspace(docs.sparkSession) as work:
        index = _ForestIndex(work, docs, forest)
        links = index.meet(
            index.all_visits(),
            _list_links,
            "left_id long, right_id long, jaccard double",
        )
        return materialize(links), materialize(index.membership)


def cluster_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` and `n_links` (the number of other documents similar to it).

    A cluster is a connected component of the similarity graph, and `class_id` is its smallest `doc_id`. Identical texts
    are always linked. Texts shorter than a shingle are padded to one shingle, so null, empty and blank texts all match.
    See `corpus` for the handling of null or duplicate ids and extra columns.
    """
    with workspace(docs.sparkSession) as work:
        index = _ForestIndex(work, docs, forest)
        summaries = index.summaries(index.all_visits())
        roots = find_connected_components(work, summaries.select("doc_id", "leader"))
        link_counts = (
            summaries.groupBy("doc_id")
            .agg(F.sum("links").alias("links"))
            .join(roots, "doc_id", "left")
        )
        link_counts = work.table(
            link_counts.withColumnRenamed("doc_id", "representative")
        )
        return materialize(
            index.membership.join(link_counts, "representative", "left").select(
                "doc_id",
                coalesce("root", "representative").alias("class_id"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )


def _find_component_roots(work: Workspace, index: _ForestIndex) -> DataFrame:
    """Run `find_connected_components` on the similarity graph, skipping comparisons that cannot merge components."""
    blocks = work.table(index.blocks(index.members))
    roots = find_connected_components(
        work, index.summaries(index.chained_visits(blocks)).select("doc_id", "leader")
    )
    initial_clusters = blocks.join(roots, "doc_id", "left").select(
        "doc_id", "block", coalesce("root", "doc_id").alias("root")
    )
    members = work.table(index.members.join(initial_clusters, "doc_id"))

    # Skip subtrees contained in one block (already fully searched) or in one cluster (nothing to merge).
    needs_search = (F.min("block") != F.max("block")) & (F.min("root") != F.max("root"))
    pending_subtrees = work.table(
        members.groupBy("subtree").agg(needs_search.alias("open")).filter("open")
    )
    if pending_subtrees.isEmpty():
        return roots
    pending_members = work.table(
        members.drop("block").join(pending_subtrees, "subtree", "semi")
    )
    summaries = index.summaries(index.visits_across_classes(pending_members))
    return find_connected_components(
        work, roots.union(summaries.select("doc_id", "leader"))
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Clusters and edge-case handling match `cluster_near_duplicates`, but large clusters avoid all-pairs comparison.
    """
    with workspace(docs.sparkSession) as work:
        index = _ForestIndex(work, docs, forest)
        exact_duplicate_ids = index.membership.filter(
            col("doc_id") != col("representative")
        ).select("doc_id")
        duplicate_ids = materialize(
            exact_duplicate_ids.union(
                _find_component_roots(work, index).select("doc_id")
            )
        )
    return exclude_documents(docs, duplicate_ids)
