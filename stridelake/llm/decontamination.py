"""Detect benchmark contamination with SimHash over item-sized windows, using only Spark SQL expressions.

Items and windows are multisets of weighted word shingles. Their fingerprints (Charikar, 2002) are computed over the
shingles in the benchmark vocabulary. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) then retrieves every item
of the window's size within a Hamming radius, and each candidate is verified by exact weighted Jaccard similarity.

Document text is scanned once and never shuffled. Windows with too few vocabulary shingles to reach the threshold are
pruned before fingerprinting, which does not affect the results.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stridelake.functions.binding import let
from stridelake.llm.corpus import sanitize_text, select_texts, exclude_documents, words
from stridelake.llm.workspace import workspace
from stridelake.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]+"

# Weight of a shingle that occurs in at most one item. Integer weights keep sums independent of evaluation order.
MAX_SHINGLE_WEIGHT = 60


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and tuning parameters for benchmark leak detection.

    A window matches an item if their shingles of `shingle_words` words have a similarity of at least `threshold` and
    their fingerprints differ in at most `radius` bits. The distance is 0 for an exact copy and about 9 at the default
    threshold. The index splits fingerprints into `blocks`; more blocks make it smaller but less selective. A benchmark
    with up to `broadcast_shingles` shingles is broadcast, and a larger one uses a shuffle join.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 17
    blocks: int = 6
    broadcast_shingles: int = 2_000_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.radius >= 0
            and 2 <= self.blocks <= _FINGERPRINT_BITS
        ):
            raise ValueError(
                "threshold, shingle_words, radius or blocks is out of range"
            )


def _explode_shingles(df: DataFrame, key_col: str, width: int) -> DataFrame:
    """Explode `words` into one row per shingle. Generated code hashes the words in place, without copying the array."""
    tokens = col("words")
    position = col("position")
    last_start = F.size(tokens) - width
    positions = df.select(
        key_col,
        tokens,
        explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("position"),
    )
    shingle = xxhash64(*[tokens[position + offset] for offset in range(width)])
    return positions.select(key_col, position, shingle.alias("shingle"))


def _normalise_words(text: Column) -> Column:
    """Tokenize text into lowercase `words` without punctuation. Using a generator ensures one evaluation per row."""
    return explode(array(words(lower(text), _LETTERS_AND_DIGITS))).alias("words")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def simhash(features: Column) -> Column:
    """Compute the 64-bit SimHash of an array of (`shingle`, `weight`) structs by weighted majority vote per bit."""

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        def add_vote(acc: Column, feature: Column) -> Column:
            return acc + feature["weight"] * (2 * getbit(feature["shingle"], bit) - 1)

        majority_bit = aggregate(features, lit(0).cast("long"), add_vote) > 0
        return shiftleft(fingerprint, 1).bitwiseOR(majority_bit.cast("long"))

    return aggregate(
        sequence(lit(_FINGERPRINT_BITS - 1), lit(0)), lit(0).cast("long"), append_bit
    )


def _block_keys(fingerprint_col: str, n_blocks: int, max_flips: int) -> Column:
    """Generate (`block`, `bits`) join keys for every variant of each block with up to `max_flips` bits flipped."""

    def build_variants(block: int) -> Column:
        low = block * _FINGERPRINT_BITS // n_blocks
        high = (block + 1) * _FINGERPRINT_BITS // n_blocks
        bits = shiftrightunsigned(fingerprint_col, low).bitwiseAND(
            (1 << high - low) - 1
        )
        flip_sets = (
            positions
            for n_flips in range(max_flips + 1)
            for positions in itertools.combinations(range(high - low), n_flips)
        )
        masks = lit(
            [sum(1 << position for position in positions) for positions in flip_sets]
        )
        block_id = lit(block).alias("block")
        return transform(
            masks, lambda mask: struct(block_id, bits.bitwiseXOR(mask).alias("bits"))
        )

    return inline(concat(*map(build_variants, range(n_blocks))))


def join_within_hamming_radius(
    probes: DataFrame, items: DataFrame, radius: int, n_blocks: int
) -> DataFrame:
    """Join each probe (`size`, `fingerprint`) to every `item` of that size within `radius`, adding the `distance`.

    Two fingerprints within the radius differ by at most `radius // n_blocks` bits in at least one block. Each item is
    indexed under all such variants of its blocks, so an equi-join finds every match.
    """
    targets = items.select("item", "size", col("fingerprint").alias("target"))
    index = targets.select("*", _block_keys("target", n_blocks, radius // n_blocks))
    probe_keys = (
        probes.select("size", "fingerprint")
        .distinct()
        .select("*", _block_keys("fingerprint", n_blocks, 0))
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("target")))
    matches = probe_keys.join(index, ["size", "block", "bits"]).filter(
        distance <= radius
    )
    return matches.select(
        "size", "fingerprint", "item", distance.alias("distance")
    ).distinct()


def _find_candidate_windows(hits: DataFrame, threshold: float) -> DataFrame:
    """Return windows that could reach `threshold`, each starting at a shingle and sized to an item containing it."""
    doc_hits = col("known")

    def build_windows_at(hit: Column, index: Column) -> Column:
        def has_enough_hits(size: Column) -> Column:
            min_hits = greatest(ceil(size * threshold - 1e-9).cast("int"), lit(1))
            return (
                get(doc_hits, index + min_hits - 1)["position"] < hit["position"] + size
            )

        def build_window(size: Column) -> Column:
            window_hits = F.filter(
                F.slice(doc_hits, index + 1, size),
                lambda other: other["position"] < hit["position"] + size,
            )
            features = transform(window_hits, lambda other: other.dropFields("sizes"))
            return struct(size.alias("size"), features.alias("features"))

        return transform(F.filter(hit["sizes"], has_enough_hits), build_window)

    first_pos = col("features")[0]["position"]
    last_pos = element_at("features", -1)["position"]
    return (
        hits.groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(struct("position", "shingle", "weight", "sizes"))
            ).alias("known")
        )
        .select("doc_id", inline(flatten(transform(doc_hits, build_windows_at))))
        .withColumns(
            {
                "start": first_pos,
                "span": last_pos - first_pos + 1,
                "fingerprint": simhash(col("features")),
            }
        )
    )


def _compute_overlap_weights(
    candidates: DataFrame,
    item_counts: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute each candidate's total `window_weight` and the `shared_weight` of its intersection with the item."""
    out_of_vocab_weight = (col("span") - F.size("features")) * MAX_SHINGLE_WEIGHT
    pair_cols = ["doc_id", "start", "span", "item", "distance", "window_weight"]
    return (
        candidates.withColumn(
            "window_weight", _array_sum(col("features.weight")) + out_of_vocab_weight
        )
        .select(*pair_cols, inline("features"))
        .join(maybe_broadcast(item_counts), ["item", "shingle"])
        .groupBy(*pair_cols, "shingle", "weight", "in_item")
        .count()
        .groupBy(*pair_cols)
        .agg(F.sum(col("weight") * least("count", "in_item")).alias("shared_weight"))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item (`item_id`, `text`) found in it.

    Words are lowercased runs of letters and digits. Shingles are weighted inversely to the number of distinct items
    containing them, so templates shared by many items contribute little. A window has the item's word count, truncated
    after its last vocabulary shingle. Similarity is weighted Jaccard: intersection weight divided by union weight.

    The result has `doc_id`, `item_id`, and the `start` (zero-based word offset), `n_words`, `similarity` and Hamming
    `distance` of the most similar window (the earliest on ties). Documents and items whose text is null or shorter than
    one shingle never match. Items with identical words are reported separately, duplicate item rows count once, and a
    null `item_id` is reported as null. See `corpus` for the handling of null or duplicate document ids and extra columns.
    """
    width = config.shingle_words
    with workspace(docs.sparkSession) as work:
        tokenized_items = benchmark.select(
            "item_id", _normalise_words(sanitize_text("text"))
        ).withColumn("item", xxhash64("words"))
        item_counts = work.table(
            _explode_shingles(
                tokenized_items.select("item", "words").distinct(), "item", width
            )
            .groupBy("item", "shingle")
            .agg(count("*").alias("in_item"))
        )
        maybe_broadcast = (
            broadcast
            if item_counts.count() <= config.broadcast_shingles
            else lambda df: df
        )
        item_sizes = item_counts.groupBy("item").agg(
            F.sum("in_item").cast("int").alias("size")
        )
        vocabulary = work.table(
            item_counts.join(item_sizes, "item")
            .groupBy("shingle")
            .agg(
                ceil(MAX_SHINGLE_WEIGHT / count("*")).alias("weight"),
                collect_set("size").alias("sizes"),
            )
        )
        weighted_shingles = item_counts.join(vocabulary, "shingle").withColumn(
            "weight", col("weight") * col("in_item")
        )
        items = work.table(
            weighted_shingles.groupBy("item").agg(
                F.sum("in_item").cast("int").alias("size"),
                F.sum("weight").alias("item_weight"),
                let(collect_list(struct("shingle", "weight")), simhash).alias(
                    "fingerprint"
                ),
            )
        )

        doc_shingles = _explode_shingles(
            select_texts(docs).select("doc_id", _normalise_words(col("text"))),
            "doc_id",
            width,
        )
        windows = work.table(
            _find_candidate_windows(
                doc_shingles.join(maybe_broadcast(vocabulary), "shingle"),
                config.threshold,
            )
        )
        candidates = work.table(
            join_within_hamming_radius(windows, items, config.radius, config.blocks)
        )
        overlaps = _compute_overlap_weights(
            windows.join(candidates, ["size", "fingerprint"]),
            item_counts,
            maybe_broadcast,
        )

        shared_weight = col("shared_weight")
        item_ids = tokenized_items.select("item", "item_id").distinct()
        item_lookup = work.table(
            item_ids.join(items.select("item", "item_weight"), "item")
        )
        match = struct(
            "start",
            (col("span") + width - 1).alias("n_words"),
            "similarity",
            "distance",
        )
        return materialize(
            overlaps.join(item_lookup, "item")
            .withColumn(
                "similarity",
                shared_weight
                / (col("window_weight") + col("item_weight") - shared_weight),
            )
            .filter(col("similarity") >= config.threshold)
            .groupBy("doc_id", "item_id")
            .agg(max_by(match, struct("similarity", -col("start"))).alias("best"))
            .select("doc_id", "item_id", "best.*")
        )


def drop_leaking_documents(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))
