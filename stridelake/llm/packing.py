"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

Only documents longer than the maximum sequence length are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The chunks are hash-partitioned into pools of bounded size, and each pool is packed in one task by
iterated best-fit decreasing (Kang and Park, 2003): a chunk goes to the fullest sequence that can fit it, or else starts
a new sequence of the cheapest length. Finally, each sequence is shrunk to the cheapest length that fits its contents.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from stridelake.llm.corpus import select_texts
from stridelake.llm.tasks import Columns, map_groups, map_texts
from stridelake.llm.tokenizer_files import TokenizerFile
from stridelake.llm.workspace import workspace
from stridelake.sources.scratch import materialize

# Cost per sequence length: a fixed overhead, a linear per-token term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

_TEXT_BYTES_PER_BATCH = 4 << 20


class PackingResult(NamedTuple):
    """The total cost, the sequence index and offset of each chunk, and the length of each sequence."""

    cost: float
    sequences: list[int]
    offsets: list[int]
    lengths: list[int]


def _pack_best_fit(
    sizes: list[int], costs: Mapping[int, float], min_initial_length: int
) -> PackingResult:
    allowed_lengths = sorted(costs)
    cheapest_lengths = [
        min(allowed_lengths[index:], key=costs.get)
        for index in range(len(allowed_lengths))
    ]

    def get_cheapest_length(n_tokens: int) -> int:
        return cheapest_lengths[bisect.bisect_left(allowed_lengths, n_tokens)]

    sequences, offsets, used_tokens = [], [], []
    free_capacities = []
    sequences_by_capacity = defaultdict(list)
    for size in sizes:
        best_fit_index = bisect.bisect_left(free_capacities, size)
        if best_fit_index < len(free_capacities):
            capacity = free_capacities[best_fit_index]
            sequence = sequences_by_capacity[capacity].pop()
            if not sequences_by_capacity[capacity]:
                del free_capacities[best_fit_index]
        else:
            capacity = get_cheapest_length(max(size, min_initial_length))
            sequence = len(used_tokens)
            used_tokens.append(0)
        sequences.append(sequence)
        offsets.append(used_tokens[sequence])
        used_tokens[sequence] += size
        if not sequences_by_capacity[capacity - size]:
            bisect.insort(free_capacities, capacity - size)
        sequences_by_capacity[capacity - size].append(sequence)
    lengths = list(map(get_cheapest_length, used_tokens))
    return PackingResult(sum(map(costs.get, lengths)), sequences, offsets, lengths)


def pack_sizes(sizes: list[int], costs: Mapping[int, float]) -> PackingResult:
    """Return the cheapest packing found for chunk sizes given in descending order.

    Short sequences are cheap but can waste capacity that longer ones would use, so every allowed length is tried as the
    minimum for new sequences. The result therefore never costs more than best fit with only the maximum length.
    """
    return min(
        (_pack_best_fit(sizes, costs, length) for length in sorted(costs)),
        key=lambda packing: packing.cost,
    )


def _pack_pool(costs: Mapping[int, float], n_pools: int, pool: pa.Table) -> Columns:
    pool = pool.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    packing = pack_sizes(pool["n_tokens"].to_pylist(), costs)
    sequences = np.array(packing.sequences)
    return {
        **dict(zip(pool.column_names, pool.columns)),
        "sequence_id": sequences * n_pools + pool["pool"][0].as_py(),
        "sequence_length": np.array(packing.lengths)[sequences],
        "offset": packing.offsets,
    }


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_size: int = 20_000,
) -> DataFrame:
    """Build a packing plan from rows of `doc_id` and `n_tokens`. `costs` maps each allowed sequence length to its cost.

    Returns one row per chunk: `doc_id`, the chunk's `start` in the document, `n_tokens`, `sequence_id`,
    `sequence_length` and the `offset` in that sequence. Ties between equal-sized chunks go to the smaller id, and
    the plan is independent of the input partitioning.

    Rows with a null id or no tokens are dropped. Duplicate ids are deduplicated by keeping the largest `n_tokens`.
    """
    if not costs or min(costs) < 1 or pool_size < 1:
        raise ValueError("lengths and pool_size must be positive")
    max_length, total = max(costs), col("total")
    with workspace(lengths.sparkSession) as work:
        chunks = work.table(
            lengths.groupBy(col("doc_id").cast("long").alias("doc_id"))
            .agg(F.max("n_tokens").cast("long").alias("total"))
            .filter(isnotnull("doc_id") & (total > 0))
            .select(
                "doc_id",
                total,
                explode(F.sequence(lit(0), total - 1, lit(max_length))).alias("start"),
            )
            .select(
                "doc_id",
                "start",
                least(total - col("start"), lit(max_length)).alias("n_tokens"),
            )
        )
        n_pools = max(1, math.ceil(chunks.count() / pool_size))
        pooled_chunks = chunks.withColumn(
            "pool", pmod(xxhash64("doc_id", "start"), lit(n_pools))
        )
        schema = "doc_id long, start long, n_tokens long, sequence_id long, sequence_length int, offset int"
        return materialize(
            map_groups(
                pooled_chunks,
                ["pool"],
                partial(_pack_pool, dict(costs), n_pools),
                schema,
            )
        )


def _compute_token_lengths(tokenizer: TokenizerFile, texts: pa.Table) -> Columns:
    return {
        "doc_id": texts["doc_id"],
        "n_tokens": tokenizer.load().encode(texts["text"])[1] + 1,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Tokenize documents and run `pack_lengths`, counting one end token per document to match `token_store`.

    A null or empty text yields a chunk of just that token. See `corpus` for null ids, duplicate ids and extra columns.
    """
    count_tokens = partial(_compute_token_lengths, tokenizer)
    return pack_lengths(
        map_texts(
            select_texts(docs),
            count_tokens,
            "doc_id long, n_tokens long",
            _TEXT_BYTES_PER_BATCH,
        ),
        costs,
    )


def assemble_sequences(
    plan: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Apply a packing plan to the rows returned by `TokenStore.fetch`.

    Returns one row per sequence: `sequence_id`, `sequence_length`, `ids` padded to that length (little-endian unsigned
    32-bit integers), and the `doc_ids` and `offsets` of its chunks, from which a trainer can build attention masks.
    """
    chunk_struct = struct(
        "sequence_id", "sequence_length", "offset", "start", "n_tokens"
    )

    def attach_token_ids(chunk):
        return chunk.withField(
            "ids", substr("ids", 4 * chunk["start"] + 1, 4 * chunk["n_tokens"])
        )

    # Strings are concatenated as raw bytes, without decoding.
    concatenated_ids = array_join(col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    return (
        plan.groupBy("doc_id")
        .agg(collect_list(chunk_struct).alias("pieces"))
        .join(tokens.select("doc_id", "ids"), "doc_id")
        .select("doc_id", inline(transform("pieces", attach_token_ids)))
        .groupBy("sequence_id", "sequence_length")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .select(
            "sequence_id",
            "sequence_length",
            rpad(
                concatenated_ids,
                4 * col("sequence_length"),
                lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
