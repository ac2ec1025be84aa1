"""Exact token counts, with long documents split into overlapping chunks and tokenized in parallel.

Each chunk is encoded independently, so tokens near its edges may differ from those of the full text. Adjacent chunks
are therefore merged at a provably stable token boundary that both share within their overlap.
If an overlap contains no such boundary, the document is split again with a larger overlap.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    map_keys,
    octet_length,
    when,
)

from stridelake.llm.corpus import select_texts
from stridelake.llm.tasks import Columns, map_texts
from stridelake.llm.tokenizer_files import TokenizerFile
from stridelake.llm.workspace import workspace
from stridelake.sources.scratch import materialize

_WIDENING_FACTOR = 16
_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long"
_CHUNKS_SCHEMA = "doc_id long, n_bytes long, start long"


def _count_unchunked(tokenizer: TokenizerFile, texts: pa.Table) -> Columns:
    _, lengths = tokenizer.load().encode(texts["text"])
    return {"doc_id": texts["doc_id"], "n_bytes": texts["n_bytes"], "n_tokens": lengths}


def _split_into_chunks(stride: int, overlap: int, texts: pa.Table) -> Columns:
    chunks = [
        (row_index, start, text[start : start + stride + overlap])
        for row_index, text in enumerate(texts["text"].to_pylist())
        for start in range(0, max(1, len(text) - overlap), stride)
    ]
    row_indices, starts, chunk_texts = map(list, zip(*chunks))
    return {
        **{name: texts[name].take(row_indices) for name in ("doc_id", "n_bytes")},
        "start": starts,
        "text": chunk_texts,
    }


def _encode_chunks(
    tokenizer: TokenizerFile, stride: int, overlap: int, chunks: pa.Table
) -> Columns:
    """Count each chunk's tokens and map the stable boundary offsets in both overlaps to their preceding token counts."""
    counts, heads, tails = [], [], []
    for text in chunks["text"].to_pylist():
        count, offsets, tokens_before = tokenizer.load().stable_boundaries(text)
        head_end, tail_start = np.searchsorted(offsets, [overlap, stride])
        counts.append(count)
        heads.append(
            dict(zip(offsets[:head_end].tolist(), tokens_before[:head_end].tolist()))
        )
        tails.append(
            dict(
                zip(
                    (offsets[tail_start:] - stride).tolist(),
                    tokens_before[tail_start:].tolist(),
                )
            )
        )
    return {
        **dict(zip(chunks.column_names, chunks.columns)),
        "n_tokens": counts,
        "head": heads,
        "tail": tails,
    }


def _count_in_chunks(
    texts: DataFrame, tokenizer: TokenizerFile, stride: int, overlap: int
) -> DataFrame:
    """Merge chunk token counts per document; `n_tokens` is null if any overlap cannot be aligned."""
    chunks = map_texts(
        texts,
        partial(_split_into_chunks, stride, overlap),
        f"{_CHUNKS_SCHEMA}, text string",
    ).repartition("doc_id", "start")
    schema = (
        f"{_CHUNKS_SCHEMA}, n_tokens long, head map<long, long>, tail map<long, long>"
    )
    encoded_df = map_texts(
        chunks, partial(_encode_chunks, tokenizer, stride, overlap), schema
    )

    tail = col("tail")
    next_head = col("next_head")
    merge_offset = array_min(array_intersect(map_keys(tail), map_keys(next_head)))
    # Count tokens up to the merge offset, subtracting the next chunk's tokens before it to avoid double counting.
    net_tokens = when(next_head.isNull(), col("n_tokens")).otherwise(
        tail[merge_offset] - next_head[merge_offset]
    )
    return (
        encoded_df.withColumn(
            "next_head",
            lead("head").over(Window.partitionBy("doc_id").orderBy("start")),
        )
        .select("doc_id", "n_bytes", net_tokens.alias("share"))
        .groupBy("doc_id", "n_bytes")
        .agg(
            when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
        )
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Count the tokens in each document's full text.

    Returns `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `n_chunks` (chunks merged) per document. Token counts do not
    depend on `chunk_chars` or `overlap`. A tokenizer that normalises its input has no provably stable boundaries, so
    its texts are encoded without chunking.

    Null or empty texts have zero tokens. See `corpus` for the handling of missing ids, duplicate ids and extra columns.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    with workspace(docs.sparkSession) as ws:
        texts = select_texts(docs).withColumn(
            "n_bytes", octet_length("text").cast("long")
        )
        needs_chunking = (col("n_bytes") > chunk_chars + overlap) & lit(
            tokenizer.load().splittable
        )
        unchunked_df = map_texts(
            texts.filter(~needs_chunking),
            partial(_count_unchunked, tokenizer),
            _COUNTS_SCHEMA,
        )
        count_dfs, pending_df = [
            unchunked_df.withColumn("n_chunks", lit(1).cast("long"))
        ], texts.filter(needs_chunking)
        while True:
            merged_df = ws.table(
                _count_in_chunks(
                    pending_df, tokenizer, max(chunk_chars, 2 * overlap), overlap
                )
            )
            count_dfs.append(merged_df.filter(isnotnull("n_tokens")))
            unaligned_df = merged_df.filter(isnull("n_tokens")).select("doc_id")
            if unaligned_df.isEmpty():
                return materialize(reduce(DataFrame.unionByName, count_dfs))
            pending_df, overlap = (
                texts.filter(needs_chunking).join(
                    ws.table(unaligned_df), "doc_id", "semi"
                ),
                overlap * _WIDENING_FACTOR,
            )
