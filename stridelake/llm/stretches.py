"""Co-locate identical text windows in one task without shuffling a copy of every window.

A window's anchor is its minimiser, the k-gram with the smallest hash (Roberts et al., 2004). Identical windows have the
same anchor, so it serves as the bucket key. Adjacent windows usually share an anchor and are shuffled together as one
contiguous segment, called a stretch. A window whose anchor occurs only once in the corpus is unique and is skipped.

To limit skew from very common passages, stretches are deduplicated before the shuffle, and buckets that are still
oversized are split using longer anchors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from stridelake.llm import arrays
from stridelake.llm.corpus import broadcast_if_small
from stridelake.llm.tasks import Columns, map_texts
from stridelake.llm.workspace import Workspace

# Maximum number of distinct stretches in a bucket before it is split.
BUCKET_LIMIT = 1024

# Buckets up to this multiple of the limit are split by nearly window-length anchors; larger ones by full windows.
_MILD_EXCESS = 32
_MILD_REACH = 16

_WINDOWS_PER_BATCH = 1 << 15


class ByteSequence:
    """A batch of texts flattened into one sequence of UTF-8 bytes."""

    stretch_type = "binary"

    def __init__(self, texts: pa.ChunkedArray):
        self.symbols, self.offsets = arrays.flatten_bytes(texts)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as a binary array."""
        return arrays.binary_array(
            self.symbols[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )


class WordSequence:
    """A batch of texts flattened into one sequence of words."""

    stretch_type = "string"

    def __init__(self, texts: pa.ChunkedArray):
        self._words, counts = arrays.split_words(texts)
        self.symbols = arrays.hash_strings(self._words)
        self.offsets = arrays.lengths_to_offsets(counts)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the given word ranges as space-separated strings."""
        return pc.binary_join(
            arrays.list_array(
                self._words.take(arrays.concat_ranges(starts, lengths)), lengths
            ),
            " ",
        )


Unit = type[ByteSequence] | type[WordSequence]


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. `n_anchors` exceeds 1 only for periodic text."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    n_anchors: np.ndarray

    def take(self, indexer: np.ndarray) -> _AnchorRuns:
        return _AnchorRuns(*(column[indexer] for column in self))


def _find_anchor_changes(symbols: np.ndarray, window: int, reach: int) -> np.ndarray:
    """Return a (3, n) array with the window start, anchor position and anchor hash at each anchor change."""
    batches = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(symbols) - window + 1, _WINDOWS_PER_BATCH):
        hashes = arrays.window_hashes(
            symbols[offset : offset + _WINDOWS_PER_BATCH + window - 1],
            window - reach + 1,
        )
        minimisers = arrays.rolling_min(
            hashes << 32 | np.arange(len(hashes), dtype=np.uint64), reach
        )
        starts = np.flatnonzero(arrays.mark_run_starts(minimisers))
        positions = (minimisers[starts] & 0xFFFFFFFF).astype(np.int64)
        batches.append(
            np.stack(
                [offset + starts, offset + positions, hashes[positions].view(np.int64)]
            )
        )
    changes = np.concatenate(batches, axis=1)
    return changes[:, arrays.mark_run_starts(changes[1])]


def _find_anchor_runs(
    sequence: ByteSequence | WordSequence, window: int, reach: int
) -> _AnchorRuns:
    """Group each text's windows into runs by anchor. An anchor starts within a window's first `reach` positions."""
    starts, positions, anchors = _find_anchor_changes(sequence.symbols, window, reach)
    rows = np.searchsorted(sequence.offsets, positions, side="right") - 1
    stops = np.minimum(
        np.append(starts, len(sequence.symbols))[1:],
        sequence.offsets[rows + 1] - window + 1,
    )
    starts = np.maximum(starts, sequence.offsets[rows])
    rows, anchors, starts, stops = (
        column[starts < stops] for column in (rows, anchors, starts, stops)
    )
    # In periodic text the same anchor recurs every few positions. Merge those runs to limit the number of stretches.
    section_ids = (starts - sequence.offsets[rows]) // window
    first_idx, counts = arrays.find_runs(
        arrays.mark_run_starts(anchors)
        | arrays.mark_run_starts(rows)
        | arrays.mark_run_starts(section_ids)
    )
    lengths = stops[first_idx + counts - 1] - starts[first_idx] + window - 1
    return _AnchorRuns(
        rows[first_idx], starts[first_idx], lengths, anchors[first_idx], counts
    )


def _anchor_reach(window: int) -> int:
    """Return the reach for anchors spanning 30% of a window: long enough to be rare, short enough to be shared."""
    return window * 7 // 10 + 1


def _list_anchors(unit: Unit, window: int, texts: pa.Table) -> Columns:
    runs = _find_anchor_runs(unit(texts["text"]), window, _anchor_reach(window))
    runs = runs.take(arrays.lengths_to_segment_ids(np.minimum(runs.n_anchors, 2)))
    anchors_per_text = np.bincount(runs.row, minlength=len(texts))
    return {
        "doc_id": texts["doc_id"],
        "anchors": arrays.list_array(runs.anchor, anchors_per_text),
    }


def _extract_shared_stretches(unit: Unit, window: int, texts: pa.Table) -> Columns:
    sequence = unit(texts["text"])
    runs = _find_anchor_runs(sequence, window, _anchor_reach(window))
    runs = runs.take(np.isin(runs.anchor, pc.list_flatten(texts["shared"]).to_numpy()))
    return {
        "doc_id": texts["doc_id"].take(runs.row),
        "start": runs.start - sequence.offsets[runs.row],
        "length": runs.length,
        "bucket": runs.anchor,
        "n_anchors": runs.n_anchors,
        "text": sequence.cut(runs.start, runs.length),
    }


def find_shared_stretches(
    work: Workspace, texts: DataFrame, unit: Unit, window: int
) -> DataFrame:
    """Find all stretches whose anchor occurs more than once in the corpus.

    Returns `doc_id`, `start` and `length` (in bytes or words, per `unit`), `bucket`, `n_anchors` and `text`. Every
    occurrence of a duplicate window is contained in exactly one of these stretches.
    """
    doc_anchors_df = work.table(
        map_texts(
            texts,
            partial(_list_anchors, unit, window),
            "doc_id long, anchors array<long>",
        )
    )
    anchors_df = doc_anchors_df.select("doc_id", explode("anchors").alias("anchor"))
    repeated_df = work.table(
        anchors_df.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    candidates_df = (
        anchors_df.join(repeated_df, "anchor", "semi")
        .groupBy("doc_id")
        .agg(collect_list("anchor").alias("shared"))
    )
    candidates_df = work.table(candidates_df)
    work.release(doc_anchors_df, repeated_df)
    ddl = f"doc_id long, start long, length long, bucket long, n_anchors long, text {unit.stretch_type}"
    return work.table(
        map_texts(
            texts.join(candidates_df, "doc_id"),
            partial(_extract_shared_stretches, unit, window),
            ddl,
            1 << 18,
        )
    )


def deduplicate_stretches(work: Workspace, stretches: DataFrame) -> DataFrame:
    """Deduplicate stretches, keeping the first occurrence's `doc_id` and `start` and the highest id as `last_doc`."""
    distinct_df = stretches.groupBy("bucket", "n_anchors", "text").agg(
        F.min(struct("doc_id", "start")).alias("earliest"),
        F.max("doc_id").alias("last_doc"),
    )
    return work.table(
        distinct_df.select("bucket", "n_anchors", "text", "earliest.*", "last_doc")
    )


def _rebucket(unit: Unit, window: int, reach: int, stretches: pa.Table) -> Columns:
    sequence = unit(stretches["text"])
    runs = _find_anchor_runs(sequence, window, reach)
    parents = stretches.drop_columns("text").take(runs.row)
    return {
        **dict(zip(parents.column_names, parents.columns)),
        "bucket": arrays.mix64(parents["bucket"].to_numpy()).view(np.int64)
        ^ runs.anchor,
        "n_anchors": runs.n_anchors,
        "offset": runs.start - sequence.offsets[runs.row],
        "text": sequence.cut(runs.start, runs.length),
    }


def map_buckets(
    work: Workspace,
    distinct_df: DataFrame,
    unit: Unit,
    window: int,
    function: Callable[[pa.Table], Columns],
    ddl: str,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Apply `function` to batches of complete buckets, with each bucket's distinct stretches sorted in corpus order.

    Stretches in oversized buckets are split into chunks, each with its `offset` within the original stretch.
    """
    oversized_df = work.table(
        distinct_df.groupBy("bucket").count().filter(col("count") > bucket_limit)
    )
    chunks_df = unsplit_df = distinct_df.withColumn("offset", lit(0).cast("long"))
    if not oversized_df.isEmpty():
        chunks_df = unsplit_df.join(oversized_df, "bucket", "anti")
        is_mild_skew = col("count") <= bucket_limit * _MILD_EXCESS
        for condition, reach in (
            (is_mild_skew, min(_MILD_REACH, _anchor_reach(window))),
            (~is_mild_skew, 1),
        ):
            skewed_df = unsplit_df.join(
                oversized_df.filter(condition), "bucket", "semi"
            )
            rebucket = partial(_rebucket, unit, window, reach)
            chunks_df = chunks_df.unionByName(
                map_texts(
                    skewed_df,
                    rebucket,
                    ", ".join(map(" ".join, unsplit_df.dtypes)),
                    1 << 17,
                )
            )
    sorted_df = chunks_df.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "start", "offset"
    )
    return map_texts(sorted_df, function, ddl, 1 << 18, whole="bucket")


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per `doc_id` into sorted `spans`, with their total length as `n_removed`."""
    starts, ends = col("starts"), col("ends")
    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    merged_starts = F.filter(
        starts, lambda start, index: coalesce(start > get(ends, index - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
    )
    merged = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    total_length = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        spans_df.groupBy("doc_id")
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("end")).alias("ends"),
        )
        .select("doc_id", merged.alias("spans"))
        .withColumn("n_removed", total_length)
    )


def with_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Left join materialised `merge_spans` output. Unmatched documents get empty `spans` and an `n_removed` of 0."""
    joined_df = docs_df.join(broadcast_if_small(spans_df, "spans"), "doc_id", "left")
    return joined_df.withColumn("spans", coalesce("spans", array())).fillna(
        {"n_removed": 0}
    )


def map_gaps(
    spans: Column, length: Column, function: Callable[[Column, Column], Column]
) -> Column:
    """Apply `function(start, count)` to each gap before, between and after the spans. `start` is 1-based."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(
        starts,
        ends,
        lambda start, end: function((start + 1).cast("int"), (end - start).cast("int")),
    )
