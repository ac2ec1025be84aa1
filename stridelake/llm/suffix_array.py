"""Deduplicate byte substrings using a suffix array built per bucket.

Uses Kärkkäinen's blockwise construction ("Fast BWT in small space by blockwise suffix sorting", 2007). Spark
partitions the suffixes into buckets so that those with a long common prefix are co-located (see `stretches`). For each
block of text, a task ranks a difference cover sample of the suffixes and sorts each bucket by the first `PERIOD` bytes
only. Remaining ties are broken by comparing two sample ranks. Duplicates are then adjacent in the suffix array.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lit,
    sequence,
    struct,
    substr,
    transform,
)

from stridelake.functions.binding import let
from stridelake.llm import arrays, stretches
from stridelake.llm.corpus import update_texts, select_texts, broadcast_if_small
from stridelake.llm.tasks import Columns
from stridelake.llm.workspace import workspace
from stridelake.sources.scratch import materialize

# A minimum difference cover modulo 64: every residue is the difference of two of its members.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_PLACE_IN_COVER = np.cumsum(_IN_COVER) - 1
_SAMPLED_AFTER = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
# For each pair of residues, the smallest shift that maps both into the cover.
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None, :] & _SAMPLED_AFTER[None, :, :]).argmax(axis=2)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


class SuffixSorter:
    """Sorts any subset of a text's suffixes, comparing at most `PERIOD` bytes of each."""

    def __init__(self, text: np.ndarray):
        n_periods = len(text) // PERIOD + 2
        self._prefix_at = sliding_window_view(np.pad(text, (0, 3 * PERIOD)), PERIOD)
        self._ranks = self._rank_sample(
            np.add.outer(np.arange(n_periods) * PERIOD, COVER).ravel()
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. The sample is periodic, so no other suffixes are needed."""
        unique_keys, ranks = np.unique(
            _as_strings(self._prefix_at[sample]), return_inverse=True
        )
        step = len(COVER)
        while len(unique_keys) < len(sample):
            # Suffixes that end within this step sort before the rest, shortest first.
            next_ranks = np.concatenate(
                [ranks[step:] + step, np.arange(min(step, len(sample)))[::-1]]
            )
            unique_keys, ranks = np.unique(
                ranks << 32 | next_ranks, return_inverse=True
            )
            step *= 2
        return ranks

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(COVER) + _PLACE_IN_COVER[positions % PERIOD]
        ]

    def sort(self, suffixes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Sort suffix start positions by bucket, then lexicographically by suffix."""
        bucket_bytes = buckets.astype(">u4").view(np.uint8).reshape(-1, 4)
        keys = _as_strings(np.hstack([bucket_bytes, self._prefix_at[suffixes]]))
        order = np.argsort(keys, kind="stable")
        return self._break_ties(
            suffixes[order], *arrays.find_runs(arrays.mark_run_starts(keys[order]))
        )

    def _break_ties(
        self, suffixes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Sort all tied runs with a vectorised quicksort, comparing suffixes by shifting both to sampled positions."""
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        while len(starts):
            tied_idx = arrays.concat_ranges(starts, sizes)
            tied_suffixes = suffixes[tied_idx]
            pivots = np.repeat(suffixes[starts + sizes // 2], sizes)
            shift = _COMMON_SHIFT[tied_suffixes % PERIOD, pivots % PERIOD]
            partition_keys = 3 * arrays.lengths_to_segment_ids(sizes) + np.sign(
                self._rank_at(tied_suffixes + shift) - self._rank_at(pivots + shift)
            )
            order = np.argsort(partition_keys, kind="stable")
            suffixes[tied_idx] = tied_suffixes[order]
            starts, sizes = arrays.find_runs(
                arrays.mark_run_starts(partition_keys[order])
            )
            starts = tied_idx[starts[sizes > 1]]
            sizes = sizes[sizes > 1]
        return suffixes


def _find_repeats_in_block(min_bytes: int, block: pa.Table) -> Columns:
    """Find the spans in a block of stretches covered by substrings that also start earlier in the same bucket."""
    _, bucket_sizes = arrays.find_runs(
        arrays.mark_run_starts(block["bucket"].to_numpy())
    )
    # A bucket with a single anchor occurrence cannot contain duplicate windows.
    block = block.filter(
        (np.repeat(bucket_sizes, bucket_sizes) > 1)
        | (block["n_anchors"].to_numpy() > 1)
    )
    if not len(block):
        return {"doc_id": [], "start": [], "end": []}
    text, offsets = arrays.flatten_bytes(block["text"])
    n_windows = np.diff(offsets) - min_bytes + 1
    buckets = np.cumsum(arrays.mark_run_starts(block["bucket"].to_numpy()))
    suffix_array = SuffixSorter(text).sort(
        arrays.concat_ranges(offsets[:-1], n_windows), np.repeat(buckets, n_windows)
    )

    group_starts, group_sizes = arrays.find_runs(
        arrays.mark_run_starts(
            _as_strings(sliding_window_view(text, min_bytes)[suffix_array])
        )
    )
    first_occurrences = np.repeat(
        np.minimum.reduceat(suffix_array, group_starts), group_sizes
    )
    repeats = np.sort(suffix_array[suffix_array != first_occurrences])
    run_starts, run_lengths = arrays.find_runs(
        arrays.mark_run_starts(repeats - np.arange(len(repeats)))
    )
    rows = np.searchsorted(offsets, repeats[run_starts], side="right") - 1
    starts = (
        repeats[run_starts]
        + (block["start"].to_numpy() + block["offset"].to_numpy() - offsets[:-1])[rows]
    )
    return {
        "doc_id": block["doc_id"].take(rows),
        "start": starts,
        "end": starts + run_lengths + min_bytes - 1,
    }


def _find_repeated_spans(
    texts_df: DataFrame, min_bytes: int, bucket_limit: int
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    with workspace(texts_df.sparkSession) as work:
        occurrences_df = stretches.find_shared_stretches(
            work, texts_df, stretches.ByteSequence, min_bytes
        )
        distinct_df = stretches.deduplicate_stretches(work, occurrences_df)
        find_repeats = partial(_find_repeats_in_block, min_bytes)
        ddl = "doc_id long, start long, end long"
        repeats_df = stretches.map_buckets(
            work,
            distinct_df,
            stretches.ByteSequence,
            min_bytes,
            find_repeats,
            ddl,
            bucket_limit,
        )
        duplicates_df = occurrences_df.join(distinct_df, ["doc_id", "start"], "anti")
        duplicate_spans_df = duplicates_df.select(
            "doc_id", "start", (col("start") + col("length")).alias("end")
        )
        return materialize(
            stretches.merge_spans(repeats_df.unionByName(duplicate_spans_df))
        )


def _remove_byte_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. Concatenating as strings is safe because Spark copies them without decoding."""
    chunks = stretches.map_gaps(
        spans, length(content), lambda start, count: substr(content, start, count)
    )
    return array_join(chunks.cast("array<string>"), "").cast("binary")


def remove_repeated_bytes(
    docs_df: DataFrame, min_bytes: int = 100, bucket_limit: int = stretches.BUCKET_LIMIT
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by offset. Substrings may overlap, never cross document boundaries and
    are matched against the original input. Returns one row per document with `doc_id`, `n_bytes`, the merged `spans`
    that were removed (0-based byte offsets, end exclusive), `n_removed` and the remaining bytes as `kept`. Spans may
    split multi-byte characters, so `kept` is not necessarily valid UTF-8.

    Nothing is removed from null, empty or short texts. See `corpus` for how missing ids, duplicate ids and extra
    columns are handled.
    """
    texts_df = select_texts(docs_df)
    content_df = texts_df.select("doc_id", col("text").cast("binary").alias("content"))
    return stretches.with_spans(
        content_df, _find_repeated_spans(texts_df, min_bytes, bucket_limit)
    ).select(
        "doc_id",
        length("content").cast("long").alias("n_bytes"),
        "spans",
        "n_removed",
        _remove_byte_spans(col("content"), col("spans")).alias("kept"),
    )


def _remove_covered_characters(content: Column, spans: Column) -> Column:
    """Remove characters that are fully contained in a span and return the remaining text."""

    def find_char_boundary(offset: Column, step: int) -> Column:
        candidates = sequence(offset, offset + 3 * step)
        return F.filter(
            candidates,
            lambda pos: ~substr(content, pos + 1, lit(1)).between(b"\x80", b"\xbf"),
        )[0]

    def align_span(span: Column) -> Column:
        return struct(
            find_char_boundary(span["start"], 1).alias("start"),
            find_char_boundary(span["end"], -1).alias("end"),
        )

    aligned_spans = F.filter(
        transform(spans, align_span), lambda span: span["start"] < span["end"]
    )
    return _remove_byte_spans(content, aligned_spans).cast("string")


def drop_repeated_text(docs_df: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Deduplicate the `text` column as in `remove_repeated_bytes`, preserving all other columns.

    Partially covered characters are kept so that texts remain valid UTF-8. Documents whose text is removed entirely are
    dropped; those that were already null or empty pass through unchanged.
    """
    spans_df = _find_repeated_spans(
        select_texts(docs_df), min_bytes, stretches.BUCKET_LIMIT
    )

    def remove_spans(text: Column, dedup_result: Column) -> Column:
        return let(
            text.cast("binary"),
            lambda content: _remove_covered_characters(content, dedup_result["spans"]),
        )

    return update_texts(docs_df, broadcast_if_small(spans_df, "spans"), remove_spans)
