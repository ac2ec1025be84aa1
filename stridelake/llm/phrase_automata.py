"""Deduplicate passages across documents with Aho-Corasick automata, keeping them only in the earliest document.

The dictionary of repeated passages grows with the corpus, so it is sharded using the buckets from `stretches`. Matching
every document against every shard would be quadratic. Instead, each stretch of a document is streamed through the only
shard that can contain its passages. Each shard verifies which of its passages are repeated, compiles them into a
word-level automaton, and emits every occurrence.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, flatten, size, when

from stridelake.functions.binding import let
from stridelake.llm import arrays, stretches
from stridelake.llm.corpus import WORD, digest, select_texts, words
from stridelake.llm.tasks import Columns
from stridelake.llm.workspace import Workspace, workspace
from stridelake.sources.scratch import materialize

_SPACED_WORD = rf"(?:\A[\x20\x09-\x0D]*+)?{WORD}[\x20\x09-\x0D]*"


def _find_repeated_passages(
    shard: pa.Table, codes: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the word offset in the shard and length of one occurrence of each passage shared by multiple documents.

    A passage is a maximal run of windows (word n-grams) that always occur together. The automaton therefore matches the
    whole passage wherever any of its windows occurs, and a long duplicate needs few patterns instead of one per window.
    """
    window_counts = lengths - window + 1
    rows = arrays.lengths_to_segment_ids(window_counts)
    positions = arrays.concat_ranges(
        arrays.lengths_to_offsets(lengths)[:-1], window_counts
    )
    ngram_ids, _ = arrays.factorize(
        pa.array(arrays.window_hashes(arrays.mix64(codes), window)[positions])
    )
    order = np.argsort(ngram_ids, kind="stable")
    group_starts, frequency = arrays.find_runs(arrays.mark_run_starts(ngram_ids[order]))

    def reduce_by_ngram(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduction.reduceat(values[order], group_starts)

    first_doc = reduce_by_ngram(np.minimum, shard["doc_id"].to_numpy()[rows])
    is_shared = first_doc < reduce_by_ngram(
        np.maximum, shard["last_doc"].to_numpy()[rows]
    )
    next_ids = np.append(np.where(rows[1:] == rows[:-1], ngram_ids[1:], -1), -1)
    successor = reduce_by_ngram(np.minimum, next_ids)
    can_extend = (
        (successor >= 0)
        & (successor == reduce_by_ngram(np.maximum, next_ids))
        & (frequency == frequency[successor])
    )
    starts, n_windows = arrays.find_runs(np.append(True, ~can_extend[ngram_ids[:-1]]))
    keep_mask = is_shared[ngram_ids[starts]] & (
        order[group_starts][ngram_ids[starts]] == starts
    )
    return np.column_stack([positions[starts], n_windows + window - 1])[keep_mask]


def _encode_words_as_chars(codes: np.ndarray) -> str:
    """Encode each word as two characters from disjoint alphabets, so matches can only start at word boundaries.

    Two small alphabets also shorten each state's transition list, which the automaton scans linearly.
    """
    base = math.isqrt(codes.max()) + 1
    return (
        (np.column_stack([codes % base, base + codes // base]) + 1)
        .astype("<u2")
        .tobytes()
        .decode("utf-16-le")
    )


def _search_shard(window: int, shard: pa.Table) -> Columns:
    """Find all occurrences of repeated passages in the shard's stretches, and the first document containing each."""
    all_words, lengths = arrays.split_words(shard["text"])
    codes, _ = arrays.factorize(all_words)
    passages = _find_repeated_passages(shard, codes, lengths, window)
    if not len(passages):
        return {"stretch": [], "offset": [], "n_words": [], "first_doc": []}

    encoded_text = _encode_words_as_chars(codes)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, length) in enumerate(passages.tolist()):
        automaton.add_word(encoded_text[2 * start : 2 * (start + length)], passage_id)
    automaton.make_automaton()

    bounds = (2 * arrays.lengths_to_offsets(lengths)).tolist()
    matches_by_row = (
        automaton.iter(encoded_text[start:end]) for start, end in pairwise(bounds)
    )
    occurrences = [
        (row, *match) for row, matches in enumerate(matches_by_row) for match in matches
    ]
    rows, end_indices, passage_ids = np.array(occurrences).T
    first_doc = np.full(len(passages), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, passage_ids, shard["doc_id"].to_numpy()[rows])
    n_words = passages[passage_ids, 1]
    return {
        "stretch": shard["stretch"].take(rows),
        "offset": shard["offset"].to_numpy()[rows] + (end_indices + 1) // 2 - n_words,
        "n_words": n_words,
        "first_doc": first_doc[passage_ids],
    }


def _find_occurrences(
    work: Workspace, texts: DataFrame, min_words: int, bucket_limit: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    shared_stretches = stretches.find_shared_stretches(
        work, texts, stretches.WordSequence, min_words
    )
    unique_stretches = stretches.deduplicate_stretches(
        work, shared_stretches
    ).withColumn("stretch", digest("text"))
    search = partial(_search_shard, min_words)
    schema = "stretch binary, offset long, n_words long, first_doc long"
    matches = stretches.map_buckets(
        work,
        unique_stretches,
        stretches.WordSequence,
        min_words,
        search,
        schema,
        bucket_limit,
    )
    # Duplicate stretches were searched only once, so join their matches back to every occurrence.
    start = col("start") + col("offset")
    return (
        shared_stretches.select("doc_id", "start", digest("text").alias("stretch"))
        .join(work.table(matches), "stretch")
        .select(
            "doc_id",
            start.alias("start"),
            (start + col("n_words")).alias("end"),
            "first_doc",
        )
    )


def find_passage_occurrences(
    docs: DataFrame, min_words: int = 50, bucket_limit: int = stretches.BUCKET_LIMIT
) -> DataFrame:
    """Find all occurrences of passages of at least `min_words` words that appear in multiple documents.

    Each row has `doc_id`, `start` and `end` (zero-based word offsets, end-exclusive) and `first_doc`, the smallest id
    containing the passage. A long shared text is returned as several overlapping passages. See `corpus` for how
    documents are read.
    """
    with workspace(docs.sparkSession) as work:
        return materialize(
            _find_occurrences(work, select_texts(docs), min_words, bucket_limit)
        )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, bucket_limit: int = stretches.BUCKET_LIMIT
) -> DataFrame:
    """Remove every run of `min_words` consecutive words that also appears in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and matched against the original input. Repeats
    within a document are ignored. Returns one row per document: `doc_id`, the maximal removed `spans` (zero-based word
    offsets, end-exclusive), `n_removed` and the remaining `text`, in which each word retains its trailing whitespace.

    A null text is returned as an empty string, and a short text is left unchanged. See `corpus` for null ids, duplicate
    ids and extra columns.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as work:
        duplicates = _find_occurrences(work, texts, min_words, bucket_limit).filter(
            col("doc_id") > col("first_doc")
        )
        merged_spans = materialize(stretches.merge_spans(duplicates))

    def remove_spans(spaced_words):
        retained_slices = stretches.map_gaps(
            col("spans"),
            size(spaced_words),
            lambda start, length: F.slice(spaced_words, start, length),
        )
        return array_join(flatten(retained_slices), "")

    text = when(
        col("n_removed") > 0, let(words("text", _SPACED_WORD), remove_spans)
    ).otherwise(col("text"))
    return stretches.with_spans(texts, merged_spans).select(
        "doc_id", "spans", "n_removed", text.alias("text")
    )
