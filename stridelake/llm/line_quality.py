"""Quality filtering based on cross-document line frequency, using only Spark SQL expressions.

Lines shared by many documents from the same host are treated as boilerplate (menus, footers, notices) and removed.
Documents with too little remaining text are rejected. Lines are shuffled only as hashes, and the largest hosts and most
frequent lines are salted to mitigate join skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stridelake.functions.binding import let
from stridelake.llm.corpus import update_texts, select_texts, broadcast_if_small, words
from stridelake.llm.workspace import Workspace, workspace
from stridelake.operators.skew import HotKeys, lookup_join
from stridelake.sources.scratch import materialize

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5
_LINE_KEY = ("host", "line")

# Hosts and lines with fewer documents than this are never salted, regardless of their share of the total.
_DOCUMENTS_WORTH_SPLITTING = 1_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents.

    A line is removed if it occurs in more than `max_documents` and more than `max_share` of a host's documents.
    A document is rejected if fewer than `min_words` words, or less than `min_share_left` of its words, remain.
    It fails the base rules with fewer than `min_words` words, or over `max_repeat_percent` of them in repeated n-grams.
    """

    max_documents: int = 5
    max_share: float = 0.01
    min_words: int = 10
    min_share_left: float = 0.3
    max_repeat_percent: int = 20


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check rules out most texts; the rest are compared exactly."""

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            return entry["phrase"].isin(
                get(sorted_ngrams, index - 1)["phrase"],
                get(sorted_ngrams, index + 1)["phrase"],
            )

        return sort_array(F.filter(sorted_ngrams, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_REPEAT_WINDOW))
        )

    def count_from_hashes(hashes: Column) -> Column:
        def build_entry(ngram_hash: Column, start: Column) -> Column:
            return struct(
                ngram_hash.alias("code"),
                concat_ws(" ", *get_ngram(start)).alias("phrase"),
                start.alias("start"),
            )

        starts = let(sort_array(transform(hashes, build_entry)), find_repeat_starts)
        return when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    last_start = size(tokens) - _REPEAT_WINDOW
    ngram_hashes = transform(
        sequence(lit(0), last_start), lambda start: xxhash64(*get_ngram(start))
    )
    return when(last_start > 0, let(ngram_hashes, count_from_hashes)).otherwise(0)


def _build_line_entry(line_words: Column, number: Column) -> Column:
    """Build a struct of line number, hash and word count. Case, whitespace and digits are normalised before hashing."""
    normalised = regexp_replace(lower(array_join(line_words, " ")), "[0-9]+", "0")
    return struct(
        number.alias("number"),
        xxhash64(normalised).alias("line"),
        size(line_words).alias("words"),
    )


def _profile_text(text: Column) -> Column:
    """Compute a text's base quality metrics and an entry for each non-blank line."""

    def build_profile(lines: Column, line_tokens: Column, tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                F.filter(lines, lambda _, number: size(line_tokens[number]) > 0),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        entries = F.filter(
            transform(line_tokens, _build_line_entry), lambda entry: entry["words"] > 0
        )
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            entries.alias("lines"),
        )

    def profile_lines(lines: Column) -> Column:
        tokenized = transform(lines, lambda line: words(line))
        return let(
            tokenized,
            lambda line_tokens: let(
                flatten(line_tokens),
                lambda tokens: build_profile(lines, line_tokens, tokens),
            ),
        )

    return let(split(text, "\n"), profile_lines)


def _find_frequent_lines(
    work: Workspace, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the (`host`, `line`) pairs above both thresholds, with their document frequency as `row_count`."""
    doc_count = col("row_count")
    host_counts = work.table(
        profiles.groupBy("host").agg(F.count("*").alias("row_count"))
    )
    doc_lines = profiles.select(
        "host", explode(array_distinct("lines.line")).alias("line")
    )
    candidate_lines = (
        doc_lines.groupBy(*_LINE_KEY)
        .agg(F.count("*").alias("row_count"))
        .filter(doc_count > rules.max_documents)
    )
    host_limits = host_counts.select(
        "host", (doc_count * rules.max_share).alias("limit")
    )
    hot_hosts = HotKeys.among(host_counts, ["host"], _DOCUMENTS_WORTH_SPLITTING)
    lines_with_limits = lookup_join(
        candidate_lines, host_limits, ["host"], hot_hosts, "inner"
    )
    return work.table(lines_with_limits.filter(doc_count > col("limit")).drop("limit"))


def evaluate_document_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each document, find its frequent lines, and decide whether to keep it.

    Returns one row per document with `doc_id` and:

    * `n_words`, `word_chars` (code points in words), `n_symbols` (any of ``#*$%&|<>``), `n_dup_lines` (non-blank lines
      that duplicate an earlier line) and `n_repeat_words` (words in 5-grams that occur more than once in the text),
    * `base_failed`, and `kept`, which is true unless the document failed the base rules or has too little text left,
    * `removed_lines` (zero-based line numbers) and `n_words_left`.

    A line counts once per document, and values exactly at a threshold pass. Documents with a null in `host_col` are
    grouped as one host. Null or empty text has no words and fails. See `corpus` for the handling of null or duplicate
    ids and extra columns.
    """
    with workspace(docs.sparkSession) as work:
        texts = select_texts(docs, xxhash64(host_col, isnull(host_col)).alias("host"))
        profiles = work.table(
            texts.select("doc_id", "host", inline(array(_profile_text(col("text")))))
        )

        frequent_lines = _find_frequent_lines(work, profiles, rules)
        hot_lines = HotKeys.among(frequent_lines, _LINE_KEY, _DOCUMENTS_WORTH_SPLITTING)
        lines = profiles.select("doc_id", "host", inline("lines"))
        removed_lines = (
            lookup_join(
                lines, frequent_lines.select(*_LINE_KEY), _LINE_KEY, hot_lines, "semi"
            )
            .groupBy("doc_id")
            .agg(
                sort_array(collect_list("number")).alias("numbers"),
                F.sum("words").alias("lost"),
            )
        )
        n_words = col("n_words")
        n_words_left = n_words - coalesce("lost", lit(0))
        base_failed = (n_words < rules.min_words) | (
            100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        too_few_words_left = (n_words_left < rules.min_words) | (
            n_words_left < rules.min_share_left * n_words
        )
        results = (
            profiles.drop("host", "lines")
            .join(removed_lines, "doc_id", "left")
            .withColumns(
                {
                    "base_failed": base_failed,
                    "kept": ~base_failed & ~too_few_words_left,
                    "removed_lines": coalesce("numbers", array()),
                    "n_words_left": n_words_left,
                }
            )
        )
        return materialize(results.drop("numbers", "lost"))


def _remove_frequent_lines(text: Column, verdict: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), verdict["removed_lines"]
        )
        return array_join(transform(line_numbers, lambda number: lines[number]), "\n")

    return when(
        verdict["kept"], let(split(text, "\n"), join_remaining_lines)
    ).otherwise("")


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep documents that pass `evaluate_document_quality`, removing frequent lines and preserving other columns."""
    results = evaluate_document_quality(docs, host_col, rules).select(
        "doc_id", "kept", "removed_lines"
    )
    updates = results.filter(~col("kept") | (size("removed_lines") > 0))
    return update_texts(
        docs, broadcast_if_small(updates, "removed_lines"), _remove_frequent_lines
    )
