"""Named queries, each of which runs one operator with its production settings on the full `documents` table.

Queries that can be expressed in SQL have a `*_SQL` DuckDB reference implementation, which the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from stridelake.llm.corpus import WORD, read_benchmark, read_documents, words
from stridelake.llm.decontamination import find_leaks
from stridelake.llm.line_quality import evaluate_document_quality
from stridelake.llm.lsh_forest import cluster_near_duplicates
from stridelake.llm.packing import pack_documents
from stridelake.llm.phrase_automata import remove_repeated_passages
from stridelake.llm.pitman_yor import score_documents
from stridelake.llm.sharding import shard_documents
from stridelake.llm.suffix_array import remove_repeated_bytes
from stridelake.llm.token_counts import count_tokens
from stridelake.llm.token_store import TokenStore, write_token_store
from stridelake.llm.tokenizer_files import BYTE_BPE, PIECE_BPE, TokenizerFile
from stridelake.sources.scratch import new_work_folder

_WORDS_CTE = f"""texts AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents),
worded AS (SELECT *, regexp_extract_all(text, '{WORD}') AS words FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)"""


def _phrases_sql(ngram_size: int) -> str:
    """Build the `phrases` CTE: each word and the n-gram (`phrase`) starting at it, or null if too few words remain."""
    return f"""{_WORDS_CTE},
    phrases AS (
        SELECT *, CASE WHEN count(*) OVER ahead = {ngram_size} THEN string_agg(word, ' ') OVER ahead END AS phrase
        FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING))"""


def _covered_sql(window_size: int) -> str:
    """Build the `covered` CTE: `marked` plus a `hit` flag for rows in a window that starts at a `repeated` row."""
    return f"""covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS {window_size - 1} PRECEDING) AS hit
        FROM marked)"""


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per document and leaked benchmark item."""
    return find_leaks(
        read_documents(spark, tables_dir), read_benchmark(spark, tables_dir)
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each document after removing every 100-byte substring that also starts earlier in the corpus."""
    return remove_repeated_bytes(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


KEPT_BYTES_SQL = f"""
WITH contents AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
strings AS (
    SELECT doc_id, place, content[place : place + 99] AS string
    FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM contents)),
marked AS (
    SELECT *, octet_length(string) = 100 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1
        AS repeated
    FROM strings),
{_covered_sql(100)},
edged AS (SELECT *, lag(hit, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS hit_before FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (hit) AS n_removed,
    count(*) FILTER (hit AND NOT hit_before) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(string[1:1]), '' ORDER BY place) FILTER (NOT hit), ''))) AS kept_sha256
FROM documents LEFT JOIN edged USING (doc_id) GROUP BY doc_id
"""


def token_store_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read each document back through the index and return its offset, length and checksum."""
    tokenizer = TokenizerFile.read(BYTE_BPE, tokenizer_dir)
    written_store = write_token_store(
        read_documents(spark, tables_dir), new_work_folder(spark, "tokens"), tokenizer
    )
    store = TokenStore.open(written_store.folder)
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def best_fit_packing(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan training sequences of 512 to 8,192 tokens, returning one row per document chunk with its position."""
    return pack_documents(
        read_documents(spark, tables_dir), TokenizerFile.read(BYTE_BPE, tokenizer_dir)
    )


def token_counts(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed the context length `limit`."""
    counts_df = count_tokens(
        read_documents(spark, tables_dir), TokenizerFile.read(PIECE_BPE, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_chunks",
    )


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, returning each document's cluster and neighbour count at Jaccard >= 0.8."""
    return cluster_near_duplicates(read_documents(spark, tables_dir))


SIMILARITY_CLASSES_SQL = f"""
WITH RECURSIVE {_phrases_sql(5)},
shingles AS (
    SELECT doc_id, lower(phrase) AS shingle FROM phrases WHERE phrase IS NOT NULL
    UNION SELECT doc_id, lower(coalesce(array_to_string(words, ' '), '')) FROM worded WHERE len(words) < 5),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (SELECT * FROM links UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id)
SELECT * FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY 1)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY 1) USING (doc_id)
"""


def line_frequency_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute quality metrics and flag whether each document passes once its source's boilerplate lines are removed."""
    quality_df = evaluate_document_quality(read_documents(spark, tables_dir))
    return quality_df.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("removed_lines")


QUALITY_VERDICTS_SQL = f"""
WITH {_phrases_sql(5)},
marked AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeated FROM phrases),
{_covered_sql(5)},
counted AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (hit) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY 1),
lines AS (
    SELECT *, regexp_extract_all(line, '{WORD}') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS peers, unnest(split(text, chr(10))) AS line
        FROM texts)
    WHERE len(words) > 0),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) > greatest(5, peers / 100) AS frequent
    FROM lines),
by_lines AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (frequent) AS n_removed_lines,
        coalesce(sum(len(words)) FILTER (frequent), 0)::BIGINT AS lost
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY 1)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - lost >= greatest(10, 0.3 * n_words) AS kept,
    n_words - lost AS n_words_left, n_removed_lines
FROM counted JOIN by_lines USING (doc_id)
"""


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each document after removing every 50-word sequence that also occurs in an earlier document."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, tables_dir)
    ).withColumn("words", words("text"))
    return deduplicated_df.select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


KEPT_WORDS_SQL = f"""
WITH {_phrases_sql(50)},
marked AS (SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeated FROM phrases),
{_covered_sql(50)}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (hit) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT hit), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def balanced_shards(
    spark: SparkSession, tables_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating exact duplicates where capacity allows.

    `law` names the balancing metric. `grown_shard` (the assignment after adding a shard) is null because it is only
    defined for key-based sharding.
    """
    return shard_documents(read_documents(spark, tables_dir), n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pitman_yor_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split, selected by a checksum of `doc_id`."""
    return score_documents(
        read_documents(spark, tables_dir), crc32(col("doc_id").cast("string")) % 5 != 1
    )
