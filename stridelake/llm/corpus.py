"""Readers and shared helpers for the document table. All operators follow these input conventions:

* A document is a row with an integer `doc_id` and a `text`. Rows with a null id are dropped.
* Rows with the same id are deduplicated, keeping the row whose text sorts last.
* Null text is treated as an empty string. Invalid UTF-8 bytes are read as U+FFFD.
* Other columns may have any name and value. Operators ignore them, and filters pass them through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from stridelake.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"

# Each entry is only a few numbers, so a broadcast of this size stays well under 100 MB.
BROADCAST_ENTRIES = 1_000_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `benchmark` table of evaluation items: `item_id` and `text`."""
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`. Ids are checked first to avoid shuffling text when all are unique."""
    docs = docs.filter(isnotnull("doc_id"))
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, sanitized `text` and any `extra_cols` from the deduplicated documents."""
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
        *extra_cols,
    )


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Tokenize text into an array of words, delimited by ASCII whitespace by default."""
    return regexp_extract_all(text, lit(pattern), 0)


def digest(content: Column | str) -> Column:
    """Return a SHA-256 hash truncated to 16 bytes, for use as a grouping or join key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def broadcast_if_small(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if it is small enough, to avoid shuffling text in a join.

    Size is the row count plus the number of elements in `array_col`. Above `BROADCAST_ENTRIES`, the join shuffles.
    """
    entries_per_row = size(array_col) + 1 if array_col else lit(1)
    return (
        broadcast(df)
        if (df.agg(F.sum(entries_per_row)).first()[0] or 0) <= BROADCAST_ENTRIES
        else df
    )


def update_texts(
    docs: DataFrame, updates: DataFrame, update_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply `update_fn(text, update)` to each document with a row in `updates`, dropping it if the result is empty.

    Column order is preserved. If `n_chars` is present, it is recomputed for changed texts.
    """
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    joined = rows.join(
        updates.select("doc_id", struct("*").alias("verdict")), "doc_id", "left"
    )
    row = col("row")
    update = col("verdict")
    text = col("text")
    non_empty_text = array_remove(
        array(update_fn(sanitize_text(row["text"]), update)), ""
    )
    text_array = when(update.isNull(), array(row["text"])).otherwise(non_empty_text)
    updated_cols = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = when(text != row["text"], length).otherwise(
            row["n_chars"]
        )
    updated_docs = joined.select(row, explode(text_array).alias("text"))
    return updated_docs.select(
        *[updated_cols.get(name, row[name]).alias(name) for name in docs.columns]
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents with the materialized `excluded` table on `doc_id`, preserving column order."""
    unique_docs = deduplicate_by_id(docs)
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    return unique_docs.join(
        excluded_ids, unique_docs["doc_id"] == excluded_ids["doc_id"], "anti"
    )
