"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from stridelake.sources.tables import create_small_table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "verdict",
    "words",
    "start",
    "size",
    "shard",
    "kept",
    "n_tokens",
    "host",
    "digest",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "é\x00😀",
    "no break\u2003here\x1cor\x85there",
    None,
    "\n\nx\n\n",
]


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, some containing two-byte UTF-8 characters."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aébcdößght")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def build_corpus(texts: list[str | None]) -> dict[int, str | None]:
    """Assign ascending IDs to `texts` and `EDGE_CASE_TEXTS`, starting negative and exceeding the 32-bit range."""
    return {
        index * 700_000_001 - 10**9: text
        for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    }


def make_documents_df(
    spark: SparkSession,
    texts: dict[int, str | None],
    sources: dict[int, str] | None = None,
) -> DataFrame:
    """Build a noisy DataFrame that must yield exactly the given documents after cleaning and deduplication.

    Adds a row with a null ID, an exact duplicate row, a duplicate ID with null text, and `CONFLICTING_COLUMNS`.
    """
    rows = list(texts.items())
    if rows:
        rows += [(None, rows[0][1]), rows[0], (rows[0][0], None)]
    random.Random(0).shuffle(rows)
    records = [
        (doc_id, text, None, (sources or {}).get(doc_id), text and len(text) or None)
        for doc_id, text in rows
    ]
    df = create_small_table(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.repartition(3).withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    records = df.toArrow().to_pylist()
    records_by_id = {record["doc_id"]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id
