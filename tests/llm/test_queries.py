"""Test the named queries and pipeline on sample documents (against SQL or brute force) and on empty tables."""

from __future__ import annotations

import inspect
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stridelake.llm import queries
from stridelake.llm.tokenizer_files import BYTE_BPE, PIECE_BPE
from stridelake.sources.scratch import materialize
from tests.comparing import assert_matches_sql, to_tuples
from tests.llm.corpora import collect_by_id, make_documents_df, build_corpus
from tests.llm.test_line_quality import expected_base_counts
from tests.llm.test_lsh_forest import expected_clusters
from tests.llm.test_pitman_yor import assert_counts_and_base_scores
from tests.llm.test_repeats import mark_repeated_windows
from tests.llm.test_sharding import assert_valid_sharding
from tests.llm.test_tokens import load_reference_encoder

QUERIES = [
    query
    for name, query in vars(queries).items()
    if inspect.getmodule(query) is queries and name[0] != "_"
]


@pytest.fixture(scope="module")
def tables_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def read_texts(tables_dir: str, table: str) -> dict[int, str]:
    return {
        doc_id: text
        for doc_id, text, *_ in to_tuples(
            pq.read_table(f"{tables_dir}/{table}.parquet")
        )
    }


@pytest.fixture(scope="module")
def texts(tables_dir) -> dict[int, str]:
    return read_texts(tables_dir, "documents")


def find_full_matches(
    texts: dict[int, str], items: dict[int, str]
) -> set[tuple[int, int]]:
    def normalize(rows: dict[int, str]) -> dict[int, str]:
        return {
            key: " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])
            for key, text in rows.items()
        }

    patterns = normalize(items)
    return {
        (doc_id, item)
        for doc_id, text in normalize(texts).items()
        for item in items
        if patterns[item] in text
    }


def test_benchmark_leaks(spark, tables_dir, texts):
    expected = find_full_matches(texts, read_texts(tables_dir, "benchmark"))
    assert (
        expected
        and {row[:2] for row in to_tuples(queries.benchmark_leaks(spark, tables_dir))}
        == expected
    )


REFERENCE_SQL = {
    queries.suffix_array_dedup: queries.KEPT_BYTES_SQL,
    queries.substring_dedup: queries.KEPT_WORDS_SQL,
    queries.jaccard_join: queries.SIMILARITY_CLASSES_SQL,
    queries.line_frequency_quality: queries.QUALITY_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, texts, tmp_path, query):
    ids, corpus_texts = zip(*build_corpus(list(texts.values())).items())
    sources = [f"host {doc_id % 2}" if doc_id % 7 else None for doc_id in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "text": corpus_texts, "source": sources}),
        tmp_path / "documents.parquet",
    )
    assert_matches_sql(query(spark, str(tmp_path)), REFERENCE_SQL[query], str(tmp_path))


def test_token_store_round_trip(spark, tables_dir, texts):
    encode = load_reference_encoder(BYTE_BPE)
    expected = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(to_tuples(queries.token_store_round_trip(spark, tables_dir))) == expected
    )


def test_token_counts(spark, tables_dir, texts):
    encode = load_reference_encoder(PIECE_BPE)
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in sorted(texts.items())
    ]
    actual = sorted(
        row[:4] for row in to_tuples(queries.token_counts(spark, tables_dir))
    )
    assert actual == [(*row, row[2] > 4096) for row in counts]


def test_balanced_shards(spark, tables_dir, texts):
    actual = collect_by_id(queries.balanced_shards(spark, tables_dir))
    assert_valid_sharding(actual, texts, 24)
    assert {(row["law"], row["grown_shard"]) for row in actual.values()} == {
        ("bytes", None)
    }


def test_pitman_yor_scores(spark, tables_dir, texts):
    actual = collect_by_id(queries.pitman_yor_scores(spark, tables_dir))
    assert_counts_and_base_scores(
        actual, texts, {key for key in texts if zlib.crc32(str(key).encode()) % 5 != 1}
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in actual.values()
            if row["held_out"]
        )
        > 0
    )


def test_chained_pipeline_stages_match_reference_results(spark, tables_dir, texts):
    docs = source_df = make_documents_df(
        spark, corpus := build_corpus([text for _, text in sorted(texts.items())])
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
        assert docs.dtypes == source_df.dtypes
        stage_outputs.append(
            {key: row["text"] for key, row in collect_by_id(docs).items()}
        )
    filtered, deduped, trimmed, decontaminated = stage_outputs

    passing_ids = {
        key
        for key, text in corpus.items()
        if not expected_base_counts(text)["base_failed"]
    }
    assert filtered.keys() <= passing_ids and len(filtered) > 0.9 * len(passing_ids)
    assert deduped == {
        key: filtered[key]
        for key, class_id, _ in expected_clusters(filtered)
        if key == class_id
    }
    masks = mark_repeated_windows(
        {key: text.encode() for key, text in deduped.items()}, 100, within_document=True
    )
    assert trimmed.keys() == {key for key in deduped if not all(masks[key])}
    assert all((trimmed[key] != deduped[key]) == any(masks[key]) for key in trimmed)
    contaminated = {
        key
        for key, _ in find_full_matches(trimmed, read_texts(tables_dir, "benchmark"))
    }
    assert contaminated and decontaminated == {
        key: text for key, text in trimmed.items() if key not in contaminated
    }

    encode = load_reference_encoder(BYTE_BPE)
    plan = corpus_pipeline.packing(spark, docs, tables_dir)
    packed_token_counts = dict(to_tuples(plan.groupBy("doc_id").sum("n_tokens")))
    assert packed_token_counts == {
        key: len(encode(text)) + 1 for key, text in decontaminated.items()
    }


def test_pipeline_builds_packing_plan_end_to_end(spark, tables_dir, texts):
    packed_ids = {
        doc_id for doc_id, *_ in to_tuples(corpus_pipeline.run(spark, tables_dir))
    }
    assert packed_ids < texts.keys() and len(packed_ids) > len(texts) / 2


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, tables_dir, tmp_path, query):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(f"{tables_dir}/{name}").slice(0, 0), tmp_path / name
        )
    assert to_tuples(query(spark, str(tmp_path))) == []
