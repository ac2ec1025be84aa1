"""Tests for document normalization and shared operator helpers."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit

from stridelake.llm import arrays, corpus
from stridelake.llm.components import find_connected_components
from stridelake.llm.corpus import select_texts
from stridelake.llm.tasks import rebatch_by_bytes
from stridelake.llm.workspace import workspace
from stridelake.sources import files
from stridelake.sources.scratch import get_scratch_root
from stridelake.sources.tables import create_small_table
from tests.comparing import to_tuples
from tests.llm.corpora import collect_by_id, make_documents_df, build_corpus, split
from tests.test_scaling import get_query_plan


def test_select_texts_returns_one_valid_utf8_text_per_id(spark):
    texts = build_corpus(["b", "a"])
    assert dict(to_tuples(select_texts(make_documents_df(spark, texts)))) == {
        doc_id: text or "" for doc_id, text in texts.items()
    }
    # A deliberately invalid UTF-8 sequence.
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert to_tuples(select_texts(invalid_utf8_df)) == [(0, "a\ufffdb")]


@pytest.mark.parametrize("limit", [5, 4])
def test_update_texts_gives_same_result_with_and_without_broadcast(
    spark, configure, monkeypatch, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(corpus, "BROADCAST_ENTRIES", limit)
    updates_df = create_small_table(
        spark, [(1, [1, 2, 3]), (2, [])], "doc_id long, letters array<int>"
    )
    docs_df = make_documents_df(
        spark, {1: "shortened", 2: "emptied", 3: "untouched", 4: None, 5: ""}
    )
    maybe_broadcast_df = corpus.broadcast_if_small(updates_df, "letters")
    result_df = corpus.update_texts(
        docs_df,
        maybe_broadcast_df,
        lambda text, update: left(text, F.size(update["letters"])),
    )
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(result_df).items()
    } == {1: "sho", 3: "untouched", 4: None, 5: ""}
    assert ("BroadcastHashJoin" in get_query_plan(result_df)) == (limit == 5)


def test_workspace_cleans_up_scratch_files_and_config(spark):
    initial_entries = files.list_child_names(spark, get_scratch_root(spark))
    with workspace(spark) as ws:
        assert ws.table(spark.range(3)).count() == 3
    assert files.list_child_names(spark, get_scratch_root(spark)) == initial_entries
    assert spark.conf.get("spark.sql.parquet.compression.codec", None) is None


def test_finds_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(10, 50), 40)
    edges = [*zip(chain, chain[1:]), *[(200, leaf) for leaf in range(100, 110)], (7, 7)]
    with workspace(spark) as ws:
        roots = dict(
            to_tuples(
                find_connected_components(
                    ws, create_small_table(spark, edges, "a long, b long")
                )
            )
        )
    assert roots == dict.fromkeys(range(11, 50), 10) | dict.fromkeys(
        [*range(101, 110), 200], 100
    )


@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aé\x00", max_size=24)))
def test_words_are_split_and_hashed_by_their_content(texts):
    words, counts = arrays.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.to_pylist() == [word for text in texts for word in split(text)]
    assert counts.tolist() == [len(split(text)) for text in texts]
    word_hash_pairs = set(zip(words.to_pylist(), arrays.hash_strings(words).tolist()))
    assert (
        len(word_hash_pairs)
        == len({word for word, _ in word_hash_pairs})
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


@given(st.lists(st.integers(0, 2), min_size=7, max_size=40), st.integers(1, 7))
def test_sliding_window_functions_match_brute_force(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert arrays.rolling_min(np.array(values), width).tolist() == list(
        map(min, windows)
    )
    for window_fn in (arrays.window_codes, arrays.window_hashes):
        codes = window_fn(np.array(values), width).tolist()
        assert [codes.index(code) for code in codes] == [
            windows.index(window) for window in windows
        ]


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 300)), max_size=40),
    st.integers(1, 9),
)
def test_rebatch_by_bytes_preserves_rows_and_does_not_split_groups(rows, batch_size):
    rows.sort()
    schema = pa.schema({"key": pa.int64(), "text": pa.string()})
    table = pa.table(
        {"key": [key for key, _ in rows], "text": ["x" * size for _, size in rows]},
        schema=schema,
    )
    for group_column in (None, "key"):
        batches = [
            batch.to_pylist()
            for batch in rebatch_by_bytes(
                table.to_batches(batch_size), 500, group_column
            )
        ]
        assert sum(batches, []) == table.to_pylist()
        for batch in batches:
            leading_rows = [
                row
                for row in batch[:-1]
                if not group_column or row["key"] != batch[-1]["key"]
            ]
            assert sum(len(row["text"]) for row in leading_rows) < 500
        assert not group_column or all(
            prev_batch[-1]["key"] != next_batch[0]["key"]
            for prev_batch, next_batch in zip(batches, batches[1:])
        )
