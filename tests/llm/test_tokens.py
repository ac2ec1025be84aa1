"""Test token counts, the token store and sequence packing against the reference tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.errors import MissingInputError, StrideLakeError
from stridelake.llm import perfect_hash, tokenizer_files
from stridelake.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_lengths,
    pack_sizes,
)
from stridelake.llm.token_counts import count_tokens
from stridelake.llm.token_store import TokenStore, write_token_store
from stridelake.llm.tokenizer_files import BYTE_BPE, PIECE_BPE, TokenizerFile
from stridelake.sources.tables import create_small_table
from tests.comparing import to_tuples
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    build_corpus,
    generate_text,
)

FRAGMENTS = [*" \n\t\r\xa0\u2003\x85\x1c'.\u2581😀é語ｆ1", "  ", "'s", "the", "ing"]
FRAGMENTS += ["<|endoftext|>", "<s>", "e\u0301", "𓀀"]


def load_reference_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    fuzzed = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(600))) for _ in range(40)]
    return build_corpus(
        [
            *fuzzed,
            generate_text(1, 20_000),
            f"start {'a' * 1500} end",
            " " * 900,
            "x" * 72,
            "x" * 73,
        ]
    )


def test_word_cache_preserves_token_ids_under_eviction(monkeypatch):
    monkeypatch.setattr(tokenizer_files, "_CACHED_WORDS", 50)
    tokenizer = TokenizerFile.read(BYTE_BPE).load()
    encode = load_reference_encoder(BYTE_BPE)
    rng = random.Random(2)
    assert tokenizer.splittable
    for _ in range(200):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))
            for _ in range(rng.randrange(6))
        ]
        ids, lengths = tokenizer.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == [token_id for text in texts for token_id in encode(text)]
        assert lengths.tolist() == [len(encode(text)) for text in texts]


@pytest.mark.parametrize("name", [PIECE_BPE, BYTE_BPE, "word_bpe_49k.json"])
def test_chunked_token_counts_match_full_text_counts(spark, name):
    texts = make_edge_case_corpus()
    encode = load_reference_encoder(name)
    tokenizer = TokenizerFile.read(name)
    actual = collect_by_id(
        count_tokens(
            make_documents_df(spark, texts), tokenizer, chunk_chars=64, overlap=8
        )
    )
    counts = {
        doc_id: (row["n_bytes"], row["n_tokens"]) for doc_id, row in actual.items()
    }
    assert counts == {
        doc_id: (len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in texts.items()
    }
    assert (max(row["n_chunks"] for row in actual.values()) > 1000) == (
        name != "word_bpe_49k.json"
    )


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 50_000])
def test_perfect_hash_fills_every_slot_once(n_keys):
    fingerprints = perfect_hash.compute_fingerprints(np.arange(n_keys) * 1024 - 7)
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = perfect_hash.compute_slots(
        fingerprints, pilots[perfect_hash.compute_buckets(fingerprints, n_keys)], n_keys
    )
    assert sorted(slots.tolist()) == list(range(n_keys))


def test_token_store_supports_key_lookup_and_preserves_order(spark, tmp_path):
    texts = make_edge_case_corpus()
    encode = load_reference_encoder(BYTE_BPE)
    store_dir = str(tmp_path / "a store")
    expected = {
        doc_id: [*encode(text or ""), 0] for doc_id, text in sorted(texts.items())
    }
    tokenizer = TokenizerFile.read(BYTE_BPE)
    write_token_store(
        make_documents_df(spark, texts),
        store_dir,
        tokenizer,
        n_shards=5,
        keys_per_part=8,
    )
    # Simulate an orphaned file left by a failed task.
    Path(store_dir, "shard-000001-lost.ids").write_bytes(b"\x01\x02")

    store = TokenStore.open(store_dir)
    raw = b"".join(
        Path(store_dir, f"{name}.ids").read_bytes()
        for _, (name, _) in sorted(store.shards.items())
    )
    all_ids = np.frombuffer(raw, "<u2").tolist()
    assert all_ids == sum(expected.values(), [])
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert all(store.get(doc_id + 1) is None for doc_id in texts)

    extra_keys_df = create_small_table(
        spark, [(None,), (5,), (min(texts),)], "doc_id long"
    )
    fetched = collect_by_id(store.fetch(store.keys(spark).union(extra_keys_df)))
    assert {
        doc_id: np.frombuffer(row["ids"], "<u4").tolist()
        for doc_id, row in fetched.items()
    } == expected
    assert all(
        all_ids[row["start"] :][: row["n_tokens"]] == expected[doc_id]
        for doc_id, row in fetched.items()
    )
    with pytest.raises(StrideLakeError, match="new or empty"):
        write_token_store(make_documents_df(spark, texts), store_dir, tokenizer)
    with pytest.raises(MissingInputError):
        TokenStore.open(str(tmp_path))


def test_best_fit_selects_tightest_bin_and_shrinks_sequences():
    packing = pack_sizes([7, 5, 4, 3, 2, 1], {4: 5, 10: 10})
    assert (packing.sequences, packing.offsets) == (
        [0, 1, 1, 0, 2, 1],
        [0, 0, 5, 7, 0, 9],
    )
    assert (packing.lengths, packing.cost) == ([10, 10, 4], 25)
    assert pack_sizes([3, 3, 3], {4: 4, 10: 11}).lengths == [10]
    assert pack_sizes([4, 4], {4: 4, 10: 11}).lengths == [4, 4]


@settings(deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=60))
def test_variable_length_packing_costs_no_more_than_max_length_packing(sizes):
    sizes.sort(reverse=True)
    assert (
        sum(sizes)
        <= pack_sizes(sizes, {8: 9, 24: 25, 64: 65}).cost
        <= pack_sizes(sizes, {64: 65}).cost
    )


def test_packing_plan_has_high_utilization_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(doc_id, int(rng.lognormvariate(6.5, 1.2)) + 1) for doc_id in range(3000)]
    edge_case_rows = [(None, 5), (-1, None), (-2, 0), (0, 1), rows[1]]
    lengths_df = create_small_table(
        spark, rows + edge_case_rows, "doc_id long, n_tokens long"
    )
    plan = sorted(to_tuples(pack_lengths(lengths_df, pool_size=1000)))
    assert plan == sorted(
        to_tuples(pack_lengths(lengths_df.repartition(7), pool_size=1000))
    )
    expected_chunks = [
        (doc_id, start, min(8192, n - start))
        for doc_id, n in rows
        for start in range(0, n, 8192)
    ]
    assert [chunk[:3] for chunk in plan] == expected_chunks
    assert sum(n for _, n in rows) > 0.98 * sum(
        dict(chunk[3:5] for chunk in plan).values()
    )


def test_assembled_sequences_contain_every_token_exactly_once(spark, tmp_path):
    texts = make_edge_case_corpus()
    encode = load_reference_encoder(BYTE_BPE)
    tokenizer = TokenizerFile.read(BYTE_BPE)
    pad_id = 70_001
    docs = make_documents_df(spark, texts)
    store = write_token_store(docs, str(tmp_path), tokenizer, end_id=70_000)
    plan = pack_documents(docs, tokenizer, {128: 130, 512: 514})
    chunks = {}
    for sequence, length, ids, doc_ids, offsets in to_tuples(
        assemble_sequences(plan, store.fetch(docs), pad_id)
    ):
        token_ids = np.frombuffer(ids, "<u4").tolist()
        unpadded_length = length - token_ids.count(pad_id)
        assert len(token_ids) == length == (128 if unpadded_length <= 128 else 512)
        for doc_id, start, end in zip(
            doc_ids, offsets, [*offsets[1:], unpadded_length]
        ):
            chunks[doc_id, sequence, start] = token_ids[start:end]
    rebuilt = defaultdict(list)
    for doc_id, _, _, sequence, _, offset in sorted(to_tuples(plan)):
        rebuilt[doc_id] += chunks.pop((doc_id, sequence, offset))
    assert not chunks and rebuilt == {
        doc_id: [*encode(text or ""), 70_000] for doc_id, text in texts.items()
    }
