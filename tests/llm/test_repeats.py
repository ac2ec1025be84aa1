"""Test suffix-array deduplication and repeated passage removal against brute-force references."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.phrase_automata import (
    find_passage_occurrences,
    remove_repeated_passages,
)
from stridelake.llm.suffix_array import (
    COVER,
    PERIOD,
    SuffixSorter,
    drop_repeated_text,
    remove_repeated_bytes,
)
from tests.comparing import to_tuples
from tests.llm.corpora import (
    mutate_text,
    collect_by_id,
    make_documents_df,
    build_corpus,
    generate_text,
    split,
)


def mark_repeated_windows(
    sequences: dict, window_size: int, within_document: bool
) -> dict[int, list[bool]]:
    """Return a mask per document flagging each unit (byte or word) covered by a previously seen window."""
    first_seen, masks = {}, {}
    for doc_id, units in sorted(sequences.items()):
        masks[doc_id] = [False] * len(units)
        for start in range(len(units) - window_size + 1):
            position = (doc_id, start * within_document)
            if (
                first_seen.setdefault(units[start : start + window_size], position)
                < position
            ):
                masks[doc_id][start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    boundaries = [
        position
        for position, (a, b) in enumerate(itertools.pairwise([False, *mask, False]))
        if a != b
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def drop_marked_units(units, mask: list[bool]) -> list:
    return [unit for unit, is_marked in zip(units, mask) if not is_marked]


def make_repetitive_corpus() -> dict[int, str | None]:
    original = generate_text(1, 300)
    passage = generate_text(2, 70)
    rng = random.Random(3)
    window = "".join(rng.choices("klmnopqrs", k=100))
    return build_corpus(
        [
            original,
            original,
            mutate_text(original, 4, 3),
            original.replace(" ", "\n\t"),
            *[
                f"{generate_text(seed, seed)} {passage} {generate_text(-seed - 99, 40 - seed)}"
                for seed in range(5, 40)
            ],
            *[
                window,
                window[:99],
                f"<{window}>",
                f"[{window[1:]}]",
                window[:50],
                window[50:],
            ],
            *[
                " ".join(generate_text(41, 51).split()[:count])
                for count in (51, 50, 49)
            ],
            f"{generate_text(42, 60)} | {generate_text(42, 60)}",
            *[
                "a" * 700,
                "ab " * 400,
                "é" * 300,
                "\x00" * 250,
                "ab " * 60 + "c",
                "word " * 20_000,
            ],
            *[" ".join(rng.choices("01", weights=(30, 1), k=400)) for _ in range(4)],
            generate_text(43, 12_000) + " " + original[500:],
        ]
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00" * 70, b"ab" * 90, b"a", b"\xff", b"abc" * 50]),
        min_size=1,
        max_size=8,
    )
)
def test_suffix_sorter_matches_naive_sort_per_bucket(chunks):
    text = b"".join(chunks)
    positions = np.arange(len(text))
    actual = SuffixSorter(np.frombuffer(text, np.uint8)).sort(positions, positions % 3)
    assert actual.tolist() == sorted(
        range(len(text)), key=lambda start: (start % 3, text[start:])
    )


@pytest.mark.parametrize(("min_bytes", "bucket_limit"), [(100, 1024), (100, 1), (7, 1)])
def test_repeated_bytes_match_brute_force(spark, min_bytes, bucket_limit):
    texts = make_repetitive_corpus()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    actual = collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, texts), min_bytes, bucket_limit)
    )
    assert actual.keys() == texts.keys()
    for doc_id, mask in mark_repeated_windows(
        encoded, min_bytes, within_document=True
    ).items():
        retained_bytes = bytes(drop_marked_units(encoded[doc_id], mask))
        assert list(actual[doc_id].values()) == [
            doc_id,
            len(mask),
            mask_to_spans(mask),
            sum(mask),
            retained_bytes,
        ]


def test_drop_repeated_text_preserves_utf8_characters_and_schema(spark):
    shared = generate_text(1, 30)
    # The two-byte characters on either side of the shared text differ between documents in only one byte.
    texts = {1: f"é{shared}é", 2: f"©{shared}è", 3: shared, 4: None, 5: ""}
    docs = make_documents_df(spark, texts)
    trimmed_df = drop_repeated_text(docs)
    assert trimmed_df.dtypes == docs.dtypes
    actual = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(trimmed_df).items()
    }
    assert actual == {
        1: (texts[1], len(texts[1])),
        2: ("©è", 2),
        4: (None, None),
        5: ("", None),
    }


@pytest.mark.parametrize(("min_words", "bucket_limit"), [(50, 1024), (50, 1), (3, 1)])
def test_repeated_passages_match_brute_force(spark, min_words, bucket_limit):
    texts = make_repetitive_corpus()
    words = {doc_id: tuple(split(text)) for doc_id, text in texts.items()}
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts), min_words, bucket_limit
        )
    )
    assert actual.keys() == texts.keys()
    for doc_id, mask in mark_repeated_windows(
        words, min_words, within_document=False
    ).items():
        assert (actual[doc_id]["spans"], actual[doc_id]["n_removed"]) == (
            mask_to_spans(mask),
            sum(mask),
        )
        assert split(actual[doc_id]["text"]) == drop_marked_units(words[doc_id], mask)
        assert any(mask) or actual[doc_id]["text"] == (texts[doc_id] or "")


def test_finds_all_passage_occurrences_with_first_doc_id(spark):
    texts = {1: "x a b c y", 2: "a b c z a\nb  c", 3: "p q r p q r", 4: "a b"}
    actual = to_tuples(
        find_passage_occurrences(make_documents_df(spark, texts), min_words=3)
    )
    assert sorted(actual) == [(1, 1, 4, 1), (2, 0, 3, 1), (2, 4, 7, 1)]
