"""Test base counts against brute force, and per-host boilerplate thresholds against hand-computed cases."""

from __future__ import annotations

import re
from collections import Counter

from stridelake.llm import line_quality
from stridelake.llm.line_quality import (
    QualityRules,
    evaluate_document_quality,
    filter_by_quality,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    build_corpus,
    generate_text,
    split,
)


def expected_base_counts(text: str | None) -> dict:
    words = split(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_base_counts_match_brute_force(spark):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b\nc d e"
    texts = build_corpus(
        [
            *[
                boundary_text,
                boundary_text.replace(generate_text(1, 40), generate_text(1, 39)),
                generate_text(2, 9),
                generate_text(2, 10),
            ],
            *[
                "a a a a a",
                "a a a a a a",
                "ab c d e f a bc d e f",
                "x\nx\nx \n\n\n \n \nx\r\nX",
                "#*$%&|<> @! 😀#",
            ],
            *["spam " * 30_000, generate_text(3, 30_000, vocabulary=12)],
        ]
    )
    actual = collect_by_id(evaluate_document_quality(make_documents_df(spark, texts)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert expected_base_counts(text).items() <= actual[doc_id].items()
        assert actual[doc_id]["kept"] != actual[doc_id]["base_failed"]


def test_removes_lines_over_both_thresholds_and_drops_documents_left_too_short(spark):
    footer = "Page {} of the made-up site, all rights kept by nobody at all"
    menu = "Home About Contact"
    texts = {
        doc_id: f"{generate_text(doc_id, 20)}\n\n{footer.format(doc_id)}"
        for doc_id in range(3)
    }
    texts |= {
        3: f"only this\n{footer.upper().format(77)}",
        4: f"{menu}\n{generate_text(4, 60)}\n{menu}\nx\n{menu}\ny\n{menu}",
    }
    texts |= {doc_id: f"{menu}\n{generate_text(doc_id, 20)}" for doc_id in (5, 6)}
    hosts = dict.fromkeys(texts, "small")
    for start_id, host in ((100, "large"), (200, None)):
        texts |= {
            doc_id: f"{footer.format(doc_id)}\n{generate_text(doc_id, 20)}"
            for doc_id in range(start_id, start_id + 4)
        }
        hosts |= dict.fromkeys(range(start_id, start_id + 10), host)
    texts |= {doc_id: generate_text(doc_id, 20) for doc_id in range(104, 110)}

    docs_df = make_documents_df(spark, texts, hosts)
    cleaned_df = filter_by_quality(
        docs_df, rules=QualityRules(max_documents=3, max_share=0.4)
    )
    expected = {doc_id: text for doc_id, text in texts.items() if doc_id != 3}
    expected |= {doc_id: f"{generate_text(doc_id, 20)}\n" for doc_id in range(3)} | {
        doc_id: generate_text(doc_id, 20) for doc_id in range(200, 204)
    }
    assert cleaned_df.dtypes == docs_df.dtypes
    actual = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(cleaned_df).items()
    }
    assert actual == {doc_id: (text, len(text)) for doc_id, text in expected.items()}


def test_salting_skewed_hosts_and_lines_does_not_change_results(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(line_quality, "_DOCUMENTS_WORTH_SPLITTING", 10)
    texts = {
        doc_id: f"Home About\n{generate_text(doc_id, 20)}\nhome  about"
        for doc_id in range(205)
    }
    sources = {doc_id: "large" if doc_id < 200 else "small" for doc_id in texts}
    quality_by_id = collect_by_id(
        evaluate_document_quality(make_documents_df(spark, texts, sources))
    )
    actual = {
        doc_id: (row["removed_lines"], row["n_words_left"])
        for doc_id, row in quality_by_id.items()
    }
    assert actual == {
        doc_id: ([0, 2], 20) if doc_id < 200 else ([], 24) for doc_id in texts
    }
