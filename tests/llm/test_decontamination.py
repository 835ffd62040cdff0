"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallygate.llm import decontamination
from tallygate.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    remove_contaminated_spans,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river, flowing north through 3 lands, is the longest of all?"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("block_bytes", [2**20, 250])
def test_overlaps_match_brute_force_search(block_bytes):
    passage = generate_text(40, 1).split()
    items = [
        (9, " ".join(passage[:25])),
        (10, " ".join(passage[12:])),
        (3, "Two words"),
    ]
    items += [
        (4, QUESTION),
        (4, QUESTION),
        (None, "one"),
        (5, None),
        (6, "?!"),
        (7, "ÄÖ 茶\u00a0😀"),
    ]
    rng, rows = random.Random(0), [
        *EDGE_CASE_ROWS,
        (8, f"{LONG_TEXT} {QUESTION.upper()}"),
    ]
    rows += [
        (20, "the last of two"),
        (21, "words that open the next"),
        (22, "two_words two-words"),
    ]
    for doc_id in range(100, 160):
        excerpts = (
            passage[rng.randrange(30) :][: rng.randrange(7, 24)] for _ in range(2)
        )
        rows.append(
            (
                doc_id,
                f" {generate_text(doc_id % 2, doc_id)} ".join(
                    map(",\n".join, excerpts)
                ),
            )
        )

    corpus = with_conflicting_columns(documents(rows).coalesce(1))
    actual = find_benchmark_overlaps(
        corpus, make_dataframe(ITEMS_SCHEMA, items), block_bytes=block_bytes
    ).collect()
    assert [row[:4] for row in actual] == [
        (id_, *brute_force_contamination(text, items)) for id_, text in rows
    ]
    for row, (_, text) in zip(actual, rows):
        assert (
            sum(len(split_words(text[span.start : span.stop])) for span in row.spans)
            == row.n_hit
        )
        assert all(a.stop_word < b.first_word for a, b in zip(row.spans, row.spans[1:]))


def test_removes_contaminated_spans_or_documents_and_preserves_other_columns():
    items = make_dataframe(ITEMS_SCHEMA, [(1, QUESTION)])
    clean_rows = [(2, "Which river is it?"), (3, None), (None, "")]
    corpus = with_conflicting_columns(
        documents([(1, f"Été 😀: {QUESTION} So. {QUESTION}"), *clean_rows])
    )
    expected = with_conflicting_columns(
        documents([(1, "Été 😀: ? So. ?"), *clean_rows])
    )
    assert to_multiset(remove_contaminated_spans(corpus, items)) == to_multiset(
        expected
    )
    assert to_multiset(drop_contaminated(corpus, items)) == to_multiset(
        with_conflicting_columns(documents(clean_rows))
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    def constant_hashes(hashes, width):
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_hashes)
    index = decontamination._NgramIndex.build(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 10
    )
    assert index.scan(pa.array(["b a c", "c a b"]))["item_ids"] == [[], ["1"]]


def test_empty_tables():
    assert (
        find_benchmark_overlaps(
            documents([]), make_dataframe(ITEMS_SCHEMA, [(1, QUESTION)])
        ).collect()
        == []
    )
    actual = find_benchmark_overlaps(
        documents([(1, QUESTION)]), make_dataframe(ITEMS_SCHEMA, [])
    )
    assert actual.collect() == [(1, 12, 0, [], [])]
