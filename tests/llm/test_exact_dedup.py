import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallygate.llm import exact_dedup
from tallygate.llm.exact_dedup import find_exact_duplicate_groups
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def brute_force_exact_dedup(rows: list[tuple], choose=min, normalize=str) -> Counter:
    ids_by_text = defaultdict(list)
    results = Counter()
    for doc_id, text in rows:
        ids_by_text[normalize(text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((id_ for id_ in ids if id_ is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            results[doc_id, keep_id, len(ids), i == ids.index(keep_id), digest] += 1
    return results


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_matches_brute_force_on_edge_cases_and_skewed_groups(keep, choose):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT),
        (21, f"{LONG_TEXT} "),
        (22, "One"),
        (None, "hot"),
    ]
    rows += [
        (doc_id, ["hot", None, generate_text(9, doc_id % 7)][doc_id % 3])
        for doc_id in range(99, 999)
    ]
    rows += [(99, "hot"), (996, "hot")] * 20
    actual = find_exact_duplicate_groups(
        with_conflicting_columns(documents(rows)), keep=keep, run_rows=10
    )
    assert to_multiset(actual) == brute_force_exact_dedup(rows, choose)


def test_normalizes_text_before_comparing():
    rows = [(1, "Text "), (2, "text"), (3, "texts")]
    actual = find_exact_duplicate_groups(
        documents(rows), lambda text: F.lower(F.trim(text))
    )
    assert to_multiset(actual) == brute_force_exact_dedup(
        rows, normalize=lambda text: text.strip().lower()
    )


def test_hash_collisions_do_not_merge_distinct_texts(monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.length(columns[0]).cast("bigint")
    )
    rows = [
        (doc_id, f"{'the same beginning ' * 5}{doc_id % 5}") for doc_id in range(200)
    ]
    assert to_multiset(
        find_exact_duplicate_groups(documents(rows), run_rows=10)
    ) == brute_force_exact_dedup(rows)


def test_skewed_group_is_spread_across_partitions(settings, monkeypatch):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    original_compare = exact_dedup._compare_neighbours
    max_partition_sizes = []

    def compare_spy(df, *args):
        max_partition_sizes.append(
            max(to_multiset(df.select(F.spark_partition_id())).values())
        )
        return original_compare(df, *args)

    monkeypatch.setattr(exact_dedup, "_compare_neighbours", compare_spy)
    rows = [(doc_id, str(doc_id) if doc_id % 3 else "hot") for doc_id in range(12_000)]
    assert find_exact_duplicate_groups(documents(rows)).filter("kept").count() == 8_001
    assert max(max_partition_sizes) < 0.12 * len(rows)


def test_empty_input():
    assert find_exact_duplicate_groups(documents([])).collect() == []
