import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallygate.llm import near_dedup, sketching
from tallygate.llm.components import connected_components
from tallygate.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallygate.storage import Workspace
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, make_dataframe


def brute_force_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts: dict[int, str]) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))
        }
    pairs = combinations(shingles.items(), 2)
    edges = [
        (src, dst)
        for (src, a), (dst, b) in pairs
        if 100 * len(a & b) >= 85 * len(a | b)
    ]
    roots = brute_force_connected_components(shingles, edges)
    return {
        (id_, len(shingles[id_]), root, id_ == root): 1 for id_, root in roots.items()
    }


def test_duplicate_groups_match_brute_force():
    base_text = generate_text(80, 1)
    shared_prefix = generate_text(60, 2)
    texts = [edited(base_text, seed % 4, seed) for seed in range(150)]
    texts += [
        f"{shared_prefix} {generate_text(seed % 25, seed)}" for seed in range(100)
    ]
    # A transitive chain with disjoint ends, a pair at Jaccard similarity 17/20, and one just below.
    texts += [" ".join(WORDS[start : start + 60]) for start in range(0, 120, 4)]
    texts += [" ".join(WORDS[500:522]), " ".join(WORDS[500:519])]
    texts += [" ".join(WORDS[600:621]), " ".join(WORDS[600:618])]
    texts += ["Two words", "two\tWORDS ", "words two", "É", "é", "x x x", "x x x x x"]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts)
    )
    groups_df = find_near_duplicate_groups(
        documents(texts_by_id.items()), SimilarityConfig(3, 0.85), block_size=16
    )
    assert to_multiset(groups_df) == brute_force_duplicate_groups(texts_by_id)


def test_large_group_of_near_duplicates_avoids_all_pairs_comparison(monkeypatch):
    original_verified = near_dedup._verified
    candidate_counts = []

    def spy_verified(candidates, **kwargs):
        candidate_counts.append(
            candidates.select("doc_id", "other_doc_id").distinct().count()
        )
        return original_verified(candidates, **kwargs)

    monkeypatch.setattr(near_dedup, "_verified", spy_verified)
    base_text = generate_text(200, 1)
    rows = [(seed, edited(base_text, seed % 2, seed)) for seed in range(3_000)]
    assert to_multiset(
        find_near_duplicate_groups(documents(rows)).select("component_id")
    ) == {(0,): 3_000}
    assert sum(candidate_counts) < 5 * 1_500


def test_handles_edge_case_rows():
    rows = [
        *EDGE_CASE_ROWS,
        (8, EDGE_CASE_ROWS[8][1]),
        (9, EDGE_CASE_ROWS[9][1]),
        (10, f"{LONG_TEXT} on"),
        (11, ""),
    ]
    groups_df = find_near_duplicate_groups(with_conflicting_columns(documents(rows)))
    assert to_multiset(
        groups_df.filter("NOT kept").select("doc_id", "component_id")
    ) == {
        (8, 7): 1,
        (10, -(2**63)): 1,
    }
    assert to_multiset(
        groups_df.filter("doc_id IS NULL OR doc_id BETWEEN 1 AND 6")
    ) == {
        **dict.fromkeys(
            [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True)], 1
        ),
        **dict.fromkeys(
            [(5, 1, 5, True), (None, 1, None, True), (None, 0, None, True)], 1
        ),
        (6, 1, 6, True): 2,
    }


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns():
    base_text = generate_text(100, 1)
    expected = [
        (1, base_text),
        (3, generate_text(100, 2)),
        (4, None),
        (5, None),
        (None, base_text),
    ]
    df = with_conflicting_columns(
        documents([*expected, (1, base_text), (2, edited(base_text, 1, 0))])
    )
    assert to_multiset(drop_near_duplicates(df)) == to_multiset(
        with_conflicting_columns(documents(expected))
    )


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (7, 7),
        (300, 300),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)] * 2
    roots = brute_force_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark, "test") as workspace:
        components_df = connected_components(
            make_dataframe("a bigint, b bigint", edges), workspace
        )
        assert to_multiset(components_df) == {
            (node, root): 1 for node, root in roots.items() if node != root
        }


@pytest.mark.parametrize("third", [1, 10, 3_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(third):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(200):
        elements = rng.integers(2**64, size=3 * third, dtype=np.uint64)
        sets = elements[: 2 * third], elements[third:]
        left_sketch, right_sketch = (
            sketching.similarity_sketch(members, 128) for members in sets
        )
        assert sketching.EMPTY_BIN not in left_sketch
        estimates.append(np.mean(left_sketch == right_sketch))
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(1 / 3 * 2 / 3 / 128)


def test_lsh_band_count_satisfies_miss_probability():
    for threshold in (0.5, 0.8, 0.85, 1):
        config = SimilarityConfig(threshold=threshold)
        assert (1 - threshold**6) ** (
            config.sketch_size // 6
        ) <= config.miss_probability
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_drop_near_duplicates_shuffles_texts_once(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, "another")]
    deduplicated_df = drop_near_duplicates(
        make_dataframe("doc_id bigint, text string", rows)
    )
    plan = get_executed_plan(deduplicated_df)
    assert "SortMergeJoin" in plan and not re.search(
        r"Exchange hashpartitioning.*text", plan
    )
    assert sorted(deduplicated_df.collect()) == [(1, "one text"), (3, "another")]
