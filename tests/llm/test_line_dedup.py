import random
from collections import Counter
from fractions import Fraction

import pytest

from tallygate.llm import line_dedup
from tallygate.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


def brute_force_line_dedup(rows: list[tuple[int, str]], threshold: Fraction) -> Counter:
    seen_token_sets, results = [], Counter()
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            tokens = set(line.lower().encode().split())
            if not tokens or all(
                len(tokens & other) < threshold * len(tokens | other)
                for other in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_dedup_lines_matches_brute_force(threshold):
    rng = random.Random(threshold)
    base_texts = [generate_text(size, size) for size in (4, 5, 9, 10, 20, 45, 300)]
    lines = [" ".join(rng.choices(WORDS[:14], k=rng.randrange(12))) for _ in range(400)]
    for seed in range(400):
        words = rng.choice(base_texts).split()
        truncated = " ".join(words[: len(words) - rng.randrange(len(words) // 3 + 1)])
        lines.append(edited(truncated, rng.randrange(len(words) // 4 + 1), seed))
    lines += [line.upper() for line in lines[:20]] + ["", " \t"] * 5
    rng.shuffle(lines)
    ids = rng.sample(range(-999, 999), 170)
    rows = [(id_, "\n".join(lines[5 * i : 5 * i + 5])) for i, id_ in enumerate(ids)]
    result_df = dedup_lines(documents(rows).repartition(5), float(threshold))
    assert to_multiset(result_df) == brute_force_line_dedup(rows, Fraction(threshold))


def test_prefix_index_alone_finds_matches_at_threshold_in_either_length_order(
    monkeypatch,
):
    original_neighbour_candidates = line_dedup._neighbour_candidates
    monkeypatch.setattr(
        line_dedup,
        "_neighbour_candidates",
        lambda *args: original_neighbour_candidates(*args).limit(0),
    )
    # Unique tokens are the rarest, so the first shared token is as late in the prefix as possible.
    token_counts = [
        (40, 0, 10),
        (40, 10, 0),
        (40, 5, 5),
        (40, 4, 6),
        (40, 6, 4),
        (4, 0, 1),
        (4, 1, 0),
    ]
    token_counts += [
        (shared_count - 1, first, second)
        for shared_count, first, second in token_counts
    ]
    rows = []
    for pair_id, (shared_count, *unique_counts) in enumerate(token_counts):
        for unique_count in unique_counts:
            tokens = [f"s{pair_id}x{n}" for n in range(shared_count)]
            tokens += [f"o{len(rows)}x{n}" for n in range(unique_count)]
            rows.append((len(rows), " ".join(tokens)))
    actual = to_multiset(dedup_lines(documents(rows)))
    assert actual == brute_force_line_dedup(rows, Fraction("0.8"))
    assert sum(n_removed for *_, n_removed in actual) == 7


def test_large_group_of_similar_lines_avoids_all_pairs_comparison(monkeypatch):
    original_confirmed = line_dedup._confirmed
    candidate_counts = []

    def spy_confirmed(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_confirmed", spy_confirmed)
    rows = [(seed, edited(generate_text(40, 1), 1, seed)) for seed in range(3_000)]
    assert to_multiset(dedup_lines(documents(rows)).select("n_removed")) == {
        (0,): 1,
        (1,): 2_999,
    }
    assert sum(candidate_counts) < 12 * len(rows)


def test_handles_edge_case_rows():
    rows = [*EDGE_CASE_ROWS, (8, f"new\n\n{LONG_TEXT}.\r\nA row without any id\n")]
    result_df = dedup_lines(documents(rows))
    assert to_multiset(result_df.filter("n_removed > 0")) == {
        (8, "new\n\nA row without any id\n", 5, 1): 1,
        (None, "", 1, 1): 1,
    }
    unchanged_rows = Counter(
        row for row in EDGE_CASE_ROWS if row != (None, "a row without any id")
    )
    assert (
        to_multiset(result_df.filter("n_removed = 0").select("doc_id", "text"))
        == unchanged_rows
    )
    assert to_multiset(result_df.filter("text IS NULL").select("n_lines")) == {(0,): 2}


def test_drop_repeated_lines_preserves_columns_and_drops_only_emptied_documents():
    rows = [(1, "a b\nc d"), (2, "b a\n \nC D"), (3, "a b\ne"), (4, None), (5, " ")]
    expected = [(1, "a b\nc d"), (3, "e"), (4, None), (5, " ")]
    result_df = drop_repeated_lines(with_conflicting_columns(documents(rows)))
    assert to_multiset(result_df) == to_multiset(
        with_conflicting_columns(documents(expected))
    )


def test_accepts_empty_input_and_rejects_zero_threshold():
    assert dedup_lines(documents([])).collect() == []
    with pytest.raises(ValueError):
        dedup_lines(documents([]), 0)


@pytest.mark.parametrize("threshold", ["0.8", "0.3"])
def test_finds_matches_across_size_bucket_boundaries(monkeypatch, threshold):
    monkeypatch.setattr(line_dedup, "_FREQUENT_TOKEN_LINES", 1)
    rng, lines = random.Random(threshold), []
    for group_id in range(80):
        boundary = rng.choice([2, 4, 8, 16, 64])
        sizes = [rng.randint(boundary * 2 // 3, boundary * 4 // 3) for _ in range(5)]
        lines += [" ".join(f"f{group_id}x{n}" for n in range(size)) for size in sizes]
    lines += [" "] * 20
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i::3])) for i in range(3)]
    result_df = dedup_lines(documents(rows), float(threshold))
    assert to_multiset(result_df) == brute_force_line_dedup(rows, Fraction(threshold))


def test_lines_are_tokenized_once_for_token_counting_and_ordering(monkeypatch):
    original_summaries = line_dedup._summaries
    calls = []
    levels = []

    def spy_summaries(hashed_df, *args):
        calls.append((hashed_df, hashed_df.storageLevel.useDisk))
        summaries_df = original_summaries(hashed_df, *args)
        levels.extend(
            row.prefix[0] >> line_dedup._TOKEN_BITS for row in summaries_df.collect()
        )
        return summaries_df

    monkeypatch.setattr(line_dedup, "_summaries", spy_summaries)
    assert to_multiset(dedup_lines(documents([(1, "a a a\nA\na  a")]))) == {
        (1, "a a a", 3, 2): 1
    }
    [(hashed_df, was_persisted)] = calls
    assert (
        "line" not in hashed_df.columns
        and was_persisted
        and not hashed_df.storageLevel.useDisk
    )
    assert levels == [2 * line_dedup._LEVELS_PER_DOUBLING] * 3


def test_large_input_is_joined_in_halves_and_texts_are_rebuilt_without_shuffle(
    monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(line_dedup, "_MOST_LINES_IN_ONE_PASS", 10)
    base_texts = [generate_text(20, seed) for seed in range(60)]
    lines = [
        edited(base_text, seed % 4, seed)
        for seed, base_text in enumerate(base_texts * 3)
    ]
    rows = [(i, "\n".join(lines[i::7])) for i in range(7)]
    result_df = dedup_lines(documents(rows))
    assert "Exchange" not in get_executed_plan(result_df)
    assert to_multiset(result_df) == brute_force_line_dedup(rows, Fraction("0.8"))


def test_heavily_edited_lines_match_lightly_edited_neighbours(monkeypatch):
    original_confirmed = line_dedup._confirmed
    candidate_counts = []

    def spy_confirmed(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirmed(candidates_df, *args)

    def generate_line(seed: int) -> str:
        edit_positions = random.Random(seed).sample(range(74), 7 if seed % 2 else 1)
        return " ".join(
            f"o{seed}x{n}" if n in edit_positions else f"s{n}" for n in range(74)
        )

    monkeypatch.setattr(line_dedup, "_confirmed", spy_confirmed)
    rows = [(seed, generate_line(seed)) for seed in range(400)]
    assert to_multiset(dedup_lines(documents(rows)).select("n_removed")) == {
        (0,): 1,
        (1,): 399,
    }
    assert sum(candidate_counts) < 12 * len(rows)


def test_token_frequency_table_is_not_inlined_in_query_plan(monkeypatch):
    original_summaries = line_dedup._summaries
    plans = []

    def spy_summaries(*args):
        plans.append(get_executed_plan(original_summaries(*args)))
        return original_summaries(*args)

    monkeypatch.setattr(line_dedup, "_summaries", spy_summaries)
    text = "\n".join(f"w{i}" for i in range(5_000))
    assert to_multiset(dedup_lines(documents([(1, f"{text}\nW7 w7")]))) == {
        (1, text, 5_001, 1): 1
    }
    assert [len(plan) < 20_000 for plan in plans] == [True]


def test_drop_repeated_lines_splits_each_text_once():
    result_df = drop_repeated_lines(
        documents([(1, "a b\nc d"), (2, "b a"), (3, "e\nd c")])
    )
    assert get_executed_plan(result_df).count("split(") == 1
    assert to_multiset(result_df) == {(1, "a b\nc d"): 1, (3, "e"): 1}
