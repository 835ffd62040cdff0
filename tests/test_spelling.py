"""Tests for fuzzy name matching. All names and misspellings are synthetic test data."""

import random
from itertools import product

import pytest

from tallygate.operators.spelling import with_nearest_name
from tallygate.plans.checks import check_region_spellings
from tests.support import make_dataframe, make_sale, target


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def misspell(name: str, alphabet: str, rng: random.Random) -> str:
    position = rng.randint(0, len(name))
    for _ in range(rng.randint(0, 3)):
        position = rng.choice([position, 0, len(name), rng.randint(0, len(name))])
        insert_count, delete_count = rng.choice([(1, 0), (0, 1), (1, 1)])
        name = (
            name[:position]
            + rng.choice(alphabet) * insert_count
            + name[position + delete_count :]
        )
    return name


@pytest.mark.parametrize(
    "lengths", [(0, 7), (45, 53), (61, 67), (70, 75), (126, 130)], ids=str
)
def test_nearest_name_matches_brute_force_search(lengths):
    rng = random.Random(0)
    alphabet = "abAÉé茶😀 "
    known_names = [
        "".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(12)
    ]
    input_names = {misspell(rng.choice(known_names), alphabet, rng) for _ in range(200)}

    def find_nearest(name: str) -> tuple:
        distance, match = min(
            (edit_distance(name.lower(), candidate.lower()), candidate)
            for candidate in known_names
        )
        return (name, match, distance) if distance <= 2 else (name, None, None)

    dfs = [
        make_dataframe("name string", [(name,) for name in names])
        for names in (input_names, known_names)
    ]
    assert sorted(with_nearest_name(*dfs, "name").collect()) == sorted(
        map(find_nearest, input_names)
    )


def test_pairs_are_matched_independently_of_other_names():
    """Pad each pair with a unique character so it shares no prefix or suffix with other pairs."""
    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("ab", repeat=length)
    ]
    pairs = [
        tuple(chr(ord("一") + i) * 2 + word + chr(ord("一") + i) * 2 for word in pair)
        for i, pair in enumerate(product(words, repeat=2))
    ]
    dfs = [
        make_dataframe("name string", [(name,) for name in names])
        for names in zip(*pairs)
    ]
    actual = with_nearest_name(*dfs, "name").dropna().collect()
    distances = [(*pair, edit_distance(*pair)) for pair in pairs]
    assert sorted(actual) == sorted(match for match in distances if match[2] <= 2)


def test_spelling_check_lists_only_regions_without_targets(spark, write_tables):
    sales_regions = [
        "West",
        " West",
        "WEST",
        "WEST",
        "Wset",
        "Eest\t",
        "Nowhere",
        "  ",
        None,
    ]
    target_regions = ["West ", "East", "Best", None]
    data_dir = write_tables(
        {
            "sales_ops": [make_sale(region=region) for region in sales_regions],
            "kpi_targets": [target(region=region) for region in target_regions],
        }
    )
    assert sorted(check_region_spellings(spark, data_dir).collect()) == [
        ("", 1, 100, None, None),
        ("Eest\t", 1, 100, "Best", 2),
        ("Nowhere", 1, 100, None, None),
        ("WEST", 1, 100, "West", 0),
        ("Wset", 1, 100, "West", 2),
    ]
