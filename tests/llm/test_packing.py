import random
from collections import Counter

import pytest

from tallygate.llm.packing import best_two_fit, pack_documents
from tallygate.llm.tokens import Encoding, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    reference_token_ids,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


@pytest.fixture(scope="module")
def encoding() -> Encoding:
    return Encoding(vocabulary_path("word_bpe_49k.json"), end_id=1)


def packed_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    return [
        [lengths[item] for item in items] for items in best_two_fit(lengths, capacity)
    ]


def test_swapping_shortest_item_for_two_items_saves_a_bin():
    assert packed_lengths([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


def test_swap_requires_two_items_with_tighter_fit():
    assert packed_lengths([6, 5, 3], 12) == [[6, 5], [3]]
    assert packed_lengths([6, 5, 3, 3], 12) == [[6, 3, 3], [5]]
    assert packed_lengths([6, 5, 3, 2], 12) == [[6, 5], [3, 2]]


def test_bin_pattern_repeats_until_items_are_exhausted():
    bins = packed_lengths([6] * 4 + [5] + [3] * 5, 12)
    assert bins == [[6, 6], [6, 6], [5, 3, 3], [3, 3, 3]]
    bins = packed_lengths([7] * 4 + [5] + [3] * 5, 13)
    assert bins == [[7, 3, 3], [7, 3, 3], [7, 5], [7, 3]]


@pytest.mark.parametrize("seed", range(20))
def test_every_item_is_packed_once_and_no_bin_overflows(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + seed, 100 - 3 * seed) for _ in range(300)]
    bins = list(best_two_fit(lengths, 100))
    assert sorted(item for items in bins for item in items) == list(range(300))
    assert max(sum(lengths[item] for item in items) for items in bins) <= 100
    assert len(bins) <= 1.2 * sum(lengths) / 100


def test_packed_sequences_preserve_all_input_tokens(encoding):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a " * 255),
        (11, "a " * 256),
        (12, "a " * 511),
        *[(13, "again")] * 300,
    ]
    rows += [
        (doc_id, generate_text(doc_id % 120, doc_id)) for doc_id in range(100, 400)
    ]
    packing = pack_documents(
        with_conflicting_columns(documents(rows)), encoding, 256, pool_pieces=200
    )
    pieces = packing.pieces().collect()
    assert Counter(
        (*piece[:4], *unpack_token_ids(piece.ids)) for piece in pieces
    ) == Counter(
        (
            doc_id,
            start // 256,
            start,
            len(ids[start : start + 256]),
            *ids[start : start + 256],
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows], encoding)
        )
        for start in range(0, len(ids), 256)
    )

    sequences = {row.sequence_id: row for row in packing.sequences().collect()}
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(p.ids) for p in pieces
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert len(sequence.ids) <= 4 * 256
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packing_is_independent_of_partitioning(encoding):
    df = documents(
        [(doc_id, generate_text(doc_id % 30, doc_id)) for doc_id in range(200)]
    )
    single_partition_df, multi_partition_df = (
        pack_documents(df.repartition(n), encoding, 64, 50).pieces() for n in (1, 5)
    )
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)


def test_pieces_from_different_pools_share_sequences(encoding):
    lengths = [5, 4, 4, 3, 2, 2] + [7, 3] * 20
    df = documents(
        [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    )
    multi_pool_df, single_pool_df = (
        pack_documents(df, encoding, 10, pool_size).pieces() for pool_size in (4, 1_000)
    )
    sequence_lengths = multi_pool_df.groupBy("sequence_id").sum("length").collect()
    assert sorted(sequence_lengths) == [(sequence_id, 10) for sequence_id in range(22)]
    assert to_multiset(multi_pool_df) == to_multiset(single_pool_df)


def test_empty_input_returns_no_sequences(encoding):
    assert pack_documents(documents([]), encoding, 64).sequences().collect() == []


def test_pieces_are_assigned_to_sequences_without_shuffling_token_ids(
    encoding, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pieces_df = pack_documents(
        documents([(1, "a a"), (2, "a a a a"), (3, "a")]), encoding, 8
    ).pieces()
    assert "Exchange" not in get_executed_plan(pieces_df)
    assignments_df = pieces_df.select("doc_id", "sequence_id", "offset")
    assert sorted(assignments_df.collect()) == [(1, 0, 5), (2, 0, 0), (3, 1, 0)]
