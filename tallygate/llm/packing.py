"""Pack tokenised documents into fixed-capacity training sequences.

Applies best-two-fit bin packing (Friesen and Langston, 1991) globally. The algorithm needs only a
histogram of piece lengths, and identical layouts are planned together, so the plan size depends on
the capacity rather than the corpus size. Pieces are then sorted by length and assigned to
sequences by rank.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm.bulky_rows import BucketedRowStore
from tallygate.llm.columns import text_or_empty
from tallygate.llm.tasks import Columns, map_partitions, iter_batch_slices
from tallygate.llm.tokens import Encoding
from tallygate.llm.words import concat_ranges, sizes_to_offsets
from tallygate.storage import materialize

POOL_PIECES = 32_768
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "piece_key bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their placements. ``ids`` are little-endian 32-bit integers."""

    _placed: DataFrame

    def pieces(self) -> DataFrame:
        """Return one row per piece with its document, token ids, checksum, sequence and offset."""
        metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
        return self._placed.select(*metadata_cols, "sequence_id", "offset", "ids")

    def sequences(self) -> DataFrame:
        """Return one row per sequence with ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        )
        grouped = (
            self.pieces().groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
        )
        ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
        return grouped.select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            ids.alias("ids"),
        )


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int,
    pool_pieces: int = POOL_PIECES,
) -> PackingResult:
    """Tokenise documents and pack all tokens into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Null or
    empty text encodes to just the end token. Each row is packed, including rows with null or
    duplicate ids, and extra columns are ignored. Length ties are broken by id, so the result is
    independent of the input partitioning and of ``pool_pieces``, the approximate number of pieces
    sorted per task. Empty input produces no sequences.
    """

    def split_into_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["text"])
        ):
            ids, bounds = encoding.encode(rows["text"])
            counts = -(-np.diff(bounds) // capacity)
            doc_idx = np.repeat(np.arange(len(rows)), counts)
            piece_idx = concat_ranges(0, counts)
            starts = bounds[doc_idx] + piece_idx * capacity
            stops = np.minimum(starts + capacity, bounds[doc_idx + 1])
            yield {
                "doc_id": rows["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": stops - starts,
                "ids": [
                    ids[start:stop].tobytes() for start, stop in zip(starts, stops)
                ],
            }

    df = documents.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    pieces = map_partitions(df, split_into_pieces, _PIECES_SCHEMA).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    store = BucketedRowStore(pieces, "piece_key")
    return PackingResult(
        store.with_results(_assign_placements(store.rows, capacity, pool_pieces))
    )


def _assign_placements(pieces: DataFrame, capacity: int, pool_pieces: int) -> DataFrame:
    """Assign a sequence id and an offset to each piece."""
    counts = dict(pieces.groupBy("length").count().collect())
    first_ranks, first_sequences, first_offsets, widths = _build_packing_plan(
        counts, capacity
    ).T

    # piece_key is the final tie-breaker, so duplicate rows can be spread across partitions.
    order = ["length", "doc_id", "piece", "ids_crc32", "piece_key"]
    n_partitions = max(math.ceil(sum(counts.values()) / pool_pieces), 1)
    sorted_df = (
        pieces.select(order)
        .repartitionByRange(n_partitions, *order)
        .sortWithinPartitions(order)
    )
    id_cols = {
        "pool": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        sorted_df.select("piece_key", "length").withColumns(id_cols)
    )
    # Row ids are consecutive only within a partition; subtract the gaps to get global ranks.
    partition_stats = (
        indexed_df.groupBy("pool").agg(F.min("number"), F.count("*")).collect()
    )
    _, first_row_ids, sizes = (
        np.array(sorted(partition_stats), np.int64).reshape(-1, 3).T
    )
    gaps = first_row_ids - sizes_to_offsets(sizes)[:-1]

    def place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_ids = batch["number"].to_numpy()
            ranks = row_ids - gaps[first_row_ids.searchsorted(row_ids, "right") - 1]
            runs = first_ranks.searchsorted(ranks, "right") - 1
            sequences, slots = np.divmod(ranks - first_ranks[runs], widths[runs])
            yield {
                "piece_key": batch["piece_key"],
                "sequence_id": first_sequences[runs] + sequences,
                "offset": first_offsets[runs] + slots * batch["length"].to_numpy(),
            }

    return map_partitions(indexed_df, place_pieces, _PLACEMENTS_SCHEMA)


def _build_packing_plan(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Build a plan that assigns runs of equal-length pieces to consecutive sequences.

    Each row holds a run's first rank, first sequence, first offset and pieces per sequence. Pieces
    are ranked by ascending length, and rows are sorted by rank.
    """
    lengths = sorted(counts)
    next_rank = dict(
        zip(lengths, sizes_to_offsets([counts[length] for length in lengths]).tolist())
    )
    runs, sequence_id = [], 0
    for layout, repeats in _iter_bin_layouts(counts, capacity):
        offset = 0
        for length, group in groupby(layout):
            width = len(list(group))
            runs.append((next_rank[length], sequence_id, offset, width))
            next_rank[length] += width * repeats
            offset += width * length
        sequence_id += repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``. No length may exceed ``capacity``.

    Each bin is filled greedily with the longest items that fit. If space remains, its shortest
    item is swapped for the best-fitting pair of unpacked items, provided that wastes less space.
    """
    indices_by_length = defaultdict(list)
    for index in reversed(range(len(lengths))):
        indices_by_length[lengths[index]].append(index)
    for layout, repeats in _iter_bin_layouts(Counter(lengths), capacity):
        for _ in range(repeats):
            yield [indices_by_length[length].pop() for length in layout]


def _iter_bin_layouts(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each ``best_two_fit`` bin layout as item lengths and a repeat count.

    Removing items never enables a better choice, so a layout repeats until its items run out.
    """
    remaining = _RemainingItems(counts)
    while remaining:
        layout, gap, evicted = [], capacity, None
        while length := remaining.longest_up_to(gap):
            layout.append(remaining.take(length))
            gap -= length
        pair = (
            remaining.best_pair_up_to(gap + layout[-1])
            if gap and len(layout) > 1
            else ()
        )
        if sum(pair) > layout[-1]:
            evicted = layout.pop()
            layout += [remaining.take(length) for length in pair]
        # The evicted item is unavailable while each repeat selects its pair, so restore it last.
        repeats = 1 + remaining.take_repeatedly(layout)
        if evicted:
            remaining.put(evicted)
        yield layout, repeats


class _RemainingItems:
    """Sorted multiset of the lengths of items not yet assigned to a bin."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self._counts = dict(counts)
        self._lengths = sorted(counts)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def put(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += 1

    def take(self, length: int, count: int = 1) -> int:
        self._counts[length] -= count
        if count and not self._counts[length]:
            del self._lengths[bisect_left(self._lengths, length)]
        return length

    def take_repeatedly(self, layout: list[int]) -> int:
        """Remove as many complete copies of ``layout`` as possible and return the count."""
        needed = Counter(layout)
        repeats = min(self._counts[length] // count for length, count in needed.items())
        for length, count in needed.items():
            self.take(length, count * repeats)
        return repeats

    def longest_up_to(self, limit: int) -> int | None:
        n_fitting = bisect_right(self._lengths, limit)
        return self._lengths[n_fitting - 1] if n_fitting else None

    def best_pair_up_to(self, limit: int) -> tuple[int, ...]:
        """Return the two item lengths with the largest sum up to ``limit``, or ``()`` if none."""
        best = ()
        low = 0
        high = bisect_right(self._lengths, limit) - 1
        while low <= high and sum(best) < limit:
            shorter = self._lengths[low]
            high = bisect_right(self._lengths, limit - shorter, low, high + 1) - 1
            if high > low or (high == low and self._counts[shorter] > 1):
                best = max(best, (self._lengths[high], shorter), key=sum)
            low += 1
        return best
