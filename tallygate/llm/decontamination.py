"""Detect and remove evaluation benchmark contamination in training documents.

A hash index of the benchmark's word n-grams is broadcast and probed with every document n-gram.
Each match is verified word by word to rule out hash collisions. The corpus is never shuffled. A
benchmark too large for one broadcast is split into blocks, with one corpus scan per block.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.columns import text_or_empty, unique_column_name
from tallygate.llm.tasks import Columns, map_texts
from tallygate.llm.words import Words, concat_ranges, translate, window_hashes
from tallygate.storage import checkpoint

WINDOW_WORDS = 10
# Target bytes of benchmark text per broadcast. The index uses about six times as much memory.
BLOCK_BYTES = 16 * 2**20

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZED = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPANS = "array<struct<start: int, stop: int, first_word: int, stop_word: int>>"
_OVERLAP = f"n_words bigint, item_ids array<string>, spans {_SPANS}"
_FILTER_BITS = 22


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``spans`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items are matched on n-grams of
    ``window_words`` words, or in full if shorter, ignoring ASCII case and punctuation. ``n_hit``
    counts the words covered by a matching n-gram. Each span is a maximal run of matched words,
    given as zero-based, end-exclusive character and word offsets.

    Null and empty texts have no words in either input, and long texts are never truncated. Rows
    are processed independently, even with null or duplicate ids, and other columns are ignored.
    ``item_ids`` holds the distinct ids of the matched items as strings. Items with a null id
    still match but are not listed.
    """
    df = documents.select("doc_id", "text")
    df = _with_overlap(df, "overlap", benchmark, window_words, block_bytes)
    n_hit = F.aggregate(
        "overlap.spans",
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x["stop_word"] - x["first_word"],
    )
    return df.select(
        "doc_id",
        "overlap.n_words",
        n_hit.alias("n_hit"),
        "overlap.item_ids",
        "overlap.spans",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``find_benchmark_overlaps`` finds a match, preserving all columns."""
    overlap_col = unique_column_name(documents, "overlap")
    df = _with_overlap(documents, overlap_col, benchmark, window_words, BLOCK_BYTES)
    return df.filter(F.size(F.col(overlap_col)["spans"]) == 0).drop(overlap_col)


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_benchmark_overlaps`` from ``text``, keeping all rows."""
    overlap_col = unique_column_name(documents, "overlap")
    df = _with_overlap(documents, overlap_col, benchmark, window_words, BLOCK_BYTES)
    spans = F.col(overlap_col)["spans"]
    text = F.col("text")
    clean_segments = F.zip_with(
        F.array_prepend(spans["stop"], 0),
        F.array_append(spans["start"], F.length(text)),
        lambda start, stop: F.substring(text, start + 1, stop - start),
    )
    clean_text = F.when(F.size(spans) > 0, F.array_join(clean_segments, "")).otherwise(
        text
    )
    return df.withColumn("text", clean_text).drop(overlap_col)


@dataclass(frozen=True)
class _NgramIndex:
    """Index of benchmark n-grams, with sorted hashes and start offsets for each n-gram width."""

    item_ids: list[str | None]
    items: Words
    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    occupied: np.ndarray

    @classmethod
    def build(cls, benchmark: pa.Table, window_words: int) -> _NgramIndex:
        items = _normalize_and_split(benchmark["text"].combine_chunks())
        word_hashes = items.hashes()
        widths = np.minimum(items.counts, window_words)[items.owners]
        in_bounds = np.arange(len(widths)) + widths <= items.bounds[items.owners + 1]
        ngrams = {}
        hash_filter = np.zeros(2**_FILTER_BITS, bool)
        for width in np.unique(widths).tolist():
            starts = np.flatnonzero(in_bounds & (widths == width))
            hashes = window_hashes(word_hashes, width)[starts]
            order = np.argsort(hashes)
            ngrams[width] = hashes[order], starts[order]
            hash_filter[hashes >> (64 - _FILTER_BITS)] = True
        return cls(benchmark["item_id"].to_pylist(), items, ngrams, hash_filter)

    def scan(self, texts: pa.Array) -> Columns:
        words = _normalize_and_split(texts)
        is_hit = np.zeros(len(words.codes), bool)
        matches_by_row = defaultdict(set)
        word_hashes = words.hashes()
        for width in self.windows:
            starts, items = self._occurrences(
                words, window_hashes(word_hashes, width), width
            )
            is_hit[starts[:, None] + np.arange(width)] = True
            for row, item in set(zip(words.owners[starts].tolist(), items.tolist())):
                matches_by_row[row].add(self.item_ids[item])
        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for row, ids in matches_by_row.items():
            item_ids[row] = sorted(ids - {None})
            spans[row] = _find_hit_spans(
                texts[row].as_py(), is_hit[slice(*words.bounds[row : row + 2])]
            )
        return {"n_words": words.counts, "item_ids": item_ids, "spans": spans}

    def _occurrences(
        self, words: Words, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start offsets and item indices of ``width``-gram matches, verified word by word."""
        index_hashes, index_starts = self.windows[width]
        starts = np.flatnonzero(self.occupied[hashes >> (64 - _FILTER_BITS)])
        starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
        left = index_hashes.searchsorted(hashes[starts])
        counts = index_hashes.searchsorted(hashes[starts], "right") - left
        starts = np.repeat(starts, counts)
        item_starts = index_starts[concat_ranges(left, counts)]
        is_match = np.ones(len(starts), bool)
        for offset in range(width):
            words_equal = pc.equal(
                words.at(starts + offset), self.items.at(item_starts + offset)
            )
            is_match &= words_equal.to_numpy(zero_copy_only=False)
        return starts[is_match], self.items.owners[item_starts[is_match]]


def _normalize_and_split(texts: pa.Array) -> Words:
    return Words.split(translate(texts, _NORMALIZED))


def _find_hit_spans(text: str, is_hit: np.ndarray) -> list[tuple[int, int, int, int]]:
    word_spans = [word.span() for word in _WORD.finditer(text)]
    runs = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [
        (word_spans[start][0], word_spans[stop - 1][1], start, stop)
        for start, stop in runs
    ]


def _with_overlap(
    rows: DataFrame,
    name: str,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    def match_block(block: DataFrame) -> Column:
        sc = rows.sparkSession.sparkContext
        index = sc.broadcast(_NgramIndex.build(block.toArrow(), window_words))
        return map_texts(rows, lambda texts: index.value.scan(texts), _OVERLAP)

    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    rows = rows.withColumn(name, match_block(first_block))
    for block in remaining_blocks:
        temp_col = unique_column_name(rows, "more")
        rows = checkpoint(rows).withColumn(temp_col, match_block(block))
        rows = rows.withColumn(
            name, _merge_overlaps(F.col(name), F.col(temp_col))
        ).drop(temp_col)
    return rows


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks of about ``block_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _merge_overlaps(left: Column, right: Column) -> Column:
    """Combine a document's results from two blocks, merging overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        for field in ("stop", "stop_word"):
            last_span = last_span.withField(
                field, F.greatest(last_span[field], span[field])
            )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), last_span)
        should_merge = (
            span["first_word"] <= F.try_element_at(acc, F.lit(-1))["stop_word"]
        )
        return F.when(should_merge, merged_spans).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(left["spans"], right["spans"]))
    return F.struct(
        left["n_words"].alias("n_words"),
        F.sort_array(F.array_union(left["item_ids"], right["item_ids"])).alias(
            "item_ids"
        ),
        F.aggregate(spans, F.array().cast(_SPANS), merge_span).alias("spans"),
    )
