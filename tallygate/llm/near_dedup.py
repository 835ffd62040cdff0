"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

Documents that share an LSH bucket are candidates. Only the connected components are needed, so
buckets are not expanded into all pairs:

1. Exact duplicates are reduced to one representative.
2. Each bucket member is verified against the most central member, the pivot. This connects
   clusters of near duplicates with a number of comparisons linear in the cluster size.
3. If a bucket still spans multiple components, members outside the largest one are compared
   with the rest in blocks. No candidate that could change the result is skipped.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.llm import sketching
from tallygate.llm.columns import (
    hamming_distance,
    prefix_columns,
    text_or_empty,
    unique_column_name,
)
from tallygate.llm.components import connected_components
from tallygate.llm.tasks import Columns, map_partitions, map_texts
from tallygate.llm.words import Words
from tallygate.operators.joins import lookup
from tallygate.storage import Workspace, materialize

_PARITY_WORDS = 8
_SUMMARY = ["doc_id", "n_shingles", "parities", "sketch_bits"]
_SKETCHED = """n_shingles bigint, fingerprint binary, buckets array<bigint>,
    parities array<bigint>, sketch_bits array<bigint>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Each document is ASCII-lowercased and represented as a set of ``shingle_words``-word shingles.
    Two documents match when their Jaccard similarity is at least ``threshold``. The band count is
    chosen so that a pair exactly at the threshold shares no band with at most ``miss_probability``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 6
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and shingles need a word"
            )

    @property
    def sketch_size(self) -> int:
        band_miss_probability = max(
            1 - self.threshold**self.band_width, self.miss_probability
        )
        return self.band_width * math.ceil(
            math.log(self.miss_probability, band_miss_probability)
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def most_differing_sketch_bits(self) -> int:
        """A Chernoff bound on the Hamming distance between a matching pair's 1-bit sketches."""
        mean = self.sketch_size * (1 - self.threshold) / 2
        limit = math.ceil(mean)
        min_exponent = -math.log(self.miss_probability)
        while mean and limit * math.log(limit / mean) - limit + mean < min_exponent:
            limit += 1
        return limit


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and
    ``kept`` for every input row.

    A text shorter than one shingle counts as a single shingle. Null or blank texts have no
    shingles and never match. Rows with a null id never match either; they are kept with a null
    component. Rows that share an id form one document, which can match through any of its texts.
    Long texts are never truncated, and other columns are ignored. Each task compares about
    ``block_size`` members of a bucket with the same number of others.
    """
    sketch = map_texts(
        documents, partial(_sketch_texts, similarity=similarity), _SKETCHED
    )
    sketches = documents.select(F.col("doc_id").cast("bigint"), sketch.alias("sketch"))
    with Workspace(documents.sparkSession, "near-duplicates") as work:
        sketches = work.store(sketches.select("doc_id", "sketch.*"))
        valid_docs = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        canonical_ids = valid_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original")
        )
        valid_docs = lookup(valid_docs, canonical_ids, ["fingerprint"])
        distinct_docs = valid_docs.filter("doc_id = original").dropDuplicates(
            ["fingerprint"]
        )
        distinct_docs = work.store(distinct_docs.select(*_SUMMARY, "buckets"))

        members = work.store(_get_shared_bucket_members(distinct_docs))
        texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
        texts = lookup(
            texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        verify_pairs = partial(
            _verified, texts=work.store(texts.distinct()), similarity=similarity
        )

        pivot_edges = verify_pairs(
            _generate_pivot_pairs(members, similarity), ends="doc_id"
        )
        components = connected_components(pivot_edges.union(_copies(valid_docs)), work)
        unresolved = work.store(
            _get_multi_component_bucket_members(_with_component(members, components))
        )
        merge_edges = verify_pairs(
            _generate_remaining_pairs(unresolved, similarity, block_size),
            ends="component_id",
        )
        merged_components = connected_components(merge_edges, work)

        rows = _with_component(
            sketches.select("doc_id", "n_shingles"), components, merged_components
        )
        return materialize(rows.withColumn("kept", F.expr("doc_id <=> component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each group, preserving all columns.

    Rows with identical id and text are deduplicated. See ``find_near_duplicate_groups`` for other
    edge cases.
    """
    duplicate_id_col = unique_column_name(documents, "duplicate_id")
    duplicates = find_near_duplicate_groups(documents, similarity).filter("NOT kept")
    duplicates = duplicates.select(F.col("doc_id").alias(duplicate_id_col)).distinct()
    # Join first so that dropDuplicates can reuse the join's shuffle, if there is one.
    retained_docs = documents.join(
        duplicates, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    lowercased = pc.ascii_lower(texts)
    shingle_sets = list(
        sketching.hashed_shingle_sets(Words.split(lowercased), similarity.shingle_words)
    )
    sketch_size = similarity.sketch_size
    sketches = np.stack(
        [
            sketching.similarity_sketch(shingles, sketch_size)
            for shingles in shingle_sets
        ]
    )
    parities = np.stack(
        [sketching.parities(shingles, 64 * _PARITY_WORDS) for shingles in shingle_sets]
    )
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            hashlib.sha256(text.as_buffer()).digest() for text in lowercased
        ],
        "buckets": list(sketching.band_keys(sketches, similarity.band_width)),
        "parities": list(sketching.pack_bits(parities)),
        "sketch_bits": list(sketching.pack_bits(sketches & 1)),
    }


def _copies(valid_docs: DataFrame) -> DataFrame:
    return valid_docs.filter("doc_id != original").select("doc_id", "original")


def _with_component(rows: DataFrame, *mappings: DataFrame) -> DataFrame:
    """Add ``component_id`` by applying each component-to-root mapping in order."""
    rows = rows.withColumn("component_id", F.col("doc_id"))
    for mapping in mappings:
        rows = lookup(rows, mapping.toDF("component_id", "root"), ["component_id"])
        rows = rows.withColumn("component_id", F.coalesce("root", "component_id")).drop(
            "root"
        )
    return rows


def _get_shared_bucket_members(distinct_docs: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets with their summary columns and ``centrality``.

    Centrality is the total size of a document's shared buckets. It is highest for the text that
    the others were derived from, which is also the one that most of them match.
    """
    members = distinct_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = lookup(members, shared_buckets, ["bucket"], "inner").join(
        distinct_docs.select(_SUMMARY), "doc_id"
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    return members.withColumn("centrality", centrality).drop("size")


def _generate_pivot_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    summary = F.struct(*(F.col(name).alias(f"other_{name}") for name in _SUMMARY))
    pivot = F.max_by(summary, F.struct("centrality", "doc_id")).alias("pivot")
    pivots = members.groupBy("bucket").agg(pivot).select("bucket", "pivot.*")
    pairs = lookup(members, pivots, ["bucket"], "inner").filter(
        "doc_id != other_doc_id"
    )
    return pairs.filter(_is_candidate_pair(similarity))


def _get_multi_component_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with bucket size statistics."""
    bucket_stats = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component_id"))["component_id"].alias("largest"),
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return lookup(members, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner")


def _generate_remaining_pairs(
    members: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Generate cross-component pairs within each bucket using a block-partitioned join."""

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(count_col) / block_size))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / block_size) - 1)
        )

    minority_members = members.filter("component_id != largest").withColumn(
        "row", assign_block("outsiders")
    )
    minority_members = minority_members.withColumn("column", explode_blocks("size"))
    all_members = members.withColumn("column", assign_block("size"))
    all_members = prefix_columns(
        all_members.withColumn("row", explode_blocks("outsiders")), "other_"
    )
    join_conditions = [
        F.col(key) == F.col(f"other_{key}") for key in ("bucket", "row", "column")
    ]
    is_canonical_order = F.expr(
        "other_component_id = largest OR other_component_id < component_id"
    )
    return minority_members.join(
        all_members,
        [*join_conditions, is_canonical_order, _is_candidate_pair(similarity)],
    )


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Filter pairs by size, parity bitmap and sketch distance before fetching their texts."""

    def bitmap_distance(bitmap_col: str, num_words: int) -> Column:
        return hamming_distance(
            (F.col(bitmap_col)[i], F.col(f"other_{bitmap_col}")[i])
            for i in range(num_words)
        )

    numerator, denominator = similarity.ratio
    size = F.col("n_shingles")
    other_size = F.col("other_n_shingles")
    min_symmetric_diff = F.greatest(
        F.abs(size - other_size), bitmap_distance("parities", _PARITY_WORDS)
    )
    sketch_distance = bitmap_distance(
        "sketch_bits", math.ceil(similarity.sketch_size / 64)
    )
    return (sketch_distance <= similarity.most_differing_sketch_bits) & (
        min_symmetric_diff * (denominator + numerator)
        <= (size + other_size) * (denominator - numerator)
    )


def _verified(
    candidates: DataFrame, ends: str, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges for the candidate pairs whose exact Jaccard similarity meets the threshold.

    ``ends`` names the column used as the vertex id on both sides.
    """
    numerator, denominator = similarity.ratio
    shingle_width = similarity.shingle_words

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Pairs arrive grouped by one side, so a pivot is usually still in the cache.
        get_shingles = lru_cache(4)(
            partial(sketching.exact_shingle_set, width=shingle_width)
        )

        def meets_threshold(text: pa.Scalar, other_text: pa.Scalar) -> bool:
            shingles = get_shingles(text.as_py())
            other_shingles = get_shingles(other_text.as_py())
            overlap = len(shingles & other_shingles)
            return (
                overlap * denominator
                >= (len(shingles) + len(other_shingles) - overlap) * numerator
            )

        for batch in batches:
            is_match = pa.array(
                map(meets_threshold, batch["text"], batch["other_text"]), pa.bool_()
            )
            yield {name: batch[name].filter(is_match) for name in ("one", "other")}

    pairs = candidates.selectExpr(
        "doc_id", "other_doc_id", f"{ends} one", f"other_{ends} other"
    )
    pairs = lookup(pairs.distinct(), texts, ["doc_id"], "inner")
    pairs = lookup(pairs, prefix_columns(texts, "other_"), ["other_doc_id"], "inner")
    return map_partitions(pairs, verify_partition, "one bigint, other bigint")
