"""Score documents by their likelihood under language models trained on a corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
``SubwordModel`` marginalises over all segmentations of each word into pieces from an existing
vocabulary, so it can distinguish plausible unseen words from noise. ``WordCounts`` provides the
standard unigram baseline, which gives all unseen words the same probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.llm.columns import text_or_empty
from tallygate.llm.lattice import Lattice, load_vocabulary
from tallygate.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    map_texts,
    iter_batch_slices,
)
from tallygate.llm.words import Words
from tallygate.operators.joins import lookup
from tallygate.storage import materialize

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""
# Limits for the broadcast word counts: number of words, and word length in bytes.
MAX_BROADCAST_WORDS = 2**20
_MAX_BROADCAST_WORD_LENGTH = 24
# A lattice uses several hundred bytes of memory per input byte.
_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class WordCounts:
    """A corpus frequency table (``word``, ``count``) with total and distinct token counts."""

    table: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def of(cls, documents: DataFrame) -> WordCounts:
        """Count tokens in all rows, including duplicates. A null text adds only the end token."""
        texts = documents.select(text_or_empty().alias("text"))
        partial_counts = map_partitions(
            texts, _count_words, "word string, count bigint"
        )
        table = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        return cls(
            table, *table.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
        )

    def score(
        self,
        documents: DataFrame,
        smoothing: float = 0.5,
        max_broadcast: int = MAX_BROADCAST_WORDS,
    ) -> DataFrame:
        """Score every row, replacing ``text`` with ``n_tokens``, ``n_known`` and ``base_score``.

        The score sums ``log10((count + smoothing) / (tokens + smoothing * (distinct + 1)))`` over
        all tokens in the text. Null is treated as empty. Other columns of any type are preserved,
        unless they share a name with one of the three output columns.

        Frequent words are looked up in a broadcast table, so only rare words need a join.
        """
        log_total = math.log10(self.tokens + smoothing * (self.distinct + 1))
        broadcast_counts = documents.sparkSession.sparkContext.broadcast(
            self._frequent(max_broadcast)
        )

        def score_frequent_words(texts: pa.Array) -> Columns:
            words = _split_words(texts)
            lookup_keys = pa.concat_arrays(
                [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
            )
            indices = pc.index_in(lookup_keys, broadcast_counts.value["word"])
            counts = (
                broadcast_counts.value["count"].take(indices).fill_null(0).to_numpy()
            )
            word_log_counts = np.where(counts > 0, np.log10(counts + smoothing), 0)
            return {
                "n_tokens": words.counts + 1,
                "n_known": words.total(counts > 0).astype(np.int64) + (counts[-1] > 0),
                "log_counts": words.total(word_log_counts)
                + math.log10(counts[-1] + smoothing),
                "rare": words.listed(counts == 0),
            }

        schema = (
            "n_tokens bigint, n_known bigint, log_counts double, rare array<string>"
        )
        rows = documents.select(
            F.monotonically_increasing_id().alias("key"),
            F.struct("*")
            .withField("n_tokens", F.lit(0))
            .dropFields("text")
            .alias("row"),
            map_texts(documents, score_frequent_words, schema).alias("frequent"),
        )
        rows = materialize(rows)
        rare_words = rows.select("key", F.explode("frequent.rare").alias("word"))
        rare_words = (
            lookup(rare_words, self.table, ["word"])
            .groupBy("key")
            .agg(
                F.count("count").alias("n_known"),
                F.sum(F.log10(F.zeroifnull("count") + smoothing)).alias("log_counts"),
            )
        )
        log_counts = F.col("frequent.log_counts") + F.zeroifnull("log_counts")
        scored_row = (
            F.col("row")
            .withField("n_tokens", F.col("frequent.n_tokens"))
            .withField("n_known", F.col("frequent.n_known") + F.zeroifnull("n_known"))
            .withField(
                "base_score", log_counts - F.col("frequent.n_tokens") * log_total
            )
        )
        return (
            rows.join(rare_words, "key", "left")
            .select(scored_row.alias("row"))
            .select("row.*")
        )

    def _frequent(self, limit: int) -> pa.Table:
        """Collect counts for the end token and short words with relative frequency above 1/limit."""
        is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        is_frequent = F.col("count") > self.tokens // limit
        return self.table.filter(
            is_frequent & is_short | (F.col("word") == END_TOKEN)
        ).toArrow()


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model holding natural log probabilities for each piece, then for the end token.

    ``vocabulary_path`` must point to a SentencePiece model available on every executor.
    """

    vocabulary_path: str
    log_weights: np.ndarray

    @classmethod
    def from_vocabulary(
        cls, vocabulary_path: str, end_probability: float = 1e-3
    ) -> SubwordModel:
        """Build a model from the scores stored in the vocabulary."""
        piece_log_probs = load_vocabulary(
            vocabulary_path
        ).log_probabilities + math.log1p(-end_probability)
        return cls(
            vocabulary_path, np.append(piece_log_probs, math.log(end_probability))
        )

    def adapted_to(
        self, counts: WordCounts, iterations: int = 3, prior_pieces: float = 1000.0
    ) -> SubwordModel:
        """Re-estimate the weights on all words of a corpus using expectation-maximisation.

        The vocabulary is fixed. The current weights act as a prior worth ``prior_pieces``
        pseudo-counts, so no piece gets zero probability and an empty corpus changes nothing.
        """
        model = self
        for _ in range(iterations):
            piece_counts = model._expected_uses(counts.table) + prior_pieces * np.exp(
                self.log_weights
            )
            model = SubwordModel(
                self.vocabulary_path, np.log(piece_counts / piece_counts.sum())
            )
        return model

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or overwrite ``output_col`` with the log10 probability of each full ``text``.

        The score depends only on the text, so duplicate rows get the same score and ids may be
        null. A null or empty text gets the probability of the end token.
        """
        scores = map_texts(documents, self._score_texts, "score double")
        return documents.withColumn(output_col, scores["score"])

    def _score_texts(self, texts: pa.Array) -> Columns:
        words = _split_words(texts)
        word_log_probs = np.zeros(len(words.vocabulary))
        for batch_slice, lattice in self._lattices(words.vocabulary):
            word_log_probs[batch_slice] = lattice.log_probabilities(self.log_weights)
        return {
            "score": (words.total(word_log_probs) + self.log_weights[-1]) / math.log(10)
        }

    def _expected_uses(self, word_counts: DataFrame) -> np.ndarray:
        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            piece_counts = np.zeros(len(self.log_weights))
            for batch in batches:
                is_end = pc.equal(batch["word"], END_TOKEN).to_numpy(
                    zero_copy_only=False
                )
                counts = batch["count"].to_numpy()
                piece_counts[-1] += counts[is_end].sum()
                for batch_slice, lattice in self._lattices(batch["word"]):
                    piece_counts += lattice.expected_uses(
                        self.log_weights, (counts * ~is_end)[batch_slice]
                    )
            yield {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }

        partial_counts = map_partitions(
            word_counts, compute_expected_counts, "piece bigint, uses double"
        )
        totals = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_ids, piece_counts = (column.to_numpy() for column in totals.columns)
        return np.bincount(piece_ids, piece_counts, len(self.log_weights))

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        vocabulary = load_vocabulary(self.vocabulary_path)
        return (
            (s, Lattice(words[s], vocabulary))
            for s in iter_batch_slices(words, _LATTICE_BYTES)
        )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield {"word": [END_TOKEN], "count": [len(batch)]}
        for batch_slice in iter_batch_slices(batch["text"], 4 * SLICE_BYTES):
            words = _split_words(batch["text"][batch_slice])
            yield {"word": words.vocabulary, "count": np.bincount(words.codes)}
