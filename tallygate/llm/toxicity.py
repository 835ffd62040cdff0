"""Score documents for toxicity using gradient-boosted trees on a few dense features.

Features include lexicon densities, the proximity of lexicon words to second-person pronouns, and
the rates of all-caps words, emphatic punctuation and obfuscated words. The lexicon is also learned
from the labels, so it adapts to the languages in the corpus. Scores are calibrated to probabilities
by isotonic regression on examples held out from both lexicon and tree training.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.llm.boosting import BoostedClassifier, BoostingParams, sample_by_hash
from tallygate.llm.columns import text_or_empty, unique_column_name
from tallygate.llm.tasks import Columns, map_texts
from tallygate.llm.words import Words, translate
from tallygate.storage import Workspace

MAX_EXAMPLES = 20_000
MAX_TERMS = 20_000

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    """you your yours yourself you're u ur du dich dir dein deine euch
    tu toi ton ta tes vous votre tú usted ustedes vosotros tus""".split()
)
# Maps leetspeak digits and symbols to the letters they resemble.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#%]+\pL|\pL[._-]\pL[._-]\pL"
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
_PROXIMITY_WINDOW_WORDS = 4

# A term is a word, or a stem of one of these lengths followed by a hyphen.
_STEM_LENGTHS = (4, 5, 6)
_MAX_TERM_LENGTH = 40
_MIN_PRECISION = 0.7
_MIN_EVIDENCE = 5.0
_VOTES_PER_EXAMPLE = 3
# Support is votes times evidence: a weak term needs two votes, a strong term only one.
_MIN_SUPPORT = 2 * _MIN_EVIDENCE
_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon mapping terms to evidence scores, and a classifier trained on its features."""

    lexicon: Mapping[str, float]
    classifier: BoostedClassifier

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> ToxicityModel:
        """Train on the texts of at most ``max_examples`` labelled ids, sampled by hash.

        ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are
        ignored. Examples are deduplicated by text and count as toxic if any of their labels is 1.
        If there are no toxic examples, every text scores 0.
        """
        with Workspace(documents.sparkSession, "toxicity") as workspace:
            examples = workspace.store(
                _build_training_examples(documents, labels, max_examples)
            )
            lexicon = _learn_lexicon(examples.filter("NOT calibrates"), workspace)
            features = _features(examples, lexicon).alias("features")
            features_df = workspace.store(
                examples.select("label", "calibrates", features)
            )
            classifier = BoostedClassifier.fit(
                features_df.filter("NOT calibrates"), boosting_params
            )
            return cls(lexicon, classifier.calibrated(features_df.filter("calibrates")))

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that ``text`` is toxic.

        The score depends only on the full text, so duplicate rows get the same score and ids may
        be null. Null text is treated as empty.
        """
        features_col = unique_column_name(documents, f"{output_col}_features")
        df = documents.withColumn(features_col, _features(documents, self.lexicon))
        return self.classifier.with_probability(
            df, F.col(features_col), output_col
        ).drop(features_col)

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all input columns."""
        score_col = unique_column_name(documents, "score")
        return (
            self.score(documents, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def extract_dense_features(
    texts: pa.Array, lexicon: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Compute the classifier features for each text. Densities and rates are per word."""
    words = Words.split(texts)
    raw_words = words.vocabulary
    normalized = _normalize_words(raw_words)
    evidence = _lookup_evidence(normalized, lexicon)
    is_pronoun = _to_numpy_mask(
        pc.is_in(normalized, _normalize_words(pa.array(SECOND_PERSON_PRONOUNS)))
    )

    hits = np.flatnonzero(evidence[words.codes])
    doc_idx = words.owners[hits]
    max_evidence = np.zeros(len(texts))
    np.maximum.at(max_evidence, doc_idx, evidence[words.codes[hits]])
    windows = hits[:, None] + np.arange(
        -_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1
    )
    windows = np.clip(
        windows, words.bounds[doc_idx, None], words.bounds[doc_idx + 1, None] - 1
    )
    is_near_pronoun = is_pronoun[words.codes[windows]].any(axis=1)

    def mean_per_word(vocab_values: np.ndarray) -> np.ndarray:
        return words.total(vocab_values) / np.maximum(words.counts, 1)

    is_all_caps = _to_numpy_mask(pc.utf8_is_upper(raw_words)) & (
        pc.utf8_length(normalized).to_numpy() > 1
    )
    punctuation_counts = sum(
        pc.count_substring(raw_words, char).to_numpy() for char in "!?"
    )
    return {
        "log_words": np.log1p(words.counts),
        "lexicon_hits": np.bincount(doc_idx, minlength=len(texts)),
        "lexicon_density": mean_per_word(evidence > 0),
        "strongest_evidence": max_evidence,
        "second_person_density": mean_per_word(is_pronoun),
        "hits_near_second_person": np.bincount(doc_idx, is_near_pronoun, len(texts)),
        "capitals_rate": mean_per_word(is_all_caps),
        "punctuation_rate": mean_per_word(punctuation_counts),
        "obfuscation_rate": mean_per_word(
            _to_numpy_mask(pc.match_substring_regex(raw_words, _OBFUSCATION_PATTERN))
        ),
    }


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Trim surrounding punctuation, lowercase, decode leetspeak and remove inner separators."""
    normalized = translate(
        pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION)), _LEETSPEAK_TABLE
    )
    for separator in "._-":
        normalized = pc.replace_substring(normalized, separator, "")
    return normalized


def _lookup_evidence(words: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return the highest evidence among the terms matching each normalised word, or 0 if none."""

    def look_up(keys: pa.Array, terms: Mapping[str, float]) -> np.ndarray:
        indices = pc.index_in(keys, pa.array(list(terms), keys.type)).fill_null(
            len(terms)
        )
        return np.array([*terms.values(), 0.0])[indices.to_numpy()]

    stems = {
        term[:-1]: weight for term, weight in lexicon.items() if term.endswith("-")
    }
    stem_evidence = [
        look_up(pc.utf8_slice_codeunits(words, 0, n), stems) for n in _STEM_LENGTHS
    ]
    return np.maximum.reduce([look_up(words, lexicon), *stem_evidence])


def _features(df: DataFrame, lexicon: Mapping[str, float]) -> Column:
    return map_texts(
        df, partial(_build_feature_rows, lexicon=lexicon), "values array<double>"
    )["values"]


def _build_feature_rows(texts: pa.Array, lexicon: Mapping[str, float]) -> Columns:
    return {
        "values": list(
            np.column_stack(list(extract_dense_features(texts, lexicon).values()))
        )
    }


def _distinct_normalized_words(texts: pa.Array) -> Columns:
    words = Words.split(texts)
    normalized = _normalize_words(words.vocabulary).dictionary_encode()
    stride = len(normalized.dictionary) + 1
    pairs = np.sort(words.owners * stride + normalized.indices.to_numpy()[words.codes])
    doc_idx, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], stride)
    bounds = doc_idx.searchsorted(np.arange(len(texts) + 1))
    return {
        "words": pa.LargeListArray.from_arrays(
            bounds, normalized.dictionary.take(codes)
        )
    }


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).dropna()
    sampled_labels = sample_by_hash(valid_labels, "doc_id", max_examples)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = texts.groupBy(text_or_empty().alias("text")).agg(
        F.max("label").alias("label")
    )
    return examples.withColumn(
        "calibrates", F.pmod(F.xxhash64("text"), _CALIBRATION_MODULUS) == 0
    )


def _learn_lexicon(examples: DataFrame, workspace: Workspace) -> dict[str, float]:
    """Select the terms most predictive of toxicity and return their evidence scores.

    A term's evidence is the log-likelihood ratio of its toxic rate against the base rate. Each
    toxic example votes only for its top-scoring terms, which excludes rare benign words that
    merely co-occur with a toxic term.
    """
    base_rate = examples.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    word_list = map_texts(examples, _distinct_normalized_words, "words array<string>")[
        "words"
    ]
    words = examples.select(
        F.xxhash64("text").alias("example"), "label", word_list.alias("words")
    )
    words = workspace.store(words).select(
        "example", "label", F.explode("words").alias("word")
    )
    stems = (
        f"IF(length(word) >= {n}, left(word, {n}) || '-', NULL)" for n in _STEM_LENGTHS
    )
    terms = words.withColumn("term", F.explode(F.array("word", *map(F.expr, stems))))
    terms = terms.filter(F.length("term").between(1, _MAX_TERM_LENGTH))

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * (F.log(count / F.count("*")) - math.log(expected_rate)), F.lit(0)
        )

    n_toxic = F.sum("label")
    n_clean = F.sum(1 - F.col("label"))
    evidence = log_likelihood_ratio(n_toxic, base_rate) + log_likelihood_ratio(
        n_clean, 1 - base_rate
    )
    candidates = (
        terms.groupBy("term")
        .agg(evidence.alias("evidence"), F.avg("label").alias("precision"))
        .filter(
            (F.col("precision") >= _MIN_PRECISION) & (F.col("precision") > base_rate)
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .limit(MAX_TERMS)
    )
    # Break evidence ties with the most specific term (word, then longest stem) to limit false hits.
    sort_key = F.struct(
        "evidence", ~F.col("term").endswith("-"), F.length("term"), "term"
    )
    best_terms = (
        terms.filter("label = 1")
        .join(F.broadcast(candidates), "term")
        .groupBy("example", "word")
        .agg(F.max(sort_key).alias("best"))
        .select("example", "best.term", "best.evidence")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("example").orderBy(F.desc("evidence"), "term")
    )
    votes = best_terms.withColumn("place", rank).filter(
        F.col("place") <= _VOTES_PER_EXAMPLE
    )
    support = F.col("count") * F.col("evidence")
    selected_terms = (
        votes.groupBy("term", "evidence").count().filter(support >= _MIN_SUPPORT)
    )
    return dict(sorted(selected_terms.select("term", "evidence").collect()))
