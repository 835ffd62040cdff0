"""Allow or block URLs using explicit rules, falling back to a trained model when none matches.

The model is an ensemble of gradient-boosted trees over lexical features. It uses only the URL
string, so no pages need to be fetched and classifying a table requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.boosting import BoostedClassifier, BoostingParams, sample_by_hash
from tallygate.llm.columns import ascii_lower, text_or_empty, unique_column_name
from tallygate.storage import materialize

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 50_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Suffix kind -> (URL component, pattern). Host labels are capped at the DNS length limit.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"([^.]{1,63})\z"),
    "domain": ("host", r"([^.]{1,63}\.[^.]{1,63})\z"),
    "extension": ("path", r"\.(\w{1,8})\z"),
}
# Smooth each suffix's block rate with this many pseudo-examples, half of them blocked.
_PRIOR_EXAMPLES = 20
# Statistics for rarer suffixes would mostly leak the example's own label.
_MIN_SUFFIX_EXAMPLES = 5


@dataclass(frozen=True)
class Rule:
    """Matches a lowercase host and its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & path.startswith(self.path)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without
    ``://``. Ties in rule length go to the first rule; ``rule`` and ``verdict`` are null if none
    matches. Existing columns with these four names are overwritten and all others are preserved.
    """
    df = _with_host_and_path(pages)
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return df.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


@dataclass(frozen=True)
class UrlFilter:
    """A model that predicts which URLs to block. ``suffixes`` has at most three rows per example."""

    classifier: BoostedClassifier
    suffixes: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        boosting: BoostingParams = BoostingParams(),
    ) -> UrlFilter:
        """Train on at most ``max_examples`` distinct pairs of ``url`` and ``verdict``.

        Examples are sampled by hash. Rows without a verdict are ignored, and a filter trained
        on no examples allows everything.
        """
        label = (F.col("verdict") == BLOCK).cast("int").alias("label")
        examples = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
        examples = examples.select(text_or_empty("url").alias("url"), label)
        examples = _with_host_and_path(
            materialize(sample_by_hash(examples, "url", max_examples))
        )
        suffix_stats = materialize(_compute_suffix_stats(examples))
        training_df = _with_features(examples, suffix_stats, "features")
        return cls(BoostedClassifier.fit(training_df, boosting), suffix_stats)

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Run ``apply_rules``, falling back to the model's ``block_probability`` if none matches.

        A probability of 0.5 or more blocks. Every row, including duplicates, is classified
        independently on its full URL; a null URL is treated as empty.
        """
        features_col = unique_column_name(pages, "features")
        df = _with_features(apply_rules(pages, rules), self.suffixes, features_col)
        df = self.classifier.with_probability(
            df, F.col(features_col), "block_probability"
        )
        model_verdict = F.when(F.col("block_probability") >= 0.5, BLOCK).otherwise(
            ALLOW
        )
        return df.withColumn("verdict", F.coalesce("verdict", model_verdict)).drop(
            features_col
        )


def extract_lexical_features(
    url: Column, host: Column, path: Column
) -> dict[str, Column]:
    """Return the model's features for a URL, excluding the suffix statistics."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&;]+"),
        "numeric_parameters": count_matches(query, r"=[0-9]+(?![^&;])"),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def _extract_suffix(kind: str) -> Column:
    source_col, pattern = _SUFFIX_PATTERNS[kind]
    return F.concat(
        F.lit(f"{kind}:"), F.lower(F.regexp_extract(source_col, pattern, 1))
    )


def _compute_suffix_stats(examples: DataFrame) -> DataFrame:
    """Compute the example count and smoothed block rate per suffix, dropping rare suffixes."""
    suffixes = examples.withColumn(
        "suffix", F.explode(F.array(*map(_extract_suffix, _SUFFIX_PATTERNS)))
    )
    block_rate = (F.sum("label") + _PRIOR_EXAMPLES / 2) / (
        F.count("*") + _PRIOR_EXAMPLES
    )
    suffix_stats = suffixes.groupBy("suffix").agg(
        F.count("*").alias("examples"), block_rate.alias("block_rate")
    )
    return suffix_stats.filter(F.col("examples") >= _MIN_SUFFIX_EXAMPLES)


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, output_col: str
) -> DataFrame:
    features = list(
        extract_lexical_features(
            text_or_empty("url"), F.col("host"), F.col("path")
        ).values()
    )
    temp_cols = {kind: unique_column_name(df, kind) for kind in _SUFFIX_PATTERNS}
    for kind, column in temp_cols.items():
        lookup_df = F.broadcast(suffix_stats.select(F.struct("*").alias(column)))
        df = df.join(
            lookup_df, _extract_suffix(kind) == F.col(column)["suffix"], "left"
        )
        features.append(F.coalesce(F.col(column)["examples"], F.lit(0)))
        features.append(F.coalesce(F.col(column)["block_rate"], F.lit(0.5)))
    feature_array = F.array(*(feature.cast("double") for feature in features))
    return df.withColumn(output_col, feature_array).drop(*temp_cols.values())
