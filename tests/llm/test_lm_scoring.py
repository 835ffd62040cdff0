import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tallygate.llm.lattice import Lattice, Vocabulary, load_vocabulary
from tallygate.llm.lm_scoring import SubwordModel, WordCounts
from tallygate.llm.tokens import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import column

TRAINING_ROWS = [
    (0, None),
    (1, "One ONE É"),
    *((seed, generate_text(60, seed)) for seed in range(2, 40)),
]


def enumerate_segmentations(
    suffix: bytes, piece_ids: dict[bytes, int]
) -> Iterator[list[int]]:
    if not suffix:
        yield []
    for size in range(1, len(suffix) + 1):
        if suffix[:size] in piece_ids:
            yield from (
                [piece_ids[suffix[:size]], *tail]
                for tail in enumerate_segmentations(suffix[size:], piece_ids)
            )


def score_segmentations(
    word: bytes, vocabulary: Vocabulary, log_weights: np.ndarray
) -> list[tuple[list, float]]:
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    return [
        (path, math.exp(log_weights[path].sum()))
        for path in enumerate_segmentations(b" " + word, piece_ids)
    ]


def split_tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def counts() -> WordCounts:
    return WordCounts.of(with_conflicting_columns(documents(TRAINING_ROWS)))


@pytest.fixture(scope="module")
def prior() -> SubwordModel:
    return SubwordModel.from_vocabulary(vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(prior, counts) -> SubwordModel:
    return prior.adapted_to(counts)


def test_lattice_marginalizes_over_all_segmentations():
    vocabulary = Vocabulary.of(
        {b" a": -1, b"a": -2, b"ab": -2, b"b": -3, b"bab": -1, b"aa": -4}
    )
    words = ["a", "abab", "aaaaaaa", "bé", "babab"]
    log_weights = vocabulary.log_probabilities
    marginals = []
    expected_counts = np.zeros(len(log_weights))
    for count, word in enumerate(words, start=1):
        segmentations = score_segmentations(word.encode(), vocabulary, log_weights)
        marginals.append(sum(probability for _, probability in segmentations))
        for path, probability in segmentations:
            np.add.at(expected_counts, path, count * probability / marginals[-1])
    lattice = Lattice(pa.array(words), vocabulary)
    assert lattice.log_probabilities(log_weights) == pytest.approx(np.log(marginals))
    assert lattice.expected_uses(log_weights, np.arange(1, 6)) == pytest.approx(
        expected_counts
    )


def test_document_score_sums_word_and_end_token_log_probabilities(model):
    vocabulary = load_vocabulary(model.vocabulary_path)
    end_score = model.log_weights[-1] / math.log(10)
    paths_by_word = [
        score_segmentations(w.encode(), vocabulary, model.log_weights)
        for w in ("the", "É茶😀", "the")
    ]
    expected = sum(
        math.log10(sum(probability for _, probability in paths))
        for paths in paths_by_word
    )
    scored_df = model.score(documents([(1, " The\tÉ茶😀\nthe "), (2, ""), (3, None)]))
    assert column(scored_df, "score") == pytest.approx(
        [expected + end_score, end_score, end_score]
    )
    assert np.exp(model.log_weights).sum() == pytest.approx(1)


def test_adaptation_improves_held_out_score_and_ranks_reversed_text_lower(prior, model):
    df = documents([(1, generate_text(200, 99)), (2, generate_text(200, 99)[::-1])])
    (prior_score, _), (adapted_score, reversed_score) = (
        column(lm.score(df), "score") for lm in (prior, model)
    )
    assert adapted_score > prior_score / 2 and reversed_score < 2 * adapted_score


@pytest.mark.parametrize("max_broadcast", [1, 1_000, 10**6])
def test_baseline_score_is_independent_of_broadcast_limit(counts, max_broadcast):
    training_counts = Counter(
        token for _, text in TRAINING_ROWS for token in split_tokens(text)
    )
    smoothed_total = training_counts.total() + 0.5 * (len(training_counts) + 1)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts = [training_counts[token] for token in split_tokens(text)]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected[
            doc_id,
            "mine",
            len(token_counts),
            sum(map(bool, token_counts)),
            round(score, 3),
        ] += 1
    scored_df = counts.score(
        with_conflicting_columns(documents(EDGE_CASE_ROWS)), max_broadcast=max_broadcast
    )
    result_df = scored_df.selectExpr(
        "doc_id", "key", "n_tokens", "n_known", "round(base_score, 3)"
    )
    assert Counter(result_df.collect()) == expected


def test_edge_case_rows_and_very_long_word_get_finite_scores(model):
    df = with_conflicting_columns(documents([*EDGE_CASE_ROWS, (8, "ab" * 40_000)]))
    scores = column(model.score(df), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        -math.inf < score < 0 for score in scores
    )


def test_empty_corpus_leaves_prior_unchanged(prior):
    counts = WordCounts.of(documents([]))
    assert prior.adapted_to(counts, iterations=1).log_weights == pytest.approx(
        prior.log_weights
    )
    assert counts.score(documents([(1, "a b")])).collect() == [
        (1, 3, 0, pytest.approx(0))
    ]
    assert counts.score(prior.score(documents([]))).collect() == []
