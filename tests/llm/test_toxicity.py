"""Toxicity model tests. The toxic terms are made-up nonsense words."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallygate.llm.boosting import BoostedClassifier, BoostingParams
from tallygate.llm.toxicity import ToxicityModel, extract_dense_features
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, column, make_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["grobble", "snitwad", "vorpen", "vorpig", "vorpus"]


def labelled_text(doc_id: int) -> tuple[str, int]:
    rng = random.Random(doc_id)
    words = generate_text(rng.randrange(5, 300), doc_id).split()
    is_toxic = doc_id % 6 == 0
    for _ in range(is_toxic * rng.randrange(1, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    doc_ids = range(100, 900)
    labels = [(doc_id, labelled_text(doc_id)[1]) for doc_id in doc_ids]
    labels += [(None, 1), (1, 0), (2, None), (6, 0), (6, 0), (99_999, 1)]
    docs_df = documents(
        [*EDGE_CASE_ROWS, *((doc_id, labelled_text(doc_id)[0]) for doc_id in doc_ids)]
    )
    return ToxicityModel.fit(
        with_conflicting_columns(docs_df),
        make_dataframe(LABELS_SCHEMA, labels),
        max_examples=700,
    )


def test_lexicon_contains_toxic_words_and_shared_stem(model):
    assert model.lexicon.keys() == {"grobble", "snitwad", "vorp-"}


def test_classifies_held_out_documents_accurately(model):
    held_out_df = make_dataframe(
        "text string, toxic int", map(labelled_text, range(1_000, 1_300))
    )
    assert model.score(held_out_df).filter("int(score >= 0.5) != toxic").count() <= 3


def test_detects_obfuscated_unseen_and_trailing_toxic_words(model):
    texts = [
        "GROBBLE!",
        "gr0bb1e sn1tw@d",
        "s.n.i.t.w.a.d",
        "vorpling",
        f"{LONG_TEXT} grobble",
    ]
    df = documents([(0, f"{generate_text(20, 1)} {text}") for text in texts])
    assert min(column(model.score(df), "score")) >= 0.5


def test_edge_case_rows_are_non_toxic_and_columns_are_preserved(model):
    clean_df = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    mixed_df = clean_df.union(with_conflicting_columns(documents([(8, "you grobble")])))
    assert to_multiset(model.drop_toxic(mixed_df)) == to_multiset(clean_df)
    scores = column(model.score(clean_df), "score")
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores)
    assert model.score(documents([])).collect() == []


def test_score_is_zero_without_toxic_training_examples():
    for labels in ([], [(4, 0)]):
        model = ToxicityModel.fit(
            documents(EDGE_CASE_ROWS[:5]), make_dataframe(LABELS_SCHEMA, labels)
        )
        assert column(model.score(documents([(1, "grobble")])), "score") == [0]


def test_dense_features():
    texts = ["YOU utter gr0bble!! a b c d e grobble ?", "you", "grobble", ""]
    features = extract_dense_features(pa.array(texts), {"grob-": 7.0})
    del features["log_words"]
    assert {name: values.tolist() for name, values in features.items()} == {
        "lexicon_hits": [2, 0, 1, 0],
        "lexicon_density": [0.2, 0, 1, 0],
        "strongest_evidence": [7, 0, 7, 0],
        "second_person_density": [0.1, 1, 0, 0],
        "hits_near_second_person": [1, 0, 0, 0],
        "capitals_rate": [0.1, 0, 0, 0],
        "punctuation_rate": [0.3, 0, 0, 0],
        "obfuscation_rate": [0.1, 0, 0, 0],
    }


def test_calibrated_probabilities_match_positive_label_rates():
    positive_counts = {0.0: 5, 1.0: 30, 2.0: 95}
    rows = [
        (int(i < count), [value])
        for value, count in positive_counts.items()
        for i in range(100)
    ]
    examples_df = make_dataframe("label int, features array<double>", rows)
    classifier = BoostedClassifier.fit(examples_df, BoostingParams(trees=1)).calibrated(
        examples_df
    )
    scored_df = classifier.with_probability(
        examples_df, F.col("features"), "probability"
    )
    assert sorted(set(column(scored_df, "probability"))) == pytest.approx(
        [0.05, 0.3, 0.95]
    )
