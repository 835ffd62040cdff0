"""URL filter tests. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallygate.llm.jobs import URL_RULES
from tallygate.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlFilter,
    apply_rules,
    extract_lexical_features,
)
from tests.llm.support import WORDS, with_conflicting_columns
from tests.support import to_multiset, make_dataframe

LABELLED_URLS_SCHEMA = "url string, verdict string"


def generate_labelled_urls(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate article URLs and three kinds of spam URL that each differ from them in one way."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, page = rng.sample(WORDS, 2)
        spam_urls = [
            f"https://{rng.getrandbits(64):x}.example/{page}",
            f"https://{site}.example/{page}?a=x&b=y&c=z",
            f"https://{site}.invalid/{page}",
        ]
        article_url = (
            f"https://{site}.example/{page}{rng.choice(['', '/2', '?page=x'])}"
        )
        rows += [(rng.choice(spam_urls), BLOCK), (article_url, ALLOW)]
    return rows


@pytest.fixture(scope="module")
def url_filter() -> UrlFilter:
    rows_with_nulls = [(None, BLOCK), ("https://undecided.example/", None)]
    return UrlFilter.fit(
        make_dataframe(
            LABELLED_URLS_SCHEMA, generate_labelled_urls(600, seed=1) + rows_with_nulls
        ),
        max_examples=800,
    )


def test_longest_matching_rule_takes_precedence():
    expected = [
        ("http://a.example.net/de/1", "a.example.net", "/de/1", "net/", BLOCK),
        (
            "HTTP://A.Example.NET/en/x?y=/z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://net/#a?b", "net", "/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("http://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", ALLOW),
        (
            "x?u=y://example.com/de/z://w",
            "example.com",
            "/de/z://w",
            "example.com/de/",
            BLOCK,
        ),
        ("example.net/de/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = make_dataframe("url string", [row[:1] for row in expected])
    assert apply_rules(pages_df, URL_RULES).collect() == expected


def test_first_rule_takes_precedence_on_tie():
    rules = [Rule(ALLOW, "example"), Rule(BLOCK, "example")]
    assert (
        apply_rules(make_dataframe("url string", [("x://example/",)]), rules)
        .first()
        .verdict
        == ALLOW
    )


def test_lexical_features(spark):
    url_parts = map(F.lit, ["h://a-b.aa/x/y/?p=12&q=1z#&r", "aa-b", "/x/y/"])
    features = spark.range(1).withColumns(extract_lexical_features(*url_parts)).first()
    assert (features.length, features.path_depth, features.host_hyphens) == (28, 2, 1)
    assert (features.parameters, features.numeric_parameters) == (2, 1)
    assert (features.digit_ratio, features.host_entropy) == pytest.approx((3 / 28, 1.5))


def test_classifies_held_out_urls_accurately(url_filter):
    held_out_df = make_dataframe(
        "url string, truth string", generate_labelled_urls(300, seed=2)
    )
    assert url_filter.judge(held_out_df).filter("verdict = truth").count() >= 0.98 * 600


def test_rules_override_model_and_edge_case_rows_are_classified(url_filter):
    urls = ["https://a.invalid/b"] * 2 + [
        None,
        "",
        "://",
        f"https://a.example/{'茶x' * 100_000}",
    ]
    pages_df = with_conflicting_columns(
        make_dataframe("url string", [(url,) for url in urls])
    )
    rows = url_filter.judge(pages_df, [Rule(ALLOW, "a.invalid")]).collect()
    assert [row.url for row in rows] == urls and rows[0] == rows[1]
    assert (rows[0].verdict, rows[0].block_probability > 0.5) == (ALLOW, True)
    assert rows[2].block_probability == rows[3].block_probability
    assert all(row.verdict in (ALLOW, BLOCK) for row in rows)
    assert all(row.features == row.domain == "mine" for row in rows)
    assert url_filter.judge(make_dataframe("url string", [])).collect() == []


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], ALLOW), ([("x://a/", BLOCK)], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_prediction(
    examples, verdict
):
    predictions_df = UrlFilter.fit(
        make_dataframe(LABELLED_URLS_SCHEMA, examples)
    ).judge(make_dataframe("url string", [("x://b/",)]))
    assert to_multiset(predictions_df.select("verdict")) == {(verdict,): 1}
