"""Tests for URL rule matching and classifier accuracy on held-out URLs. All URLs are synthetic."""

import random

import pytest

from tallyweir.llm.urls import UrlModel, UrlRule, fit_url_model, classify_urls
from tests.llm.support import generate_words
from tests.support import assert_rows, get_final_plan, make_df

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "example.com", "/de/"),
]
LABELLED_URL_SCHEMA = "url string, blocked boolean"


@pytest.mark.parametrize(("intercept", "learned"), [(-1.0, "allow"), (1.0, "block")])
def test_applies_longest_matching_rule_and_falls_back_to_model(
    spark, intercept, learned
):
    long_path = "/" + "é" * 50_000
    expected = [
        (
            "https://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("https://example.net?/en/", "example.net", "", None, learned),
        ("https://planet/", "planet", "/", None, learned),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("a://u@É:80/b://c\n#d", "u@É:80", "/b://c\n", None, learned),
        (f"http://h{long_path}", "h", long_path, None, learned),
        ("example.net/en/", "", "", None, learned),
        ("", "", "", None, learned),
        (None, "", "", None, learned),
    ]
    pages_df = make_df(spark, "url string", [row[:1] for row in expected])
    pages_df = pages_df.selectExpr(
        "url", "1 AS host", "2 AS rule", "3 AS verdict", "4 AS features"
    )
    classified_df = classify_urls(pages_df, UrlModel([0.0] * 8, intercept), RULES)
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_model_learns_host_and_path_features(spark):
    rng, rows = random.Random(0), []
    for index in range(900):
        host, path = generate_words(rng, 2)
        host = host + "casino" * (index % 4 == 0)
        path = path + "-pills" * (index % 4 == 1)
        rows.append((f"https://{host}.example.org/{path}/{index}", index % 4 < 2))
    model = fit_url_model(
        make_df(
            spark, LABELLED_URL_SCHEMA, [*rows[:600], (None, False), ("x://y", None)]
        )
    )
    classified_df = classify_urls(
        make_df(spark, LABELLED_URL_SCHEMA, rows[600:]), model
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 297


def test_handles_empty_training_or_inference_data(spark):
    empty_df = make_df(spark, LABELLED_URL_SCHEMA, [])
    model = fit_url_model(empty_df)
    assert classify_urls(empty_df, model, RULES).isEmpty()
    classified_df = classify_urls(
        spark.range(3).selectExpr("concat('http://', id) AS url"), model
    )
    assert {row.verdict for row in classified_df.collect()} == {"allow"}
    assert "Exchange" not in get_final_plan(
        classified_df
    ) and "Python" not in get_final_plan(classified_df)
