"""Tests for URL rules and the fallback classifier. All sites are synthetic."""

import pytest

from tallyward.llm.url_filter import ALLOW, BLOCK, UrlRule, drop_blocked, classify_urls
from tests.comparing import values
from tests.llm.texts import prose


def make_pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.selectExpr(
        "*", "0 AS host", "0 AS features", "0 AS probability", "0 AS verdict"
    )


def make_url_labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "url string, blocked boolean").selectExpr(
        "*", "'extra' AS label"
    )


def generate_labelled_urls(start: int, stop: int) -> list[tuple[str, bool]]:
    """Return (url, blocked) pairs; a third have a spam keyword in the host and another third in the path."""
    templates = (
        "https://{}.example/news/{}",
        "https://{}-casino.example/news/{}",
        "https://{}.example/buy-pills/{}",
    )
    return [
        (templates[seed % 3].format(prose(seed, 1)[:-1], seed), seed % 3 > 0)
        for seed in range(start, stop)
    ]


def test_extracts_host_and_path_from_arbitrary_text(spark):
    expected_parts = {
        "HTTP://WWW.Ünï.Example:80/A/b.html?x=/y#z": (
            "www.Ünï.example:80",
            "/A/b.html",
        ),
        "a://b?c://d/e": ("b", ""),
        "://#/x": ("", ""),
        "file:///etc\n/x": ("", "/etc\n/x"),
        "example.org/es/": ("", ""),
        "": ("", ""),
        None: ("", ""),
        "x://h/" + "long" * 50_000: ("h", "/" + "long" * 50_000),
    }
    result_df = classify_urls(
        make_pages(spark, expected_parts),
        make_url_labels(spark, generate_labelled_urls(0, 30)),
    )
    assert values(result_df, "page_id", "host", "path") == dict(
        enumerate(expected_parts.values())
    )


def test_longest_matching_rule_takes_precedence_and_overrides_model(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "shop.org", "/es/"),
        UrlRule(ALLOW, "shop.org", "/es/help"),
    ]
    rules += [UrlRule(ALLOW, "tie.org"), UrlRule(BLOCK, "tie.org")]
    expected_verdicts = {
        "http://a.b.SHOP.org/es/1": ("shop.org/es/", BLOCK),
        "http://shop.org/es/helpdesk": ("shop.org/es/help", ALLOW),
        "http://workshop.org/es/1": ("org/", ALLOW),
        "http://shop.org/ES/1": ("org/", ALLOW),
        "http://tie.org/": ("tie.org/", BLOCK),
        "http://shop.org": (None, BLOCK),
        "http://cyborg/": (None, BLOCK),
    }
    result_df = classify_urls(
        make_pages(spark, expected_verdicts),
        make_url_labels(spark, [("http://any.example/", True)]),
        rules,
    )
    assert values(result_df, "page_id", "rule", "verdict") == dict(
        enumerate(expected_verdicts.values())
    )


def test_model_classifies_unseen_sites(spark):
    urls, blocked = zip(*generate_labelled_urls(300, 450))
    labels_df = make_url_labels(
        spark,
        [
            *generate_labelled_urls(0, 150),
            *generate_labelled_urls(0, 5),
            (None, True),
            ("http://unsure.example/", None),
        ],
    )
    verdicts = values(
        classify_urls(make_pages(spark, urls), labels_df), "page_id", "verdict"
    )
    assert sum(
        (verdicts[page_id] == BLOCK) == expected
        for page_id, expected in enumerate(blocked)
    ) >= 0.97 * len(urls)


def test_drops_only_blocked_rows(spark):
    allowed_urls = [
        "https://mole.example/news/1",
        "https://mole.example/news/1",
        "https://mole-casino.org/news/1",
    ]
    df = make_pages(
        spark,
        [
            *allowed_urls,
            "https://mole-casino.example/news/1",
            "https://mole.net/news/1",
        ],
    )
    filtered_df = drop_blocked(
        df,
        make_url_labels(spark, generate_labelled_urls(0, 150)),
        [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "net")],
    )
    assert filtered_df.dtypes == df.dtypes
    assert sorted(filtered_df.collect()) == sorted(df.collect())[: len(allowed_urls)]


def test_preserves_duplicate_and_null_ids_and_allows_all_without_training_data(spark):
    df = spark.createDataFrame(
        [(1, "a://b"), (1, "a://b"), (None, None)], "page_id long, url string"
    )
    assert [
        row.verdict for row in classify_urls(df, make_url_labels(spark)).collect()
    ] == [ALLOW] * 3
    assert drop_blocked(df, make_url_labels(spark)).collect() == df.collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            make_pages(spark, []), make_url_labels(spark, generate_labelled_urls(0, 6))
        ).collect()
        == []
    )


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "org")
