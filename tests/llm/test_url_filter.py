"""Test URL rules and learned path templates. All URLs and labels are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from tests.llm.corpus import create_test_df, generate_text
from tests.support import assert_same_rows
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import TemplateTreeConfig, classify_urls, looks_like_spam

PAGES_SCHEMA = "page_id long, url string, bad boolean"
URL_RULE_CASES = [
    (
        "http://WWW.Example.com/en/a?x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
    ("?u=x://net/es/\n://b", "net", "/es/\n://b", "net/es/", "block"),
    ("http://É.net/fr", "É.net", "/fr", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://deep.org" + "/ab-" * 50_000, "deep.org", "/ab-" * 50_000, None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark: SparkSession) -> None:
    pages = create_test_df(
        spark, PAGES_SCHEMA, [(None, url, None) for url, *_ in URL_RULE_CASES * 2]
    )
    actual = classify_urls(
        pages, col("bad"), URL_RULES, TemplateTreeConfig(depth=2)
    ).collect()
    assert_same_rows(
        [row[1:5] for row in actual], [row[1:] for row in URL_RULE_CASES * 2]
    )


@pytest.fixture(scope="module")
def judged(spark: SparkSession) -> dict[str, Row]:
    slugs = [generate_text(n, 3).replace(" ", "-") for n in range(60)]
    labeled = [(f"shop.test/item/{n}.html", n % 20 == 0) for n in range(300)]
    labeled += [
        (f"shop.test/{section}/{slug}", True)
        for section in ("tag", "search")
        for slug in slugs
    ]
    for tab in ("ads", "posts"):
        labeled += [(f"forum.test/u/{slug}/{tab}", tab == "ads") for slug in slugs]
    labeled += [
        ("blog.test/tag/a", False),
        ("lone.test/x", True),
        ("allowed.com/a", True),
    ] * 2
    labeled += [("allowed.com/a", True)] * 40
    unlabeled = [
        "shop.test/tag/new",
        "shop.test/item/9999.html",
        "forum.test/u/new/ads",
    ]
    unlabeled += ["forum.test/u/new/posts", "files.test/0123456789abcdef0123"]
    rows = labeled + [(url, None) for url in unlabeled]
    pages = create_test_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{url}", bad) for n, (url, bad) in enumerate(rows)],
    )
    verdicts = classify_urls(pages, col("bad"), URL_RULES)
    return {row.host + row.path: row for row in verdicts.collect()}


@pytest.mark.parametrize(
    ("address", "template", "verdict"),
    [
        ("shop.test/item/9999.html", "/item/{n}.html", "allow"),
        ("shop.test/tag/new", "/{search+1}/*", "block"),
        ("forum.test/u/new/ads", "/u/*/ads", "block"),
        ("forum.test/u/new/posts", "/u/*/posts", "allow"),
        ("files.test/0123456789abcdef0123", "/{id}", "allow"),
        ("blog.test/tag/a", "/tag/a", "allow"),
    ],
)
def test_templates_generalize_per_host(
    judged: dict[str, Row], address: str, template: str, verdict: str
) -> None:
    assert (judged[address].template, judged[address].verdict) == (template, verdict)


def test_low_support_or_allow_rule_prevents_blocking(judged: dict[str, Row]) -> None:
    assert judged["lone.test/x"].verdict == judged["allowed.com/a"].verdict == "allow"
    assert judged["allowed.com/a"].purity > 0.9


def test_weak_labels_are_derived_from_page_content(spark: SparkSession) -> None:
    expected = {
        "<p>Casino!</p>": True,
        "<p>a$$$ b###</p>": True,
        "<p>spills &amp; more</p>": False,
    }
    pages = create_test_df(
        spark, "html string", [(html,) for html in (*expected, None)]
    )
    labeled = pages.select("html", looks_like_spam(col("html")))
    assert dict(labeled.collect()) == expected | {None: None}


def test_empty_input_returns_no_rows(spark: SparkSession) -> None:
    assert (
        classify_urls(create_test_df(spark, PAGES_SCHEMA, []), col("bad")).collect()
        == []
    )
