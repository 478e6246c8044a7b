"""Tests for URL rules on hand-written cases and URL templates on a synthetic crawl."""

from palimpsest.llm.queries import URL_RULES
from palimpsest.llm.urls import filter_urls
from tests.llm.corpora import sorted_rows, with_conflicting_columns

SCHEMA = "page_id long, url string, bad boolean"


def make_slug(number):
    return "".join("ghijklmnop"[int(digit)] for digit in str(number))


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/x" * 50_000
    expected = [
        (None, "", "", None, "allow"),
        ("example.com/en/1", "", "", None, "allow"),
        ("http://Example.COM", "example.com", "", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "http://m.example.com/en/a?b#c",
            "m.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/#x",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://É.net/fr/\nhttp://b.com/",
            "É.net",
            "/fr/\nhttp://b.com/",
            "net/fr/",
            "block",
        ),
        ("://net/es/", "net", "/es/", "net/es/", "block"),
        ("://net/es/", "net", "/es/", "net/es/", "block"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, url, None) for url, *_ in expected], SCHEMA)
    )
    result_df = filter_urls(pages_df, URL_RULES, depth=1).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_templates_aggregate_labels_and_apply_to_unlabelled_pages(spark):
    pages = []
    for i in range(40):
        labels = (
            {"news": False, "blog": False, "ads": True, "promo": True} if i < 20 else {}
        )
        pages += [
            (f"http://a.org/{segment}/{make_slug(i)}", labels.get(segment))
            for segment in ("news", "blog", "ads", "promo")
        ]
        pages += [
            (f"http://b.org/ads/{i}.html", False),
            (f"http://c.com/ads/{i}", True),
        ]
    pages += [
        ("http://b.org/lone/page/here", True),
        ("http://b.org/ads/0a1b2c3d-1111-2222-3333-444455556666", None),
    ]
    pages_df = spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)], SCHEMA
    )
    counts_df = (
        filter_urls(pages_df, URL_RULES).groupBy("host", "template", "verdict").count()
    )
    assert sorted_rows(counts_df) == [
        ("a.org", "/(ads..promo)/*", "block", 80),
        ("a.org", "/(blog..news)/*", "allow", 80),
        ("b.org", "/*/*/*", "allow", 1),
        ("b.org", "/ads/*", "allow", 1),
        ("b.org", "/ads/{n}.html", "allow", 40),
        ("c.com", "/ads/{n}", "allow", 40),
    ]


def test_handles_empty_input(spark):
    assert filter_urls(spark.createDataFrame([], SCHEMA)).collect() == []
