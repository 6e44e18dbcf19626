from tendermill.llm.bloom import BlockedBloomFilter
from tendermill.llm.url_filter import Rule, classify_urls
from tendermill.llm.urls import canonical_url, url_key
from tests.llm.corpora import (
    PAGE_SCHEMA,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import evaluate, get_physical_plan, collect_rows

RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/fr/"),
)


def _make_pages_df(spark, urls: list[str | None]):
    return table(spark, PAGE_SCHEMA, list(enumerate(urls)))


def test_equivalent_urls_have_same_canonical_url(spark):
    # The credentials are dummy test values.
    equivalent_urls = [
        "https://example.org/A?a=1&b=2",
        "HTTP://name:word@WWW.Example.ORG.:80/A/?b=2&utm_source=feed&&a=1#top",
        "ftp://example.org:443/A//?fbclid=3&a=1&b=2",
    ]
    assert set(evaluate(spark, canonical_url, equivalent_urls)) == {
        "example.org/A?a=1&b=2"
    }
    other_urls = [
        "http://example.org:8080/a?utm_source=x",
        "http://m.example.org",
        "no scheme",
        None,
    ]
    assert evaluate(spark, canonical_url, other_urls) == [
        "example.org:8080/a",
        "m.example.org",
        "",
        "",
    ]
    assert evaluate(spark, url_key, ["http://www.blog.example.org/a/?x=1"]) == [
        "org,example,blog)/a?x=1"
    ]


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "p" * 100_000
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?/en/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://É.planet/a://b.net/": ("É.planet", "/a://b.net/", None, "allow"),
        "https://www.spam.com/buy/#now": ("www.spam.com", "/buy/", None, "block"),
        "https://spam.org/fr/": ("spam.org", "/fr/", "org/fr/", "allow"),
        f"https://spam.com{long_path}": ("spam.com", long_path, None, "block"),
        f"https://spam.com{long_path}q": ("spam.com", f"{long_path}q", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "http://spam.com/buy",
        "http://spam.com/buy",
        "http://spam.org/fr",
        f"x://spam.com{long_path}",
        "",
        None,
    ]
    pages_df = table(spark, PAGE_SCHEMA, [(None, url) for url in cases] * 2)
    classified_rows = collect_rows(
        classify_urls(
            with_conflicting_columns(pages_df, "Verdict", "_block"),
            _make_pages_df(spark, blocklist),
            RULES,
        )
    )
    assert len(classified_rows) == 2 * len(cases)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in classified_rows
    } == cases
    assert_conflicting_columns_preserved(classified_rows)


def test_exact_join_removes_false_positives_from_undersized_bloom_filter(spark):
    urls = [f"http://site.com/{i}" for i in range(3_000)]
    classified_rows = collect_rows(
        classify_urls(
            _make_pages_df(spark, urls),
            _make_pages_df(spark, urls[:300]),
            max_filter_bytes=128,
        )
    )
    assert {row["url"] for row in classified_rows if row["verdict"] == "block"} == set(
        urls[:300]
    )
    assert 300 < sum(row["possibly_listed"] for row in classified_rows) < 3_000


def test_default_size_bloom_filter_has_low_false_positive_rate(spark):
    bloom = BlockedBloomFilter(spark.range(20_000), "id")
    assert bloom.certain_misses(spark.range(20_000)).isEmpty()
    assert bloom.possible_hits(spark.range(20_000, 120_000)).count() < 300
    computed_key_df = spark.range(9).selectExpr("crc32(string(id)) AS id")
    assert [
        get_physical_plan(probe(computed_key_df)).count("crc32")
        for probe in (bloom.possible_hits, bloom.certain_misses)
    ] == [1, 1]


def test_handles_empty_tables(spark):
    assert classify_urls(
        _make_pages_df(spark, []), _make_pages_df(spark, ["http://a.com"]), RULES
    ).isEmpty()
    assert (
        classify_urls(
            _make_pages_df(spark, ["http://a.com"]), _make_pages_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
