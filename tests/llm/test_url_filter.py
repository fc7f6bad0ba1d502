"""Tests that URL classification is exact regardless of the Bloom filter's false positive rate."""

from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, format_string, lit

from opslake.llm import url_filter
from opslake.llm.corpus import read_pages
from opslake.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    build_blocklist,
    classify_urls,
)
from tests.comparison import assert_rows, collect_rows


def urls(spark, *raw_urls):
    return spark.createDataFrame([(url,) for url in raw_urls], "url string")


def create_urls_df(spark, count):
    return spark.range(count).select(
        "id", format_string("http://h.test/%d", "id").alias("url")
    )


def test_equivalent_urls_share_a_canonical_form(spark):
    expected = {
        "HTTPS://WWW.Shop.Test:443/a//b/./?b=2&utm_source=x&a=1#top": "shop.test/a/b?a=1&b=2",
        "http://guest@shop.test./a/b?a=1&b=2&": "shop.test/a/b?a=1&b=2",
        "http://shop.test:8080/A?gclid=1": "shop.test:8080/A",
        "http://shop.test#no?query": "shop.test",
        "file:///no/host": None,
        "shop.test/a": None,
        None: None,
    }
    actual_df = urls(spark, *expected).select("url", url_filter.canonical_url("url"))
    assert dict(collect_rows(actual_df)) == expected


def test_applies_longest_matching_rule_before_blocklist(spark):
    rules = [
        SiteRule(ALLOW, "test"),
        SiteRule(BLOCK, "news.test", "/es/"),
        SiteRule(ALLOW, "tie.example"),
        SiteRule(BLOCK, "tie.example"),
    ]
    blocklist_df = urls(
        spark, "https://www.spam.example/x/", "http://a.test/x", None, "junk"
    )
    expected = [
        ("http://M.News.TEST/es/1?q#f", "m.news.test", "/es/1", "news.test/es/", BLOCK),
        ("http://fakenews.test/es/1", "fakenews.test", "/es/1", "test/", ALLOW),
        ("http://news.test/ES/1", "news.test", "/ES/1", "test/", ALLOW),
        ("http://a.test/x", "a.test", "/x", "test/", ALLOW),
        ("http://a.test?/x", "a.test", "", None, ALLOW),
        ("http://tie.example/", "tie.example", "/", "tie.example/", BLOCK),
        ("http://spam.example/x#1", "spam.example", "/x", None, BLOCK),
        ("http://spam.example/x#1", "spam.example", "/x", None, BLOCK),
        ("x://É.example/a://b\n", "É.example", "/a://b\n", None, ALLOW),
        (
            "http://l.example/" + "p" * 200_000,
            "l.example",
            "/" + "p" * 200_000,
            None,
            ALLOW,
        ),
        ("junk", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    conflicting_cols = {
        name: lit(7) for name in ("host", "block", "row", "word_0", "possible_hit")
    }
    urls_df = urls(spark, *(row[0] for row in expected)).withColumns(conflicting_cols)
    classified_df = classify_urls(urls_df, build_blocklist(blocklist_df), rules)
    actual_df = classified_df.select(
        "url", "host", "path", "rule", "verdict", "block", "row"
    )
    assert_rows(actual_df, [(*row, 7, 7) for row in expected])
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "max_filter_bytes, false_share", [(2**20, (0, 0.02)), (64, (0.9, 1))]
)
def test_exact_join_removes_all_false_positives(spark, max_filter_bytes, false_share):
    blocklist = build_blocklist(
        create_urls_df(spark, 2000), max_filter_bytes=max_filter_bytes
    )
    assert blocklist.bloom.blocks.count() * 64 <= max_filter_bytes
    urls_df = create_urls_df(spark, 12_000).withColumn(
        "canonical_url", url_filter.canonical_url("url")
    )
    hit_count = (
        blocklist.bloom.with_possible_hit(urls_df).filter("possible_hit").count()
    )
    assert false_share[0] <= (hit_count - 2000) / 10_000 <= false_share[1]
    blocked_df = classify_urls(urls_df, blocklist).filter(col("verdict") == BLOCK)
    assert sorted(collect_rows(blocked_df, "id")) == [
        (url_id,) for url_id in range(2000)
    ]


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    empty_blocklist = build_blocklist(urls(spark))
    assert collect_rows(
        classify_urls(urls(spark, "http://a.test/"), empty_blocklist), "verdict"
    ) == [(ALLOW,)]
    assert classify_urls(urls(spark), empty_blocklist).collect() == []
    with pytest.raises(ValueError):
        SiteRule("deny", "a.test")


def test_sample_page_verdicts_match_set_based_reference(spark, usual_data):
    pages_df = read_pages(spark, usual_data).select("page_id", "url")
    rules = [SiteRule(ALLOW, "org", "/"), SiteRule(BLOCK, "example.org", "/en/")]
    blocklist = build_blocklist(pages_df.filter("page_id % 3 = 0"), max_filter_bytes=64)
    columns = (*pages_df.columns, "canonical_url", "verdict")
    classified_rows = collect_rows(classify_urls(pages_df, blocklist, rules), *columns)
    blocked_urls = {
        canonical for page_id, _, canonical, _ in classified_rows if page_id % 3 == 0
    }
    for _, url, canonical, verdict in classified_rows:
        host, path = f".{urlsplit(url).netloc.lower()}", urlsplit(url).path
        host_rules = (rule for rule in rules if host.endswith(f".{rule.host}"))
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        assert verdict == (
            matching_rules[-1].verdict
            if matching_rules
            else BLOCK if canonical in blocked_urls else ALLOW
        )
