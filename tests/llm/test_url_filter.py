"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tsrisk.llm.bloom import BloomFilter
from tsrisk.llm.url_filter import SiteRule, canonical_url, filter_urls
from tsrisk.operators.skew import BLOCK_ROWS_SETTING
from tsrisk.sources.tables import create_local_table


def make_urls_df(spark, urls):
    return create_local_table(spark, [(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id", "concat('http://example.org/', id) AS url"
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me:pw@WWW.Example.ORG.:443/A/b//?utm_source=x&b=2&&a=1&ref=y#top": "example.org/A/b?a=1&b=2",
        "http://example.org:8080?utm_id=1": "example.org:8080",
        "http://example.org/?refresh=1": "example.org?refresh=1",
        "file:///etc/hosts": None,
        "example.org/a": None,
        None: None,
    }
    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = BloomFilter(
        make_numbered_urls_df(spark, 20_000), "url"
    ).possible_hits(make_numbered_urls_df(spark, 120_000))
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 1000


@pytest.mark.parametrize("max_blocks", [1, 1 << 19])
def test_exact_join_removes_false_positives_with_saturated_filter_and_hot_key(
    spark, configure, max_blocks
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BLOCK_ROWS_SETTING, 100)
    pages_df = make_numbered_urls_df(spark, 6000).union(
        spark.range(3000).selectExpr("3", "'https://www.example.org/3/'")
    )
    verdicts_df = filter_urls(
        pages_df, make_numbered_urls_df(spark, 0, 6000, 3), max_blocks=max_blocks
    )
    assert collect_sorted_tuples(
        verdicts_df.groupBy(F.expr("id % 3 = 0 AS due"), "verdict").count()
    ) == [
        (False, "allow", 4000),
        (True, "block", 5000),
    ]


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/")]
    expected = {
        "http://A.Example.NET/en/listed": (
            "a.example.net",
            "/en/listed",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/x": ("badexample.net", "/en/x", "net/", "block"),
        "http://example.net/EN/?a=/en/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net#/": ("example.net", "", None, "allow"),
        "http://net:80/x": ("net:80", "/x", None, "allow"),
        "a://É.org/b://c\nd": ("É.org", "/b://c\nd", None, "allow"),
        "https://example.org/listed/#x": ("example.org", "/listed/", None, "block"),
        "http://example.org/"
        + "x" * 100_000: ("example.org", "/" + "x" * 100_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_urls_df(
        spark,
        [
            "http://a.example.net/en/listed",
            *["http://example.org/listed"] * 2,
            None,
            "",
            "junk",
        ],
    )
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [*expected, *expected])
    ).withColumn("host", F.lit(1))
    rows = filter_urls(
        pages_df, with_conflicting_columns(blocklist_df), rules
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_tables(spark):
    assert (
        filter_urls(make_urls_df(spark, []), make_numbered_urls_df(spark, 3)).collect()
        == []
    )
    assert collect_sorted_tuples(
        filter_urls(make_numbered_urls_df(spark, 1), make_urls_df(spark, [])), "verdict"
    ) == [("allow",)]
