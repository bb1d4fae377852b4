"""Tests for URL rules and block propagation through redirects and canonical links."""

from random import Random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    run_sql_definition,
    create_df,
    reference_components,
)
from zonetrail.llm.queries import URL_RULES, query_url_verdicts
from zonetrail.llm.stars import star_components
from zonetrail.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from zonetrail.llm.urls import resolve_url


def canonical_link(url: str) -> str:
    return f'<link rel="canonical" href="{url}">'


def test_query_matches_sql_definition(spark, medium_dir):
    expected = run_sql_definition("url_verdicts", medium_dir, "pages")
    assert_same_rows(query_url_verdicts(spark, medium_dir), expected)
    assert {row[3] for row in expected} >= {
        None,
        "com/",
        "example.com/en/",
        "net/es/",
        "net/fr/",
    }


def test_connected_components_with_chains_hubs_and_duplicate_edges(spark, as_at_scale):
    rng = Random(0)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(25)]
    edges += [(n, n + 1) for n in range(100, 108)] * 2 + [
        (n, 230) for n in range(200, 260)
    ]
    actual = star_components(
        create_df(spark, [*edges, (300, None), (301, 301)], "a int, b int")
    )
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    assert_same_rows(
        actual,
        reference_components(set().union(*non_loop_edges), non_loop_edges).items(),
    )


def test_resolve_url_matches_urljoin(spark):
    base = "https://a.example/b/c/d?q"
    links = [
        "g",
        "./g/",
        "/g?y#s",
        "//other.example/x",
        "?y",
        "../g",
        "../../../g",
        "..",
        "g/./h",
    ]
    actual = create_df(spark, zip(links), "link string").select(
        resolve_url(F.lit(base), F.col("link"))
    )
    assert [row[0] for row in actual.collect()] == [
        urljoin(base, link) for link in links
    ]


def test_blocks_propagate_to_aliases_unless_allowlisted(spark):
    blocked_url = "bad.net/es/1?a=1&b=2"
    meta_refresh = "<META HTTP-EQUIV=Refresh content=\"0; URL='../one'\">"
    ignored_links = f"<!-- {canonical_link('//' + blocked_url)} --><script>'{canonical_link('//' + blocked_url)}'</script>"
    cases = [
        (
            "http://a.org/one",
            canonical_link("https://BAD.net/es/1?a=1&amp;b=2#top"),
            BLOCK,
            blocked_url,
        ),
        ("http://a.org/sub/two", "x" * 2_000_000 + meta_refresh, BLOCK, blocked_url),
        ("https://A.org/one?utm_source=feed#top", None, BLOCK, blocked_url),
        ("http://a.org/one?page=2", "", ALLOW, None),
        ("http://good.com/", canonical_link("http://a.org/one"), ALLOW, None),
        (
            "http://b.org/",
            "<link href='http://good.com/' rel='canonical'/>",
            BLOCK,
            blocked_url,
        ),
        (
            "http://c.org/",
            ignored_links + f'<link rel="stylesheet" href="//{blocked_url}">',
            ALLOW,
            None,
        ),
        ("http://d.org/", canonical_link("http://d.org/"), ALLOW, None),
        ("http://e.org/", None, BLOCK, "gone.net/fr/"),
    ]
    pages = create_df(
        spark, [(n, url, html) for n, (url, html, *_) in enumerate(cases)], PAGES_SCHEMA
    )
    redirect_rows = [
        ("http://gone.net/fr/", "//hop.org"),
        ("http://hop.org/", "//e.org/"),
        (None, "/x"),
    ]
    redirects = create_df(spark, redirect_rows, "url string, target string")
    classified = classify_urls(pages, create_rules_df(spark, URL_RULES), redirects)
    assert_same_rows(
        classified.select("page_id", "verdict", "blocked_with"),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        (
            "HTTP://WWW.Example.com/en/X?y",
            "www.example.com",
            "/en/X",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://xwww.example.com/en/",
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://É.net/ES/#/es/", "É.net", "/ES/", None, ALLOW),
        ("http://a.com?u=http://b.net/es/", "a.com", "", None, ALLOW),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
        (f"x://{long_host}/fr/\n", long_host, "/fr/\n", "net/fr/", BLOCK),
        ("http://tie.org/", "tie.org", "/", "tie.org/", ALLOW),
        ("a.net/es/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [(n or None, case[0], None) for n, case in enumerate(cases)]
    colliding_columns = dict.fromkeys(
        ["host", "verdict", "rule", "target", "tag"], F.lit("mine")
    )
    edge_case_rules = [
        (BLOCK, "TIE.org", "/"),
        (ALLOW, "tie.org", "/"),
        (BLOCK, None, None),
    ]
    rules = create_rules_df(
        spark, [*URL_RULES, *URL_RULES, *edge_case_rules, ("maybe", "a.com", "")]
    )
    classified = classify_urls(
        create_df(spark, rows * 2, PAGES_SCHEMA).withColumns(colliding_columns), rules
    )
    assert_same_rows(
        classified, [(n or None, *case[1:], None) for n, case in enumerate(cases)]
    )


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_df(spark, [], PAGES_SCHEMA), create_rules_df(spark, [])
        ).collect()
        == []
    )
