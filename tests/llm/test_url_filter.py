"""Test URL rule matching and block propagation across aliases against a pure Python reference."""

from __future__ import annotations

import random
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from crescendo.llm import queries
from crescendo.llm.url_filter import classify_urls
from crescendo.llm.urls import normalize_url, resolve_url
from tests.llm.corpus import ordered, table


def pages(spark, rows):
    df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in ("host", "node", "rule", "verdict")}
    )


def make_rules_df(spark, rows=queries.URL_RULES):
    return table(spark, rows, action=pa.string(), host=pa.string(), path=pa.string())


def make_canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel="canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/É?x#y": (
            "a.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://É.planet/?u=http://b.net/": ("É.planet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://a.net#/": ("a.net", "", None, "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://tie.io/"
        + "a" * 50_000: ("tie.io", "/" + "a" * 50_000, "tie.io/", "allow"),
        **dict.fromkeys(["a.net/", "", None], ("", "", None, "allow")),
    }
    rules = [*queries.URL_RULES, ("block", "tie.io", "/"), ("allow", "TIE.io", "/")]
    rules += [(None, "io", "/"), ("block", None, "")]
    rows = [(i or None, url, None) for i, url in enumerate(cases)] * 2
    verdicts_df = classify_urls(pages(spark, rows), make_rules_df(spark, rules)).drop(
        "blocked_alias"
    )
    assert ordered(verdicts_df.collect()) == ordered(
        (page_id, *cases[url]) for page_id, url, _ in rows
    )


def test_blocks_propagate_through_aliases_until_explicit_allow(spark):
    rows = [
        (
            1,
            "https://a.io/1",
            make_canonical_link_html("http://spam.net/x?a=1&amp;b=2"),
        ),
        (
            2,
            "https://a.io/d/2",
            '<meta http-equiv="Refresh" content="0; URL=\'../1#top\'">',
        ),
        (3, "https://a.org/fr/3", make_canonical_link_html("//a.io/1")),
        (4, "https://a.io/4", make_canonical_link_html("https://a.org/fr/3")),
        (
            5,
            "https://a.io/5",
            f"<!-- {make_canonical_link_html('/1')} --><script>'{make_canonical_link_html('/1')}'</script><link rel=icon href=/1>",
        ),
        (6, "https://a.io/6", make_canonical_link_html("/6") + "x" * 200_000),
        (7, None, make_canonical_link_html("http://spam.net/")),
    ]
    blocked_df = classify_urls(pages(spark, rows), make_rules_df(spark)).where(
        "verdict = 'block'"
    )
    assert dict(
        blocked_df.select("page_id", "blocked_alias").collect()
    ) == dict.fromkeys([1, 2], "spam.net/x?a=1&b=2")


@pytest.mark.parametrize("broadcast_bytes", [None, 0])
def test_block_propagation_over_random_redirects_matches_graph_search(
    spark, limits, broadcast_bytes
):
    limits(broadcast_bytes=broadcast_bytes)
    rng = random.Random(0)
    urls = [
        f"http://{rng.choice(['a.io'] * 18 + ['a.net', 'a.org/fr'])}/{i}"
        for i in range(300)
    ]
    edges = [(rng.choice(urls), rng.choice(urls)) for _ in range(110)] + [
        (url, urls[0]) for url in urls[200:]
    ]
    blocked = {url for url in urls if ".net" in url}
    for _ in edges:
        blocked |= {
            node
            for edge in edges
            if blocked.intersection(edge)
            for node in edge
            if ".org" not in node
        }
    redirects_df = table(
        spark, [*edges, (None, urls[1])], source=pa.string(), target=pa.string()
    )
    verdicts_df = classify_urls(
        pages(spark, [(page_id, url, "") for page_id, url in enumerate(urls)][10:]),
        make_rules_df(spark),
        redirects_df,
    )
    assert {
        urls[row.page_id] for row in verdicts_df.collect() if row.verdict == "block"
    } == blocked - set(urls[:10])


def test_url_resolution_matches_urljoin(spark):
    base_url = "http://a.io/x/y/z?q=1"
    references = [
        "w",
        "./w",
        "../w",
        "../../../w",
        "/w",
        "//b.io/w",
        "?r=2",
        "#top",
        "HTTPS://B.io",
        "mailto:a@b.io",
    ]
    df = table(
        spark,
        [(ref, urljoin(base_url, ref)) for ref in references],
        reference=pa.string(),
        url=pa.string(),
    )
    resolved = normalize_url(resolve_url(col("reference"), lit(base_url)))
    assert df.where(~resolved.eqNullSafe(normalize_url(col("url")))).collect() == []


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(pages(spark, []), make_rules_df(spark, [])).collect() == []


def test_job_applies_rules_to_every_page(spark, data_dir):
    def build_expected_row(page_id: int, url: str) -> tuple:
        host, path = urlsplit(url)[1:3]
        matching_rules = [
            (domain + prefix, action)
            for action, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return (
            page_id,
            host,
            path,
            *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
            ),
        )

    rows = (
        queries.read_table(spark, data_dir, "pages").select("page_id", "url").collect()
    )
    verdicts_df = queries.url_verdicts(spark, data_dir).drop("blocked_alias")
    assert ordered(verdicts_df.collect()) == ordered(
        build_expected_row(*row) for row in rows
    )
