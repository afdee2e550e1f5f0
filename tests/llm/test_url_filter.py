"""Tests for URL filtering against brute-force rule matching and link traversal. All URLs are fake."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cohortlens.llm.frames import BROADCAST_ROWS_SETTING
from cohortlens.llm.jobs import URL_RULES, url_verdicts
from cohortlens.llm.url_filter import UrlFilter
from cohortlens.llm.urls import extract_alias_links
from tests.llm.rows import collect_sorted, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
REDIRECTS_SCHEMA = "source string, target string"


def split(url: str | None) -> tuple[str, str]:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), path


def find_matching_rule(url: str | None, rules) -> tuple[str | None, str | None]:
    host, path = split(url)
    matching_rules = [
        (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matching_rules)[2:] if matching_rules else (None, None)


def brute_force_url_filter(pages, links, rules) -> list[tuple]:
    neighbours = defaultdict(set)
    for source, target in links:
        neighbours[source].add(target)
        neighbours[target].add(source)
    rows = []
    for page_id, url in pages:
        visited, frontier = set(), {url}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        has_blocked_alias = any(
            find_matching_rule(alias, rules)[1] == "block" for alias in visited
        )
        rule, verdict = find_matching_rule(url, rules)
        rows.append(
            (
                page_id,
                *split(url),
                rule,
                verdict or ("block" if has_blocked_alias else "allow"),
            )
        )
    return sorted(rows, key=repr)


def verdicts(verdicts_df) -> list[tuple]:
    return collect_sorted(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict")
    )


def test_corpus_page_verdicts_match_brute_force(spark, corpus_dir):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pydict()
    expected = brute_force_url_filter(
        zip(pages["page_id"], pages["url"]), [], URL_RULES
    )
    assert len({row[3] for row in expected}) == 5
    assert verdicts(url_verdicts(spark, corpus_dir)) == expected


def test_blocks_propagate_to_aliases_through_chains_cycles_and_hubs(spark, configure):
    configure({BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(4)
    sites = [
        "a.example.net/en",
        "b.example.net/es",
        "x.org/fr",
        *(f"s{n}.test" for n in range(9)),
    ]
    urls = [f"https://{rng.choice(sites)}/{n}" for n in range(300)]
    links = [tuple(rng.sample(urls, 2)) for _ in range(130)]
    chain = [f"https://hop.test/{n}" for n in rng.sample(range(40), 40)]
    ring, spokes = (
        [f"https://{name}.test/{n}" for n in range(30)] for name in ("ring", "spoke")
    )
    links += [
        *zip(chain, [*chain[1:], "https://never-fetched.net/"]),
        *zip(ring, ring[1:] + ring),
    ]
    links += [(spoke, "https://example.com/de/hub") for spoke in spokes]
    html_by_url = defaultdict(str)
    redirects = links[::3]
    for source, target in links[1::3]:
        html_by_url[source] += f'<link rel="canonical" href="{target}">'
    for source, target in links[2::3]:
        html_by_url[source] += f"<meta http-equiv=refresh content='0; url={target}'>"
    pages = list(enumerate(urls + chain + ring + spokes))
    pages_df = spark.createDataFrame(
        [(i, url, html_by_url[url]) for i, url in pages], PAGES_SCHEMA
    )
    verdicts_df = UrlFilter.of(spark, URL_RULES).judge(
        pages_df, spark.createDataFrame(redirects, REDIRECTS_SCHEMA)
    )
    rows = verdicts_df.collect()
    assert sorted((row[:5] for row in rows), key=repr) == brute_force_url_filter(
        pages, links, URL_RULES
    )
    assert {row[4:] for row in rows if row.host in ("hop.test", "ring.test")} == {
        ("block", "hop.test/0", "never-fetched.net/"),
        ("allow", "ring.test/0", None),
    }


def test_longest_matching_rule_applies_and_ties_prefer_allow(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(120)
    ]
    pages = [(i, "http://" + "".join(generate_host_and_path(4))) for i in range(400)]
    pages_df = spark.createDataFrame([(*page, None) for page in pages], PAGES_SCHEMA)
    assert verdicts(
        UrlFilter.of(spark, rules).judge(pages_df)
    ) == brute_force_url_filter(pages, [], rules)


def test_alias_link_extraction_matches_browser_parsing(spark):
    cases = {
        "<LINK HREF='../up?a=1&amp;b=2' title='>' REL='Author Canonical'>": "http://h/up?a=1&b=2",
        "<link title=it's rel=canonical href=//other/x />": "http://other/x",
        '<base href="https://b/d/"><link rel="canonical" href="e">': "https://b/d/e",
        """<meta content="5;URL='/moved'" http-equiv="Refresh">""": "http://h/moved",
        "<p>" * 300_000 + '<link rel="canonical" href="last">': "http://h/dir/last",
        '<meta http-equiv="refresh" content="30"><meta name="refresh" content="0;url=/no">': None,
        '<!-- <link rel="canonical" href="/no"> --><a rel="canonical" href="/no">': None,
        """<script>s = '<link rel="canonical" href="/no">'</script>""": None,
        '<link rel="canonical" href="mailto:x"><link rel="canonical" href="http://[">': None,
        '<link rel="canonical"><link rel="stylesheet" href="canonical.css">': None,
        '<meta refresh="' + "<meta " * 100_000: None,
    }
    pages = [(i, f"http://h/dir/{i}", html) for i, html in enumerate(cases)]
    expected = {
        page[1]: target for page, target in zip(pages, cases.values()) if target
    }
    assert collect_sorted(
        extract_alias_links(spark.createDataFrame(pages, PAGES_SCHEMA))
    ) == [*expected.items()]


def test_handles_edge_case_rows(spark):
    blocked_link_html = '<link rel="canonical" href="https://spam.net/x">'
    cases = [
        (1, None, blocked_link_html, "", "", None, "allow"),
        (2, "", None, "", "", None, "allow"),
        (3, "spam.net/x", "", "", "", None, "allow"),
        (
            4,
            "HTTP://É.Example.NET/EN/?q#f",
            "",
            "É.example.net",
            "/EN/",
            "net/",
            "block",
        ),
        (
            5,
            "://example.net/en/a",
            blocked_link_html,
            "example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        (6, "http://subnet/?u=http://a.net/", "", "subnet", "/", None, "allow"),
        (7, "http://spam.net#/x", "", "spam.net", "", None, "block"),
        (8, "https://me@spam.net.:443/x", "", "me@spam.net.:443", "/x", None, "block"),
        (9, "http://mirror.test/a\nb", None, "mirror.test", "/a\nb", None, "allow"),
        (
            10,
            "http://mirror.test/",
            blocked_link_html,
            "mirror.test",
            "/",
            None,
            "block",
        ),
        (
            10,
            "http://mirror.test/",
            blocked_link_html,
            "mirror.test",
            "/",
            None,
            "block",
        ),
        (None, "https://MIRROR.test#top", None, "mirror.test", "", None, "block"),
        (11, "http://mirror.test/?page=2", None, "mirror.test", "/", None, "allow"),
        (
            12,
            f"http://{'a.' * 100_000}net/",
            None,
            f"{'a.' * 100_000}net",
            "/",
            "net/",
            "block",
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    url_filter = UrlFilter.of(spark, [*URL_RULES, URL_RULES[0], ("block", None, None)])
    assert verdicts(url_filter.judge(pages_df)) == sorted(
        [(c[0], *c[3:]) for c in cases], key=repr
    )
    allowed_df = url_filter.remove(pages_df)
    assert allowed_df.columns == pages_df.columns
    assert sorted(row.page_id for row in allowed_df.collect()) == [1, 2, 3, 5, 6, 9, 11]
    assert UrlFilter.of(spark, []).judge(pages_df.limit(0)).count() == 0
    with pytest.raises(Exception, match="allow or block"):
        UrlFilter.of(spark, [("deny", "net", "/")])
