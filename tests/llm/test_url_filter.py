"""Tests for URL filtering rules and block propagation through aliases."""

import random
from urllib.parse import urljoin

import pytest

from tablescope.llm.contraction import contract_edges, find_connected_components
from tablescope.llm.url_filter import RULES_SCHEMA, extract_url_aliases, apply_url_rules
from tablescope.llm.urls import canonical_url, resolve_url, url_host, url_path
from tablescope.runtime.storage import materialize
from tests.llm.support import connected_components
from tests.support import assert_rows, collect_tuples

# All hosts and pages are synthetic test data.
POLICY = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "Bad.example", None),
    ("block", "tie.example", "/"),
    ("allow", "tie.example", "/"),
    ("block", None, "/"),
]
PAGES = "page_id bigint, url string"
ALIASES = "url string, target string"


def test_extracts_host_and_path(table):
    expected = [
        ("HTTP://WWW.Éx.Com:80/A/b?q=/#f", "www.Éx.com:80", "/A/b"),
        ("a://h?x=b://c/d", "h", ""),
        ("no scheme/here", "", ""),
        (None, "", ""),
    ]
    urls_df = table("url string", [row[0] for row in expected])
    assert_rows(urls_df.select("url", url_host("url"), url_path("url")), expected)


def test_canonicalizes_urls(table):
    expected = [
        (
            " HTTPS://A.Example:443?b=2&utm_source=x&a=1#top",
            "https://a.example/?a=1&b=2",
        ),
        ("http://a.example:443/x/./y/../Z/..", "http://a.example:443/x/"),
        ("http://a.example/../.well-known//a?", "http://a.example/.well-known//a"),
        ("dns:a.example", "dns:a.example"),
        (" ", None),
        (None, None),
    ]
    assert_rows(
        table("url string", [row[0] for row in expected]).select(
            "url", canonical_url("url")
        ),
        expected,
    )


def test_resolve_url_matches_urljoin(table):
    bases = ["https://a.example/b/c/d?q=1", "http://a.example"]
    references = [
        "g",
        "./g/",
        "../../../g",
        "/g?x=../y",
        "//b.example/g",
        "?y",
        "#s",
        "..",
        "ftp://c.example/",
    ]
    df = table(
        "base string, reference string",
        [(base, reference) for base in bases for reference in references],
    )
    for base, reference, actual in collect_tuples(
        df.withColumn("found", resolve_url("base", "reference"))
    ):
        assert actual == urljoin(base, reference)


def test_extracts_aliases_from_canonical_links_and_meta_refresh(table):
    pages = [
        """<LINK href='../x?a=1&amp;b=2' REL=canonical><meta content="0; URL=/new" http-equiv="Refresh">""",
        """<!-- <link rel=canonical href=/no> --><script>'<link rel=canonical href=/no>'</script>""",
        """<link rel="stylesheet" href="/canonical.css">""" + "<p>long" * 50_000,
        None,
    ]
    aliases_df = extract_url_aliases(
        table(
            "url string, html string",
            [("http://a.example/b/c", html) for html in pages],
        )
    )
    assert_rows(
        aliases_df.select("target"),
        [("http://a.example/x?a=1&b=2",), ("http://a.example/new",)],
    )


def test_longest_rule_wins_and_blocks_propagate_only_to_unmatched_pages(
    table, no_broadcast
):
    cases = [
        ("http://blog.example.com/en/1", "example.com/en/", "block", None),
        ("http://a.www.example.com/en/1", "www.example.com/en/", "allow", None),
        ("http://notexample.com/en/1", "com/", "allow", None),
        ("http://example.com", None, "allow", None),
        ("http://tie.example/", "tie.example/", "allow", None),
        ("http://bad.example", "bad.example", "block", None),
        ("http://far.org/a#part", None, "block", "http://bad.example/landing"),
        ("http://far.org/a#part", None, "block", "http://bad.example/landing"),
        ("http://www.example.com/en/2", "www.example.com/en/", "allow", None),
        ("http://clean.org/", None, "allow", None),
        (None, None, "allow", None),
    ]
    aliases = [
        ("http://FAR.org/a", "http://hop.org/1"),
        ("http://hop.org/1", "http://hop.org/2"),
        ("http://hop.org/2", "http://hop.org/1"),
        ("http://hop.org/2", "http://bad.example/landing"),
        ("http://www.example.com/en/2", "http://hop.org/2"),
        ("http://clean.org/", None),
        (None, "http://bad.example"),
    ]
    pages_df = table(
        f"{PAGES}, rule int, node int", [(None, case[0], 1, 2) for case in cases]
    )
    verdicts_df = apply_url_rules(
        pages_df, table(RULES_SCHEMA, POLICY), table(ALIASES, aliases)
    )
    assert_rows(
        verdicts_df.select("rule", "verdict", "blocked_via"),
        [case[1:] for case in cases],
    )


def test_accepts_empty_inputs_and_rejects_unknown_verdict(table):
    assert (
        apply_url_rules(
            table(PAGES, []), table(RULES_SCHEMA, []), table(ALIASES, [])
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            table(PAGES, []),
            table(RULES_SCHEMA, [("deny", "com", "/")]),
            table(ALIASES, []),
        )


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(60)] + [
        (500, node) for node in range(300, 700)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    labels = connected_components({node for edge in edges for node in edge}, edges)
    expected = [(node, label) for node, label in labels.items() if node != label]
    assert_rows(
        find_connected_components(table("a int, b int", [*edges, (None, 1)])), expected
    )


def test_each_contraction_round_removes_over_half_the_edges(table):
    edges_df = table(
        "a bigint, b bigint",
        [(n, n + 1) for n in range(3000)] + [(-1, -n) for n in range(2, 1500)],
    )
    for seed in range(3):
        previous_count = edges_df.count()
        edges_df = materialize(contract_edges(edges_df, seed)[1])
        assert 0 < edges_df.count() < previous_count / 2


def test_rules_match_very_long_hosts_and_paths_without_truncation(table):
    urls = [
        "http://" + "a." * 60_000 + "com/x",
        "http://bad.example" + "/b/./c/.." * 30_000,
    ]
    verdicts_df = apply_url_rules(
        table(PAGES, list(enumerate(urls))),
        table(RULES_SCHEMA, POLICY),
        table(ALIASES, []),
    )
    expected = [
        ("com/", urls[0]),
        ("bad.example", "http://bad.example" + "/b" * 30_000 + "/"),
    ]
    assert_rows(verdicts_df.select("rule", "alias_group"), expected)


def test_dot_segment_removal_matches_urljoin(table):
    rng = random.Random(0)
    paths = [
        "/" + "/".join(rng.choices(["a", "b", ".c", ".", ".."], k=rng.randint(1, 9)))
        for _ in range(300)
    ]
    canonical_df = table(
        "url string", [f"http://a.example{path}" for path in paths]
    ).select(canonical_url("url"))
    assert collect_tuples(canonical_df) == [
        (urljoin("http://a.example", path),) for path in paths
    ]
