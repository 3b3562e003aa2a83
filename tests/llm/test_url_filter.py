"""Test URL rules on handwritten cases and reputation against matrix powers. All hosts are synthetic."""

import random
import re

import numpy as np
import pytest

from featuretide.llm import queries
from featuretide.llm.url_filter import (
    PropagationSettings,
    Rule,
    host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpus import (
    to_multiset,
    read_rows,
    table,
    with_colliding_columns,
    create_no_broadcast_session,
)

pytestmark = pytest.mark.overlapping


def pages(spark, rows):
    return with_colliding_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/#a://b": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://bare.net?x=/": ("bare.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "a.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(cases)] + [(None, None, "")] * 2
    classified_df = classify_urls(pages(spark, rows), queries.URL_RULES).drop(
        "trust", "distrust"
    )
    assert to_multiset(classified_df) == to_multiset(
        [(page_id, *cases[url]) for page_id, url, _ in rows]
    )


def test_links_are_extracted_from_anchor_tags_only(spark):
    html = (
        (
            "<A class=x HREF='//B.example?q'><a href=http://c.example><a href='/own'>"
            '<a data-href="http://no.example"><img src="http://no.example"><a href="mailto:x@y">'
        )
        + "<a " * 100_000
        + make_html_links("a.example", "d.example", "d.example")
    )
    rows = [(1, "http://a.example/", html), (2, None, html)]
    expected = [("a.example", f"{name}.example") for name in "bcd"]
    assert to_multiset(host_links(pages(spark, rows))) == to_multiset(expected)


def test_distrust_propagates_backward_and_trust_forward(spark):
    link_graph = {
        "bad": ["victim"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "press": ["bad"],
        "good": ["press"],
        "victim": [],
        "fan": ["listed"],
    }
    rows = [
        (n, f"http://{host}/", make_html_links(*link_graph[host]))
        for n, host in enumerate(link_graph)
    ]
    rules = [Rule("block", "bad"), Rule("allow", "good"), Rule("allow", "bad")]
    seeds_df = table(spark, [("LISTED", "block")], "host string, verdict string")
    classified_rows = classify_urls(
        pages(spark, rows), rules, seeds_df, PropagationSettings(iterations=2)
    ).collect()
    blocked_hosts = {row.host for row in classified_rows if row.verdict == "block"}
    assert blocked_hosts == {"bad", "farm", "feeder", "fan"}


@pytest.mark.parametrize("is_large", [False, True])
def test_blocked_host_propagates_distrust_regardless_of_in_degree(spark, is_large):
    blocked_outlinks = {f"farm{n}": ["bad"] for n in range(3000)} | {
        "feeder": ["farm7"],
        "bad": [],
    }
    allowed_outlinks = {
        "good": ["press"],
        "press": ["bad"],
        "reader": ["press"],
        "directory": ["bad", *[f"shop{n}" for n in range(30)]],
    }
    link_graph = blocked_outlinks | allowed_outlinks
    rows = [
        (n, f"http://{host}/", make_html_links(*link_graph[host]))
        for n, host in enumerate(link_graph)
    ]
    rules = [Rule("block", "bad"), Rule("allow", "good")]
    pages_df = pages(create_no_broadcast_session(spark) if is_large else spark, rows)
    classified_rows = classify_urls(
        pages_df, rules, settings=PropagationSettings(iterations=2)
    ).collect()
    assert len(classified_rows) == len(link_graph)
    assert {row.host for row in classified_rows if row.verdict == "block"} == set(
        blocked_outlinks
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_reputation_matches_power_series(spark, is_large):
    rng, num_hosts = random.Random(0), 30
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)}
    edges |= {(n, 0) for n in range(1, num_hosts)}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    expected = []
    for matrix, seed_hosts in ((adjacency, [1, 2]), (adjacency.T, [0, 3])):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected.append(
            sum(
                np.linalg.matrix_power(transition, n)[seed_hosts].sum(0)
                for n in range(4)
            )
        )

    session = create_no_broadcast_session(spark) if is_large else spark
    links_df = table(
        session, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    seeds = [
        ("1", "allow"),
        ("2", "allow"),
        ("0", "block"),
        ("3", "block"),
        ("4", None),
    ]
    seeds = table(session, seeds, "host string, verdict string")
    actual = np.zeros((2, num_hosts))
    for row in compute_host_reputation(
        links_df, seeds, PropagationSettings(iterations=3)
    ).collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    assert actual == pytest.approx(np.array(expected))


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(pages(spark, []), queries.URL_RULES).count() == 0
    assert (
        classify_urls(pages(spark, [(1, "http://a.net/", "")]), []).first().verdict
        == "allow"
    )


def test_query_classifies_every_page_without_python_udfs(spark, medium_data):
    classified_df = queries.url_verdicts(spark, medium_data)
    rows = classified_df.collect()
    assert to_multiset([row[:1] for row in rows]) == to_multiset(
        read_rows(medium_data, "pages", "page_id")
    )
    matched_rules = {(row.rule, row.verdict) for row in rows if row.rule}
    assert matched_rules == {(rule.name, rule.verdict) for rule in queries.URL_RULES}
    assert not re.search(
        "Python|Pandas|Arrow", classified_df._jdf.queryExecution().toString()
    )
