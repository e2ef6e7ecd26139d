"""Test trust propagation against a linear solver, and URL verdicts on a small link graph. All hosts are fictitious."""

import re

import numpy as np
import pytest

from lendscope.llm.link_graph import host_links, propagate_trust
from lendscope.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, seed_hosts
from lendscope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns

PAGE_SCHEMA = "url STRING, html STRING"


def make_html_links(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_host_links_counts_only_cross_host_links_once_per_page(spark):
    html = """<A HREF=//B.test><a\nhref = 'http://b.test?q'><a href="/local"><a href="mailto:x@c.test">
        <a data-href="//d.test"><img src="//e.test"><a href="http://a.test/self">"""
    pages = [("http://a.test/", html)] * 2 + [
        (None, html),
        ("http://f.test", None),
        ("http://g.test", "<a " * 200_000),
    ]
    assert collect_rows(
        host_links(create_local_dataframe(spark, pages, PAGE_SCHEMA))
    ) == [("a.test", "b.test", 2)]


def test_trust_and_distrust_solve_the_pagerank_equations(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 4, (25, 25)) * (rng.random((25, 25)) < 0.15)
    weights[:, 3], weights[5] = 1, 0
    links = [(str(a), str(b), weights[a, b]) for a, b in zip(*np.nonzero(weights))]
    seeds = [
        ("0", True),
        ("0", True),
        ("1", True),
        ("2", False),
        (None, True),
        ("4", None),
    ]
    trust_scores = propagate_trust(
        create_local_dataframe(
            spark, links, "source STRING, target STRING, weight BIGINT"
        ),
        create_local_dataframe(spark, seeds, "host STRING, trusted BOOLEAN"),
        damping=0.4,
        tolerance=1e-4,
    )
    actual = {int(host): scores for host, *scores in trust_scores.collect()}
    for score_index, (adjacency, seed_nodes) in enumerate(
        [(weights, [0, 1]), (weights.T, [2])]
    ):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(25) - 0.4 * transition_matrix.T, np.isin(np.arange(25), seed_nodes)
        )
        assert [
            actual.get(host, (0, 0))[score_index] for host in range(25)
        ] == pytest.approx(expected, abs=2e-4)


def test_distrust_propagates_to_linking_hosts_unless_overridden_by_trust_or_rule(
    spark, capsys
):
    rules = [
        UrlRule(ALLOW, "good.test"),
        UrlRule(BLOCK, "bad.test"),
        UrlRule(ALLOW, "feeder.test", "/about"),
    ]
    cases = [
        ("http://good.test/", make_html_links("reviewer.test"), "good.test/", ALLOW),
        ("http://www.bad.test/", make_html_links("victim.test"), "bad.test/", BLOCK),
        ("http://feeder.test/", make_html_links("www.bad.test"), None, BLOCK),
        ("http://feeder.test/about", None, "feeder.test/about", ALLOW),
        ("http://remote.test/", make_html_links("feeder.test"), None, BLOCK),
        ("http://reviewer.test/", make_html_links("www.bad.test"), None, ALLOW),
        ("http://best-casino.test/", "", None, BLOCK),
        *[("http://victim.test/", "", None, ALLOW)] * 2,
        ("http://roads.test/", "", None, ALLOW),
        (None, make_html_links("www.bad.test"), None, ALLOW),
    ]
    pages = with_conflicting_columns(create_local_dataframe(spark, cases, PAGE_SCHEMA))
    classified = classify_urls(
        pages, rules, propagate_trust(host_links(pages), seed_hosts(pages, rules))
    )
    assert_same_rows(
        collect_rows(classified.select("url", "html", "rule", "verdict")), cases
    )
    classified.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
