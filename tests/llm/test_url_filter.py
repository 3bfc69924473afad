"""Tests for URL rules and host reputation against reference implementations. All hosts and pages are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedsift.llm import queries
from feedsift.llm.host_graph import extract_host_links, propagate_trust
from feedsift.llm.url_filter import ReputationConfig, classify_urls
from feedsift.sources.scratch import temporary_workspace
from feedsift.sources.tables import table_path
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.llm.losses import losing_shuffle_output
from tests.support import collect_multiset, sample_dir, table

RULES_SCHEMA = "host string, path string, verdict string"
SEEDS_SCHEMA = "host string, is_trusted boolean"


def match_url_rule(url, rules):
    """Return the URL's host and path, the longest matching rule and that rule's verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


def reference_personalised_pagerank(adjacency, seeds, damping, iterations):
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    scores = (1 - damping) * seeds
    for _ in range(iterations):
        scores = (1 - damping) * seeds + damping * scores @ transition_matrix
    return scores


def make_linking_page(host, *targets, path="/"):
    return f"https://{host}{path}", "".join(
        f'<a href="https://{target}/x">link</a>' for target in targets
    )


def make_pages_df(spark, pages):
    return table(
        spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
    )


def test_longest_matching_rule_takes_precedence(spark, any_size):
    rules = [
        *queries.URL_RULES,
        ("a.example.net", "", "allow"),
        ("org", "/fr/", "block"),
        ("b.org", "/é", "allow"),
    ]
    hosts = [
        "net",
        "example.net",
        "A.Example.NET",
        "badexample.net",
        "net:80",
        "example.com",
        "b.org",
        "É.org",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/de/1?x=/",
        "/fr/#",
        "?/en/",
        "#/fr/",
        "/é\n",
        "/go/http://net/",
    ]
    urls = [
        None,
        "",
        "net/",
        "://net/",
        "x?y://net/",
        *(f"http://{host}{path}" for host in hosts for path in paths),
    ]
    classified_rows = classify_urls(
        make_pages_df(spark, [(url, None) for url in urls]),
        table(spark, RULES_SCHEMA, rules),
    ).pages.collect()
    actual = [
        (row.host, row.path, row.rule, row.rule and row.verdict)
        for row in sorted(classified_rows)
    ]
    assert actual == [match_url_rule(url, rules) for url in urls]


def test_extracts_only_followable_links_to_external_hosts(spark):
    html = """
        <A title="a > b" HREF = 'HTTP://One.example/p'> <a href=//two.example?x> <area href="https://three.example">
        <a href="/local//path"> <a href="https://own.example/"> <a href="mailto://mail.example">
        <!-- <a href="//comment.example"> --> <script>w('<a href="//script.example">')</script>
        <abbr href="//no.example"> <img src="//img.example"> <a rel="noopener nofollow" href="//paid.example">
        <a data-href="//data.example"> <a href="//two.example/again">"""
    pathological_html = (
        "<a " * 50_000
        + '<a x="' * 50_000
        + '<a href="//last.example">'
        + "<!--" * 50_000
    )
    links_df = extract_host_links(
        table(
            spark,
            "host string, html string",
            [("own.example", html), ("own.example", pathological_html)],
        )
    )
    assert collect_multiset(links_df) == {
        ("own.example", f"{name}.example"): 1
        for name in ("one", "two", "three", "last")
    }


def test_trust_scores_match_power_iteration_on_graph_with_hubs(spark, any_size):
    rng = random.Random(0)
    adjacency = np.zeros((60, 60))
    edges = [tuple(rng.sample(range(60), 2)) for _ in range(70)]
    edges += [
        *((node, 0) for node in range(10, 45)),
        *((1, node) for node in range(20, 55)),
    ]
    adjacency[*np.transpose(edges)] = 1
    seeds = [
        ("1", True),
        ("2", True),
        ("2", True),
        ("0", False),
        ("7", False),
        (None, True),
        ("9", None),
    ]
    links_df = table(
        spark, "host string, target string", [tuple(map(str, edge)) for edge in edges]
    )
    with temporary_workspace(spark, "graph") as workspace:
        actual = {
            int(row.host): row[1:]
            for row in propagate_trust(
                links_df, table(spark, SEEDS_SCHEMA, seeds), 0.8, 4, workspace
            ).collect()
        }
    trust = reference_personalised_pagerank(
        adjacency, np.isin(range(60), [1, 2]), 0.8, 4
    )
    distrust = reference_personalised_pagerank(
        adjacency.T, np.isin(range(60), [0, 7]), 0.8, 4
    )
    assert np.allclose(
        [actual.get(node, (0, 0)) for node in range(60)],
        np.column_stack([trust, distrust]),
        atol=1e-9,
    )


def test_blocks_link_farm_but_not_its_victims_despite_shuffle_output_loss(spark):
    farm_pages = [
        make_linking_page(f"farm{i}.io", "bad.net", "victim.io") for i in range(8)
    ]
    spam_referrers = [
        make_linking_page("feeder.io", "farm0.io"),
        make_linking_page("tout.io", "best-casino.io"),
    ]
    legitimate_pages = [
        make_linking_page("good.org", "news.io", path="/fr/"),
        make_linking_page("news.io", "bad.net"),
        make_linking_page("victim.io"),
    ]
    pages_df = make_pages_df(
        spark,
        [
            make_linking_page("bad.net", "victim.io"),
            *farm_pages,
            *spam_referrers,
            *legitimate_pages,
            make_linking_page("alphabets.io"),
        ],
    )
    with losing_shuffle_output(spark):
        result = classify_urls(pages_df, table(spark, RULES_SCHEMA, queries.URL_RULES))
        blocked_hosts = {
            row.host for row in result.pages.filter("verdict = 'block'").collect()
        }
    assert blocked_hosts == {
        "bad.net",
        "feeder.io",
        "tout.io",
        *(f"farm{i}.io" for i in range(8)),
    }
    assert result.hosts.filter("host = 'best-casino.io'").first().verdict == "block"
    assert "hashpartitioning" not in get_physical_plan(result.pages)


def test_explicit_seeds_override_derived_seeds(spark):
    pages_df = make_pages_df(
        spark,
        [
            make_linking_page("casino.museum"),
            make_linking_page("plain.io"),
            make_linking_page("both.io"),
        ],
    )
    seeds = [
        ("Casino.museum", True),
        ("plain.io", False),
        ("both.io", True),
        ("both.io", False),
    ]
    classified_df = classify_urls(
        pages_df,
        table(spark, RULES_SCHEMA, []),
        seeds=table(spark, SEEDS_SCHEMA, seeds),
    ).pages
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        "allow",
        "block",
        "block",
    ]


def test_edge_case_rows_invalid_rules_and_empty_tables(spark):
    long_host = "a." * 100_000 + "net"
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, *make_linking_page("x.net")),
        (2, *make_linking_page("x.net")),
        (2, *make_linking_page(long_host)),
    ]
    rules_df = table(
        spark,
        RULES_SCHEMA,
        [("NET", None, "block"), (None, "/", "block"), ("io", "/", None)],
    )
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, "pages", rows)),
        rules_df,
        ReputationConfig(spam_words=()),
    ).pages
    expected = {(None, None, "allow"): 1, (1, None, "allow"): 1, (2, "net", "block"): 3}
    assert (
        collect_multiset(classified_df.select("page_id", "rule", "verdict")) == expected
    )
    assert classify_urls(table(spark, "pages", []), rules_df).pages.collect() == []
    with pytest.raises(ValueError, match="1 rules"):
        classify_urls(
            table(spark, "pages", []),
            table(spark, RULES_SCHEMA, [("net", "/", "deny")]),
        )


def test_query_applies_rules_and_classifies_unmatched_urls_by_host(spark):
    data_dir = sample_dir("sf0.01")
    urls = dict(
        zip(
            *pq.read_table(table_path(data_dir, "pages"), columns=["page_id", "url"])
            .to_pydict()
            .values()
        )
    )
    classified_rows = queries.url_verdicts(spark, data_dir).collect()
    actual = Counter(
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in classified_rows
    )
    assert actual == Counter(
        (page_id, *match_url_rule(url, queries.URL_RULES))
        for page_id, url in urls.items()
    )
    host_verdicts = {
        (row.host, row.verdict) for row in classified_rows if row.rule is None
    }
    assert len(host_verdicts) == len(dict(host_verdicts)) and set(
        dict(host_verdicts).values()
    ) == {"allow", "block"}
