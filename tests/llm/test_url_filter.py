"""Tests for URL rules and trust propagation. All hosts are synthetic test data."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplens.llm import statements
from snaplens.llm.queries import URL_RULES, url_verdicts
from snaplens.llm.url_filter import (
    PropagationSettings,
    UrlRule,
    filter_urls,
    propagate_trust_scores,
)
from tests.comparing import assert_rows
from tests.llm.statements import query_duckdb

SCHEMA = "page_id bigint, url string, html string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected_by_url = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "ftp://É.com/de/x": ("É.com", "/de/x", "com/de/", "block"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://casino.com/en/": ("casino.com", "/en/", None, "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(None, url, None) for url in expected_by_url] * 2, SCHEMA
    )
    pages_df = pages_df.withColumns({"host": F.lit(1), "verdict": F.lit(2)})
    assert_rows(
        filter_urls(pages_df, URL_RULES).select("host", "path", "rule", "verdict"),
        [*expected_by_url.values()] * 2,
    )


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    outlinks = {
        "library.org": ["news.net"],
        "news.net": ["farm.net", "shop.net"],
        "casino.net": ["victim.net"],
        "farm.net": ["CASINO.net", "library.org"],
        "feeder.net": ["farm.net"],
        "www.feeder.net": [],
        "victim.net": ["victim.net"],
        "shop.net": [],
    }
    rows = [
        (
            0,
            f"http://{host}/",
            "".join(f"<A class=x HREF='//{target}/p'>" for target in outlinks[host]),
        )
        for host in outlinks
    ]
    rows.append(
        (0, "http://forum.net/", '<a href="https://casino.net" rel="nofollow">')
    )
    blocked_df = filter_urls(spark.createDataFrame(rows, SCHEMA), URL_RULES).where(
        "verdict = 'block'"
    )
    assert {row.host for row in blocked_df.collect()} == {
        "casino.net",
        "farm.net",
        "feeder.net",
        "www.feeder.net",
    }


def test_scores_match_pagerank_solution_on_skewed_graph(spark, salted_joins):
    rng = Random(1)
    edges = [
        (rng.randrange(50), rng.choice([0, rng.randrange(50)])) for _ in range(200)
    ]
    seeds_df = spark.createDataFrame(
        [("1", 1.0, None), ("0", 0.0, 0.5)],
        "host string, trust double, distrust double",
    )
    edges_df = spark.createDataFrame(
        [(str(src), str(dst)) for src, dst in edges], "source string, target string"
    )
    actual = np.zeros((2, 50))
    for row in propagate_trust_scores(
        edges_df, seeds_df, PropagationSettings(damping=0.3, tolerance=2e-4)
    ).collect():
        actual[:, int(row.host)] = row.trust, row.distrust

    adjacency = np.zeros((50, 50))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)
    for scores, matrix, seed_scores in zip(
        actual,
        (adjacency, adjacency.T),
        (np.eye(50)[1], 0.5 * np.eye(50)[0]),
        strict=True,
    ):
        degrees = np.maximum(matrix.sum(axis=1), 1)
        transitions = matrix / degrees[:, None]
        assert scores == pytest.approx(
            np.linalg.solve(
                np.eye(50) - 0.3 * transitions.T, 0.7 * seed_scores * degrees
            ),
            abs=2e-4,
        )


def test_query_blocks_link_farm_only_through_propagation(spark, tmp_path):
    link_farm = [
        (page_id, f"http://site{page_id}.net/", '<a href="http://casino.org/">')
        for page_id in range(200)
    ]
    pages_df = spark.createDataFrame(
        [*link_farm, (200, "http://casino.org/", ""), (201, "http://other.net/", "")],
        SCHEMA,
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows(
        url_verdicts(spark, str(tmp_path)).where("verdict = 'block'").select("page_id"),
        zip(range(200)),
    )
    assert (
        filter_urls(pages_df, URL_RULES, settings=PropagationSettings(rounds=0))
        .where("verdict = 'block'")
        .isEmpty()
    )


def test_handles_tied_rules_and_very_long_rows(spark):
    rules = [
        UrlRule("allow", "a.net", "/"),
        UrlRule("block", "net", "/x/"),
        UrlRule("block", "bad.net"),
    ]
    parent_domain = "b." * 126 + "net"
    long_html = "<a " * 100_000 + '<a href="//bad.net">'
    html_by_url = {
        "a.net/x/" + "y" * 500_000: "",
        "bad.net/": "",
        parent_domain: long_html,
        "c." * 50_000 + parent_domain: "",
    }
    pages_df = spark.createDataFrame(
        [(0, f"http://{url}", html) for url, html in html_by_url.items()], SCHEMA
    )
    expected = [
        ("net/x/", "block"),
        ("bad.net/", "block"),
        (None, "block"),
        (None, "block"),
    ]
    assert_rows(filter_urls(pages_df, rules).select("rule", "verdict"), expected)


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    rule_verdicts_df = url_verdicts(spark, sample_dir).withColumn(
        "verdict", F.expr("if(rule IS NULL, NULL, verdict)")
    )
    assert_rows(
        rule_verdicts_df.drop("trust", "distrust"),
        query_duckdb(sample_dir, statements.URL_RULE_VERDICTS),
    )
