"""Tests for URL filtering rules and host reputation with hierarchical smoothing."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.sql import rows
from trug.llm import urls
from trug.llm.host_reputation import filter_urls, prior_strength, heuristic_spam_label
from trug.llm.jobs import URL_RULES
from trug.sources.tables import create_local_dataframe


def test_applies_longest_matching_rule_without_python_udfs(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "http://Example.ORG/es/x?u=ftp://b/c",
            "example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "x://a.example.org/en/17#/es/",
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        ("http://shop.com:80/de/", "shop.com:80", "/de/", None, "allow"),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        *[
            (
                "://com/fr/" + "x" * 100_000,
                "com",
                "/fr/" + "x" * 100_000,
                "com/fr/",
                "allow",
            )
        ]
        * 2,
    ]
    input_rows = [(case[0], 1, 2) for case in cases]
    pages_df = create_local_dataframe(
        spark, input_rows, "url STRING, site INT, host INT"
    )
    verdicts_df = filter_urls(pages_df, lit(None).cast("boolean"), URL_RULES)
    actual_df = verdicts_df.filter("site = 1").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert sorted(rows(actual_df), key=repr) == sorted(cases, key=repr)
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_extracts_registered_domain_and_public_suffix(spark):
    cases = [
        ("", "", ""),
        ("10.0.0.1:8080", "10.0.0.1", "[ip]"),
        ("[::1]", "[::1]", "[ip]"),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me:pw@www.example.com.:443", "example.com", "com"),
        ("x.me.pages.test", "me.pages.test", "pages.test"),
    ]
    hosts_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "host STRING"
    )
    host = urls.normalize_host(col("host"))
    suffixes = ["pages.test"]
    parsed_df = hosts_df.select(
        "host",
        urls.extract_registered_domain(host, suffixes),
        urls.extract_public_suffix(host, suffixes),
    )
    assert rows(parsed_df) == cases


def test_recovers_prior_strength_from_beta_binomial_samples(spark):
    rng, host_stats = random.Random(1), []
    for i in range(3000):
        mean, num_pages = (0.2, 0.6)[i % 2], rng.randint(1, 60)
        rate = rng.betavariate(12 * mean, 12 * (1 - mean))
        host_stats.append(
            (str(mean), sum(rng.random() < rate for _ in range(num_pages)), num_pages)
        )
    stats_df = create_local_dataframe(
        spark, host_stats, "domain STRING, bad DOUBLE, labelled DOUBLE"
    )
    assert prior_strength(stats_df, "domain") == pytest.approx(12, rel=0.15)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_sparse_host_estimates_shrink_toward_domain_rate(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("trug.llm.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    host_labels = {f"h{i}.farm.com": [True] * 19 + [False] for i in range(8)}
    host_labels |= {f"h{i}.news.com": [False] * 19 + [True] for i in range(8)}
    host_labels |= {
        "unseen.farm.com": [None],
        "lucky.farm.com": [False],
        "unlucky.news.com": [True],
        "hacked.news.com": [True] * 300,
        "unseen.else.org": [None],
    }
    pages = [
        (f"http://{host}/", is_bad)
        for host in host_labels
        for is_bad in host_labels[host]
    ]
    pages_df = create_local_dataframe(spark, pages, "url STRING, bad BOOLEAN")
    results = filter_urls(pages_df, col("bad")).collect()
    by_host = {row.host: row for row in results}
    assert len(results) == len(pages)
    blocked = {host for host, row in by_host.items() if row.verdict == "block"}
    assert blocked >= {"hacked.news.com", "h0.farm.com"}
    assert not blocked & {"unlucky.news.com", "unseen.else.org", "h0.news.com"}
    assert (
        by_host["unseen.farm.com"].bad_rate
        > 0.8
        > by_host["lucky.farm.com"].bad_rate
        > 0.5
    )
    assert by_host["unlucky.news.com"].bad_rate < 0.5


def test_spam_heuristic_flags_spam_and_returns_null_for_missing_pages(spark):
    # All hosts and pages are synthetic.
    cases = [
        ("http://Casino-win.test/", None, True),
        ("http://roads.test/", "<p>A | B | C!! Fine.</p>", False),
        ("http://roads.test/", "a | b | c | d | e | f", True),
        (None, "BUY!! NOW!! OR!! NEVER!! EVER!!", True),
        (None, None, None),
    ]
    pages_df = create_local_dataframe(
        spark, cases, "url STRING, html STRING, expected BOOLEAN"
    )
    labelled_df = pages_df.select(
        "expected", heuristic_spam_label(col("url"), col("html"))
    )
    assert all(expected == actual for expected, actual in labelled_df.collect())
