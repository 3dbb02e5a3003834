"""Tests for URL rules and host reputation. All hosts and outcomes are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from skytally.llm import urls
from skytally.llm.jobs import URL_RULES
from tests.llm.support import collect_dicts, with_conflicting_columns
from tests.support import create_dataframe, get_physical_plan, collect_rows

OUTCOME_SCHEMA = "url string, bad boolean"
# URL -> (host, path, rule, verdict)
URL_RULE_CASES = {
    "https://WWW.Example.com/en/a?b=/c#d": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/x": ("badexample.com", "/en/x", "com/", "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "x://net/es/\n://y": ("net", "/es/\n://y", "net/es/", "block"),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
    "file:///fr/": ("", "/fr/", None, "allow"),
    "example.net/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.net/fr/"
    + "x" * 100_000: ("a.net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
}


def make_page_rows(host: str, n_pages: int, n_bad: int) -> list[tuple]:
    return [(f"http://{host}/{page}", page < n_bad) for page in range(n_pages)]


def test_applies_longest_matching_rule_and_defaults_to_allow_without_outcomes(spark):
    reputation = urls.fit_reputation(
        create_dataframe(spark, [(None, True), ("http://a.org", None)], OUTCOME_SCHEMA)
    )
    pages_df = create_dataframe(
        spark, [(url,) for url in [*URL_RULE_CASES, *URL_RULE_CASES]], "url string"
    )
    classified_df = urls.classify_urls(
        with_conflicting_columns(pages_df, "host", "bad_share", "site"),
        reputation,
        URL_RULES,
    )
    rows = collect_rows(classified_df.select("url", "host", "path", "rule", "verdict"))
    assert len(rows) == 2 * len(URL_RULE_CASES) and all(
        row[1:] == URL_RULE_CASES[row[0]] for row in rows
    )
    assert "site" in classified_df.columns and "Python" not in get_physical_plan(
        classified_df
    )
    assert urls.classify_urls(pages_df.limit(0), reputation).count() == 0


def test_hosts_with_few_pages_shrink_toward_domain_prior(spark):
    rows = [
        row
        for n in range(20)
        for row in make_page_rows(f"h{n % 2}.good{n // 2}.co.uk", 30, 2)
    ]
    rows += [
        row for n in range(8) for row in make_page_rows(f"h{n}.farm.co.uk", 30, 29)
    ]
    rows += make_page_rows("honest.farm.co.uk", 300, 3) + make_page_rows(
        "unlucky.good0.co.uk", 1, 1
    )
    rows += make_page_rows("10.0.0.1", 50, 50)
    expected_verdicts = {
        "h0.farm.co.uk": "block",
        "me@H0.farm.co.uk.:8080": "block",
        "honest.farm.co.uk": "allow",
        "unlucky.good0.co.uk": "allow",
        "stranger.co.uk": "allow",
        "10.0.0.1": "block",
    }
    hosts = [*expected_verdicts, "new.farm.co.uk", "new.good1.co.uk"]
    pages_df = create_dataframe(
        spark, [(host, f"http://{host}/") for host in hosts], "name string, url string"
    )
    classified_df = urls.classify_urls(
        pages_df, urls.fit_reputation(create_dataframe(spark, rows, OUTCOME_SCHEMA))
    )
    rows_by_host = {row["name"]: row for row in collect_dicts(classified_df)}
    assert {
        host: rows_by_host[host]["verdict"] for host in expected_verdicts
    } == expected_verdicts
    bad_shares = [
        rows_by_host[host]["bad_share"]
        for host in ("new.good1.co.uk", "stranger.co.uk", "new.farm.co.uk")
    ]
    assert bad_shares == sorted(set(bad_shares))


def test_prior_and_lower_bound_match_generating_beta_distribution(spark):
    rng = np.random.default_rng(1)
    bad_counts = rng.binomial(40, rng.beta(6, 14, 500)).tolist()
    outcomes_df = create_dataframe(
        spark,
        [
            row
            for n, count in enumerate(bad_counts)
            for row in make_page_rows(f"h{n}.a.org", 40, count)
        ],
        OUTCOME_SCHEMA,
    )
    reputation = urls.fit_reputation(outcomes_df)
    prior_strength = reputation.strengths["site"]
    assert prior_strength == pytest.approx(20, rel=0.25)

    (host_row,) = collect_dicts(
        urls.classify_urls(
            create_dataframe(spark, [("http://h0.a.org",)], "url string"), reputation
        )
    )
    alpha = bad_counts[0] + prior_strength * sum(bad_counts) / 20_000
    posterior = rng.beta(alpha, 40 + prior_strength - alpha, 200_000)
    assert host_row["bad_share"] == pytest.approx(posterior.mean(), abs=0.001)
    assert host_row["bad_share_at_least"] == pytest.approx(
        np.quantile(posterior, 0.05), abs=0.01
    )


def test_label_pages_flags_spam_and_malformed_html(spark):
    pages = [
        "<p>alphabets</p></HTML>",
        "<p>Free BETS!</p></html>",
        "<p>cut o",
        "",
        None,
    ]
    labeled_df = urls.label_pages(
        create_dataframe(
            spark, [("u", html) for html in pages], "url string, html string"
        )
    )
    assert [is_bad for _, is_bad in collect_rows(labeled_df)] == [
        False,
        True,
        True,
        True,
        None,
    ]
