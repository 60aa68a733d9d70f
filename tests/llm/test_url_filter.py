"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest

from tests.compare import rows
from tests.llm.samples import add_conflicting_columns
from tests.samples import make_df
from waypost.llm.jobs import URL_RULES
from waypost.llm.url_filter import UrlRule, TermBlocklist, classify_urls


def collect_url_verdicts(spark, urls, *columns, **options):
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id bigint, url string", enumerate(urls)), "verdict"
    )
    return [
        row[1:] for row in rows(classify_urls(pages_df, **options), "page_id", *columns)
    ]


def test_rule_matching_agrees_with_linear_scan(spark):
    rng = random.Random(0)
    hosts = [
        "example.com",
        "WWW.Example.com",
        "a.www.example.com",
        "notexample.com",
        "com",
        "net",
    ]
    hosts += ["x.net", "internet", "example.com:80", "example.org", "É.net", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/x",
        "/es/1",
        "/fr/",
        "/x/en/",
        "/es/a://b",
    ]
    suffixes = ["", "?to=http://example.com/en/", "#/fr/"]
    cases = [(rng.choice(hosts), rng.choice(paths)) for _ in range(500)]

    def build_expected_row(host, path):
        host = host.encode().lower().decode()
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return (
            host,
            path,
            *max(matches, key=lambda match: len(match[0]), default=(None, "allow")),
        )

    urls = [f"https://{host}{path}{rng.choice(suffixes)}" for host, path in cases]
    actual = collect_url_verdicts(
        spark, urls, "host", "path", "rule", "verdict", rules=URL_RULES
    )
    assert actual == [build_expected_row(*case) for case in cases]


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://CASINO24.example/": ("block", 1, 0),
        "http://a.example/%63asino": ("block", 1, 0),
        "http://a.example/" + "long/" * 50_000 + "?q=free_bets": ("block", 1, 2),
        "http://montecasino.example/essex/alphabet": ("allow", 0, 0),
        "http://poker.example/poker/poker": ("allow", 0, 1),
        "http://poker.example/bonus": ("block", 0, 2),
        "http://a.example/free-hot-tea": ("allow", 0, 2),
        "casino": ("block", 1, 0),
    }
    assert collect_url_verdicts(
        spark, cases, "verdict", "strict_hits", "soft_hits"
    ) == list(cases.values())


def test_rules_override_blocklist_and_break_ties_deterministically(spark):
    rules = [
        UrlRule("allow", "b.org", "/"),
        UrlRule("block", "org", "/xy"),
        UrlRule("block", "net"),
        UrlRule("allow", "net"),
    ]
    urls = ["http://casino.b.org/xy", "http://a.net"]
    actual = collect_url_verdicts(spark, urls, "rule", "verdict", rules=rules)
    assert actual == [("b.org/", "allow"), ("net", "block")]
    with pytest.raises(ValueError, match="verdict"):
        collect_url_verdicts(spark, urls, rules=[UrlRule("maybe", "org")])


def test_handles_invalid_urls_and_empty_inputs(spark):
    urls = [None, None, "", "example.com/en/"]
    actual = collect_url_verdicts(
        spark, urls, "host", "path", "rule", "verdict", rules=URL_RULES
    )
    assert actual == [("", "", None, "allow")] * 4
    assert collect_url_verdicts(
        spark, ["casino"], "verdict", vocabulary=TermBlocklist((), ())
    ) == [("allow",)]
    assert collect_url_verdicts(spark, [], "verdict") == []
