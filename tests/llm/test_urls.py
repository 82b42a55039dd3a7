"""Address rules and vocabulary on invented addresses."""

from __future__ import annotations

from tally.llm.urls import judged_urls, terms_in

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_verdicts(spark):
    # Invented addresses.
    cases = {
        "http://a.example.com/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/#top": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/porn/": ("example.com", "/porn/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://x.net/ES/ads-track": ("x.net", "/ES/ads-track", None, "block"),
        "https://x.net/ads/ads": ("x.net", "/ads/ads", None, "allow"),
        "ftp://casino.org?u=http://x.com/": ("casino.org", "", None, "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").selectExpr("*", "1 AS rule", "'h' AS host")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages, RULES).collect()}
    assert found == dict(enumerate(cases.values()))
    assert judged_urls(pages.limit(0), {}).collect() == []


def test_terms_stand_alone():
    terms = ("bet", "better", "sex")
    assert terms_in("Essex-sex/alphabet_bet2", terms) == ["bet", "sex"]
    assert terms_in("better", terms) == ["better"]
    assert terms_in("öbet betö", terms) == []
