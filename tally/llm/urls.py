"""Judge page addresses by host rules and by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over
an address. Only terms that stand alone count: no letter may touch them. One
strict term rejects an address, and so do several different soft terms.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms of adult, gambling and fraud sites.
STRICT = ("casino", "escort", "hentai", "malware", "milf", "nude", "phishing", "porn", "warez", "xxx")
#: Terms that ordinary addresses hold too, but seldom together.
SOFT = ("ads", "affiliate", "bet", "bonus", "cheap", "click", "deal", "free", "sex", "track", "win")
#: Each term's weight; an address is rejected from a weight of ``REJECT_AT``.
VOCABULARY = dict.fromkeys(STRICT, 2) | dict.fromkeys(SOFT, 1)
REJECT_AT = 2


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


@lru_cache
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def terms_in(text: str | None, terms: tuple[str, ...]) -> list[str]:
    """The different terms that stand alone in ``text``, in the order of the alphabet."""
    text, found = (text or "").lower(), set()
    for last, term in _automaton(terms).iter(text) if terms else ():
        first = last + 1 - len(term)
        if not text[max(first - 1, 0) : first].isalpha() and not text[last + 1 : last + 2].isalpha():
            found.add(term)
    return sorted(found)


def judged_urls(pages: DataFrame, rules: dict[str, str], vocabulary: dict[str, int] = VOCABULARY) -> DataFrame:
    """Per page: ``page_id, host, path, rule, terms, verdict`` (allow or block).

    ``rules`` gives a verdict for a host with its subdomains and the paths
    that start alike, such as ``example.com/en/``. The longest rule that fits
    decides; without one, the vocabulary does. A null address, or one without
    ``://``, has no host and path. Other columns of ``pages`` are ignored.
    """
    words = tuple(sorted(vocabulary))

    @F.pandas_udf("array<string>")
    def terms(urls: pd.Series) -> pd.Series:
        return urls.map(lambda url: terms_in(url, words))

    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, rest = rule.partition("/")
        at_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fitting.append(F.when(at_host & F.col("path").startswith(slash + rest), F.lit(rule)))
    judged = judged.withColumn("rule", F.coalesce(*fitting, F.lit(None).cast("string"))).withColumn("terms", terms("url"))
    weight = F.lit(0)
    for word in words:
        weight = weight + F.when(F.array_contains("terms", word), vocabulary[word]).otherwise(0)
    verdict = F.when(weight >= REJECT_AT, "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", "terms", verdict.alias("verdict"))
