"""Raked sampling against a plain fitting loop, and its kept token shares."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tally.llm import mixing
from tally.llm.mixing import sampled_mixture, shares_reached, tempered, token_shares, topic_of

TARGETS = {"source": {"a": 0.3, "b": 0.3}, "lang": {"en": 0.5, "de": 0.3}}


def _docs(spark, n=20000):
    source = F.when(F.col("id") % 3 == 0, "b").when(F.col("id") % 10 == 1, "c").when(F.col("id") % 97 != 1, "a")
    lang = F.when(F.col("id") % 7 < 4, "en").when(F.col("id") % 11 < 6, "de").otherwise("fr")
    return spark.range(n).select(
        F.col("id").alias("doc_id"), source.alias("source"), lang.alias("lang"), (F.col("id") % 50).alias("n_tokens")
    )


def test_probabilities_and_shares(spark):
    docs = _docs(spark).withColumn("sampled", F.lit("old")).withColumn("weight", F.lit("x"))
    rows = sampled_mixture(docs, TARGETS).collect()
    assert len(rows) == 20000
    group = lambda r: (r.source if r.source in ("a", "b") else "", r.lang if r.lang in ("en", "de") else "")
    tokens = {}
    for r in rows:
        tokens[group(r)] = tokens.get(group(r), 0) + max(r.n_tokens, 1)
    weight = dict(tokens)
    for _ in range(200):
        for k, shares in enumerate(TARGETS.values()):
            for value in [*shares, ""]:
                cells = [c for c in weight if c[k] == value]
                scale = shares.get(value, 1 - sum(shares.values())) / sum(weight[c] for c in cells)
                for c in cells:
                    weight[c] *= scale
    most = max(weight[c] / tokens[c] for c in weight)
    for r in rows[::97]:
        assert r.probability == pytest.approx(weight[group(r)] / tokens[group(r)] / most, rel=1e-4)
    kept = [r for r in rows if r.sampled]
    total = sum(r.n_tokens for r in kept)
    for k, shares in enumerate(TARGETS.values()):
        for value, share in shares.items():
            assert sum(r.n_tokens for r in kept if group(r)[k] == value) / total == pytest.approx(share, abs=0.02)


def test_shares_and_topics(spark):
    docs = _docs(spark)
    shares = token_shares(docs, "source")
    found = dict(shares.collect())
    assert set(found) == {"a", "b", "c"} and sum(found.values()) < 1
    even = dict(tempered(shares, 0.0).collect())
    assert len({round(v, 9) for v in even.values()}) == 1
    assert sum(dict(tempered(shares, 0.7).collect()).values()) == pytest.approx(sum(found.values()))
    # Invented texts.
    texts = ["Copyright 2020, see http://x.example", "mail me@x.example", "see https://x.example", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(topic_of(F.col("text"))).collect()
    assert [r[0] for r in found] == ["legal", "contact", "web", "general", "general"]


@pytest.mark.parametrize("one_task", [100_000, 0])
def test_each_of_many_sources_has_its_target(spark, monkeypatch, one_task):
    monkeypatch.setattr(mixing, "ONE_TASK", one_task)
    # 150 sources below 1 % of the tokens each, the last ones twice as large as the first, beside a large one.
    source = F.when(F.col("id") % 2 == 0, "large").otherwise(F.concat(F.lit("s"), (F.col("id") % 450 / 3).cast("int")))
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), source.alias("source"), F.when(source > "s5", 2).otherwise(1).alias("n_tokens"))
    targets = tempered(token_shares(docs, "source"), 0.5)
    rows = sampled_mixture(docs, {"source": targets}, rounds=2).groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("probability")).alias("n"))
    kept, wanted = dict(rows.collect()), dict(targets.collect())
    assert len(kept) > 100
    assert {s: n / sum(kept.values()) for s, n in kept.items()} == pytest.approx(wanted)


def test_rare_sources_hardly_change_the_sample(spark):
    many = _docs(spark).fillna("a").select("*", F.lit("own").alias("key_0"))
    # Each has a source and a language of its own.
    rare = spark.range(20).select(
        (F.col("id") + 20000).alias("doc_id"), F.concat(F.lit("rare"), "id").alias("source"),
        F.concat(F.lit("x"), "id").alias("lang"), F.lit(3).alias("n_tokens"), F.lit("own").alias("key_0"),
    )
    kept = []
    for docs in (many, many.unionByName(rare)):
        targets = {c: tempered(token_shares(docs, c), 0.9) for c in ("source", "lang")}
        out = sampled_mixture(docs, targets, tokens_kept=0.85)
        assert out.columns == [*docs.columns, "probability", "sampled"] and out.where("key_0 = 'own'").count() == docs.count()
        expected, total = out.agg(F.sum(F.greatest("n_tokens", F.lit(1)) * F.col("probability")), F.sum(F.greatest("n_tokens", F.lit(1)))).first()
        assert expected / total == pytest.approx(0.85)
        kept.append(out.where("sampled").count())
    assert kept[1] == pytest.approx(kept[0], rel=0.01)
    assert out.where("source LIKE 'rare%' AND NOT sampled").count() == 0


def test_missed_targets_are_told(spark):
    docs = _docs(spark)
    with pytest.warns(UserWarning, match="source miss their share of tokens; 'c' gets"):
        out = sampled_mixture(docs, {"source": {"c": 0.6, "a": 0.2, "b": 0.2}}, tokens_kept=0.9)
    wanted = spark.createDataFrame([("c", 0.6), ("none", 0.1)], "value string, share double")
    reached = {r.value: (r.target, r.share) for r in shares_reached(out, "source", wanted).collect()}
    assert reached["none"] == (0.1, 0.0)
    assert reached["c"][0] == 0.6 and 0 < reached["c"][1] < 0.2


def test_no_rows(spark):
    none = _docs(spark, 0)
    assert token_shares(none, "lang").collect() == []
    assert sampled_mixture(none, {"source": {}, "lang": {}}).collect() == []
    one = sampled_mixture(_docs(spark, 1), {"source": {}, "lang": {"de": 1.0}}).collect()
    assert len(one) == 1
