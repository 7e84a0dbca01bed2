"""URL verdicts from filter cascades against a plain search of the rules (URLs are made up)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stratus.llm.url_rules import build_cascade, judge_urls
from stratus.session import run_folder

RULES = "host string, path string, verdict string"
RULE_ROWS = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.COM", "/de/", "block"),
             ("org", "/fr/", "allow"), ("a.example.net", "/en/x", "block"), ("both.org", "/", "allow"),
             ("both.org", "/", "block"), (None, "/", "block"), ("lost.org", "no-slash", "block")]


def plain_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if h and p.startswith("/")
            for h in [h.lower()] if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(4)
    urls = [None, "", "no scheme.net/en/", "http://", "https://NET/", "http://net", "x://net?/en/",
            "http://a.EXAMPLE.net/en/x/1#t", "http://xexample.net/en/", "http://é.both.org/ü",
            "http://first.net/http://org/fr/", "http://org/fr/" + "y" * 50_000, "http://a..net/", "http://.net/\n?"]
    for _ in range(600):
        host = ".".join(rng.choices(["a", "b", "example", "net", "org", "com", "both"], k=rng.randint(1, 4)))
        urls.append(f"http://{host}{rng.choice(['', '/', '/en/', '/de/', '/fr/1', '/en/x'])}"
                    f"{rng.choice(['', '?q=/en/', '#/fr/'])}")
    rows = [(i, u, "kept out") for i, u in enumerate(urls)] + [(3, urls[7], ""), (None, urls[7], "")]
    return spark.createDataFrame(rows, "page_id long, url string, host string"), rows


@pytest.mark.parametrize("most", [1 << 20, 4])
def test_longest_fitting_rule_decides(spark, pages, most):
    table, rows = pages
    got = judge_urls(table, spark.createDataFrame(RULE_ROWS, RULES), max_filter_bytes=most).collect()
    want = sorted(((i, *plain_verdict(u, RULE_ROWS)) for i, u, _ in rows), key=str)
    assert sorted((tuple(r) for r in got), key=str) == want


def test_cascade_tells_many_keys_apart(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("k"), F.col("id")).alias("key"), "id")
    listed, others = keys.where("id % 7 = 0").select("key"), keys.where("id % 7 > 0").select("key")
    cascade = build_cascade(listed, others, run_folder(spark, "cascade-test"))
    assert len(cascade.filters) > 1
    wrong = keys.where(cascade.holds(F.col("key")) != (F.col("id") % 7 == 0))
    assert wrong.count() == 0


def test_empty_tables(spark, pages):
    none = spark.createDataFrame([], RULES)
    assert judge_urls(pages[0].limit(0), spark.createDataFrame(RULE_ROWS, RULES)).count() == 0
    assert {(r.rule, r.verdict) for r in judge_urls(pages[0], none, default="block").collect()} == {
        (None, "block")}
