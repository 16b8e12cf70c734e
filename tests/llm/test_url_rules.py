"""URL verdicts against a plain look through all rules."""

from __future__ import annotations

import random
import re

from clipstat.llm import url_rules

SCHEMA = "page_id long, url string"


def _judged_plainly(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [
        (len(h + p), len(h), h + p, verdict) for h, p, verdict in rules
        if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def _rules(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def test_verdicts_match_a_plain_look_through(spark):
    draw = random.Random(5)
    label = lambda: draw.choice(["a", "b", "org", "com", "é", "A"])
    place = lambda: "".join(draw.choices(["/", "a", "b", "ab", "é"], k=draw.randint(0, 4)))
    rules = list({
        (h, p): (h, p, draw.choice(["allow", "block"]))
        for h, p in ((".".join(label().lower() for _ in range(draw.randint(1, 3))), place()) for _ in range(40))
    }.values())
    urls = [
        draw.choice(["http://", "HTTPS://", "", "x://y://"]) + ".".join(label() for _ in range(draw.randint(0, 4)))
        + place() + draw.choice(["", "?a://b/", "#/a", ":80/a"])
        for _ in range(500)
    ]
    urls += [None, "", "://", "http://org", "http://org/", "http://xorg/", "http://" + "a." * 20_000 + "org/" + "a" * 50_000, urls[0]]
    pages = list(enumerate(urls))
    found = url_rules.verdicts(spark.createDataFrame(pages, SCHEMA), _rules(spark, rules))
    assert sorted(map(tuple, found.collect())) == sorted((i, *_judged_plainly(url, rules)) for i, url in pages)


def test_colliding_prefixes_are_told_apart(spark, monkeypatch):
    rules = [("org", "/a", "block"), ("b.org", "/", "block"), ("com", "/", "allow")]
    monkeypatch.setattr(url_rules, "_prefix", lambda digest: url_rules.F.length(digest).cast("long"))
    pages = spark.createDataFrame([(1, "http://b.org/a"), (2, "http://org/b"), (3, "http://com/")], SCHEMA)
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.verdicts(pages, _rules(spark, rules)).collect()}
    assert found == {1: ("b.org/", "block"), 2: (None, "allow"), 3: ("com/", "allow")}


def test_ties_repeats_nulls_and_empty_tables(spark):
    rules = _rules(spark, [("org", "/a", "allow"), ("org", "/a", "block"), (None, "/", "block"), ("com", None, "block"), ("", "", "block")])
    pages = spark.createDataFrame([(1, "http://org/a")] * 3 + [(None, "http://com/"), (None, None)], SCHEMA)
    found = sorted((r.verdict, r.rule or "") for r in url_rules.verdicts(pages, rules).collect())
    assert found == [("allow", "")] * 2 + [("block", "org/a")] * 3
    assert url_rules.verdicts(pages, rules.limit(0)).where("verdict = 'allow'").count() == 5
    assert url_rules.verdicts(pages.limit(0), rules).count() == 0


def test_only_the_named_columns_are_used(spark):
    pages = spark.createDataFrame([(1, "u", "http://b.org/", "x")], "id long, url string, address string, host string")
    found = url_rules.verdicts(pages, _rules(spark, [("org", "/", "block")]), "id", "address")
    assert [tuple(r) for r in found.collect()] == [(1, "b.org", "/", "org/", "block")]
