"""Url verdicts against brute force on rules and urls made up here."""

from __future__ import annotations

import random
import re

import pytest

from treatlift.llm import url_filters
from treatlift.llm.joins import look_up


def expected(url, rules, default):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda x: x[0].lower(), host)
    fits = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in ((h.lower(), p or "", verdict) for h, p, verdict in rules if h)
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


@pytest.mark.parametrize("filter_bytes", [32, 1 << 20])  # one block lets nearly all pass to the join
def test_verdicts_match_brute_force(spark, filter_bytes):
    rng = random.Random(3)
    labels, parts = ["a", "b", "cc", "é", "com", "net"], ["", "x", "xy", "ü/", "y/x", "/"]

    def host():
        return ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))

    rules = [(host(), "/" + rng.choice(parts), rng.choice(["allow", "block"])) for _ in range(150)]
    rules += [("COM", None, "block"), (None, "/", "block"), ("", "/", "block")]
    urls = [None, "", "a.com/x", "http://", "http://a.com", "HTTP://A.Com?x#y", "x://com.", "x://.com/", "x://a..com/x\ny", "u://v://w"]
    urls += ["http://" + "a." * 3000 + "com/" + "x" * 50_000]
    urls += [f"https://{host()}/{rng.choice(parts)}{rng.choice(parts)}{rng.choice(['', '?x=/y', '#/x'])}" for _ in range(600)]
    rows = [(i // 2, url, "clash", "clash") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    found = url_filters.judge_urls(pages, spark.createDataFrame(rules, url_filters.RULES), "unknown", filter_bytes)
    want = [(i // 2, *expected(url, rules, "unknown")) for i, url in enumerate(urls)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert url_filters.judge_urls(pages.limit(0), spark.createDataFrame(rules, url_filters.RULES)).count() == 0
    alone = url_filters.judge_urls(pages, spark.createDataFrame([], url_filters.RULES))
    assert {(row.rule, row.verdict) for row in alone.collect()} == {(None, "allow")}


def test_frequent_keys_are_looked_up_like_rare_ones(spark):
    keys = [1] * 3000 + [2] * 2000 + [None] * 1500 + [3, 4, 4]
    rows = spark.createDataFrame([(key, at) for at, key in enumerate(keys)], "key int, at int")
    table = spark.createDataFrame([(1, "one"), (3, "three"), (5, "five")], "key int, name string")
    found = {row.at: row.name for row in look_up(rows, table, ["key"]).collect()}
    assert found == {at: {1: "one", 3: "three"}.get(key) for at, key in enumerate(keys)}
