"""Address parts, rules and host reputation against plain Python."""

from __future__ import annotations

import math
import re

import pytest

from quarry.llm import url_filter

URLS = ["http://A.Example.com/en/1?x=/y", "https://www.example.com/en/", "http://www.example.com/de/#/en/", None, "", "no address",
        "http://example.com", "http://example.com?a/b", "x://y://z/w", "http://notexample.com/en/", "http://b.net/es/", "http://b.net/fr",
        "http://net/fr/1", "://", "http://c.org:80/a\nb#c", "HTTP://É.COM/É/"]


def judge(url):
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    best = max((r for r, _ in url_filter.RULES
                if (host + "/").endswith("." + r.split("/")[0] + "/") or host == r.split("/")[0]
                if path.startswith("/" + r.split("/", 1)[1])), key=len, default=None)
    return host, path, best


def test_parts_and_rules(spark):
    rows = [(i, u, "x", 1) for i, u in enumerate(URLS)] * 2
    out = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, n int"), url_filter.RULES).collect()
    assert len(out) == len(rows)
    for r in out:
        want = judge(URLS[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == want
        if want[2]:
            assert r["verdict"] == dict(url_filter.RULES)[want[2]]
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(none, url_filter.RULES).count() == 0


def test_registered_domains(spark):
    want = {"a.b.example.com": ("com", "example.com"), "example.com:8080": ("com", "example.com"), "x.example.co.uk": ("co.uk", "example.co.uk"),
            "co.uk": ("uk", "co.uk"), "10.0.0.1": ("10.0.0.1",) * 2, "localhost": ("localhost",) * 2, "": ("", "")}
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    suffix, domain = url_filter.registered(hosts["host"])
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", suffix, domain).collect()} == want


def shrunk(counts):
    """The shares and bounds, level by level, with plain loops; counts are (suffix, domain, host) -> (n, bad)."""
    above, weight = {(): (*(sum(c[k] for c in counts.values()) for k in (0, 1)), 0.5)}, 2
    for depth in (1, 2, 3):
        rows = {}
        for key, (n, bad) in counts.items():
            a, b = rows.get(key[:depth], (0, 0))
            rows[key[:depth]] = a + n, b + bad
        prior = {}
        for key, (n, bad) in rows.items():
            all_n, all_bad, mean = above[key[:-1]]
            prior[key] = (weight * mean + all_bad - bad) / (weight + all_n - n)
        noise = {k: n * prior[k] * (1 - prior[k]) for k, (n, _) in rows.items()}
        excess = sum((b - n * prior[k]) ** 2 - noise[k] for k, (n, b) in rows.items())
        weight = 1 / min(max(excess / sum(noise[k] * (n - 1) for k, (n, _) in rows.items()), 0.001), 0.5) - 1
        above = {k: (*rows[k], prior[k]) for k in rows}
    share = {k: ((weight * mean + bad) / (weight + n), weight + n) for k, (n, bad, mean) in above.items()}
    return {k[2]: (m, m - url_filter.Z * math.sqrt(m * (1 - m) / (w + 1))) for k, (m, w) in share.items()}


def test_hosts_borrow_from_their_domain(spark):
    # Made-up hosts: one domain full of bad pages, clean ones, and hosts that nothing is known of.
    counts = {("com", "spam.com", f"h{i}.spam.com"): (20, 19) for i in range(8)}
    counts |= {("com", f"site{i}.com", f"site{i}.com"): (15, i % 2) for i in range(30)}
    counts |= {("com", "spam.com", "new.spam.com"): (0, 0), ("com", "new.com", "new.com"): (0, 0),
               ("com", "one.com", "one.com"): (1, 1), ("org", "far.org", "far.org"): (0, 0)}
    rows = [(k[2], n, bad) for k, (n, bad) in counts.items()] + [(None, 5, 5), ("new.com", None, None)]
    out = {r["host"]: r for r in url_filter.host_reputation(
        spark.createDataFrame(rows, "host string, n long, bad long")).collect()}
    want = shrunk(counts)
    assert set(out) == set(want)
    for host, (share, bound) in want.items():
        assert (out[host]["share"], out[host]["bound"]) == pytest.approx((share, bound))
    assert out["h1.spam.com"]["bound"] > 0.5 and out["new.spam.com"]["share"] > 0.5 > out["new.com"]["share"]
    assert all(out[h]["bound"] < 0.5 for h in ("one.com", "new.com", "far.org", "site1.com"))
    pages = spark.createDataFrame([(1, "http://h1.spam.com/a"), (2, "http://one.com/a")], "page_id long, url string")
    known = spark.createDataFrame(rows, "host string, n long, bad long")
    judged = url_filter.judge_urls(pages, [], outcomes=known).collect()
    assert {r["page_id"]: r["verdict"] for r in judged} == {1: "block", 2: "allow"}
