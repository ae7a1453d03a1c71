"""URL rules and link propagation against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tripstar.llm import url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/")]
SCHEMA = "page_id bigint, url string, html string, host string, rule int"


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    (None, "", "", None, "allow"),
    ("no scheme.org/en/", "", "", None, "allow"),
    ("http://Blog.Example.ORG/en/12?x=http://a.com/de/", "blog.example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/2#top", "example.org", "/en/2", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    ("x://É.com/DE/", "É.com", "/DE/", None, "allow"),
    ("x\n://a.b.com/fr/x", "a.b.com", "/fr/x", "com/fr/", "allow"),
    ("http:///only/path", "", "/only/path", None, "allow"),
])
def test_rules(spark, url, host, path, rule, verdict):
    df = spark.createDataFrame([(1, url, None, "x", 1)], SCHEMA)
    assert [tuple(r) for r in url_filter.judge_pages(df, RULES).collect()] == [(1, host, path, rule, verdict)]


def test_links_decide_where_no_rule_fits(spark):
    def page(i, host, *targets):
        links = "".join(f"<a HREF='//{t}/x'>" for t in targets) + '<a href="/own">'
        return (i, f"http://{host}/p{i}", links, "x", 1)

    pages = [page(1, "good.org", "friend.net", "friend.net"), page(2, "friend.net", "FAR.net"), page(3, "far.net"),
             (4, "http://bad.com/de/", None, "x", 1), page(5, "fan.net", "bad.com"), page(6, "fanfan.net", "fan.net"),
             page(7, "alone.net"), page(8, "bad.com", "victim.net"), page(9, "victim.net"), page(9, "victim.net")]
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(spark.createDataFrame(pages, SCHEMA), RULES).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "block", 7: "allow", 8: "block",
                   9: "allow"}
    assert url_filter.judge_pages(spark.createDataFrame([], SCHEMA), RULES).count() == 0


def test_ranks(spark):
    links = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 4, ("d", "a"): 1}
    seeds = {"a": (0.5, 0.0), "c": (0.0, 0.25), "z": (0.1, 0.1)}
    trust = {h: seeds.get(h, (0, 0))[0] for h in "abcdz"}
    distrust = {h: seeds.get(h, (0, 0))[1] for h in "abcdz"}
    out, into = Counter(), Counter()
    for (a, b), n in links.items():
        out[a] += n
        into[b] += n
    for _ in range(5):
        more, less = defaultdict(float), defaultdict(float)
        for (a, b), n in links.items():
            more[b] += trust[a] * n / out[a]
            less[a] += distrust[b] * n / into[b]
        trust = {h: 0.15 * seeds.get(h, (0, 0))[0] + 0.85 * more[h] for h in trust}
        distrust = {h: 0.15 * seeds.get(h, (0, 0))[1] + 0.85 * less[h] for h in distrust}
    got = url_filter.propagate(
        spark.createDataFrame([(h, *map(float, s)) for h, s in seeds.items()], "host string, trust double, distrust double"),
        spark.createDataFrame([(*e, n) for e, n in links.items()], "source string, target string, links bigint"), rounds=5)
    rows = {r.host: (r.trust, r.distrust) for r in got.collect()}
    assert rows == {h: (pytest.approx(trust[h]), pytest.approx(distrust[h])) for h in trust}


def test_distrust_reaches_hosts_many_links_away(spark):
    links = [(f"h{i + 1}", f"h{i}", 1) for i in range(24)]
    got = url_filter.propagate(spark.createDataFrame([("h0", 0.0, 1.0)], "host string, trust double, distrust double"),
                               spark.createDataFrame(links, "source string, target string, links bigint"))
    assert {r.host: r.distrust for r in got.collect()} == {
        f"h{i}": pytest.approx(0.15 * 0.85 ** i) for i in range(25)}
