"""URL verdicts against a check of every rule, over URLs made up for the test."""

from __future__ import annotations

from activitylake.llm import url_rules

URLS = [
    None, "", "no scheme.com/en/", "http://EXAMPLE.com/en/1?x=/y#z", "https://www.example.com/en/a/b/c", "http://www.example.com/EN/",
    "http://sub.www.example.com/en/", "http://a.net/es/1", "http://a.net/es", "http://net/fr/", "http://anet/fr/", "http://x.org/en/",
    "http://badexample.com/en/2", "http://example.com?/en/", "http://example.com#/en/", "http://example.com", "http://", "://com/",
    "x://a.com/b://c.net/es/", "http://example.com//en/", "http://one.example.com/page.html", "http://one.example.com/page.html/x",
    "http://" + "a." * 3000 + "com/" + "b/" * 3000, "http://a\nb.com/en\n/", "http://é.net/fr/ü", "http://a.net/es/1",
]
RULES = [*url_rules.PAGE_RULES, ("block", "one.example.com/page.html"), ("allow", "org/"), ("block", "org/"), ("block", "net/e"), ("block", "x.org")]


def expected(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for verdict, rule in RULES:
        name, slash, tail = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + tail):
            fits.append((len(rule), rule, verdict))
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return url, host, path, rule, verdict


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(u, "taken") for u in URLS], "url string, rule string").repartition(3)
    rules = spark.createDataFrame([*RULES, ("block", None)], "verdict string, rule string")
    got = url_rules.judge(pages, rules)
    assert got.columns == ["url", "host", "path", "rule", "verdict"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(expected(u)) for u in URLS)


def test_no_rules_and_no_pages(spark):
    pages, none = spark.createDataFrame([("http://a.com/",)], "url string"), spark.createDataFrame([], "verdict string, rule string")
    assert [tuple(r) for r in url_rules.judge(pages, none).collect()] == [("http://a.com/", "a.com", "/", None, "allow")]
    assert url_rules.judge(pages.limit(0), none).count() == 0
