import math
from collections import Counter

from lifelog.llm import url_filter

URLS = {
    "https://A.Example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
    "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://x.com/fr/a": ("x.com", "/fr/a", "com/fr/", "allow"),
    "http://x.com/de/a://b": ("x.com", "/de/a://b", "com/de/", "block"),
    "http://x.org?q=/": ("x.org", "", None, None),
    "no scheme.org/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
    "http://x.net/" + "é\n" * 20_000: ("x.net", "/" + "é\n" * 20_000, None, None),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)] + [(None, None, None), (1, "http://x.com/fr/a", "")],
                                  "page_id long, url string, host string")
    found = {(r.page_id, r.host): r for r in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(URLS) + 2
    for i, (host, path, rule, verdict) in enumerate(URLS.values()):
        row = found[i, host]
        assert (row.path, row.rule) == (path, rule) and row.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_scores_follow_the_smoothed_models(spark):
    known = [("aab", True), ("ab", True), ("bba", False), ("ac", False), ("b", False)]
    frame = spark.createDataFrame(known, "t string, accepted boolean")
    judged = frame.select("accepted", url_filter.grams(frame.t).alias("grams"))
    model = url_filter.log_ratios(spark, judged).head().model

    def chance(side, a, b, c):
        seen = Counter(g for t, accepted in known if accepted == side for g in zip("^^" + t, "^" + t, t))
        count = lambda test: sum(n for g, n in seen.items() if test(g))
        one = (count(lambda g: g[2] == c) + 1) / (sum(seen.values()) + url_filter.SIZE)
        two = (count(lambda g: g[1:] == (b, c)) + 5 * one) / (count(lambda g: g[1] == b) + 5)
        return (seen[a, b, c] + 5 * two) / (count(lambda g: g[:2] == (a, b)) + 5)

    place = url_filter.ALPHABET.index
    for a, b, c in ("^^a", "^ab", "aab", "abz", "zzz", "bba"):
        at = place(a) * url_filter.SIZE**2 + place(b) * url_filter.SIZE + place(c)
        assert math.isclose(model[at], math.log(chance(True, a, b, c) / chance(False, a, b, c)), abs_tol=1e-9)


def test_urls_like_rejected_ones_are_blocked(spark):
    urls = [f"http://site{i}.com/{'fr' if i % 2 else 'de'}/{i}" for i in range(400)] + ["http://a.net/de/7", "http://a.net/fr/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert (found[400].verdict, found[401].verdict) == ("block", "allow") and found[400].rule is None


def test_queries_fragments_and_urls_without_a_scheme_are_scored(spark):
    ends = ("#casino-win", "?page=casino-win"), ("#news", "?page=news")
    urls = [f"http://site{i}.com/{'fr' if i % 2 else 'de'}/index.php{ends[i % 2][i // 2 % 2]}" for i in range(400)]
    asked = [f"{site}/index.php{end}" for site in ("http://a.net", "a.net") for side in ends for end in side]
    pages = spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string")
    found = {r.page_id: r.score for r in url_filter.judge_urls(pages).collect()}
    for site in (400, 404):
        assert max(found[site], found[site + 1]) < min(found[site + 2], found[site + 3])
