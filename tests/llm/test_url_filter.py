import random
import re

from agora.llm import url_filter


def plain(url, rules=url_filter.RULES):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts_match_a_test_of_every_rule(spark):
    draw = random.Random(2)
    urls = [None, "", "example.org/es/", "x://", "x://org", "x://ORG/", "x://a.org?/es/", "http://É.Example.ORG/en/12#x", "http://notexample.org/es/1", "a://b://c.com/de/", "http://..com/de/x", "http://h\n.com/fr/\ny"]
    urls += [f"http://{draw.choice(['', 'a.', 'b.c.'])}{draw.choice(['example.org', 'x.com', 'com', 'org', 'example.com'])}{draw.choice(['', '/', '/es/', '/es', '/en/1', '/en/2', '/fr/x', '/de/'])}{draw.choice(['', '?q', '#f'])}" for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(urls)) + [(0, None)], "page_id long, url string")
    got = url_filter.judge(df, url_filter.rule_table(spark)).select("url", "judged.*").collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert tuple(r)[1:] == plain(r["url"]), r["url"]


def test_precedence_and_odd_tables(spark):
    rules = (("allow", "a.org", "/x"), ("block", "org", "/xyz"), ("allow", "b.org", "/"), ("block", "b.org", "/"), ("block", "", "/"), ("block", "c.org", ""))
    df = spark.createDataFrame([("http://a.org/xyz", "h"), ("http://b.org/", None), ("http://c.org/", "h")], "url string, host string")
    got = url_filter.judge(df, url_filter.rule_table(spark, rules)).select("url", "host", "judged.verdict", "judged.rule").collect()
    assert sorted(map(str, map(tuple, got))) == ["('http://a.org/xyz', 'h', 'allow', 'a.org/x')", "('http://b.org/', None, 'block', 'b.org/')", "('http://c.org/', 'h', 'allow', None)"]
    none = url_filter.rule_table(spark).limit(0)
    assert {r["judged"]["verdict"] for r in url_filter.judge(df, none).collect()} == {"allow"}
    assert url_filter.judge(df.limit(0), url_filter.rule_table(spark)).count() == 0
