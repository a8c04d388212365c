from pyspark.sql import functions as F

from starloom.llm.url_filter import host_links, judge_pages, rule_table, url_host, url_path

RULES = [("allow", "org/"), ("block", "shop.org/es/"), ("block", "net/spam")]
PAGES = "page_id long, url string, html string, host string, rank double"


def judged(spark, rows):
    pages = spark.createDataFrame([(*row, "other", 1.0) for row in rows], PAGES)
    result = judge_pages(pages, rule_table(spark, RULES), host_links(pages))
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in result.collect()}


def test_hosts_and_paths(spark):
    urls = ["HTTP://WWW.Shop.ÖRG/A/b?x=://y/z#f", "a://b", "no scheme", None, "x://h#f/://g", "x://?q"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    found = rows.select(url_host(F.col("url")), url_path(F.col("url"))).collect()
    assert [tuple(r) for r in found] == [("www.shop.Örg", "/A/b"), ("b", ""), ("", ""), ("", ""), ("h", ""), ("", "")]


def test_longest_rule_wins_on_subdomains_only(spark):
    found = judged(spark, [
        (1, "http://a.shop.org/es/1", None), (2, "http://a.shop.org/en/1", ""), (3, "http://myshop.org/es/1", "x"),
        (4, "http://notorg/", None), (5, "http://x.net/spam1", None), (6, None, None), (6, None, None),
    ])
    assert [found[i][2:] for i in range(1, 7)] == [
        ("shop.org/es/", "block"), ("org/", "allow"), ("org/", "allow"), (None, "allow"), ("net/spam", "block"), (None, "allow"),
    ]


def test_distrust_runs_back_along_links_and_trust_forward(spark):
    found = judged(spark, [
        (1, "http://bad.net/spam", ""),
        (2, "http://fan.com/", '<a href="http://BAD.net/spam">'),
        (3, "http://good.org/", "<a class=x href='//friend.com/a'>"),
        (4, "http://friend.com/", '<a href="/local"> <a href="http://elsewhere.com">'),
        (5, "http://bad.net/other", ""),
    ])
    assert found[2][3] == "block" and found[5][3] == "block"
    assert found[4][3] == "allow"


def test_distrust_reaches_far_hosts_and_those_behind_hubs(spark):
    hosts = [f"h{i}.com" for i in range(20)] + ["bad.net"]
    links = [(a, b, 10**10) for a, b in zip(hosts, hosts[1:])] + [("small.com", "bad.net", 1)]
    pages = [(i, f"http://{host}/spam") for i, host in enumerate([*hosts, "small.com", "apart.com"])]
    result = judge_pages(
        spark.createDataFrame(pages, "page_id long, url string"), rule_table(spark, RULES),
        spark.createDataFrame(links, "source string, target string, links long"),
    )
    assert {r.host for r in result.collect() if r.verdict == "allow"} == {"apart.com"}


def test_no_pages(spark):
    assert judged(spark, []) == {}
