"""URL rules, written and mined. All URLs are made up for the tests."""

from pyspark.sql import functions as F

from tidystats.llm import url_filter

WRITTEN = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://Blog.Example.ORG/es/1?q#f": ("blog.example.org", "/es/1", "example.org/es/"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "https://example.org/en/7": ("example.org", "/en/7", "org/"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "https://a.org": ("a.org", "", None),
        "x://a.com?u=http://b.org/": ("a.com", "", None),
        "x://a.com/de/#://b.org/": ("a.com", "/de/", "com/de/"),
        "no scheme.org/": ("", "", None), "": ("", "", None), None: ("", "", None), "://": ("", "", None),
        "two\nlines://H\n.net/p\nq": ("h\n.net", "/p\nq", None),
    }
    pages = spark.createDataFrame([(i, url, "h", "r") for i, url in enumerate(cases)], "page_id long, url string, host string, rule string")
    got = {row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in url_filter.filter_urls(pages, WRITTEN).collect()}
    assert [got[i][:3] for i in range(len(cases))] == list(cases.values())
    assert all(verdict == WRITTEN.get(rule, "allow") for _, _, rule, verdict in got.values())


def test_mined_combinations(spark):
    """Neither word alone tells, only both together; half of the hosts are held out."""
    urls = [(f"https://h{i}.net/{a}/{b}/{i}", "block" if (a, b) == ("win", "cash") else "allow")
            for i in range(200) for a in ("win", "read") for b in ("cash", "news")]
    rows = spark.createDataFrame(urls, "url string, label string")
    number = F.regexp_extract("url", "h([0-9]+)", 1).cast("int")
    rules = url_filter.mine_rules(rows.where(number < 100))
    assert all("p:win" in row["tokens"] and "p:cash" in row["tokens"] for row in rules.where("label = 'block'").collect())
    judged = {row["url"]: row["label"] for row in url_filter.judge(rows.where(number >= 100), rules).collect()}
    held_out = {url: label for url, label in urls if int(url.split("//h")[1].split(".")[0]) >= 100}
    assert judged == held_out


def test_words_that_always_stand_together_are_one_item(spark):
    tail = "/".join(f"part{i}" for i in range(40))
    urls = [(f"https://a{i}.net/{tail}", "block") for i in range(20)] + [(f"https://b{i}.net/x", "allow") for i in range(20)]
    rules = url_filter.mine_rules(spark.createDataFrame(urls + urls, "url string, label string")).collect()
    assert sorted(len(row["tokens"]) for row in rules) == [1, 40]


def test_few_or_no_labels(spark):
    rows = spark.createDataFrame([("https://a.net/x", "block"), (None, "block"), ("https://b.net/x", None)], "url string, label string")
    assert url_filter.mine_rules(rows).count() == 0 and url_filter.mine_rules(rows.limit(0)).count() == 0
    pages = spark.createDataFrame([(1, None), (1, "https://a.net/")] * 2 + [(None, "x" * 100_000)], "page_id long, url string")
    assert [row["verdict"] for row in url_filter.filter_urls(pages, WRITTEN).collect()] == ["allow"] * 5
    assert url_filter.filter_urls(pages.limit(0), WRITTEN).count() == 0
