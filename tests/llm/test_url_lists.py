"""Captures judged by the list entries of their day."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from gridpulse.llm import url_lists

START = date(2025, 1, 1)


def day(n):
    return START + timedelta(days=n)


def test_host_names(spark):
    urls = ["HTTP://User@WWW.Ads.example.:80/x?y", "https://a.b#z", "no url", "", None, "ftp://x"]
    df = spark.createDataFrame(enumerate(urls), "i int, url string").select("i", url_lists.host(F.col("url")).alias("h"))
    assert [r.h for r in df.orderBy("i").collect()] == ["www.ads.example", "a.b", None, None, None, "x"]


def test_equals_a_replay_of_the_list(spark):
    entries = [("ads.example", 5, True), ("ads.example", 9, False), ("ads.example", 12, True), ("ADS.example", 9, False), ("ads.example", 6, True)]
    entries += [("example", 8, True), ("example", 8, False), ("example", 10, False), ("x.org", 3, False), (None, 1, True), ("y.org", 4, None)]
    urls = ["http://www.ads.example/1", "http://ads.example/2", "http://badads.example/3", "http://x.org/4", "http://y.org", "bad", None]
    listed = spark.createDataFrame([(d, day(n), on) for d, n, on in entries], "domain string, entry_date date, listed boolean")
    captures = [(u, day(n), "mine") for u in urls for n in range(15)] * 2 + [("http://ads.example", None, "mine")]
    df = spark.createDataFrame(captures, "url string, fetched_on date, blocked string")
    rows = url_lists.judge_captures(df, listed).collect()
    assert len(rows) == len(captures)

    def state(domain, today):
        known = [(n, bool(on)) for d, n, on in entries if d and d.lower() == domain and day(n) <= today]
        return bool(known) and max(known)[1]

    for r in rows:
        above = r.host.split(".") if r.host and r.fetched_on else []
        names = [".".join(above[i:]) for i in range(len(above))]
        hits = [n for n in names if state(n, r.fetched_on)]
        assert (r.blocked, r.listed_domain) == (bool(hits), hits[0] if hits else None)
    assert url_lists.judge_captures(df, listed.limit(0)).where("blocked").count() == 0
    assert url_lists.judge_captures(df.limit(0), listed).collect() == []
