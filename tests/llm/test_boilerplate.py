"""Lines that recur all over a site."""

from gridpulse.llm.boilerplate import drop_site_boilerplate


def test_drops_by_share_of_the_sites_pages(spark):
    rows = [("big", f"own {i}\n  cookie notice \nlast {i}\n") for i in range(100)]
    rows += [("big", f"page {i}\nshared by four") for i in range(4)]
    rows += [("small", "cookie notice\nbody")] * 3 + [(None, "cookie notice"), ("big", None), ("big", ""), ("big", "cookie notice")]
    df = spark.createDataFrame([(s, t, i, 7) for i, (s, t) in enumerate(rows)], "source string, text string, id int, lines_dropped int")
    out = {r.id: r for r in drop_site_boilerplate(df).collect()}
    assert len(out) == len(rows)
    assert out[5].text == "own 5\nlast 5\n" and out[5].lines_dropped == 1
    assert out[101].text == "page 1\nshared by four"
    assert [out[i].text for i in range(104, 111)] == ["cookie notice\nbody"] * 3 + ["cookie notice", None, "", ""]
    assert [out[i].lines_dropped for i in range(104, 111)] == [0, 0, 0, 0, 0, 0, 1]


def test_repeated_rows_and_empty_table(spark):
    rows = [("s", "same\ntext")] * 10 + [("s", f"own {i}\nmore {i}\nfooter") for i in range(10)]
    df = spark.createDataFrame(rows, "source string, text string")
    found = sorted(tuple(r) for r in drop_site_boilerplate(df).collect())
    assert found == sorted([("s", f"own {i}\nmore {i}", 1) for i in range(10)] + [("s", "same\ntext", 0)] * 10)
    assert drop_site_boilerplate(df.limit(0)).collect() == []


def test_near_copies_keep_their_text(spark):
    article = "first paragraph\nsecond paragraph\nthird paragraph"
    copies = [("s", f"{article}\nread {i} times\nfooter") for i in range(10)] + [("s", article)]
    pages = [("s", f"own {i}\nmore {i}\nfooter") for i in range(10)]
    df = spark.createDataFrame(copies + pages, "source string, text string")
    found = {r.text for r in drop_site_boilerplate(df).collect()}
    assert found == {f"{article}\nread {i} times" for i in range(10)} | {article} | {f"own {i}\nmore {i}" for i in range(10)}


def test_drops_lines_on_few_of_a_large_sites_pages(spark):
    footers = {"on 1 %": 10, "on 2 %": 20, "on 5 %": 50}
    rows = [("s", "\n".join([f"what only page {i} says", f"and how page {i} goes on", *(f for f, n in footers.items() if i < n)])) for i in range(1000)]
    rows += [("s", f"quoting {i}\nquoted on four pages") for i in range(4)]
    found = drop_site_boilerplate(spark.createDataFrame(rows, "source string, text string"))
    assert found.agg({"lines_dropped": "sum"}).first()[0] == sum(footers.values())
    assert found.where("text LIKE '%on _ \\%%'").count() == 0
    assert found.where("text LIKE '%quoted on four pages'").count() == 4


def test_keeps_ordinary_lines_of_a_large_site(spark):
    """A phrase that five of 4,000 pages happen to share is no boilerplate."""
    rows = [("s", f"what only page {i} says\nphrase {i % 800}\nand how page {i} goes on") for i in range(4000)]
    found = drop_site_boilerplate(spark.createDataFrame(rows, "source string, text string"))
    assert found.agg({"lines_dropped": "sum"}).first()[0] == 0
