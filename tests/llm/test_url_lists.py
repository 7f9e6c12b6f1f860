"""Captures judged by the list entries in force when they were fetched."""

import datetime as dt

from rxlens.llm.url_lists import judge_captures

DAY = lambda n: dt.datetime(2024, 1, n)
ENTRIES = "entry string, category string, dated timestamp, listed boolean"
CAPTURES = "page_id int, url string, fetched_at timestamp, entry string, blocked int"


def test_entries_count_only_while_they_are_in_force(spark):
    # Lists and captures are made up for the test.
    entries = [
        ("Bad.example", "spam", DAY(5), True), ("bad.example", "spam", DAY(10), False), ("bad.example", "spam", DAY(20), True),
        ("ok.example/ads", "adverts", DAY(1), True), ("ok.example/ads", None, DAY(3), True),
        ("odd.example", "x", DAY(4), True), ("odd.example", "x", DAY(4), False), (None, "x", DAY(1), True), ("ok.example", "x", None, True),
    ]
    cases = [
        ("http://bad.example/", 4, []), ("http://bad.example/", 5, ["spam"]), ("https://User@www.BAD.example.:8080/a?b=/c", 9, ["spam"]),
        ("http://bad.example", 10, []), ("http://bad.example#x", 25, ["spam"]), ("http://notbad.example/", 6, []),
        ("http://ok.example/ads/1?x", 2, ["adverts"]), ("http://ok.example/ads", 4, ["", "adverts"]), ("http://ok.example/adsense", 4, []),
        ("http://a.ok.example/ads", 4, []), ("http://odd.example/", 6, ["x"]), ("", 6, []), ("no url at all", 6, []), (None, 6, []), ("http://bad.example/", None, []),
    ]
    rows = [(i, url, day and DAY(day), "e", 7) for i, (url, day, _) in enumerate(cases)]
    got = judge_captures(spark.createDataFrame(rows + rows[:2], CAPTURES), spark.createDataFrame(entries, ENTRIES))
    assert got.columns == ["page_id", "url", "fetched_at", "entry", "blocked", "categories"] and got.count() == len(rows) + 2
    for r in got.collect():
        assert (r.categories, r.blocked) == (cases[r.page_id][2], bool(cases[r.page_id][2])), r


def test_entries_written_as_urls_and_columns_with_odd_names(spark):
    # Lists and captures are made up for the test.
    entries = [("https://Bad.example:8080/", "a"), ("//ok.example/ads/?x=1", "b"), ("me@far.example.", "c"), ("/ads", "d"), ("http://", "e"), (" ", "f")]
    lists = spark.createDataFrame([(*e, DAY(1), True) for e in entries], ENTRIES)
    urls = ["http://www.bad.example/x", "http://ok.example//ads/1", "http://far.example", "http://else.example/ads", "/ads"]
    rows = [(u, DAY(2), i, "k", "u", "t") for i, u in enumerate(urls)]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, `a.b` int, key string, _url string, _at string")
    got = judge_captures(captures, lists)
    assert got.columns == [*captures.columns, "blocked", "categories"]
    assert sorted((r["a.b"], *r.categories) for r in got.collect()) == [(0, "a"), (1, "b"), (2, "c"), (3,), (4,)]


def test_empty_tables(spark):
    none, lists = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], ENTRIES)
    assert judge_captures(none, lists).count() == 0
    assert not judge_captures(spark.createDataFrame([(1, "http://a.b", DAY(1), None, None)], CAPTURES), lists).first().blocked
