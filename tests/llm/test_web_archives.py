"""WARC archives: a round trip of every payload, and revisits that name the first page with the same one."""

import base64
import glob
import gzip
import hashlib

from rxlens.llm import web_archives as wa
from rxlens.llm.queries import archived_pages

SHARED = "<p>One\r\n\r\nTwo</p>WARC/1.1\r\n\r\n"
PAGES = [
    (7, "http://a.example.com/x", SHARED), (3, "http://b.example.com/ü", SHARED), (9, None, SHARED),
    (1, "http://c.example.com/\r\nX: y", "ä" * 3000), (4, "", ""), (5, "http://d.example.com", None), (6, "http://e.example.com", "\r\n"),
]


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, payload string")


def test_every_page_is_archived_once(spark, scratch):
    pages(spark).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    got = archived_pages(spark, scratch)
    first = {SHARED: 3, "": 4}
    expected = set()
    for page_id, _, html in PAGES:
        html = html or ""
        original = first.get(html, page_id)
        kind = ("response", None) if original == page_id else ("revisit", original)
        expected.add((page_id, len(html.encode()), digest(html), *kind))
    assert set(map(tuple, got.collect())) == expected and got.count() == len(PAGES)
    assert [t for _, t in got.dtypes] == ["bigint", "bigint", "string", "string", "bigint"]


def test_payloads_come_back_whole_and_small_ones_are_kept(spark, scratch, monkeypatch):
    monkeypatch.setattr(wa, "BATCH_BYTES", 10)
    monkeypatch.setattr(wa, "FILE_RECORDS", 2)
    wa.write_archives(pages(spark).coalesce(1), f"{scratch}/archives", least_bytes=len(SHARED.encode()))
    assert len(glob.glob(f"{scratch}/archives/part-*")) == 4
    records = wa.resolve_revisits(wa.read_archives(spark, f"{scratch}/archives"), ["payload"]).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in records} == {i: html or "" for i, _, html in PAGES}
    assert {r.page_id: r.refers_to for r in records if r.record_type == "revisit"} == {7: 3, 9: 3}


def test_archives_follow_the_format(spark, scratch):
    wa.write_archives(pages(spark).coalesce(1), f"{scratch}/archives")
    (file,) = glob.glob(f"{scratch}/archives/part-*")
    with gzip.open(file) as f:
        content = f.read()
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: ") and content.endswith(b"\r\n\r\n")
    found = {int(fields["page-id"]): (fields, block) for fields, block in wa.records_in(content)}
    assert list(found) == [r[0] for r in PAGES]
    fields, block = found[7]
    assert fields["warc-refers-to"] == found[3][0]["warc-record-id"] != fields["warc-record-id"]
    assert fields["warc-refers-to-target-uri"] == "http://b.example.com/ü" and block.endswith(b"\r\n\r\n")
    assert fields["warc-payload-digest"] == f"sha1:{digest(SHARED)}"
    assert "warc-target-uri" not in found[9][0] and "x" not in found[1][0]


def test_repeated_and_unnumbered_rows_and_an_empty_table(spark, scratch):
    rows = [(1, "u", "same"), (1, "u", "same"), (None, "u", "same"), (2, "u", "same")]
    wa.write_archives(pages(spark, rows), f"{scratch}/odd")
    found = [(r.page_id, r.record_type) for r in wa.read_archives(spark, f"{scratch}/odd").collect()]
    assert sorted(found, key=str) == [(1, "response"), (1, "response"), (2, "revisit"), (None, "response")]
    wa.write_archives(pages(spark).limit(0), f"{scratch}/none")
    assert wa.read_archives(spark, f"{scratch}/none").count() == 0
