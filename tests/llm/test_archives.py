"""Web archives: an exact round trip of payloads, and merged order."""

import base64
import hashlib
import random

from txlens.llm.archives import LoserTree, capture_histories

SCHEMA = "page_id long, url string, html string"


def test_loser_tree_equals_sorting():
    draw = random.Random(1)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((draw.randint(0, 9), i, j) for j in range(draw.randint(0, 7))) for i in range(k)]
        assert list(LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_round_trip(spark):
    head = "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n"  # a payload that looks like a record
    rows = [(5, "http://b.example/x", "<p>é日本</p>\r\n\r\n"), (3, "https://www.b.example/x", "<p>é日本</p>\r\n\r\n"),
            (9, "http://a.example/", None), (8, None, ""), (1, "http://b.example/\r\nX: y", head),
            (2, "not a url", head), (4, "http://c.b.example", "x" * 100_000), (4, "http://c.b.example", "x" * 100_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", digest string")
    out = capture_histories(docs).orderBy("position").collect()
    first = {}
    for page, _, html in rows:
        first[html or ""] = min(page, first.get(html or "", page))
    assert sorted(r.page_id for r in out) == sorted(r[0] for r in rows)
    html = {r[0]: r[2] or "" for r in rows}
    for r in out:
        body = html[r.page_id].encode()
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        revisit = first[html[r.page_id]] < r.page_id
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == (first[html[r.page_id]] if revisit else None)
    keys = [(r.url_key, r.captured_at, r.page_id) for r in out]
    assert keys == sorted(keys)
    assert keys[0][0] == "" and "example,b)/x" in {k[0] for k in keys}


def test_no_pages(spark):
    assert capture_histories(spark.createDataFrame([], SCHEMA)).collect() == []
