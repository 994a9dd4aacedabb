"""Web archives written and read back; all pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

from martlet.llm import warc
from martlet.plans.workspace import run_folder

SCHEMA = "page_id long, url string, html string, digest string, record string, size long"


def archived(spark, rows: list[tuple]) -> tuple[str, list]:
    path = run_folder(spark, "archives-of-a-test")
    pages = spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], SCHEMA).repartition(3)
    warc.write_archives(pages, path)
    return path, warc.resolved(warc.read_archives(spark, path)).collect()


def test_every_payload_comes_back(spark):
    rng = random.Random(2)
    shared = ["A page that many addresses show. " * 9, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5 + "\r\n", "é€\n" * 60, "short", "x" * 99, "x" * 100]
    rows = [(i * 7 % 101, f"http://a.example/{i % 5} {i}", rng.choice(shared)) for i in range(101)]
    rows += [(200, None, None), (201, "http://b.example/\r\nWARC-Type: none", ""), (202, "http://long.example", "<p>long</p>\n" * 200_000)]
    path, got = archived(spark, rows)
    first: dict[str, int] = {}
    for key, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", key)
    want = []
    for key, _, html in rows:
        body = (html or "").encode()
        again = len(body) >= 100 and first[html] != key
        want.append((key, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    # Each long payload is stored once.
    stored = b"".join(gzip.decompress(f.read_bytes()) for f in Path(path).glob("*.gz"))
    assert stored.count(shared[0].encode()) == 1
    assert stored.count(b"WARC-Type: revisit\r\n") == sum(r[3] == "revisit" for r in want)


def test_repeated_rows_and_missing_keys(spark):
    page = "The same text under the same key. " * 5
    _, got = archived(spark, [(3, "u", page), (3, "u", page), (None, "u", page), (None, None, "tiny"), (None, None, "tiny")])
    assert sorted((r.page_id or -1, r.record_type, r.refers_to, r.payload_bytes) for r in got) == [
        (-1, "response", None, 4), (-1, "response", None, 4), (-1, "revisit", 3, 170), (3, "response", None, 170), (3, "revisit", 3, 170)]


def test_no_pages(spark):
    assert archived(spark, [])[1] == []
