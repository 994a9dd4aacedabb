"""Importance resampling against a plain version; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlet.llm import importance

SCHEMA = "doc_id long, text string, score long, row string, rank string"


def plain(docs: list[tuple], target: list[str], percent: int, least: int, longest: int = 1) -> dict:
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = {d[0]: features(d[1]) for d in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    size, aim = sum(s.values()), sum(t.values())
    out = {}
    for key, (n, f) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (size + 10000) / ((s[b] + 1) * (aim + 10000)))) for b in f]
        weight = math.floor(sum(gains) / len(f)) if f else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n]
    order = sorted((k for k in out if out[k][4] >= least), key=lambda k: (-out[k][2], k))
    for rank, key in enumerate(order[:percent * len(order) // 100]):
        out[key][3] = rank + 1
    return {k: tuple(v[:4]) for k, v in out.items()}


def invented(count: int) -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeÉé") for _ in range(rng.randint(1, 6))) for _ in range(300)] + ["The", "x9", "a-b", "İ"]
    texts = [rng.choice((" ", ", ", "\t")).join(rng.choices(words, k=rng.choice((0, 3, 19, 20, 60, 200)))) for _ in range(count)]
    return [(i, text, 0, "x", "y") for i, text in enumerate([*texts, None, "", " \n", "word " * 30_000])]


@pytest.mark.parametrize(("percent", "longest", "accuracy"), [(10, 1, 10_000), (35, 2, 10), (100, 1, 10_000), (0, 1, 10_000)])
def test_equals_plain_version(spark, monkeypatch, percent, longest, accuracy):
    monkeypatch.setattr(importance, "SKETCH_ACCURACY", accuracy)
    docs, target = invented(400), ["the abc x9 x9", None, "é " * 40]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(4)
    got = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, longest=longest)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == plain(docs, target, percent, 20, longest)


def test_ties_beyond_any_bracket(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("score"), F.col("id").alias("doc_id"))
    got = importance.highest(rows, 2600, 5000, ["doc_id"], accuracy=100).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(1, 5000, 2), *range(0, 200, 2)])


def test_repeated_and_missing_keys_and_empty_tables(spark):
    long = "some words that go on and on " * 4
    docs = spark.createDataFrame([(None, long), (7, long), (7, long), (7, long + "more"), (None, None)], "doc_id long, text string")
    empty = spark.createDataFrame([], "text string")
    got = importance.resample(docs, empty, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3, 4]
    assert importance.resample(docs.limit(0), empty).count() == 0
