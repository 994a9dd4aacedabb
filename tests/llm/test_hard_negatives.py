"""Hard negatives against comparing all rows; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, length string, key string"


def plain(rows: list[tuple]) -> list[tuple]:
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    width = max(len(r[2]) for r in rows)
    vectors = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in r[2]] + [0] * (width - len(r[2])) for r in rows])
    keys, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = []
    for i in np.flatnonzero(keys % 10 == 0):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((keys, -scores)) if keys[j] != keys[i]]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            hard = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            out += [(keys[i], keys[p], n + 1, keys[j], scores[p], scores[j]) for n, j in enumerate(hard)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_comparing_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(H, "BUCKET_ROWS", 64)
    monkeypatch.setattr(H, "GROUP_ANCHORS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    # Lengths vary widely, and two thirds of all rows have one label.
    vectors = (centres[rng.integers(0, 12, 900)] + spread * rng.normal(size=(900, 8))) * rng.exponential(size=(900, 1))
    rows = [(i, int(rng.choice((0, 0, 0, 0, 1, 2))), v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    rows += [(1000, 1, [0.0] * 8, "", ""), (1001, 1, [0.0] * 8, "", ""), (1010, 2, [0.5, 0.25], "", ""), (1011, 2, [], "", "")]
    rows += [(1020 + i, 1, rows[5][2], "", "") for i in range(15)]  # copies tie
    rows += [(None, 1, [1.0], "", ""), (1100, None, [1.0], "", ""), (1110, 1, None, "", ""), (1120, 1, [float("nan")], "", ""), (1130, 1, [None, 1.0], "", ""), (1140, 1, [float("inf")], "", "")]
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_buckets_are_pruned():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) * rng.uniform(1, 1.1, size=(2000, 1))  # of similar length, as in a bucket
    bucket = H.Bucket(np.arange(2000), np.zeros(2000), vectors)
    anchor, length = vectors[0], float(np.linalg.norm(vectors[0]))
    scores = vectors @ anchor
    for least in (-0.9, 0.0, scores[0] / 2, scores[0] * 0.9):
        near = bucket.candidates(anchor, length, least)
        assert set(np.flatnonzero(scores >= least)) <= set(near)
    assert len(near) < len(vectors) / 10  # high scores leave few candidates
    assert bucket.candidates(anchor, length, length * bucket.longest * 1.01) is None


def test_repeated_anchor_rows_and_no_rows(spark):
    rows = [(0, 1, [1.0, 0.0], "", "")] * 2 + [(1, 1, [1.0, 0.0], "", ""), (2, 2, [0.5, 0.0], "", ""), (2, 2, [0.5, 0.0], "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = H.hard_negatives(frame, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert H.hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
