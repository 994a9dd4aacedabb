"""Drawing documents so that they read like a target text collection, by importance resampling.

A document is the bag of its words (or longer word runs), hashed into a fixed number of buckets. What a bucket
gains is the logarithm of how much more often the target uses it than the corpus; all gains fit into one small
array, which every task scores its documents with. A document's weight is its mean gain. Adding Gumbel noise,
fixed by the document's key, and keeping the highest scores draws documents without replacement in proportion
to the exponential of their weights.

The cutoff is found without sorting the corpus. A quantile sketch of the scores gives a bracket around it, and
exact counts of the scores outside either confirm the bracket or widen it. Only what lies in the bracket is sorted.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased. A null or
empty text has no words and weight 0. Rows that repeat a key are documents of their own with the same noise, and
a null key counts as 0 for the noise and comes last among equal scores. Without any target text, all gains come
from the corpus's own counts.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import numbered, staged

BUCKETS = 10_000
HELD_FEATURES = 200_000
SKETCH_ACCURACY = 10_000

# Each byte of a text to what it counts as: lower-cased, or a space where it is no part of a word.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


class FeatureBuckets(dict):
    """Features to their buckets, each hashed once while it is remembered."""

    def __init__(self, buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest

    def __missing__(self, feature: bytes) -> int:
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of its runs of 1 to ``longest`` words."""
        words = (text or b"").translate(WORD_BYTES).split()
        runs = list(words)
        for n in range(2, self.longest + 1):
            runs += [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
        if len(self) > HELD_FEATURES:
            self.clear()
        return len(words), np.fromiter(map(self.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How often the features of all rows of (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = FeatureBuckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(found.of(text.as_py())[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in target and corpus, rounded down."""
    n = len(corpus)
    s, t = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((float(b) + 1) * s / ((float(a) + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def noise(seed: int, key: int | None) -> int:
    """A thousand times a Gumbel draw fixed by seed and key, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{key or 0}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score(docs: DataFrame, gains: np.ndarray, seed: int, longest: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight and score, all whole numbers."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = FeatureBuckets(len(gains), longest)
        for batch in batches:
            rows = []
            for k, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n_words, at = found.of(text.as_py())
                weight = int(gains[at].sum()) // max(len(at), 1)
                rows.append((n_words, len(at), weight, weight + noise(seed, k)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight", "score"])

    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return texts.mapInArrow(scored, "doc_id long, n_words long, n_features long, weight long, score long")


def highest(rows: DataFrame, wanted: int, total: int, order: list[str], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """The ``wanted`` of ``total`` rows that come first by descending score, then by ``order``, which tells all rows apart."""
    if wanted <= 0 or wanted >= total:
        return rows.limit(0) if wanted <= 0 else rows
    slack = 2 / accuracy
    while True:
        share = 1 - wanted / total
        ends = [max(share - slack, 0.0), min(share + slack, 1.0)]
        low, high = rows.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        above, inside = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        slack *= 4
    bracket = numbered(rows.where(F.col("score").between(low, high)), [F.desc("score"), *order])
    return rows.where(F.col("score") > high).unionByName(bracket.where(F.col("number") <= wanted - above).drop("number"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
    buckets: int = BUCKETS, longest: int = 1, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per document: doc_id, n_features, weight, score, and rank from 1 for those drawn (null for the others).

    Drawn are ``percent`` percent of the documents with at least ``least_words`` words. ``target`` holds the texts to
    resemble, in a column named as in ``docs``.
    """
    corpus, wanted_texts = (bucket_counts(t.select(F.col(text).cast("binary").alias("text")), buckets, longest) for t in (docs, target))
    scored = score(docs, bucket_gains(corpus, wanted_texts), seed, longest, key, text)
    # The row number tells rows apart that agree in everything else.
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "importance-scores")
    open_ = scored.where(F.col("n_words") >= least_words)
    total = open_.count()
    order = [F.asc_nulls_last("doc_id"), "n_features", "row"]
    drawn = numbered(highest(open_, percent * total // 100, total, order), [F.desc("score"), *order])
    drawn = drawn.select("row", F.col("number").alias("rank"))
    return scored.join(drawn, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
