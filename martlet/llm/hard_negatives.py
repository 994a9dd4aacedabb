"""Hard negatives for contrastive training, found by inner products with length buckets and coordinate lists.

Vectors are compared by the inner products of their whole-number components. For each anchor the best rows of its
own label are its positives; hard negatives of a positive are the best rows of other labels whose scores lie within
a given range of shares of the positive's score.

All rows pass each group of anchors by descending length and are cut into buckets of similar length. To enter an
anchor's results, a row must reach a score that is known: the least one wanted, or the worst of the results so far.
With the lengths of anchor and bucket, that bounds the angle between them. A bucket too short for any angle is skipped,
and so are all after it. For the others the angle gives a feasible range of each coordinate. The bucket keeps its
coordinates as sorted lists; the rows within the ranges of the anchor's largest coordinates, its focus, are the
intersection that is compared exactly. Pruning never changes the result.

Anchors are split into groups of bounded size and rows into a fixed number of stripes; each pair of these is a task's
work, which holds the group's results and one bucket at a time. No row is kept from comparison by its label.

Rows with a null key, label or vector, or with a null or non-finite component, take no part. A vector with fewer
components than others ends in zeros. Components beyond 32 bits are cut off there, and scores are exact below 2^53.
Of rows that repeat an anchor's key, one is the anchor and none is its partner; other repeated rows count as often as
they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import staged

GROUP_ANCHORS = 8192  # whose results a task holds
STRIPES = 12
BUCKET_ROWS = 4096
FOCUS = 4  # coordinates intersected
ROUNDING = 1e-7  # of angles; whatever it lets through is compared exactly


class Bucket:
    """Rows of similar length: their whole vectors, and per coordinate their directions in sorted order."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.keys, self.labels, self.vectors = keys, labels, vectors
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.lengths, self.longest, self.shortest = lengths, lengths.max(), lengths.min()
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """Values of one coordinate of all directions in ascending order, and the rows they belong to."""
        if coordinate not in self._lists:
            values = self.vectors[:, coordinate] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(values)
            self._lists[coordinate] = values[order], order
        return self._lists[coordinate]

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Rows that may have an inner product of ``least`` or more with the anchor; None if there can be none, here or in shorter rows."""
        everyone = np.arange(len(self.keys))
        reach = length * (self.longest if least > 0 else self.shortest)
        if reach == 0:
            return None if least > 0 else everyone
        cosine = least / reach
        if cosine > 1 + ROUNDING:
            return None
        if cosine <= -1:
            return everyone
        angle = np.arccos(min(cosine, 1.0)) + ROUNDING
        found = np.zeros(len(everyone), np.int8)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        for coordinate in focus.tolist():
            own = np.arccos(np.clip(anchor[coordinate] / length, -1, 1))
            low, high = np.cos(min(own + angle, np.pi)), np.cos(max(own - angle, 0.0))
            values, order = self.sorted_list(coordinate)
            found[order[np.searchsorted(values, low):np.searchsorted(values, high, "right")]] += 1
        return np.flatnonzero(found == len(focus))


class Best:
    """The best partners so far of one anchor within a range of scores."""

    def __init__(self, wanted: int, low: float = -np.inf, high: float = np.inf):
        self.wanted, self.low, self.high = wanted, low, high
        self.scores, self.keys = np.zeros(0), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        """The score that a row must reach to be of use."""
        return self.low if len(self.scores) < self.wanted else max(self.low, self.scores[-1])

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        fit = (scores >= self.least) & (scores <= self.high)
        if fit.any():
            scores, keys = np.concatenate((self.scores, scores[fit])), np.concatenate((self.keys, keys[fit]))
            order = np.lexsort((keys, -scores))[:self.wanted]
            self.scores, self.keys = scores[order], keys[order]


class Anchor:
    """An anchor and the results it collects from the buckets that pass."""

    def __init__(self, key: int, label: int, vector: np.ndarray, same_label: bool, searches: dict[int, Best]):
        self.key, self.label, self.vector, self.same_label, self.searches = key, label, vector, same_label, searches
        self.length = float(np.sqrt((vector * vector).sum()))

    def meet(self, bucket: Bucket) -> None:
        """Take in the bucket's best rows."""
        near = bucket.candidates(self.vector, self.length, min((s.least for s in self.searches.values()), default=np.inf))
        if near is None:
            return
        near = near[((bucket.labels[near] == self.label) == self.same_label) & (bucket.keys[near] != self.key)]
        if len(near):
            scores, keys = bucket.vectors[near] @ self.vector, bucket.keys[near]
            for search in self.searches.values():
                search.add(scores, keys)


def vectors_of(column: pa.Array) -> np.ndarray:
    """Binary vectors of equal size as one matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1).astype(np.float64)


def every(count: int) -> Column:
    """One row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def partners(anchors: DataFrame, rows: DataFrame, searches: Callable[[dict], dict[int, Best]], same_label: bool, wanted: int) -> DataFrame:
    """The ``wanted`` best partners of every search of every anchor: anchor_id, search, rank, key, score.

    ``anchors`` has key, label, vector and what ``searches`` makes an anchor's searches of; ``rows`` has key, label,
    vector and length.
    """
    groups = max(1, ceil(anchors.count() / GROUP_ANCHORS))
    extra = [F.col(c) for c in anchors.columns if c not in ("key", "label", "vector")]
    asked = anchors.select(
        F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group"), every(STRIPES).alias("stripe"),
        F.lit(float("inf")).alias("length"), "key", "label", "vector", F.struct(F.lit(True), *extra).alias("asks"))
    passing = rows.select(
        every(groups).alias("group"), F.pmod(F.xxhash64("key", F.lit(1)), F.lit(STRIPES)).alias("stripe"),
        "length", "key", "label", "vector", F.lit(None).cast(asked.schema["asks"].dataType).alias("asks"))
    dealt = asked.unionByName(passing).repartitionById(groups * STRIPES, (F.col("group") * STRIPES + F.col("stripe")).cast("int"))
    dealt = dealt.sortWithinPartitions("group", "stripe", F.desc("length"))

    def results(held: list[Anchor]) -> pa.RecordBatch:
        found = [(a.key, n, k, s) for a in held for n, best in a.searches.items() for k, s in zip(best.keys.tolist(), best.scores.tolist())]
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(map(int, columns[3]), pa.int64())], ["anchor_id", "search", "key", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            place = batch["group"].to_numpy() * STRIPES + batch["stripe"].to_numpy()
            is_row = batch["asks"].is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(place * 2 + is_row)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if place[start] != at:
                    yield results(held)
                    at, held = place[start], []
                for begin in range(start, end, BUCKET_ROWS):
                    part = batch.slice(begin, min(BUCKET_ROWS, end - begin))
                    keys, labels, vectors = part["key"].to_numpy(), part["label"].to_numpy(), vectors_of(part["vector"])
                    if is_row[start]:
                        bucket = Bucket(keys, labels, vectors)
                        for anchor in held:
                            anchor.meet(bucket)
                    else:
                        asks = part["asks"].to_pylist()
                        held += [Anchor(k, c, v, same_label, searches(a)) for k, c, v, a in zip(keys.tolist(), labels.tolist(), vectors, asks)]
        yield results(held)

    found = dealt.mapInArrow(search, "anchor_id long, search long, key long, score long")
    best = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def whole_vectors(rows: DataFrame, scale: int, key: str, label: str, vector: str) -> DataFrame:
    """The rows that take part: key, label, vector (components times ``scale``, rounded down, as bytes) and length."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable)
    rows = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("given"))
    width = rows.agg(F.max(F.size("given"))).first()[0] or 0

    @F.pandas_udf("vector binary, length double")
    def whole(given: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(given), width))
        for i, x in enumerate(given):
            out[i, :len(x)] = x
        out = np.clip(np.floor(out * scale), -(2**31), 2**31 - 1)
        return pd.DataFrame({"vector": [v.tobytes() for v in out.astype(np.int32)], "length": np.sqrt((out * out).sum(axis=1))})

    return rows.select("key", "label", whole("given").alias("w")).select("key", "label", "w.*")


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Per anchor, positive and negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``anchors``, a condition on ``key``, says which rows are anchors. A negative's score is ``low`` to ``high`` percent
    of the positive's. Higher scores come first, then smaller keys. An anchor without a positive has no rows.
    """
    usable = staged(whole_vectors(rows, scale, key, label, vector), "whole-vectors")
    chosen = usable.withColumnRenamed("key", key).where(anchors).groupBy(F.col(key).alias("key"))
    chosen = staged(chosen.agg(F.min(F.struct("label", "vector")).alias("one")).select("key", "one.*"), "anchors")
    found = partners(chosen, usable, lambda _: {0: Best(positives)}, True, positives)
    found = staged(found.select("anchor_id", F.col("rank").alias("search"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def ranges(asks: dict) -> dict[int, Best]:
        return {p["search"]: Best(negatives, -(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in asks["positives"]}

    having = found.groupBy(F.col("anchor_id").alias("key")).agg(F.collect_list(F.struct("search", "positive_score")).alias("positives"))
    away = partners(chosen.join(having, "key"), usable, ranges, False, negatives)
    away = away.withColumnsRenamed({"key": "negative_id", "score": "negative_score"})
    return away.join(found, ["anchor_id", "search"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
