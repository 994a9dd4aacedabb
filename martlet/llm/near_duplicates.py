"""Near-duplicate documents by MinHash, with odd sketches to pick the candidates worth a full comparison.

A document is the set of its distinct word shingles. MinHash samples of the set are cut into bands, and
documents that agree in a whole band become candidates. The same samples, folded into a small bitmap in
which every sample flips one bit, make an odd sketch: the number of bits in which two sketches differ
tells how many samples differ, most precisely for very similar sets. Candidates whose sketches are close
enough are confirmed on their full shingle sets; only confirmed links count.

Documents with equal sets are one node from the start. Within a band's bucket, each member is first
compared with the smallest one only. What that leaves in different components is then compared member by
member, in blocks of bounded size that spread a large bucket over tasks. No link between different texts is lost,
but a block writes only links that join components, never all its pairs. The chance that two documents at the threshold share no band is below 1 in 100,000.

A null or blank text has an empty set and is linked with nothing. Rows without a key are linked with
nothing either. Repeated rows share their component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import mix64, staged, tidy
from martlet.llm.components import components

BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
BLOCK = 1000  # members of a bucket, or together so many shingles, that a task compares with as many others
BLOCK_SHINGLES = 400_000
HELD_WORDS = 300_000  # whose hashes a task remembers
SLACK = 0.2  # how far below the threshold a sketch's estimate may lie: over six standard errors

_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(0, 2**31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 2**32, SAMPLES, np.uint32)
TURNS = _RANDOM.integers(0, 2**63, SAMPLES, np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes | None, words: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words; a shorter text is one run."""
    split = (text or b"").lower().split()
    if len(known) > HELD_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, split), np.uint64, len(split))
    run = np.zeros(max(len(split) - words + 1, min(len(split), 1)), np.uint64)
    for i in range(min(words, len(split))):
        run = mix64(run + np.uint64(i + 1)) + hashes[i:i + len(run)]
    return np.unique(mix64(run))


def samples(values: np.ndarray) -> np.ndarray:
    """MinHash samples of a set of 64-bit hashes."""
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2000):
        least = np.minimum(least, (np.multiply.outer(FACTORS, short[start:start + 2000]) + SHIFTS[:, None]).min(axis=1))
    return least


def odd_sketches(drawn: np.ndarray) -> np.ndarray:
    """One bitmap per row of samples, in which each sample has flipped the bit that its value hashes to."""
    bits = (mix64(drawn.astype(np.uint64) + TURNS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    at = bits + np.arange(len(bits))[:, None] * SKETCH_BITS
    odd = np.bincount(at.ravel(), minlength=len(bits) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(bits), SKETCH_BITS), axis=1)


def most_differing_bits(similarity: float) -> int:
    """Bits in which sketches of sets that similar are expected to differ."""
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SAMPLES * (1 - similarity))))


def described(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, set_id, bands, sketch) per row of (doc_id, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.slice(start, 1000)
                sets = [shingles(text, words, known) for text in rows["text"].to_pylist()]
                drawn = np.stack([samples(s) for s in sets])
                keys = np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    keys = mix64(keys + drawn[:, i::ROWS].astype(np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "n": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    "sketch": pa.array([s.tobytes() for s in odd_sketches(drawn)], pa.binary()),
                })

    return docs.mapInArrow(tidy(describe), "doc_id long, n long, set_id binary, bands array<long>, sketch binary")


class Members:
    """Columns of some members of a bucket as arrays."""

    def __init__(self, members: pa.StructArray):
        self.node, self.n, self.component = (members.field(c).to_numpy() for c in ("node", "n", "component"))
        self.sketch = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
        self.bands = members.field("bands").flatten().to_numpy().reshape(-1, BANDS)


    def near(self, other: Members, i: int, differing: int, percent: int, bucket: int) -> np.ndarray:
        """Places of the other members whose sketches are close to that of member ``i`` and that lie in another component.

        Of the buckets that two documents share, only the first counts.
        """
        bits = np.bitwise_count(self.sketch[i] ^ other.sketch).sum(axis=1)
        close = (bits <= differing) & (other.component != self.component[i])
        close &= 100 * np.minimum(other.n, self.n[i]) >= percent * np.maximum(other.n, self.n[i])
        at = np.flatnonzero(close)
        return at[self.bands[i][(self.bands[i] == other.bands[at]).argmax(axis=1)] == bucket]


def _blocks(placed: DataFrame, weight: Column, most: int) -> DataFrame:
    """(bucket, few, many): in each block some members that are ``outside``, and some of all, of about ``most`` weight each."""

    def count(of: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(of), F.lit(0)) / most)

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    sized = placed.groupBy("bucket").agg(count(F.when(F.col("outside"), weight)).alias("few_blocks"), count(weight).alias("many_blocks"))
    placed = placed.join(sized.where("few_blocks > 0"), "bucket")
    member = F.struct(*(c for c in placed.columns if c not in ("bucket", "outside", "few_blocks", "many_blocks")))
    few = placed.where("outside").select("bucket", block("few_blocks").alias("i"), F.explode(F.sequence(F.lit(0), F.col("many_blocks") - 1)).alias("j"), member.alias("few"))
    many = placed.select("bucket", F.explode(F.sequence(F.lit(0), F.col("few_blocks") - 1)).alias("i"), block("many_blocks").alias("j"), member.alias("many"))
    groups = few.unionByName(many, allowMissingColumns=True).groupBy("bucket", "i", "j").agg(F.collect_list("few").alias("few"), F.collect_list("many").alias("many"))
    return groups.where("size(few) > 0 AND size(many) > 0").select("bucket", "few", "many")


def _with_candidates(groups: DataFrame, differing: int, percent: int) -> DataFrame:
    """(bucket, node) of the members that are near one of another component by their sketches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, few, many in zip(batch["bucket"].to_pylist(), batch["few"], batch["many"]):
                x, y = Members(few.values), Members(many.values)
                nodes = [np.append(y.node[at], x.node[i]) for i in range(len(x.node)) if len(at := x.near(y, i, differing, percent, bucket))]
                if nodes:
                    nodes = np.unique(np.concatenate(nodes))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(nodes), bucket)), pa.array(nodes)], ["bucket", "node"])

    return groups.mapInArrow(tidy(compare), "bucket long, node long").distinct()


def _joining_links(groups: DataFrame, differing: int, percent: int) -> DataFrame:
    """Links (a, b), confirmed on full sets, that join the components of each block as far as any links do.

    Pairs that are refused, or lie in components joined by then, are not written.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, few, many in zip(batch["bucket"].to_pylist(), batch["few"], batch["many"]):
                x, y = Members(few.values), Members(many.values)
                sets, own = ([np.frombuffer(f, np.uint64) for f in side.values.field("full").to_pylist()] for side in (many, few))
                joined: dict[int, int] = {}
                links = []

                def root(component: int) -> int:
                    while component in joined:
                        component = joined[component]
                    return component

                for i in range(len(own)):
                    at = x.near(y, i, differing, percent, bucket)
                    at = at[[root(c) != root(x.component[i]) for c in y.component[at].tolist()]] if len(at) else at
                    if not len(at):
                        continue
                    hashes = np.concatenate([sets[j] for j in at])
                    place = np.minimum(np.searchsorted(own[i], hashes), len(own[i]) - 1)
                    shared = np.bincount(np.repeat(np.arange(len(at)), y.n[at]), own[i][place] == hashes, len(at))
                    for j in at[100 * shared >= percent * (y.n[at] + x.n[i] - shared)].tolist():
                        one, other = root(x.component[i]), root(y.component[j])
                        if one != other:
                            joined[one] = other
                            links.append((x.node[i], y.node[j]))
                if links:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, np.array(links).T)], ["a", "b"])

    return groups.mapInArrow(tidy(compare), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the smallest key reachable over links) and kept.

    Two documents are linked when their shingle sets share at least ``percent`` percent of their union.
    ``kept`` marks the one document of each component whose key is the component's.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    rows = staged(described(texts, words), "shingle-sets", compression="zstd")
    sets = rows.where("n > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    sets = staged(sets, "distinct-sets", compression="zstd")
    members = sets.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("least"), F.count("*").alias("size")).where("size > 1")
    members = staged(members.join(buckets, "bucket"), "buckets", compression="zstd")

    # Full sets are needed only of documents that share a bucket.
    needed = members.select(F.col("node").alias("doc_id")).distinct()

    @F.pandas_udf("binary")
    def full_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordHashes()
        for texts in batches:
            yield texts.map(lambda t: shingles(t, words, known).tobytes())

    full = texts.join(needed, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), full_set("text").alias("full"))
    full = staged(full.join(sets.select("node", "n"), "node").where(F.octet_length("full") == 8 * F.col("n")).dropDuplicates(["node"]).select("node", "full"), "full-sets")

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        def alike(x: bytes, y: bytes) -> bool:
            shared = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            return 100 * shared >= percent * ((len(x) + len(y)) // 8 - shared)

        return pd.Series([alike(x, y) for x, y in zip(a, b)], dtype=bool)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The (a, b) pairs that are links."""
        sided = pairs.select("a", "b").join(full.select(F.col("node").alias("b"), F.col("full").alias("full_b")), "b")
        sided = sided.join(full.select(F.col("node").alias("a"), F.col("full").alias("full_a")), "a")
        return staged(sided.where(linked("full_a", "full_b")).select("a", "b"), "confirmed-links")

    differing = most_differing_bits(percent / 100 - SLACK)
    sketches = sets.select("node", "n", "sketch")

    @F.pandas_udf("long")
    def differing_bits(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(side), np.uint64).reshape(-1, SKETCH_BITS // 64) for side in (a, b))
        return pd.Series(np.bitwise_count(x ^ y).sum(axis=1).astype(np.int64))

    # First each member with the least one of its buckets, by the closest sketch.
    pairs = members.where("node != least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    pairs = pairs.join(sketches.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("sketch").alias("sb")), "b")
    pairs = pairs.join(sketches.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("sketch").alias("sa")), "a")
    pairs = pairs.withColumn("bits", differing_bits("sa", "sb")).where(F.col("bits") <= differing)
    links = confirmed(pairs.groupBy("b").agg(F.min(F.struct("bits", "a")).getField("a").alias("a")))
    parts = components(links)

    # Then whatever still lies in different components within a bucket: the members outside the bucket's largest
    # component are compared with all its members, first by sketches, then those with candidates on full sets.
    placed = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("bucket").agg(F.mode("component").alias("main"), F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    placed = placed.join(split.select("bucket", "main"), "bucket").withColumn("outside", F.col("component") != F.col("main"))
    placed = placed.select("bucket", "node", "component", "outside").join(sets.select("node", "n", "sketch", "bands"), "node")
    placed = staged(placed, "split-buckets", compression="zstd")
    near = staged(_with_candidates(_blocks(placed, F.lit(1), BLOCK), differing, percent), "near-members")
    near = placed.join(near, ["bucket", "node"]).join(full, "node")
    more = staged(_joining_links(_blocks(near, F.col("n"), BLOCK_SHINGLES), differing, percent), "joining-links")
    parts = components(more.union(parts.select("node", "component")))

    nodes = sets.select("set_id", "node").join(parts, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    found = rows.select("doc_id", F.col("n").alias("n_shingles"), "set_id").join(nodes, "set_id", "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull() | F.col("component").isNull()
    found = found.withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
