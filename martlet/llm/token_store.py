"""Token-id shards with constant-time access by document key.

A store is a Parquet folder with one row per shard. ``ids`` holds the raw little-endian 16-bit token
ids of consecutive documents, each closed by an end id; documents lie in ascending key order. A
minimal perfect hash per shard maps a document's key to its offset and length in ``ids``, guarded by
a stored fingerprint. ``first_key`` and ``last_key`` let a keyed read skip all other shards.

Nulls and repeats: a null text is an empty document (its end id only). Rows with a null key come
first. Rows that share a key are kept side by side, told apart by their ``copy`` number from 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import perfect_hash
from martlet.llm.common import mix64, running_starts
from martlet.llm.words import ID_TYPE, WordEncoder

SHARD_BYTES = 8 << 20
SHARD_SCHEMA = (
    "part int, shard int, first_key long, last_key long, before long, n_tokens long, keys array<long>, "
    "copies array<int>, levels array<int>, bits binary, fingerprints binary, offsets binary, lengths binary, ids binary"
)


def key_hashes(keys: Sequence[int | None], copies: Sequence[int]) -> np.ndarray:
    """64-bit hash of each (key, copy number); a null key differs from every number."""
    raw = np.array([0 if k is None else k for k in keys], np.int64).view(np.uint64)
    null = np.array([k is None for k in keys], np.uint64)
    return mix64(mix64(raw) + np.asarray(copies, np.uint64) * np.uint64(2) + null)


def _shard(part: int, number: int, before: int, keys: list, copies: list[int], texts: list[bytes]) -> dict:
    lengths = np.array([len(t) // 2 for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    hashes = key_hashes(keys, copies)
    levels, bits = perfect_hash.build(hashes)
    slot = perfect_hash.slots(hashes, levels, bits)
    order = np.argsort(slot)
    known = [k for k in keys if k is not None]
    return {
        "part": part, "shard": number, "first_key": min(known, default=None), "last_key": max(known, default=None),
        "before": before, "n_tokens": int(lengths.sum()), "keys": keys, "copies": copies, "levels": levels, "bits": bits,
        "fingerprints": perfect_hash.fingerprints(hashes)[order].tobytes(), "offsets": starts[order].tobytes(),
        "lengths": lengths[order].tobytes(), "ids": b"".join(texts),
    }


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the store to the new folder ``path``."""
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    end = np.array([end_id], ID_TYPE).tobytes()
    spark = docs.sparkSession
    schema = spark.createDataFrame([], SHARD_SCHEMA).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before, last, copy = TaskContext.get().partitionId(), 0, 0, object(), 0
        keys: list[int | None] = []
        copies: list[int] = []
        texts: list[bytes] = []
        size = 0
        encoder = WordEncoder.of(tokenizer)

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_shard(part, number, before, keys, copies, texts)], schema=arrow)

        for batch in batches:
            for start in range(0, len(batch), 1000):
                piece = batch.slice(start, 1000)
                for k, ids in zip(piece["key"].to_pylist(), encoder.encode(piece["text"].to_pylist())):
                    if size and size + len(ids) > SHARD_BYTES:
                        yield close()
                        number, before = number + 1, before + size // 2
                        keys, copies, texts, size = [], [], [], 0
                    copy = copy + 1 if k == last else 0
                    last = k
                    keys.append(k)
                    copies.append(copy)
                    texts.append(ids + end)
                    size += len(ids) + 2
        if keys:
            yield close()

    # Raw ids gain little from compression across documents; small row groups keep keyed reads short.
    ordered.mapInArrow(shards, schema).write.option("parquet.block.size", SHARD_BYTES).option("compression", "zstd").parquet(path)


def _entries(row: dict, keys: Sequence[int | None], copies: Sequence[int]) -> Iterator[tuple[int, int, np.ndarray] | None]:
    """Offset, length and ids of each key in a shard row, through its hash; None for a key it lacks."""
    hashes = key_hashes(keys, copies)
    slot = perfect_hash.slots(hashes, row["levels"], row["bits"])
    prints, offsets, lengths = (np.frombuffer(row[c], t) for c, t in (("fingerprints", "<u4"), ("offsets", np.int64), ("lengths", np.int64)))
    ids = np.frombuffer(row["ids"], ID_TYPE)
    for s, mark in zip(slot.tolist(), perfect_hash.fingerprints(hashes).tolist()):
        if s < 0 or prints[s] != mark:
            yield None
        else:
            yield int(offsets[s]), int(lengths[s]), ids[offsets[s]:offsets[s] + lengths[s]]


def read_documents(spark: SparkSession, path: str, keys: Sequence[int]) -> dict[int, list[int]]:
    """Token ids of a few documents (the first copy of each key), reading only the shards that can hold them."""
    found: dict[int, list[int]] = {}
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    for key in keys:
        for row in store.where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).toLocalIterator():
            for entry in _entries(row.asDict(), [key], [0]):
                if entry:
                    found[key] = entry[2].tolist()
    return found


def store_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: key, ids before it in the whole store, number of ids and their checksum.

    Every document is fetched through the hash of its shard. The checksum is the unsigned crc32 of the
    ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    schema = "part int, doc_id long, copy int, within long, n_tokens long, ids_crc32 long"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                got = list(_entries(row, row["keys"], row["copies"]))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(got), pa.int32()),
                    "doc_id": pa.array(row["keys"], pa.int64()),
                    "copy": pa.array(row["copies"], pa.int32()),
                    "within": pa.array([row["before"] + at for at, _, _ in got], pa.int64()),
                    "n_tokens": pa.array([n for _, n, _ in got], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, _, ids in got], pa.int64()),
                })

    found = store.mapInArrow(digests, schema)
    parts = running_starts(store.groupBy("part").agg(F.sum("n_tokens").alias("size")), "part", "size")
    return found.join(parts.select("part", "before"), "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "copy"
    )
