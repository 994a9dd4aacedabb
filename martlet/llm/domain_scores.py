"""Scoring documents by cross-entropy difference between two n-gram models.

A target model learns from chosen documents (say, those rated good), a background model from the whole
corpus. Both are word-pair models that back off to single words, over one shared vocabulary, every word of
the corpus, and with the same smoothing; background counts are scaled to the size of the target's, so that
smoothing weighs the same in both. A document's score is its mean loss per word under the target model less
that under the background model: the lower, the more it reads like the target.

Each document is scored by what the models know from all other documents, as its own rare words would
otherwise decide its score. Counts cover every word and word pair of every document. They stay in Spark:
documents are numbered in blocks of bounded size, each block sends the counts of its distinct words and pairs
to the tasks that add them up, and gets back what other blocks have counted of just those.

A null or blank text has no words and scores 0. Repeated rows count, and are scored, as often as they occur.
Without any target document, all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import mix64, staged
from martlet.llm.near_duplicates import WordHashes

PRIOR = 200.0  # words' worth of trust in single words against pairs
DISCOUNT = 0.75  # taken off every pair count, so that pairs seen once say little
BLOCK_WORDS = 450_000  # words that a task numbers, and later scores, together
SHARD_GRAMS = 3_000_000  # words and pairs, at most, whose counts meet in one task
SLICE_GRAMS = 250_000  # of which it adds up so many at a time
MARK = np.uint64(0)  # stands between documents: before their first word and after their last
HELD_WORDS = 400_000
SPARE = np.uint64(16)  # bits cut off 64-bit hashes; 48 tell grams apart at a quarter less to shuffle


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first: runs of equal high bytes then compress to almost nothing."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_steps(numbers: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, whose high bytes are mostly zero."""
    return packed(np.diff(numbers, prepend=numbers.dtype.type(0)))


def unpacked_steps(raw: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed_steps`` wrote."""
    return np.cumsum(unpacked(raw, kind), dtype=kind)


def numbered_blocks(texts: DataFrame, block_words: int) -> DataFrame:
    """Blocks of (doc_id, text) rows: their keys and numbers of words, distinct word hashes, and each word's place among these.

    A document's words are followed by ``MARK``; a document without words has neither.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block = WordHashes(), TaskContext.get().partitionId() << 32
        keys: list[pa.Scalar] = []
        words: list[np.ndarray] = []

        def numbered(kind: pa.DataType) -> pa.RecordBatch:
            seen, places = np.unique(np.concatenate(words), return_inverse=True)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block]), "keys": pa.array([keys], pa.list_(kind)),
                "sizes": pa.array([[max(len(w) - 1, 0) for w in words]], pa.list_(pa.int64())),
                "seen": pa.array([packed_steps(seen)]), "places": pa.array([packed(places.astype(np.uint32))])})

        held, kind = 0, None
        for batch in batches:
            kind = batch["doc_id"].type
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                split = (text.as_py() or b"").lower().split()
                if len(hashes) > HELD_WORDS:
                    hashes.clear()
                keys.append(key)
                words.append(np.array([*map(hashes.__getitem__, split), MARK] if split else [], np.uint64) >> SPARE)
                held += len(split)
                if held >= block_words:
                    yield numbered(kind)
                    keys, words, held, block = [], [], 0, block + 1
        if keys:
            yield numbered(kind)

    key = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(number, f"block long, keys array<{key}>, sizes array<long>, seen binary, places binary")


class Block:
    """One block's words and pairs of neighbouring words, both called grams, and how often each occurs.

    ``word`` and ``pair`` give per word the place of itself, and of its pair with the word before it, in ``grams``.
    """

    def __init__(self, row: dict):
        self.sizes = np.array(row["sizes"], np.int64)
        words = unpacked_steps(row["seen"], np.uint64)[unpacked(row["places"], np.uint32)]
        pairs = mix64(mix64(np.roll(words, 1) + np.uint64(1)) + words) >> SPARE
        self.grams, at = np.unique(np.concatenate((words, pairs)), return_inverse=True)
        self.word, self.pair = at[:len(words)], at[len(words):]
        self.document = np.repeat(np.arange(len(self.sizes)), self.sizes + (self.sizes > 0))
        chosen = np.zeros(len(self.sizes), bool)
        chosen[row["chosen"] or []] = True
        self.chosen = chosen[self.document]

    def counts(self, words: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How often each gram occurs at the given words."""
        return sum(np.bincount(at[words], minlength=len(self.grams)) for at in (self.word, self.pair)).astype(np.uint32)

    def own(self, places: np.ndarray) -> np.ndarray:
        """Per word, how often its own document holds the gram at that place."""
        _, at, n = np.unique(self.document * len(self.grams) + places, return_inverse=True, return_counts=True)
        return n[at]

    def cuts(self, shards: int) -> np.ndarray:
        """Where the grams of each shard, an equal range of hashes, start and end."""
        edges = np.array([(i << 48) // shards for i in range(shards)], np.uint64)
        return np.append(np.searchsorted(self.grams, edges), len(self.grams))


def add_up(pieces: pa.Table) -> pa.Table:
    """For each of one shard's pieces, the places of its grams that other pieces hold too, and how often these count them."""
    grams = [unpacked_steps(x.as_py(), np.uint64) for x in pieces["grams"]]
    counts = [[unpacked(x.as_py(), np.uint32) for x in pieces[name]] for name in ("everywhere", "target")]
    found: list[list[tuple[np.ndarray, ...]]] = [[] for _ in grams]
    # Grams are sorted within each piece, so equal ones of all pieces lie in the same slice of the shard's range.
    low, high = min(int(g[0]) for g in grams), max(int(g[-1]) for g in grams)
    slices = sum(map(len, grams)) // SLICE_GRAMS + 1
    edges = np.array([low + (high - low) * i // slices for i in range(1, slices)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(g, edges), len(g)] for g in grams])
    for start, end in zip(cuts.T, cuts.T[1:]):
        _, at = np.unique(np.concatenate([g[a:b] for g, a, b in zip(grams, start, end)]), return_inverse=True)
        own = [np.concatenate([c[a:b] for c, a, b in zip(some, start, end)]).astype(np.int64) for some in counts]
        others = [np.bincount(at, some)[at].astype(np.int64) - some for some in own]
        offset = 0
        for i, (a, b) in enumerate(zip(start.tolist(), end.tolist())):
            everywhere, target = (some[offset:offset + b - a] for some in others)
            shared = np.flatnonzero(everywhere)
            found[i].append(((shared + a).astype(np.uint32), everywhere[shared], target[shared]))
            offset += b - a
    columns = [[pack(np.concatenate(column)) for pack, column in zip((packed_steps, packed, packed), zip(*parts))] for parts in found]
    return pa.table([pieces["block"], pieces["shard"], *(pa.array(c, pa.binary()) for c in zip(*columns))], ["block", "shard", "at", "everywhere", "target"])


def losses(pair: np.ndarray, before: np.ndarray, word: np.ndarray, size: float, vocabulary: int) -> np.ndarray:
    """Loss in bits of words after the words before them: discounted pair counts, smoothed by word counts plus one."""
    single = (word + 1) / (size + vocabulary)
    return -np.log2((np.maximum(pair - DISCOUNT, 0) + PRIOR * single) / (before + PRIOR))


def vocabulary_size(blocks: DataFrame) -> int:
    """About how many distinct words all blocks hold together."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seen in batch["seen"]:
                yield pa.RecordBatch.from_arrays([pa.array(unpacked_steps(seen.as_py(), np.int64))], ["word"])

    return blocks.select("seen").mapInArrow(words, "word long").agg(F.approx_count_distinct("word", 0.01)).first()[0]


def score(docs: DataFrame, target_keys: DataFrame, key: str = "doc_id", text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, target_loss and background_loss (bits a word), and their difference as score.

    ``target_keys`` has one column with the keys of the target documents.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    blocks = staged(numbered_blocks(texts, block_words), "numbered-words", compression="zstd")
    targets = target_keys.select(F.col(target_keys.columns[0]).alias("doc_id")).distinct()
    placed = blocks.select("block", "sizes", F.posexplode("keys").alias("at", "doc_id")).withColumn("size", F.element_at("sizes", F.col("at") + 1))
    chosen = staged(placed.join(targets, "doc_id", "left_semi").select("block", "at", "size"), "target-documents")
    words = F.sum(F.when(F.col("size") > 0, F.col("size") + 1))
    everywhere, target = (float(t.agg(words).first()[0] or 0) for t in (placed, chosen))
    shards = int(2 * everywhere // SHARD_GRAMS) + 1
    scale, vocabulary = target / max(everywhere, 1), vocabulary_size(blocks)
    marked = blocks.join(chosen.groupBy("block").agg(F.collect_list("at").alias("chosen")), "block", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                columns, cuts = (block.grams, block.counts(), block.counts(block.chosen)), block.cuts(shards)
                for shard in np.flatnonzero(np.diff(cuts)).tolist():
                    part = [pa.array([pack(c[cuts[shard]:cuts[shard + 1]])]) for pack, c in zip((packed_steps, packed, packed), columns)]
                    yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([shard]), *part], ["block", "shard", "grams", "everywhere", "target"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block, parts = Block(row), row["totals"] or []
                loss = []
                places = (block.pair, np.roll(block.word, 1), block.word)
                own = [block.own(at) for at in places]
                counts, cuts = [c.astype(np.int64) for c in (block.counts(), block.counts(block.chosen))], block.cuts(shards)
                for part in parts:
                    at = unpacked_steps(part["at"], np.uint32) + cuts[part["shard"]]
                    for total, name in zip(counts, ("everywhere", "target")):
                        total[at] += unpacked(part[name], np.int64)
                for total, counted, by in ((counts[1], block.chosen, 1.0), (counts[0], 1, scale)):
                    pair, before, word = (np.maximum(total[at] - n * counted, 0) * by for at, n in zip(places, own))
                    bits = np.bincount(block.document, losses(pair, before, word, target, vocabulary), len(block.sizes))
                    loss.append(bits / np.maximum(block.sizes, 1))
                yield pa.RecordBatch.from_arrays([batch["keys"].slice(i, 1).flatten(), pa.array(block.sizes), *map(pa.array, loss)], ["doc_id", "n_words", "target_loss", "background_loss"])

    pieces = marked.select("block", "sizes", "seen", "places", "chosen").mapInArrow(cut, "block long, shard long, grams binary, everywhere binary, target binary")
    totals = pieces.groupBy("shard").applyInArrow(add_up, "block long, shard long, at binary, everywhere binary, target binary")
    totals = totals.groupBy("block").agg(F.collect_list(F.struct("shard", "at", "everywhere", "target")).alias("totals"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = marked.join(totals, "block", "left").mapInArrow(read, f"doc_id {kind}, n_words long, target_loss double, background_loss double")
    return scored.withColumn("score", F.when(F.lit(target > 0), F.col("target_loss") - F.col("background_loss")).otherwise(0.0))
