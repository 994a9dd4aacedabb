"""Packing token ids into fixed-length training sequences with bounded memory.

Each task keeps a fixed number of open windows. A piece goes to the fullest window it fits in (best
fit). When it fits in none and no more may be opened, the fullest window is emitted, filled up first
with the head of the piece if the gap is worth a cut. What is open at the end of a task is poured
together into full windows, and the one remainder per task is merged with those of other tasks.

The text of a document is always packed whole: nulls and empty texts give their end id alone, rows
that repeat are packed as often as they occur, and a null key stays null.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from martlet.llm.common import staged, tidy
from martlet.llm.words import HELD_WORDS, ID_TYPE, WordEncoder

OPEN_WINDOWS = 64
LEAST_CUT = 16
MERGED_AT_ONCE = 256
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, part long, is_open boolean"
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[:2 * tokens], self.ids[2 * tokens:]
        return self._replace(ids=head), self._replace(start=self.start + tokens, ids=tail)


class OpenWindows:
    """At most ``limit`` open windows of ``capacity`` tokens, kept in order of their free space."""

    def __init__(self, capacity: int, limit: int, least_cut: int):
        self.capacity, self.limit, self.least_cut = capacity, limit, least_cut
        self.free: list[int] = []
        self.windows: list[list[Piece]] = []

    def _keep(self, free: int, window: list[Piece]) -> None:
        at = bisect.bisect_left(self.free, free)
        self.free.insert(at, free)
        self.windows.insert(at, window)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place one piece; yields the windows this completes."""
        size = len(piece.ids) // 2
        while size >= self.capacity:
            head, piece = piece.cut(self.capacity)
            size -= self.capacity
            yield [head]
        while size:
            at = bisect.bisect_left(self.free, size)
            if at < len(self.free):
                free, window = self.free.pop(at) - size, self.windows.pop(at)
                window.append(piece)
                if free:
                    self._keep(free, window)
                else:
                    yield window
                return
            if len(self.free) < self.limit:
                self._keep(self.capacity - size, [piece])
                return
            gap, window = self.free.pop(0), self.windows.pop(0)
            if gap >= self.least_cut:
                head, piece = piece.cut(gap)
                size -= gap
                window.append(head)
            yield window


def pour(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Fill one window after the other, cutting where it is full; only the last may have a gap."""
    window, free = [], capacity
    for piece in pieces:
        while len(piece.ids) // 2 >= free:
            head, piece = piece.cut(free)
            yield [*window, head]
            window, free = [], capacity
        if piece.ids:
            window.append(piece)
            free -= len(piece.ids) // 2
    if window:
        yield window


def _rows(windows: list[tuple[int, bool, list[Piece]]], part: int) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "part", "is_open")}
    for sequence, is_open, window in windows:
        offset = 0
        for piece in window:
            n = len(piece.ids) // 2
            for k, v in zip(out, (piece.doc_id, piece.start, n, piece.doc_tokens, sequence, offset, piece.ids, part, is_open)):
                out[k].append(v)
            offset += n
    return out


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, open_windows: int = OPEN_WINDOWS,
    least_cut: int = LEAST_CUT, merged_at_once: int = MERGED_AT_ONCE, key: str = "doc_id", text: str = "text",
    held_words: int = HELD_WORDS,
) -> DataFrame:
    """Sequences of at most ``capacity`` ids, one row per piece of a document.

    Columns: doc_id, start (the document's ids before the piece), length, doc_tokens, sequence_id,
    offset in the sequence, and the piece's ids as little-endian 16-bit integers.
    ``held_words`` bounds the words a worker remembers: fewer take less memory and more time, and change no result.
    """
    schema = docs.sparkSession.createDataFrame([], PIECES).schema
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], ID_TYPE).tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        encoder, windows = WordEncoder.of(tokenizer, held_words), OpenWindows(capacity, open_windows, least_cut)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                piece = batch.slice(begin, 1000)
                full = []
                for k, ids in zip(piece["key"].to_pylist(), encoder.encode(piece["text"].to_pylist())):
                    for window in windows.add(Piece(k, 0, len(ids) // 2 + 1, ids + end)):
                        full.append((part << 32 | made, False, window))
                        made += 1
                yield pa.RecordBatch.from_pydict(_rows(full, part), schema=arrow)
        rest = list(pour((p for w in windows.windows for p in w), capacity))
        size = [sum(len(p.ids) // 2 for p in w) for w in rest]
        last = [(part << 32 | made + i, n < capacity, w) for i, (n, w) in enumerate(zip(size, rest))]
        yield pa.RecordBatch.from_pydict(_rows(last, part), schema=arrow)

    def merger(depth: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def merged(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["part", "sequence_id", "offset"])
            part = int(rows["part"].iloc[0]) // merged_at_once
            keys = [None if pd.isna(k) else int(k) for k in rows["doc_id"]]
            pieces = map(Piece, keys, rows["start"], rows["doc_tokens"], rows["ids"])
            full = [(depth << 56 | part << 32 | i, sum(len(p.ids) // 2 for p in w) < capacity, w) for i, w in enumerate(pour(pieces, capacity))]
            out = _rows(full, part)
            return pd.DataFrame(out | {"doc_id": pd.array(out["doc_id"], "Int64")})

        return merged

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    level, done = staged(texts.mapInArrow(tidy(packed), schema), "packed", compression="zstd"), []
    for depth in range(1, 100):
        done.append(level.where("NOT is_open"))
        left = level.where("is_open")
        groups = left.agg(F.countDistinct(F.expr(f"part div {merged_at_once}")), F.countDistinct("part")).first()
        if groups[1] <= 1:
            done.append(left)
            break

        level = staged(left.groupBy(F.expr(f"part div {merged_at_once}")).applyInPandas(merger(depth), schema), "packed-rest", compression="zstd")
    out = done[0]
    for rows in done[1:]:
        out = out.unionByName(rows)
    return out.drop("part", "is_open")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, the unsigned crc32 of their ids as 32-bit integers, in place of ids."""

    @F.pandas_udf("long")
    def crc32(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.frombuffer(x, ID_TYPE).astype("<u4").tobytes()))

    return pieces.select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
