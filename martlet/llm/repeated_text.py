"""Removing long byte strings that occur more than once in a corpus, found with suffix arrays.

Every window of ``length`` bytes belongs to one anchor: the 32-byte string in it with the smallest hash.
Equal windows have equal anchors at equal places, so only texts around an anchor that occurs twice need to
be compared, and each anchor's surroundings can be compared on their own. Surroundings that are equal as a
whole are counted, not compared, which settles copies of any number. Those that differ are cut to what
they share with another and put through one suffix array per anchor; equal windows are neighbours in it.
An anchor with more than ``most_compared`` different surroundings is split by content: its windows are
hashed and counted one by one.

Texts are taken as UTF-8 bytes. A null text is empty. Matches never cross documents. Repeated rows are
documents of their own, so a text of ``length`` bytes or more that occurs in two rows is removed from both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import mix64, return_memory, staged, tidy
from martlet.llm.suffixes import suffix_array

GRAM = 32
CHUNK_BYTES = 1 << 20
MOST_COMPARED = 20_000  # surroundings that a task puts through one suffix array


def surroundings(texts: Sequence[bytes], length: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor, in order: text number, anchor hash and place, first and last
    window start (all places within the text), and a hash of all bytes of the run."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return {k: empty for k in ("text", "anchor", "at", "first", "last", "body")}
    # Hashes of 1, 2, 4 ... bytes from each place on, each from two of the size before.
    hashes, size = mix64(data.astype(np.uint64) + np.uint64(1)), 1
    grams = hashes
    while 2 * size <= length:
        hashes = mix64(hashes[:-size]) + hashes[size:]
        size *= 2
        if size == GRAM:
            grams = mix64(hashes)
    n = len(data) - length + 1
    whole = mix64(mix64(hashes[:n]) + hashes[length - size:length - size + n])
    # Smallest (hash, place) among the grams of each window, by running minima within blocks.
    width = length - GRAM + 1
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    full = np.full(-(-len(keys) // width) * width, 2**64 - 1, np.uint64)
    full[:len(keys)] = keys
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:n]
    valid = np.flatnonzero(np.arange(n) + length <= ends[text])
    if not len(valid):
        return {k: empty for k in ("text", "anchor", "at", "first", "last", "body")}
    new = np.r_[True, (at[valid][1:] != at[valid][:-1]) | (np.diff(valid) > 1)]
    first, last = valid[new], valid[np.r_[new[1:], True]]
    text, at = text[first], at[first]
    begin = ends[text] - sizes[text]
    body = mix64(mix64(whole[first]) + whole[last] + ((at - first) * 65536 + last - first).astype(np.uint64))
    return {"text": text, "anchor": grams[at].view(np.int64), "at": at - begin, "first": first - begin, "last": last - begin, "body": body.view(np.int64)}


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i + 1 == len(texts):
            yield start, texts[start:i + 1]
            start, size = i + 1, 0


def _shared(strings: list[bytes]) -> list[int]:
    """For each string, the longest beginning it shares with any other."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    best = [0] * len(strings)
    for i, j in zip(order, order[1:]):
        a, b = strings[i], strings[j]
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        best[i], best[j] = max(best[i], low), max(best[j], low)
    return best


def repeated_windows(bodies: list[bytes], anchors: list[int], length: int) -> list[list[int]]:
    """Starts in each body of the windows that occur elsewhere in the bodies, which share a string at ``anchors``."""
    right = _shared([b[a:] for b, a in zip(bodies, anchors)])
    left = _shared([b[:a][::-1] for b, a in zip(bodies, anchors)])
    cuts: dict[bytes, list[int]] = {}
    for i, (b, a) in enumerate(zip(bodies, anchors)):
        if left[i] + right[i] >= length:
            cuts.setdefault(b[a - left[i]:a + right[i]], []).append(i)
    found: list[list[int]] = [[] for _ in bodies]
    joined, owner = b"".join(cuts), []
    for number, cut in enumerate(cuts):
        owner += [(number, k) if k + length <= len(cut) else None for k in range(len(cut))]
    starts = [p for p in suffix_array(joined) if owner[p]] if len(cuts) > 1 else []
    again = set()
    for p, q in zip(starts, starts[1:]):
        if joined[p:p + length] == joined[q:q + length]:
            again.update((owner[p], owner[q]))
    for number, (cut, who) in enumerate(cuts.items()):
        places = [k for k in range(len(cut) - length + 1) if len(who) > 1 or (number, k) in again]
        for i in who:
            found[i] = [anchors[i] - left[i] + k for k in places]
    return found


def covered(size: int, ranges: Sequence[int], length: int) -> np.ndarray:
    """Which bytes lie in a window starting in one of the (first, last, first, last ...) ranges."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.asarray(ranges[0::2], np.int64), 1)
    np.add.at(edges, np.asarray(ranges[1::2], np.int64) + length, -1)
    return np.cumsum(edges)[:size] > 0


def remove_repeats(docs: DataFrame, length: int = 200, most_compared: int = MOST_COMPARED, text: str = "text") -> DataFrame:
    """Per row: ``rest`` (all other columns), the text as bytes, and ``ranges`` of window starts that repeat.

    Ranges are listed as first, last, first, last ... A byte is to be removed when a window starting in a range covers it; see :func:`covered`.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    texts = docs.select(rest.alias("rest"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("rest", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for start, part in _chunks(batch["text"].to_pylist()):
                runs = surroundings(part, length)
                yield pa.RecordBatch.from_pydict({"anchor": runs["anchor"], "body": runs["body"], "row": rows[start + runs["text"]], "at": runs["at"].astype(np.int32)})

    runs = staged(texts.mapInArrow(tidy(describe), "anchor long, body long, row long, at int"), "anchors", compression="zstd")
    bodies = runs.groupBy("anchor", "body").agg(F.count("*").alias("times"), F.min(F.struct("row", "at")).alias("one"))
    kinds = bodies.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("times").alias("all")).where("all > 1")
    bodies = staged(bodies.join(kinds, "anchor").select("anchor", "body", "times", "one", "kinds"), "repeated-anchors", compression="zstd")
    # Surroundings that occur twice are settled; one of each kind is compared where kinds differ.
    settled = runs.join(bodies.where("times > 1").select("anchor", "body"), ["anchor", "body"]).select("row", "at", F.lit(0).cast("long").alias("kinds"))
    asked = bodies.where("kinds > 1").select("one.row", "one.at", "kinds")
    marks = settled.union(asked).distinct().groupBy("row").agg(F.collect_list(F.struct("at", "kinds")).alias("marks"))

    schema = f"rest {texts.schema['rest'].dataType.simpleString()}, row long, text binary, ranges array<int>, parts array<struct<anchor:long,kinds:long,first:int,at:int,settled:boolean,body:binary>>"
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in _chunks(batch["text"].to_pylist()):
                rows = batch.slice(start, len(part)).select(["rest", "row", "marks"]).to_pylist()
                found = surroundings([text if row["marks"] else b"" for text, row in zip(part, rows)], length)
                bounds = np.searchsorted(found["text"], np.arange(len(part) + 1))
                out = []
                for i, row in enumerate(rows):
                    whole = {m["at"] for m in row["marks"] or () if not m["kinds"]}
                    compare = {m["at"]: m["kinds"] for m in row["marks"] or () if m["kinds"]}
                    ranges, parts = [], []
                    if whole or compare:
                        of = slice(bounds[i], bounds[i + 1])
                        for anchor, at, first, last in zip(*(found[k][of].tolist() for k in ("anchor", "at", "first", "last"))):
                            if at in whole:
                                ranges += (first, last)
                            if at in compare:
                                parts.append({"anchor": anchor, "kinds": compare[at], "first": first, "at": at - first, "settled": at in whole, "body": part[i][first:last + length]})
                    out.append({"rest": row["rest"], "row": row["row"], "text": part[i], "ranges": ranges, "parts": parts})
                yield pa.RecordBatch.from_pylist(out, schema=arrow)

    marked = staged(texts.join(marks, "row", "left").select("rest", "row", "text", "marks").mapInArrow(tidy(cut), schema), "marked-texts", compression="zstd")
    parts = marked.where("size(parts) > 0").select("row", F.explode("parts").alias("part")).select("row", "part.*").dropDuplicates(["row", "first"])

    found = "row long, first int, last int"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["members"].to_pylist():
                places = repeated_windows([m["body"] for m in group], [m["at"] for m in group], length)
                rows = [(m["row"], m["first"] + k) for m, ks in zip(group, places) if not m["settled"] for k in ks]
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([r for r, _ in rows], pa.int64()), "first": pa.array([p for _, p in rows], pa.int32()), "last": pa.array([p for _, p in rows], pa.int32())})

    member = F.struct("row", "first", "at", "settled", "body")
    groups = parts.where(F.col("kinds") <= most_compared).groupBy("anchor").agg(F.collect_list(member).alias("members"))
    compared = groups.select("members").mapInArrow(tidy(compare), found)

    @F.pandas_udf("array<binary>")
    def windows(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda b: [xxhash.xxh3_128_digest(b[k:k + length]) for k in range(len(b) - length + 1)])

    single = parts.where(F.col("kinds") > most_compared).select("row", "first", "settled", F.posexplode(windows("body")).alias("k", "window"))
    twice = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    single = single.join(twice, "window").where("NOT settled").select("row", (F.col("first") + F.col("k")).alias("first"), (F.col("first") + F.col("k")).alias("last"))
    more = compared.union(single).groupBy("row").agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("more"))
    opened = marked.where("size(parts) > 0").join(more, "row", "left")
    opened = opened.select("rest", "text", F.concat("ranges", F.coalesce("more", F.array().cast("array<int>"))).alias("ranges"))
    return marked.where("size(parts) = 0").select("rest", "text", "ranges").union(opened)


def removal_digest(marked: DataFrame, length: int = 200) -> DataFrame:
    """Per document, which has a doc_id: bytes, bytes removed, maximal runs removed and the sha256 of what is kept."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, ranges):
            gone = covered(len(text), spans, length)
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(spans) else text
            out.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return marked.select("rest.doc_id", digest("text", "ranges").alias("d")).select("doc_id", "d.*")


def kept_texts(marked: DataFrame, length: int = 200) -> DataFrame:
    """All columns, the text without its repeated strings; a character cut by one goes as a whole."""

    @F.pandas_udf("string")
    def keep(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        def kept(text: bytes, spans: np.ndarray) -> str:
            return np.frombuffer(text, np.uint8)[~covered(len(text), spans, length)].tobytes().decode(errors="ignore") if len(spans) else text.decode()

        out = pd.Series([kept(t, s) for t, s in zip(texts, ranges)], dtype=object)
        return_memory()
        return out

    return marked.select("rest.*", keep("text", "ranges").alias("text"))
