"""Language identification in two steps: the family first, then the language within it.

Both steps are linear support vector machines, one for each pair of classes, over the byte pairs and
triples of a lower-cased text. A pair inside a family learns only from that family, so it finds what
parts close relatives rather than what parts, say, Spanish from German. Pairs train side by side.

Training uses about ``per_language`` labelled documents of each language, drawn by key; that bounds the
memory of training. Predictions read whole texts and nothing but the text. A null text, or one without
a letter, is ``und`` with score 0. Documents with a null language or key are never learned from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 14
# Languages by family; any other code is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"),
    "turkic": ("tr", "az", "kk", "ky", "uz", "tk", "tt"),
    "uralic": ("fi", "et", "hu"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "gu", "pa", "ne", "si"),
    "semitic": ("ar", "he", "mt", "am"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}


def family(language: str) -> str:
    return FAMILY_OF.get(language, language)


class Split(NamedTuple):
    """One trained pair: a positive margin speaks for ``a``, a negative one for ``b``."""

    within: str
    a: str
    b: str
    weights: np.ndarray


class Model(NamedTuple):
    """What training found: the languages, and a split for each pair of families and of relatives."""

    languages: list[str]
    splits: list[Split]


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, hashed byte pairs and triples: square roots of their counts, scaled to length 1, and a constant."""
    for text in pc.utf8_lower(pc.fill_null(texts, "")):
        raw = np.frombuffer(b" " + text.as_py().encode() + b" ", np.uint8).astype(np.uint32)
        pairs = raw[:-1] * np.uint32(0x9E3779B1) + raw[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(31) + raw[2:] * np.uint32(0xC2B2AE3D)
        counts = sum(np.bincount((h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1), minlength=BUCKETS) for h in (pairs, triples))
        x = np.sqrt(counts).astype(np.float32)
        x /= max(float(np.linalg.norm(x)), 1e-9)
        x[0] = 1
        yield x


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a linear SVM (squared hinge loss, both classes weighing the same) by accelerated gradient steps."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * 2 + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (x.T @ (weight * slack * y)))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w.astype(np.float32)


def train(labelled: DataFrame, per_language: int = 400, key: str = "doc_id", text: str = "text", language: str = "lang") -> Model:
    """Fit all pairs on about ``per_language`` documents of each language."""
    labelled = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("lang")).where("key IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(counts)
    if len(languages) < 2:
        return Model(languages, [])
    families = sorted({family(x) for x in languages})
    share = F.create_map(*(F.lit(v) for x in languages for v in (x, per_language / counts[x])))
    drawn = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30))
    # A document takes part in each pair that its family, or its language within the family, belongs to.
    tasks: dict[str, list[str]] = {}
    for x in languages:
        own, kin = family(x), [y for y in languages if family(y) == family(x)]
        tasks[x] = ["\t".join(("", *sorted((own, f)))) for f in families if f != own] + ["\t".join((own, *sorted((x, y)))) for y in kin if y != x]
    pairs = F.create_map(*(v for x in languages for v in (F.lit(x), F.array(*map(F.lit, tasks[x])).cast("array<string>"))))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        within, a, b = rows["pair"].iloc[0].split("\t")
        x = np.stack(list(features(pa.array(rows["text"], pa.string()))))
        y = np.array([1 if (family(r) if not within else r) == a else -1 for r in rows["lang"]], np.float32)
        return pd.DataFrame({"within": [within], "a": [a], "b": [b], "weights": [fit_svm(x, y).tobytes()]})

    fitted = drawn.withColumn("pair", F.explode(F.element_at(pairs, F.col("lang")))).groupBy("pair").applyInPandas(fit, "within string, a string, b string, weights binary")
    splits = [Split(r["within"], r["a"], r["b"], np.frombuffer(r["weights"], np.float32)) for r in fitted.collect()]
    return Model(languages, splits)


def _winner(classes: Iterable[str], pairs: list[tuple[str, str, float]]) -> tuple[str, float]:
    """Class with the most won pairs (then the largest summed margin), and how sure its closest pair is, 0 to 1."""
    won = {c: [0, 0.0, 9.0] for c in classes}
    for a, b, margin in pairs:
        for c, m in ((a, margin), (b, -margin)):
            won[c] = [won[c][0] + (m > 0), won[c][1] + m, min(won[c][2], m)]
    best = max(sorted(won), key=lambda c: won[c][:2])
    return best, float(1 / (1 + np.exp(-4 * won[best][2])))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``lang_score`` (0 to 1), predicted from the whole text alone."""
    languages, splits = model
    matrix = np.stack([s.weights for s in splits], axis=1) if splits else np.zeros((BUCKETS, 0), np.float32)
    kin: dict[str, list[str]] = {}
    for x in languages:
        kin.setdefault(family(x), []).append(x)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.string())
        readable = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_pylist()
        out = []
        for has_letter, x in zip(readable, features(column)):
            if not has_letter or not languages:
                out.append((UNKNOWN, 0.0))
                continue
            margins = (x @ matrix).tolist()
            group, sure = _winner(kin, [(s.a, s.b, m) for s, m in zip(splits, margins) if not s.within])
            language, surer = _winner(kin[group], [(s.a, s.b, m) for s, m in zip(splits, margins) if s.within == group])
            out.append((language, sure * surer))
        return pd.DataFrame(out, columns=["lang_pred", "lang_score"])

    found = docs.withColumn("_language", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "lang_score": F.col("_language.lang_score")}).drop("_language")


def has_letter(text: Column) -> Column:
    """Whether a text can be in a language at all: it is not null and has a letter."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a third of all keys, by their checksum."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
