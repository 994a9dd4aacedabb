"""Document fingerprints from spot signatures.

A spot is a common word ("the", "und", "est" ...) followed by the next content words: running text is
full of them, menus and tables are not. A document's fingerprint is the set of its spots, hashed. Sets
are compared by Jaccard similarity; sets whose sizes lie too far apart to reach the wanted similarity
are never compared.

The start of a text counts as one more anchor, so every text with a word has a fingerprint. Null and
empty texts have the empty set; two empty sets are alike (1.0), an empty and another set are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import neighbours

# The most common function words of English, German, French and Spanish.
ANCHORS = (
    "a", "an", "the", "is", "was", "are", "of", "and", "to", "in", "for", "that", "it", "with",
    "der", "die", "das", "ein", "eine", "ist", "und", "zu", "den", "von", "nicht", "mit",
    "le", "la", "les", "un", "une", "est", "et", "de", "des", "que", "en",
    "el", "los", "las", "una", "es", "y", "por", "con",
)
CHAIN = 2
REACH = 8
MARKS = ".,;:!?\"'()[]{}|*&%$#«»“”„…<>=/\\-"


def spot_set(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of a text's spots: an anchor and the next two content words within reach."""
    words = F.filter(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), MARKS, ""), r"\s+"), lambda w: w != "")

    def is_anchor(word: Column) -> Column:
        return word.isin(*ANCHORS)

    def spots(w: Column) -> Column:
        at = F.filter(F.transform(w, lambda x, i: F.when(is_anchor(x), i + 1)), lambda i: i.isNotNull())
        def chain(i: Column) -> Column:
            return F.slice(F.filter(F.slice(w, i + 1, REACH), lambda x: ~is_anchor(x)), 1, CHAIN)

        hashed = F.transform(at, lambda i: F.hash(F.element_at(w, i), chain(i)))
        first = F.when(F.size(w) > 0, F.array(F.hash(F.lit(""), chain(F.lit(0))))).otherwise(F.array().cast("array<int>"))
        return F.array_sort(F.array_distinct(F.concat(first, hashed)))

    # The word list is bound once, as the one element of an array, so that it is not split anew for each use.
    return F.element_at(F.transform(F.array(words), spots), 1)


def as_text(spots: Column) -> Column:
    """A fingerprint as text: its hashes in order, parted by spaces."""
    return F.array_join(spots.cast("array<string>"), " ")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two spot sets, 0 to 1; 0 at once where their sizes rule out ``at_least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (F.size(a) + F.size(b) - shared)
    return F.when(large == 0, 1.0).when((small == 0) | (small < large * at_least), 0.0).otherwise(jaccard)


def matches(queries: DataFrame, sets: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Pairs (query_id, doc_id, likeness) of a stated query set with all (doc_id, spots) rows at or above ``at_least``.

    Sets are partitioned by length so that a match lies in the query's partition or a neighbouring one. Within
    a partition only sets that share one of their few smallest hashes meet: two sets that similar must.
    """
    if not 0 < at_least <= 1:
        raise ValueError("at_least must be above 0 and at most 1")
    width = F.lit(1 / min(at_least, 0.99))
    part = F.floor(F.ln(F.size("spots").cast("double")) / F.ln(width))
    prefix = F.slice("spots", F.lit(1), F.size("spots") - F.ceil(F.size("spots") * at_least - 1e-9).cast("int") + 1)
    known = sets.where("size(spots) > 0").select("doc_id", "spots", part.alias("part"), F.explode(prefix).alias("spot"))
    asked = queries.where("size(spots) > 0").select(F.col("doc_id").alias("query_id"), F.col("spots").alias("asked"), part.alias("own"), F.explode(prefix).alias("spot"))
    asked = asked.withColumn("part", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1)))
    # A pair counts at the smallest hash the sets share, so it comes out once.
    shared = F.array_min(F.array_intersect("asked", "spots"))
    pairs = asked.join(known, ["part", "spot"]).where(shared == F.col("spot"))
    return pairs.withColumn("likeness", likeness(F.col("asked"), F.col("spots"), at_least)).where(F.col("likeness") >= at_least).select("query_id", "doc_id", "likeness")


def edited_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edit replaces the last quarter of a text's code points by the first as many of the next document.
    Repeated rows get equal results; the next document is the next that differs in key or text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # A null key sorts first, as one more key.
    base = docs.select(F.col(key).alias("doc_id"), F.xxhash64(body).alias("text_hash"), body.alias("text"))
    sized = base.groupBy("doc_id", "text_hash").agg(F.max(F.char_length("text")).alias("n"))
    first = sized.agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))  # one row, which follows the last
    order = neighbours(sized, ["doc_id", "text_hash"]).join(F.broadcast(first)).withColumn("next", F.coalesce("next", "first"))
    order = order.select(
        F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), F.floor(F.col("n") / 4).cast("int").alias("quarter"),
        F.col("next.doc_id").alias("next_id"), F.col("next.text_hash").alias("next_hash"))
    is_next = F.col("doc_id").eqNullSafe(F.col("next_id")) & (F.col("text_hash") == F.col("next_hash"))
    given = base.join(order, is_next).select(
        "of_id", "of_hash", F.expr("left(text, quarter)").alias("head"), spot_set(F.col("text")).alias("next_spots"))
    given = given.groupBy("of_id", "of_hash").agg(F.first("head").alias("head"), F.first("next_spots").alias("next_spots"))
    is_own = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    n = F.char_length("text")
    joined = base.join(given, is_own).select(
        "doc_id", n.cast("long").alias("n_chars"), F.concat(F.substring(F.col("text"), F.lit(1), n - F.floor(n / 4).cast("int")), "head").alias("edited"),
        spot_set(F.col("text")).alias("spots"), "next_spots")
    joined = joined.withColumn("edited_spots", spot_set(F.col("edited")))
    return joined.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("spots")).alias("fingerprint"),
        as_text(F.col("edited_spots")).alias("edited_fingerprint"), likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
