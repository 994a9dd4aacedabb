"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns a DataFrame, which is written as Parquet
before the next stage reads it. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import languages, mixing, near_duplicates, packing, repeated_text
from martlet.llm.common import read_table, staged, word_tokenizer


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language: nulls and texts without a letter."""
    model = languages.train(docs)
    if not model.languages:  # no document is labelled, so there is no language to tell apart
        return docs.where(languages.has_letter(F.col("text")))
    found = languages.identify(docs, model)
    return found.where(F.col("lang_pred") != languages.UNKNOWN).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once out of the texts."""
    texts = repeated_text.kept_texts(repeated_text.remove_repeats(docs))
    return texts.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    copies = mixing.mix(docs).where("copies > 0").select(
        F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), F.col("size").alias("of_size"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & F.col("source").eqNullSafe(F.col("of_source")) & (mixing.word_count(F.col("text")) == F.col("of_size"))
    taken = docs.join(copies, same)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 2,048 token ids."""
    # Workers still hold some memory of the stages before, so they remember fewer words than when packing alone.
    return packing.pack(docs, word_tokenizer(), end_id=1, held_words=400_000)


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
