"""Standard corpus runs over a folder of Parquet tables: one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import domain_scores, importance, languages, mixing, near_duplicates, neighbour_graph, packing, repeated_text, spots, token_store, warc, web_text
from martlet.llm.common import read_table, word_tokenizer
from martlet.plans.workspace import run_folder


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id shards, then return each document's place and checksum as read back."""
    path = run_folder(spark, "token-shards")
    token_store.write_store(read_table(spark, folder, "documents"), path, word_tokenizer(), end_id=2)
    return token_store.store_digest(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2,048 ids and return every piece's place."""
    return packing.piece_checksums(packing.pack(read_table(spark, folder, "documents"), word_tokenizer(), end_id=1))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources, weighted 3, 1, 2 in turn, to one and a half times the corpus size."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and their edited texts, with the likeness to the edit and to the next document."""
    return spots.edited_likeness(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from two thirds of the labelled documents and predict those of all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    kept = languages.held_out(F.col("doc_id"))
    model = languages.train(docs.where(~kept))
    found = languages.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all web pages."""
    found = web_text.extract(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by how much they read like those labelled as of good quality."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return domain_scores.score(read_table(spark, folder, "documents"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbour_graph.search(rows.where("vec_id % 100 = 0"), rows)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 85% of their three-word shingles, and mark the one kept of each group."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 200 bytes that occurs twice in the documents, and describe what is left."""
    return repeated_text.removal_digest(repeated_text.remove_repeats(read_table(spark, folder, "documents")))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of all documents of at least 20 words so that they read like the benchmark texts."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages as archives that keep equal payloads once, and describe each page as read back."""
    path = run_folder(spark, "web-archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.resolved(warc.read_archives(spark, path))
