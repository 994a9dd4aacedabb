"""Small helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.plans.workspace import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to a new folder all executors share, and read from there.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def return_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Python workers outlive their tasks, and what they keep is missing in the stages that follow.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over Arrow batches that returns its memory when it ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        return_memory()

    return run


def running_starts(totals: DataFrame, order: str, amount: str) -> DataFrame:
    """Per row of a small table (one row per task), the sum of ``amount`` over the rows before it."""
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("before", F.coalesce(F.sum(amount).over(before), F.lit(0)))


def numbered(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """All rows with their ``number`` from 1 in the given order, which should tell them apart.

    Ranges of rows are sorted side by side and written; the numbers of rows before each range are added on reading.
    """
    # The number Spark gives each row is its range's, followed by 33 bits for its place within.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = staged(placed, "numbered").withColumn("_range", F.shiftright("_at", 33))
    ranges = running_starts(placed.groupBy("_range").agg(F.count("*").alias("_n")), "_range", "_n").select("_range", "before")
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(ranges, "_range").withColumn("number", F.col("before") + place + 1).drop("_range", "_at", "before")


def mix64(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each unsigned 64-bit integer."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the word-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def neighbours(rows: DataFrame, order: list[str]) -> DataFrame:
    """Each row of a table with the order columns of the ``previous`` and the ``next`` row in ascending order.

    Ranges of rows are put in order side by side; one row per range links them, so no task sees all rows.
    Rows should be distinct in ``order``. Nulls come first. The ends have a null neighbour.
    """
    ranges = staged(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "order")
    here, inside = F.struct(*order), Window.partitionBy("_range").orderBy(*order)
    across = Window.orderBy("_range")  # one row per range
    edges = ranges.groupBy("_range").agg(F.min(here).alias("_first"), F.max(here).alias("_last"))
    edges = edges.select("_range", F.lag("_last").over(across).alias("_before"), F.lead("_first").over(across).alias("_after"))
    found = ranges.withColumns({"_p": F.lag(here).over(inside), "_n": F.lead(here).over(inside)}).join(edges, "_range")
    out = found.withColumns({"previous": F.coalesce("_p", "_before"), "next": F.coalesce("_n", "_after")})
    return out.drop("_range", "_p", "_n", "_before", "_after")
