"""Tables that are kept up to date by key, rewriting only the parts a batch touches.

Rows are split into parts by ranges of a whole-number key. An upsert reads the parts that hold keys of the batch, folds
old and new rows together, and writes those parts anew; all others stay as they are. Keys that grow over time, such as
order ids, thus confine new rows to the last parts. Which folder holds each part is itself a small versioned table. It
is written last, so readers see either all of an upsert or nothing of it, and a batch that is replayed is skipped.
One writer at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sinks import writers as W

PARTS = "_parts"
KEYS_PER_PART = 1_000_000


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    return W.latest_version(spark, f"{path}/{PARTS}") is not None


def _folders(spark: SparkSession, path: str) -> tuple[dict[int, str], int]:
    """Folder of each part, and the last batch applied (-1 at first)."""
    current = W.latest_version(spark, f"{path}/{PARTS}")
    rows = [] if current is None else spark.read.parquet(current).collect()
    return {r.part: r.folder for r in rows if r.folder}, max((r.batch_id for r in rows), default=-1)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a keyed table."""
    folders, _ = _folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no rows have been written to {path}")
    return spark.read.parquet(*(f"{path}/{folder}" for folder in folders.values()))


def upsert(path: str, batch: DataFrame, batch_id: int, fold: Callable[[DataFrame], DataFrame], key: str,
           keys_per_part: int = KEYS_PER_PART) -> None:
    """Merge ``batch`` into the table at ``path``, unless a batch with this or a later id has been.

    ``fold`` makes one row per key of all rows that a key has, old and new; it must not depend on their order and must
    leave its own result as it is. ``keys_per_part`` has to stay the same for the life of a table. Rows without a key
    share a part of their own.
    """
    spark = batch.sparkSession
    folders, last = _folders(spark, path)
    if batch_id <= last:
        return
    part = F.coalesce(F.floor(F.col(key) / keys_per_part), F.lit(-1)).cast("bigint")
    touched = [r.part for r in batch.select(part.alias("part")).distinct().collect()]
    rows = fold(batch)
    held = [f"{path}/{folders[p]}" for p in touched if p in folders]
    if held:
        rows = fold(spark.read.parquet(*held).unionByName(rows))
    version = W.new_version_name()
    laid = rows.withColumn("_part", part).repartition("_part").sortWithinPartitions("_part", key)
    laid.write.mode("errorifexists").partitionBy("_part").parquet(f"{path}/{version}")
    folders |= {p: f"{version}/_part={p}" for p in touched}
    listed = [(p, folder, batch_id) for p, folder in sorted(folders.items())] or [(-1, None, batch_id)]
    W.write_version(spark.createDataFrame(listed, "part bigint, folder string, batch_id bigint").coalesce(1), f"{path}/{PARTS}")
