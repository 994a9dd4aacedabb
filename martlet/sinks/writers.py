"""Writers: versioned Parquet tables, CSV and JSON-lines exports, month layout.

Parquet tables cannot be changed in place, and overwriting a table from
itself fails. A mart table is therefore a folder of versions: every write
goes to a new version folder, and readers take the newest version whose
commit marker (``_SUCCESS``) exists. Replacing a table never deletes the
previous version, a half-written version is never read, and a rerun after a
lost executor or a killed job simply writes another version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file ``path``, or of all files under the folder ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version_name() -> str:
    """A version name that sorts by creation time and is unique across writers."""
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    for name in reversed(list_dirs(spark, table_dir)):
        if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            return f"{table_dir}/{name}"
    return None


def write_version(df: DataFrame, table_dir: str, partition_by=None, sort_within=None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; returns its path."""
    path = f"{table_dir}/{new_version_name()}"
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    w = out.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def delete_where(spark: SparkSession, table_dir: str, predicate, sort_within=None):
    """Delete the rows of a versioned table for which ``predicate`` is TRUE.

    Parquet files cannot be changed in place, so the kept rows (those where
    the predicate is FALSE or NULL, as a SQL ``DELETE`` keeps them) are
    written as a new version; the old version stays as it was. Returns the
    new version's path and the number of rows removed.
    """
    current = read_latest(spark, table_dir)
    kept = current.filter(~F.coalesce(predicate, F.lit(False)))
    path = write_version(kept, table_dir, sort_within=sort_within)
    return path, current.count() - spark.read.parquet(path).count()


def append_to_version(df: DataFrame, version_path: str) -> None:
    """Add the rows of ``df`` as new files of an existing version."""
    df.write.mode("append").parquet(version_path)


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The newest committed version; an empty frame of ``schema`` when none exists."""
    path = latest_version(spark, table_dir)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {table_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """A comma-separated export for spreadsheets: no header line, values trimmed.

    A value containing a comma, quote or line break is quoted, with quotes
    doubled, and NULL is an empty field. Only for small results (a top-k):
    the rows are gathered into one file.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> str:
    """One JSON object per row and line, NULL fields written as ``null``.

    Every task writes its own files, so the export scales with the grid.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def write_by_month(df: DataFrame, table_dir: str, date_col: str, sort_cols, month_col: str = "order_month") -> str:
    """Write ``df`` as a new version laid out in one folder per month.

    Rows are range-partitioned on (month, sort keys), so a large month is
    spread over several tasks and files rather than landing in one, and each
    file is sorted by the sort keys for fast lookups.
    """
    monthly = df.withColumn(month_col, F.trunc(F.col(date_col), "month"))
    n = int(monthly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = monthly.repartitionByRange(n, month_col, *sort_cols)
    return write_version(laid, table_dir, partition_by=[month_col], sort_within=[month_col, *sort_cols])
