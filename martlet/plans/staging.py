"""Windowed staging loads: one window at once, or one day at a time with restart.

Both write under a folder given by the caller, each table as a versioned
Parquet table, so nothing written earlier is ever overwritten or deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import facts, quality
from martlet.plans.mart import BUILD_SOURCES
from martlet.sinks import writers as W
from martlet.sources.tables import Sources

STAGES = ("stage_customers", "stage_products", "stage_orders", "stage_lines")


def windowed_mart_load(src: Sources, target: str, start, end, online=True, as_of=None) -> DataFrame:
    """Load the four staging tables for one window and channel.

    The window (``start 00:00 ≤ order_date ≤ end 00:00``) and channel are
    shared by every stage. Customers and products are written first, then
    orders, then lines. The window's lines are kept in memory (spilling to
    disk) between the order roll-up and their own write, so the detail
    extract is scanned once. Returns rows written per stage, read back from
    the written tables.
    """
    spark = src.spark
    quality.require_valid_sources(spark, src.folder, BUILD_SOURCES)
    W.write_version(facts.stage_customers(src, start, end, online), f"{target}/stage_customers")
    W.write_version(facts.stage_products(src, as_of), f"{target}/stage_products")
    lines = facts.stage_lines(src, start, end, online).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        W.write_version(facts.stage_orders(src, start, end, online, lines=lines), f"{target}/stage_orders")
        W.write_version(lines, f"{target}/stage_lines")
    finally:
        lines.unpersist()
    parts = [
        W.read_latest(spark, f"{target}/{s}").agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(s).alias("stage_name"), "rows_written")
        for s in STAGES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _days(first_day, last_day):
    d = _dt.date.fromisoformat(str(first_day)[:10])
    last = _dt.date.fromisoformat(str(last_day)[:10])
    while d <= last:
        yield d
        d += _dt.timedelta(days=1)


def _completed_days(spark: SparkSession, target: str) -> dict:
    """Days recorded as done, with the attempt folder holding their rows."""
    progress = f"{target}/progress"
    if not W.path_exists(spark, progress):
        return {}
    rows = spark.read.json(progress).select("day", "attempt").collect()
    return {str(r.day): r.attempt for r in rows}


def restartable_daily_load(src: Sources, target: str, first_day, last_day, online=True, stop_after=None,
                           days_per_pass: int = 7) -> DataFrame:
    """Stage order facts one day at a time, recording each finished day.

    Day ``d`` covers ``d 00:00 ≤ order_date < d+1 00:00``. Pending days are
    staged ``days_per_pass`` at a time: one pass over the extracts computes
    the facts of those days and writes them to a fresh attempt folder, one
    sub-folder per day, so a long range does not scan the largest table once
    per day. Only after that write commits are its days recorded in
    ``progress`` with the attempt. A restart skips recorded days and redoes
    the others in a new attempt, so an unfinished attempt is never read and
    a redone day replaces its rows. ``stop_after`` (a number of days) stops
    the run early, as a crash would. Returns the table as of the recorded days.
    """
    quality.require_valid_sources(src.spark, src.folder, BUILD_SOURCES)
    spark = src.spark
    done = _completed_days(spark, target)
    pending = [d for d in _days(first_day, last_day) if d.isoformat() not in done]
    if stop_after is not None:
        pending = pending[:stop_after]
    for i in range(0, len(pending), max(1, days_per_pass)):
        chunk = pending[i:i + max(1, days_per_pass)]
        attempt = uuid.uuid4().hex
        days = F.to_date("order_date").cast("string")
        rows = facts.stage_orders(src, chunk[0], chunk[-1] + _dt.timedelta(days=1), online, end_inclusive=False)
        rows = rows.filter(days.isin([d.isoformat() for d in chunk])).withColumn("day", days)
        rows.write.mode("errorifexists").partitionBy("day").parquet(f"{target}/attempts/attempt={attempt}")
        marker = spark.createDataFrame([(d.isoformat(), attempt) for d in chunk], "day string, attempt string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{target}/progress/marker={attempt}")
    return read_daily_load(spark, target)


def read_daily_load(spark: SparkSession, target: str) -> DataFrame:
    """The staged rows of every recorded day, each from its recorded attempt."""
    done = _completed_days(spark, target)
    paths = [f"{target}/attempts/attempt={attempt}/day={day}" for day, attempt in sorted(done.items())]
    paths = [p for p in paths if W.path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], facts_schema(spark))
    return spark.read.parquet(*paths).select(*facts.STAGE_ORDER_COLUMNS)


def facts_schema(spark: SparkSession):
    """Schema of the staged order facts, from an empty plan (no data read)."""
    from pyspark.sql.types import (DecimalType, IntegerType, LongType, ShortType, StringType, StructField,
                                   StructType, TimestampNTZType)
    money = DecimalType(19, 4)
    return StructType([
        StructField("sales_order_id", LongType()), StructField("customer_id", LongType()),
        StructField("order_date", TimestampNTZType()), StructField("channel", StringType()),
        StructField("status", ShortType()), StructField("status_desc", StringType()),
        StructField("territory_id", IntegerType()), StructField("tax_region", StringType()),
        StructField("sub_total", money), StructField("tax_amt", money), StructField("freight", money),
        StructField("dominant_product_id", LongType()), StructField("promo_rate", DecimalType(4, 3)),
        StructField("total_due", money),
    ])
