"""Exact total differences, sorted month files and reports on a maintained order table. Rows are made up."""

from __future__ import annotations

import glob
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martlet import read_sources
from martlet.plans import mart
from martlet.plans.workspace import run_folder
from martlet.sinks import writers


def test_differences_keep_seven_places(spark):
    orders = spark.createDataFrame([(1, Decimal("10.0000")), (2, Decimal("10.0000"))], "sales_order_id long, total_due decimal(19,4)")
    lines = spark.createDataFrame([(1, Decimal("9.1234567")), (2, Decimal("9.9899996"))], "sales_order_id long, line_amount decimal(38,7)")
    got = {r.sales_order_id: r.delta for r in mart.reconcile_totals(orders, lines).collect()}
    assert got == {1: Decimal("0.8765433"), 2: Decimal("0.0100004")}


def test_an_order_is_found_without_reading_other_months(spark):
    m = mart.Mart(spark, run_folder(spark, "order-lookup"))
    orders = spark.range(1, 301).select(
        F.col("id").alias("sales_order_id"), F.expr("cast(date_add(date'2024-01-15', cast(id as int)) as timestamp_ntz)").alias("order_date"),
        F.lit(5).alias("customer_id"), F.lit("AWD").alias("channel"), F.lit("Shipped").alias("status_desc"), (F.col("id") % 200).alias("total_due"))
    lines = orders.filter("sales_order_id != 8").select("sales_order_id", F.explode(F.array(F.lit(1), F.lit(3))).alias("line_number"), *[
        F.lit(1).alias(c) for c in ("product_id", "quantity", "unit_price", "discount_rate", "promo_code", "line_amount")])
    writers.write_version(orders, m.path("sales_order"))
    mart.partitioned_line_write(m, lines, orders)
    assert mart.largest_order(m) == 199
    wanted = mart.order_lines(m, 20)
    # A folder of another month that cannot be read does no harm.
    months = writers.latest_version(spark, m.path("sales_order_line_by_month"))
    for month in ("2024-03-01", "2024-06-01"):
        for file in glob.glob(f"{months.removeprefix('file:')}/order_month={month}/*.parquet"):
            with open(file, "wb") as out:
                out.write(b"not a table")
    assert sorted((r.sales_order_id, r.line_number, r.total_due) for r in wanted.collect()) == [(20, 1, 20), (20, 3, 20)]
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(sales_order_id,20)" in plan and "order_month" in plan.split("PartitionFilters: [")[-1].split("]")[0]
    assert mart.order_lines(m, 8).isEmpty() and mart.order_lines(m, 9999).isEmpty()


def test_month_files_are_sorted(spark):
    rows = spark.range(5000).select(
        F.pmod(F.xxhash64("id"), F.lit(700)).alias("sales_order_id"), F.col("id").cast("int").alias("line_number"),
        F.expr("date_add(date'2024-01-01', cast(id % 90 as int))").alias("order_date"))
    path = writers.write_by_month(rows, f"{run_folder(spark, 'months')}/lines", "order_date", ["sales_order_id", "line_number"])
    files = glob.glob(f"{path.removeprefix('file:')}/**/*.parquet", recursive=True)
    assert len(files) >= 3
    for file in files:
        table = pq.ParquetFile(file).read(["sales_order_id", "line_number"]).to_pydict()
        keys = list(zip(*table.values()))
        assert keys == sorted(keys)
    assert spark.read.parquet(path).count() == 5000


def test_candidates_come_from_the_maintained_table(spark, sf001):
    newer = spark.read.parquet(f"{sf001}/sales_order_header.parquet").limit(1).withColumn("order_date", F.lit("2031-01-01").cast("timestamp_ntz"))
    src = read_sources(spark, sf001, current_headers=newer)
    assert src.header_candidates(F.col("order_date") > F.lit("2030-01-01").cast("timestamp_ntz")).count() == 1
