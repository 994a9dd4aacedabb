"""Streaming jobs fed in several arrivals, and restarted, end where one run over everything ends."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from martlet.operators import reports
from martlet.sinks import keyed
from martlet.sources.tables import read_sources
from martlet.streaming import ingest


def _arrivals(source_file: str, parts: int) -> tuple[str, list]:
    """An empty arrival folder and the source rows cut into ``parts`` files, in file order."""
    table = pq.read_table(source_file)
    step = -(-table.num_rows // parts)
    return tempfile.mkdtemp(prefix="arrivals-"), [table.slice(i * step, step) for i in range(parts)]


def test_line_ingest_in_arrivals_and_restarts(spark, sf001):
    src = read_sources(spark, sf001)
    folder, pieces = _arrivals(f"{sf001}/sales_order_detail.parquet", 3)
    target = tempfile.mkdtemp(prefix="ingest-")
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
        ingest.streaming_line_ingest(spark, folder, src.sales_order_header, src.product, target)
    again = rows_of(ingest.streaming_line_ingest(spark, folder, src.sales_order_header, src.product, target))
    whole = rows_of(ingest.streaming_line_ingest(spark, f"{sf001}/sales_order_detail.parquet", src.sales_order_header,
                                                 src.product, tempfile.mkdtemp(prefix="ingest-")))
    assert_same_rows(again, whole)
    assert len({r[1] for r in again}) == len(again)


def test_header_upsert_in_arrivals_and_restarts(spark, sf001):
    src = read_sources(spark, sf001)
    folder, pieces = _arrivals(f"{sf001}/sales_order_header.parquet", 3)
    target = tempfile.mkdtemp(prefix="upsert-")
    for i, piece in enumerate(reversed(pieces)):  # later rows arrive first
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
        ingest.streaming_header_upsert(spark, folder, target, keys_per_part=200)
    again = rows_of(ingest.streaming_header_upsert(spark, folder, target, keys_per_part=200))
    assert_same_rows(again, rows_of(src.headers))
    # Reports read the kept table in place of the raw headers.
    kept = read_sources(spark, sf001, current_headers=f"{target}/orders")
    assert_same_rows(rows_of(kept.headers), rows_of(src.headers))
    assert_same_rows(rows_of(reports.top_orders(kept)), rows_of(reports.top_orders(src)), ordered=True)


def test_keyed_table_rewrites_only_the_parts_a_batch_touches(spark):
    path = tempfile.mkdtemp(prefix="keyed-")

    def newest(rows):
        return rows.groupBy("id").agg(F.max("v").alias("v"))

    def files():
        return set(keyed.read_keyed_table(spark, path).inputFiles())

    keyed.upsert(path, spark.range(100).select("id", F.lit(1).alias("v")), 0, newest, "id", 10)
    before = files()
    keyed.upsert(path, spark.createDataFrame([(5, 2), (5, 0), (101, 3), (None, 4)], "id long, v int"), 1, newest, "id", 10)
    assert len(before) == 10 and len(files() & before) == 9 and len(files()) == 12
    keyed.upsert(path, spark.createDataFrame([(5, 9)], "id long, v int"), 1, newest, "id", 10)  # a batch run again
    rows = dict(rows_of(keyed.read_keyed_table(spark, path)))
    assert rows == {i: 1 for i in range(100)} | {5: 2, 101: 3, None: 4}


def test_completeness_in_any_order_of_arrival(spark, sf001):
    heads, lines = (f"{sf001}/{t}.parquet" for t in ("sales_order_header", "sales_order_detail"))
    whole = rows_of(ingest.streaming_order_completeness(spark, heads, lines, tempfile.mkdtemp(prefix="complete-")))
    assert {r[1] for r in whole} == {"Complete", "Mismatch", "NoLines", "NoHeader"}
    (head_folder, head_parts), (line_folder, line_parts) = _arrivals(heads, 2), _arrivals(lines, 3)
    target = tempfile.mkdtemp(prefix="complete-")
    # Lines come before their headers, later rows first, and one file of lines is delivered twice.
    arrivals = [(line_folder, line_parts[2]), (line_folder, line_parts[0]), (head_folder, head_parts[1]), (line_folder, line_parts[0]), (head_folder, head_parts[0]), (line_folder, line_parts[1])]
    pq.write_table(head_parts[0].slice(0, 0), os.path.join(head_folder, "empty.parquet"))
    for i, (folder, piece) in enumerate(arrivals):
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
        got = ingest.streaming_order_completeness(spark, head_folder, line_folder, target, max_files=1, keys_per_part=300)
    assert_same_rows(rows_of(got), whole)


def test_lines_set_aside_by_the_stream_keep_their_rules(spark, sf001):
    src, target = read_sources(spark, sf001), tempfile.mkdtemp(prefix="ingest-")
    good = ingest.streaming_line_ingest(spark, f"{sf001}/sales_order_detail.parquet", src.sales_order_header, src.product, target)
    bad = ingest.read_batches(spark, f"{target}/quarantine")
    assert good.count() + bad.count() == src.lines.count()
    broken = bad.filter("order_qty <= 0 OR unit_price < 0.01").count()
    assert broken == bad.filter("array_contains(rules, 'quantity') OR array_contains(rules, 'unit_price')").count() > 0
    assert bad.filter("size(rules) = 0").isEmpty()


def test_daily_trend_updates_days_when_late_lines_arrive(spark, sf001):
    src = read_sources(spark, sf001)
    folder, pieces = _arrivals(f"{sf001}/sales_order_detail.parquet", 3)
    target = tempfile.mkdtemp(prefix="trend-")
    for i, piece in enumerate(reversed(pieces)):  # the file's first rows arrive last
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
        ingest.streaming_daily_exception_trend(spark, folder, src.headers, src.product, target)
    got = rows_of(ingest.streaming_daily_exception_trend(spark, folder, src.headers, src.product, target))
    whole = rows_of(ingest.streaming_daily_exception_trend(
        spark, f"{sf001}/sales_order_detail.parquet", src.headers, src.product,
        tempfile.mkdtemp(prefix="trend-")))
    assert_same_rows(got, whole)
