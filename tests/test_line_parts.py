"""A large line table is dealt into as many parts as its size asks for, and every line counts once, on made-up rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from martlet.plans import jobs
from martlet.sources import tables
from martlet.sources.tables import SOURCE_SCHEMAS, read_sources, table_path

VALUES = {T.LongType: 1, T.IntegerType: 1, T.ShortType: 1, T.BooleanType: True, T.StringType: "A",
          T.DecimalType: Decimal("0.1"), T.TimestampNTZType: datetime.datetime(2024, 1, 1)}
QUERIES = (
    "orphan_lines", "line_key_violations", "load_order_lines", "dominant_product", "order_rollup", "line_facts", "offer_terms_audit")


def _write(spark, folder, name, rows):
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(r.get(f.name, VALUES[type(f.dataType)]) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(table_path(folder, name))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 orders of two lines, the first line of each delivered twice; the last order has no header."""
    folder = str(tmp_path_factory.mktemp("sources"))
    lines = [{"sales_order_id": o, "sales_order_detail_id": 2 * o + k} for o in range(300) for k in (0, 0, 1)]
    _write(spark, folder, "sales_order_detail", lines)
    _write(spark, folder, "sales_order_header", [{"sales_order_id": o} for o in range(299)])
    for name in SOURCE_SCHEMAS.keys() - {"sales_order_detail", "sales_order_header"}:
        _write(spark, folder, name, [{"state_province_code": "AA"}])
    return folder


@pytest.fixture
def large(monkeypatch):
    """Files of the test's size count as large."""
    monkeypatch.setattr(tables, "LINE_PART_BYTES", 200)


def test_parts_follow_the_size_of_the_lines(spark, folder, large, monkeypatch):
    parts = read_sources(spark, folder).line_partitions
    assert parts > tables.FEW_LINE_PARTS
    monkeypatch.setattr(tables, "LINE_PART_BYTES", 100)
    assert 2 * parts - 1 <= read_sources(spark, folder).line_partitions <= 2 * parts
    monkeypatch.setattr(tables, "LINE_PART_BYTES", 1_000_000)
    assert read_sources(spark, folder).line_partitions is None


def test_lines_in_many_parts_count_once(spark, folder, large):
    assert sorted(r.sales_order_detail_id for r in read_sources(spark, folder).lines.collect()) == list(range(600))
    assert sorted(r.sales_order_detail_id for r in jobs.orphan_lines(spark, folder).collect()) == [598, 599]


@pytest.mark.parametrize("name", QUERIES)
def test_no_task_takes_more_than_its_part(spark, folder, large, name):
    got = getattr(jobs, name)(spark, folder)
    assert got.rdd.getNumPartitions() >= read_sources(spark, folder).line_partitions
