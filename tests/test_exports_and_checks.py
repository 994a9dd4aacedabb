"""Behaviour that no single SQL statement states: JSON and CSV round trips,
the estimated daily trend, source file validation and declared-column checks."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import duck_for, rows_of
from martlet.operators import facts, quality
from martlet.plans import jobs
from martlet.sinks import writers as W
from martlet.sources.tables import SOURCE_SCHEMAS, read_sources


def test_json_lines_keep_nulls(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="jsonl-"), "out")
    df = spark.createDataFrame([(1, None), (2, "b")], "OrderID bigint, ExceptionType string")
    W.write_json_lines(df, path)
    lines = [line for f in glob.glob(f"{path}/*.json") for line in open(f)]
    assert sorted(json.loads(line)["OrderID"] for line in lines) == [1, 2]
    assert any('"ExceptionType":null' in line for line in lines)


def test_csv_export_quotes_and_has_no_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    schema = "sales_order_id bigint, customer_name string, total_due decimal(19,4)"
    # Made-up names: one with a comma and quotes, one with a line break, one missing.
    rows = [(1, 'Wheels, "Spokes" & Co', Decimal("10.5000")), (2, "Two\nLines", Decimal("1.0000")), (3, None, None)]
    W.write_csv(spark.createDataFrame(rows, schema), path)
    text = "".join(open(f).read() for f in glob.glob(f"{path}/*.csv"))
    assert not text.startswith("sales_order_id")
    assert '"Wheels, ""Spokes"" & Co"' in text
    assert sorted(rows_of(W.read_csv(spark, path, schema))) == sorted(rows)


def test_source_extract_validation_counts(spark, sf01):
    out = {r.table_name: r for r in quality.source_extract_validation(spark, sf01).collect()}
    duck = duck_for(sf01)
    assert set(out) == set(SOURCE_SCHEMAS)
    for name, schema in SOURCE_SCHEMAS.items():
        key = schema.fields[0].name
        required = [f.name for f in schema.fields if not f.nullable]
        total, distinct, keys = duck.execute(
            f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})),"
            f" (SELECT count(*) FROM (SELECT {key} FROM {name} GROUP BY 1 HAVING count(*) > 1)) FROM {name}"
        ).fetchone()
        missing = duck.execute(
            f"SELECT count(*) FROM {name} WHERE " + " OR ".join(f"{c} IS NULL" for c in required)).fetchone()[0]
        row = out[name]
        assert row.schema_ok, name
        assert (row.row_count, row.repeated_rows, row.repeated_keys, row.missing_required) == (
            total, total - distinct, keys, missing), name
    assert out["sales_order_header"].repeated_rows > 0
    assert out["sales_order_detail"].repeated_keys > 0


def test_missing_or_mistyped_extract_fails_schema_check(spark, sf01):
    folder = tempfile.mkdtemp(prefix="extract-")
    spark.read.parquet(f"{sf01}/product_category.parquet").write.parquet(f"{folder}/product_category.parquet")
    spark.read.parquet(f"{sf01}/sales_territory.parquet").withColumn("territory_id", F.col("territory_id").cast("string")) \
        .write.parquet(f"{folder}/sales_territory.parquet")
    out = {r.table_name: r for r in quality.source_extract_validation(spark, folder).collect()}
    assert out["product_category"].schema_ok and out["product_category"].row_count == 5
    assert not out["sales_territory"].schema_ok
    assert not out["sales_order_header"].schema_ok and out["sales_order_header"].row_count is None


def test_schema_violations_name_each_broken_column(spark, sf001):
    orders = facts.load_orders(read_sources(spark, sf001), jobs.LOADED_AT)
    first = orders.agg(F.min("sales_order_id")).first()[0]
    broken = orders.filter(F.col("sales_order_id") == first).withColumns({
        "customer_id": F.lit(None).cast("bigint"),
        "channel": F.lit("AWD-ONLINE"),
        "status": F.lit(300).cast("smallint"),
        "tax_region": F.lit("ABCDE"),
        "total_due": F.lit(Decimal("1" + "0" * 16)).cast("decimal(38,4)"),
    })
    found = {(r.sales_order_id, r.column_name, r.kind) for r in quality.schema_violations(broken, "sales_order").collect()}
    assert found == {(first, "customer_id", "required"), (first, "channel", "length"), (first, "status", "range"),
                     (first, "tax_region", "length"), (first, "total_due", "range")}


def test_schema_violations_of_lines(spark, sf001):
    lines = facts.load_order_lines(read_sources(spark, sf001), loaded_at=jobs.LOADED_AT)
    first = lines.agg(F.min("sales_order_id")).first()[0]
    broken = lines.filter((F.col("sales_order_id") == first) & (F.col("line_number") == 1)).withColumns({
        "product_id": F.lit(None).cast("bigint"),
        "promo_code": F.lit("X" * 33),
    })
    found = {(r.column_name, r.kind) for r in quality.schema_violations(broken, "sales_order_line").collect()}
    assert found == {("product_id", "required"), ("promo_code", "length")}


def test_delete_where_keeps_null_and_false_rows(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id int, qty int")
    first = W.write_version(df, table)
    path, removed = W.delete_where(spark, table, F.col("qty") > 10)
    assert removed == 1
    assert sorted(rows_of(spark.read.parquet(path))) == [(1, 5), (2, None)]
    assert W.latest_version(spark, table) == path
    assert spark.read.parquet(first).count() == 3
