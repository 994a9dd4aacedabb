"""The foreign-key drill on a freshly built mart: disable the order reference,
force an orphan line in, fail to re-enable, purge, re-enable; and a rejected
batch leaves the line table as it was."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from martlet.plans import jobs
from martlet.plans import mart as M
from martlet.sources.tables import read_sources

# A made-up line for an order id that no source holds.
ORPHAN_ORDER = 999999


def _batch(spark, product_id, order_id=ORPHAN_ORDER, quantity=5):
    return spark.createDataFrame(
        [(order_id, 1, product_id, quantity, Decimal("100.00"), Decimal("0.10"))],
        "sales_order_id bigint, line_number int, product_id bigint, quantity int, unit_price decimal(19,4), "
        "discount_rate decimal(4,3)",
    )


def _state(m, rule):
    row = M.constraint_status(m).filter((F.col("rule") == rule) & (F.col("table_name") == "sales_order_line")).first()
    return row.disabled, row.not_trusted, row.violations


def test_foreign_key_drill(spark, sf001):
    target = tempfile.mkdtemp(prefix="mart-")
    M.build_sales_mart(read_sources(spark, sf001), target, jobs.LOADED_AT)
    m = M.Mart(spark, target)
    product = m.table("product").agg(F.min("product_id")).first()[0]
    lines_before = m.table("sales_order_line").count()
    assert _state(m, "order_fk") == (False, False, 0)

    rejected = M.checked_append_lines(m, _batch(spark, product), loaded_at=jobs.LOADED_AT).first()
    assert (rejected.accepted, rejected.violations, rejected.rows_after) == (False, 1, lines_before)

    M.disable_rule(m, "order_fk", "sales_order_line")
    assert _state(m, "order_fk")[:2] == (True, True)
    forced = M.checked_append_lines(m, _batch(spark, product), loaded_at=jobs.LOADED_AT).first()
    assert (forced.accepted, forced.violations, forced.rows_after) == (True, 0, lines_before + 1)

    check = M.revalidate_rule(m, "order_fk", "sales_order_line").first()
    assert (check.violations, check.enable_ok) == (1, False)
    assert not M.enable_rule(m, "order_fk", "sales_order_line")
    assert _state(m, "order_fk") == (True, True, 1)

    repaired, removed = M.purge_orphan_lines(m)
    assert removed == 1 and repaired.count() == lines_before
    assert repaired.filter(F.col("sales_order_id") == ORPHAN_ORDER).count() == 0
    assert M.enable_rule(m, "order_fk", "sales_order_line")
    assert _state(m, "order_fk") == (False, False, 0)

    again, removed_again = M.purge_orphan_lines(m)
    assert removed_again == 0 and again.count() == lines_before


def test_batch_breaking_a_check_is_rejected_whole(spark, sf001):
    target = tempfile.mkdtemp(prefix="mart-")
    M.build_sales_mart(read_sources(spark, sf001), target, jobs.LOADED_AT)
    m = M.Mart(spark, target)
    order = m.table("sales_order").agg(F.max("sales_order_id")).first()[0]
    product = m.table("product").agg(F.min("product_id")).first()[0]
    before = m.table("sales_order_line").count()
    bad = _batch(spark, product, order_id=order, quantity=0).withColumn("line_number", F.lit(900))
    out = M.checked_append_lines(m, bad, loaded_at=jobs.LOADED_AT).first()
    assert (out.accepted, out.rows_after) == (False, before)
    assert out.violations >= 1


def test_rebuild_gives_the_same_mart(spark, sf001):
    src = read_sources(spark, sf001)
    first, second = tempfile.mkdtemp(prefix="mart-"), tempfile.mkdtemp(prefix="mart-")
    a = sorted(M.build_sales_mart(src, first, jobs.LOADED_AT).collect())
    b = sorted(M.build_sales_mart(src, second, jobs.LOADED_AT).collect())
    assert a == b
    for table in ("customer", "product", "sales_order", "sales_order_line"):
        x = M.Mart(spark, first).table(table)
        y = M.Mart(spark, second).table(table)
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty(), table
