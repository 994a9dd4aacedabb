"""Refreshing a mart from late rows ends as a full rebuild, and order batches are checked whole."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from martlet.functions import exprs as X
from martlet.plans import jobs, refresh
from martlet.plans import mart as M
from martlet.sources.tables import read_sources

AUDIT = ("created_at", "updated_at")


def _mart(spark, src=None):
    m = M.Mart(spark, tempfile.mkdtemp(prefix="mart-"))
    if src is not None:
        M.build_sales_mart(src, m.root, jobs.LOADED_AT)
    return m


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_ends_as_a_rebuild(spark, scale):
    src = read_sources(spark, data_dir(scale))
    before = _mart(spark, src.known_before(X.ts(jobs.REFRESH_SINCE), "sales_order_header", "sales_order_detail"))
    old = {t: df.cache() for t, df in before.tables().items()}
    rebuilt = _mart(spark, src)
    report = {r.table_name: r for r in refresh.refresh_mart(before, src, jobs.REFRESH_SINCE, jobs.REFRESH_LOADED_AT).collect()}
    at = X.ts(jobs.REFRESH_LOADED_AT)
    for table, keys in M.TABLE_KEYS.items():
        got, want, keys = before.table(table), rebuilt.table(table), list(keys)
        assert _same(got.drop(*AUDIT), want.drop(*AUDIT)), table
        added, removed = got.join(old[table], keys, "left_anti").count(), old[table].join(got, keys, "left_anti").count()
        kept = got.join(old[table], keys, "left_semi").drop(*AUDIT)
        changed = kept.exceptAll(old[table].drop(*AUDIT)).count()
        assert tuple(report[table])[1:] == (added, changed, removed, want.count()), table
        if "updated_at" in got.columns:
            assert got.filter(F.col("updated_at") == at).count() == added + changed
            assert got.filter(F.col("created_at") == at).count() == added
            held = [m.table(f"{table}_quarantine").drop(*AUDIT) for m in (before, rebuilt)]
            assert _same(*held), table
    assert report["sales_order"].rows_added and report["sales_order"].rows_changed and report["sales_order_line"].rows_added
    # What the last refresh recorded says where the next one begins; nothing is new, so nothing changes.
    again = refresh.refresh_mart(before, src, loaded_at="2026-02-01 00:00:00").collect()
    assert all(r.rows_added == r.rows_changed == r.rows_removed == 0 for r in again)


def test_late_rows_repair_and_break_orders(spark, sf001):
    """An order without lines is held back until its lines come; one whose only line turns out credited leaves the mart."""
    src = read_sources(spark, sf001)
    m = _mart(spark, src)
    one_line = m.table("sales_order_line").groupBy("sales_order_id").count().filter("count = 1").select("sales_order_id")
    lines = src.sales_order_detail
    late, gone = [r[0] for r in lines.groupBy("sales_order_id").count().filter("count = 1").join(one_line, "sales_order_id").orderBy("sales_order_id").limit(2).select("sales_order_id").collect()]
    first = src.with_tables(sales_order_detail=lines.filter(F.col("sales_order_id") != late))
    m = _mart(spark, first)
    held = m.table("sales_order_quarantine").filter(F.col("sales_order_id") == late)
    assert held.first().rules == ["total_required"]
    # Made up: the credited order's line now has a negative price and a later modification time, as has the late line.
    now = X.ts("2026-03-01 00:00:00")
    touched = F.col("sales_order_id").isin(late, gone)
    credited = lines.withColumns({
        "modified_date": F.when(touched, now).otherwise(F.col("modified_date")),
        "unit_price": F.when(F.col("sales_order_id") == gone, -F.col("unit_price")).otherwise(F.col("unit_price")).cast("decimal(19,4)")})
    report = {r.table_name: tuple(r)[1:4] for r in refresh.refresh_mart(m, src.with_tables(sales_order_detail=credited), "2026-03-01 00:00:00").collect()}
    assert report["sales_order"] == (1, 0, 1) and report["sales_order_line"] == (1, 0, 1)
    assert m.table("sales_order_quarantine").filter(touched).select("sales_order_id", "rules").collect() == [(gone, ["amounts"])]


def test_customers_that_come_late_release_their_orders(spark, sf001):
    src = read_sources(spark, sf001)
    customer = src.headers.join(src.sales_customer, "customer_id", "left_semi").agg(F.max("customer_id")).first()[0]
    m = _mart(spark, src.with_tables(sales_customer=src.sales_customer.filter(F.col("customer_id") != customer)))
    refresh.refresh_mart(m, src, "2030-01-01 00:00:00", jobs.LOADED_AT)
    rebuilt = _mart(spark, src)
    for table in M.MART_TABLES:
        assert _same(m.table(table), rebuilt.table(table)), table


def test_order_batches_are_accepted_whole_or_not_at_all(spark, sf01):
    rejected, taken, again = jobs.checked_append_orders(spark, sf01).orderBy("offer").collect()
    assert not rejected.accepted and rejected.violations > 0 and rejected.batch_rows > taken.batch_rows > 0
    assert taken.accepted and taken.violations == 0 and taken.rows_after == rejected.rows_after + taken.batch_rows
    assert not again.accepted and again.violations == again.batch_rows and again.rows_after == taken.rows_after


def test_order_batch_defaults_and_keys(spark, sf001):
    m = _mart(spark, read_sources(spark, sf001))
    customer, n = m.table("customer").first().customer_id, m.table("sales_order").count()
    # Made-up orders that lack the columns with defaults.
    batch = spark.createDataFrame([(900001, customer, 5.0), (900002, customer, 6.0)], "sales_order_id long, customer_id long, total_due double")
    batch = batch.withColumn("order_date", X.ts("2025-12-31 10:00:00"))
    assert tuple(M.checked_append_orders(m, batch, jobs.LOADED_AT).first()) == (2, 0, True, n + 2)
    row = m.table("sales_order").filter("sales_order_id = 900001").first()
    assert (row.channel, row.promo_rate, str(row.created_at)) == ("AWD", 0, jobs.LOADED_AT)
    keys = spark.createDataFrame([(None,), (900003,), (900003,), (900001,), (900004,)], "sales_order_id long")
    bad = keys.withColumns({"customer_id": F.lit(customer), "total_due": F.lit(1), "order_date": X.ts("2025-12-31 10:00:00"), "channel": F.when(F.col("sales_order_id") != 900004, "B2B")})
    out = M.checked_append_orders(m, bad, jobs.LOADED_AT).first()
    # Four broken keys; the row without an id and 900004 also have no channel.
    assert tuple(out) == (5, 6, False, n + 2)


def test_an_empty_mart_has_the_columns_that_loads_write(spark, sf001):
    m = _mart(spark, read_sources(spark, sf001))
    built = {t: df.dtypes for t, df in m.tables().items()}
    columns = M.create_empty_mart(m).collect()
    for table in M.MART_TABLES:
        assert [(r.column_name, r.data_type) for r in columns if r.table_name == table] == built[table]
        assert m.table(table).isEmpty()
    assert m.table("sales_order_quarantine").isEmpty()
    assert [r.position for r in columns if r.table_name == "sales_order"] == list(range(1, 17))
