"""Boundary cases on a tiny hand-made source folder: window edges, nameless and
missing customers, hour boundaries, the week's start and the closed load window.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martlet.functions import exprs as X
from martlet.operators import facts, reports
from martlet.sources.tables import SOURCE_SCHEMAS, read_sources

T = dt.datetime(2025, 3, 15, 12, 0)  # a Saturday
D = dt.datetime
M = Decimal


def _header(oid, when, customer, sub_total="0", online=True):
    return dict(sales_order_id=oid, revision_number=1, order_date=when, due_date=when, online_order_flag=online,
                sales_order_number=f"SO{oid}", account_number="A", customer_id=customer, bill_to_address_id=1,
                ship_method_id=1, sub_total=M(sub_total), tax_amt=M(0), freight=M(0), total_due=M(sub_total),
                modified_date=when, territory_id=1)


def _line(oid, did, product, price, qty=1, offer=1):
    price = M(price)
    return dict(sales_order_id=oid, sales_order_detail_id=did, order_qty=qty, product_id=product,
                special_offer_id=offer, unit_price=price, unit_price_discount=M(0), line_total=price * qty,
                modified_date=T)


TABLES = {
    "sales_order_header": [
        _header(1, T - dt.timedelta(hours=48), 10),                        # first instant inside the 48 h window
        _header(2, T, 10, "20"),                                           # at T: outside the window, inside today
        _header(3, T - dt.timedelta(hours=48, microseconds=1), 10),        # just before the window
        _header(4, T - dt.timedelta(hours=1), 99),                         # customer row missing, no lines
        _header(5, T - dt.timedelta(hours=2), 11),                         # customer without a last name
        _header(6, D(2025, 3, 15, 23, 59), 10, "30"),                      # later today, after T
        _header(7, D(2025, 3, 13, 0, 0), 10, "5", online=True),            # load window: last midnight inside
        _header(8, D(2025, 3, 13, 0, 0, 1), 10, "5", online=True),         # load window: just after it
        _header(9, T - dt.timedelta(hours=23), 10, "10.00"),               # lines off by exactly 0.01
        _header(10, T - dt.timedelta(hours=3), 10, "10.00"),               # lines off by 0.02
        _header(11, T - dt.timedelta(hours=1), 10),                        # revised to a date outside the window
        {**_header(11, T - dt.timedelta(hours=100), 10), "revision_number": 2},
        _header(12, T - dt.timedelta(hours=100), 10),                      # revised to a date inside the window
        {**_header(12, T - dt.timedelta(hours=3), 10), "revision_number": 2},
        {**_header(12, T - dt.timedelta(hours=3), 10), "revision_number": 2},  # a re-delivered copy
    ],
    "sales_order_detail": [
        _line(1, 101, 500, "-1.00"),
        _line(2, 201, 500, "20.00"),
        _line(3, 301, 500, "-2.00"),
        _line(5, 501, 501, "7.00"),
        _line(6, 601, 500, "29.995"),
        _line(7, 701, 500, "5.00"),
        _line(8, 801, 500, "5.00"),
        _line(9, 901, 500, "10.01"),
        _line(10, 1001, 500, "10.02"),
        _line(11, 1101, 500, "-1.00"),
        _line(12, 1201, 500, "-1.00"),
        _line(12, 1201, 500, "-1.00"),
    ],
    "sales_customer": [
        dict(customer_id=10, store_id=20, territory_id=1, account_number="A", modified_date=T),
        dict(customer_id=11, person_id=30, territory_id=1, account_number="B", modified_date=T),
    ],
    "person": [dict(business_entity_id=30, person_type="IN", first_name="Ada", email_promotion=0, modified_date=T)],
    "retail_store": [dict(business_entity_id=20, name="Shop A", modified_date=T)],
    "product": [
        dict(product_id=500, name="Wheel", product_number="W-1", make_flag=False, finished_goods_flag=True,
             safety_stock_level=1, reorder_point=1, standard_cost=M(1), list_price=M(2), days_to_manufacture=0,
             sell_start_date=D(2024, 1, 1), modified_date=T),
        dict(product_id=501, name="Old frame", product_number="F-1", make_flag=False, finished_goods_flag=True,
             safety_stock_level=1, reorder_point=1, standard_cost=M(1), list_price=M(2), days_to_manufacture=0,
             sell_start_date=D(2024, 1, 1), sell_end_date=T, modified_date=T),
    ],
    "sales_territory": [dict(territory_id=1, name="North Coast", country_region_code="US",
                             territory_group="North America", sales_ytd=M(0), modified_date=T)],
    "special_offer": [dict(special_offer_id=1, description="No Discount", discount_pct=M(0), type="No Discount",
                           category="No Discount", start_date=D(2023, 1, 1), end_date=D(2027, 1, 1), min_qty=0,
                           modified_date=T)],
    "address": [], "state_province": [], "product_category": [], "product_subcategory": [],
}


@pytest.fixture(scope="module")
def src(spark):
    folder = tempfile.mkdtemp(prefix="edges-")
    for name, rows in TABLES.items():
        schema = StructType([StructField(f.name, f.dataType, True) for f in SOURCE_SCHEMAS[name].fields])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return read_sources(spark, folder)


def test_ready_to_ship_today_includes_later_orders_with_negative_age(src):
    rows = {r.order_id: r for r in reports.ready_to_ship(src, last_24h=False, as_of=T).collect()}
    assert set(rows) == {2, 6}
    assert rows[2].priority_score == 0 and rows[6].priority_score == -11
    assert rows[2].customer_name == "Shop A" and rows[2].region == "North Coast"
    assert rows[6].promo_codes == "NoDiscount"
    assert {r.order_id for r in reports.ready_to_ship(src, last_24h=True, as_of=T).collect()} == {9}


def test_hour_boundaries_and_week_start(spark):
    df = spark.createDataFrame([("2025-03-14 23:59:00", "2025-03-15 00:01:00", "2025-03-15 12:00:00"),
                                ("2025-03-09 15:00:00", "2025-03-09 15:59:59", "2025-03-09 15:00:00")],
                               "a string, b string, w string")
    out = df.select(X.hours_crossed(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("h"),
                    X.week_start(F.col("w").cast("timestamp_ntz")).alias("s")).collect()
    assert [(r.h, r.s) for r in out] == [(1, D(2025, 3, 9)), (0, D(2025, 3, 9))]


def test_closed_load_window_keeps_only_the_last_midnight(src):
    staged = {r.sales_order_id for r in facts.stage_orders(src, "2025-03-12", "2025-03-13", online=True).collect()}
    assert staged == {7}
