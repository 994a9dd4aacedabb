"""The reports as SQL views and table functions, for users who query with SQL.

Each view is a temporary view over a report's DataFrame, so a SQL query on it
gets the same plan, pushdown and joins as the DataFrame call. With
``as_of=None`` the views are live: their instant is ``localtimestamp()``,
which Spark fixes once per query that reads a view, so every query sees the
reports as of the moment it runs. With an instant they are fixed views.

The shipping and never-sold reports also get SQL table functions whose
optional arguments select the window mode and filter as the DataFrame calls
do, e.g. ``SELECT * FROM ready_to_ship(last_24h => true, region => 'Boreal')``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators import blocks, exceptions, reports
from martlet.sources.tables import Sources

REPORT_VIEWS = (
    "order_exceptions",
    "ready_to_ship_today",
    "ready_to_ship_last_24h",
    "conversion_gap",
    "never_sold_skus_week",
    "never_sold_skus_rolling",
    "top_orders",
    "daily_exception_trend",
    "sellable_products",
)


def report_frames(src: Sources, as_of=None) -> dict[str, DataFrame]:
    """The reports of ``REPORT_VIEWS`` as of ``as_of`` (live when None)."""
    t = F.localtimestamp() if as_of is None else as_of
    return {
        "order_exceptions": exceptions.order_exceptions(src, t),
        "ready_to_ship_today": reports.ready_to_ship(src, last_24h=False, as_of=t),
        "ready_to_ship_last_24h": reports.ready_to_ship(src, last_24h=True, as_of=t),
        "conversion_gap": reports.conversion_gap(src, t),
        "never_sold_skus_week": reports.never_sold_skus(src, rolling_7=False, as_of=t),
        "never_sold_skus_rolling": reports.never_sold_skus(src, rolling_7=True, as_of=t),
        "top_orders": reports.top_orders(src, 10),
        "daily_exception_trend": exceptions.daily_exception_trend(src, 20),
        "sellable_products": blocks.sellable_products(src, t),
    }


def register_report_views(src: Sources, as_of=None, prefix: str = "") -> list[str]:
    """Register every report as a temporary view named ``prefix + report``."""
    names = []
    for name, df in report_frames(src, as_of).items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def register_report_functions(src: Sources, as_of=None, prefix: str = "") -> list[str]:
    """Register the views and the ``ready_to_ship`` and ``never_sold_skus`` table functions.

    Text arguments compare ignoring case and trailing spaces; ``promo`` is a
    fragment of one of the order's promo codes, with ``%`` and ``_`` as
    wildcards; an argument left out filters nothing.
    """
    spark = src.spark
    register_report_views(src, as_of, prefix)
    p = prefix
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {p}ready_to_ship(
            last_24h BOOLEAN DEFAULT FALSE, region STRING DEFAULT NULL, promo STRING DEFAULT NULL,
            priority_threshold INT DEFAULT NULL)
        RETURNS TABLE (order_id BIGINT, order_date_time TIMESTAMP_NTZ, customer_id BIGINT, customer_name STRING,
                       region STRING, lines_count INT, total_due DECIMAL(19,4), exceptions_flag STRING,
                       priority_score INT, promo_codes STRING)
        RETURN
        SELECT r.order_id, r.order_date_time, r.customer_id, r.customer_name, r.region, r.lines_count, r.total_due,
               r.exceptions_flag, r.priority_score, r.promo_codes
        FROM (SELECT *, true AS day24 FROM {p}ready_to_ship_last_24h
                         UNION ALL SELECT *, false AS day24 FROM {p}ready_to_ship_today) r
        WHERE r.day24 = coalesce({p}ready_to_ship.last_24h, false)
          AND ({p}ready_to_ship.region IS NULL
               OR lower(rtrim(r.region)) = lower(rtrim({p}ready_to_ship.region)))
          AND ({p}ready_to_ship.promo IS NULL
               OR exists(split(r.promo_codes, ','),
                         c -> c ILIKE concat('%', replace({p}ready_to_ship.promo, '\\\\', '\\\\\\\\'), '%')))
          AND ({p}ready_to_ship.priority_threshold IS NULL
               OR r.priority_score >= {p}ready_to_ship.priority_threshold)
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {p}never_sold_skus(
            rolling_7 BOOLEAN DEFAULT FALSE, category STRING DEFAULT NULL, subcategory STRING DEFAULT NULL)
        RETURNS TABLE (product_id BIGINT, sku STRING, name STRING, unit_price DECIMAL(19,4), discontinued_flag INT,
                       days_listed INT, zero_sales_flag BOOLEAN)
        RETURN
        SELECT n.product_id, n.sku, n.name, n.unit_price, n.discontinued_flag, n.days_listed, n.zero_sales_flag
        FROM (SELECT *, true AS rolling FROM {p}never_sold_skus_rolling
              UNION ALL SELECT *, false AS rolling FROM {p}never_sold_skus_week) n
        JOIN {p}sellable_products s ON s.product_id = n.product_id
        WHERE n.rolling = coalesce({p}never_sold_skus.rolling_7, false)
          AND ({p}never_sold_skus.category IS NULL
               OR lower(rtrim(s.category)) = lower(rtrim({p}never_sold_skus.category)))
          AND ({p}never_sold_skus.subcategory IS NULL
               OR lower(rtrim(s.subcategory)) = lower(rtrim({p}never_sold_skus.subcategory)))
    """)
    return [f"{p}ready_to_ship", f"{p}never_sold_skus"]


def view_row_counts(src: Sources, names) -> DataFrame:
    """One row per registered view: its name and row count, read through SQL."""
    spark = src.spark
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS view_rows FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
