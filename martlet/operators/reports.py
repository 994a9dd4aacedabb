"""Operational reports: ready to ship, never sold, conversion gap, top orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions import exprs as X
from martlet.operators.blocks import (
    _line_products,
    _profile,
    line_short_codes,
    online_order_counts,
    orders_between,
    products_sold_online,
    sellable_products,
    sorted_code_list,
    window_candidates,
    with_last_seen,
)
from martlet.sources.tables import Sources

SHIP_TOLERANCE = Decimal("0.01")

READY_COLUMNS = (
    "order_id",
    "order_date_time",
    "customer_id",
    "customer_name",
    "region",
    "lines_count",
    "total_due",
    "exceptions_flag",
    "priority_score",
    "promo_codes",
)


def ready_to_ship(
    src: Sources,
    last_24h: bool = False,
    as_of=None,
    region=None,
    promo=None,
    priority_threshold=None,
) -> DataFrame:
    """Orders whose valid lines add up to the header subtotal, with age and promos.

    Window: the 24 hours before ``as_of`` when ``last_24h``, else the whole
    calendar day of ``as_of`` (so orders later that day count, with a negative
    age). A line is valid when its product exists, quantity and price are
    positive and the product has not ended by ``as_of``. An order is listed
    when it has a valid line, a customer row, and its subtotal is within 0.01
    of the valid lines' total; status and channel are not tested.

    Lines are read once: one per-order aggregate yields the valid count, the
    valid total and the set of promo codes over all lines. ``priority_score``
    counts hour boundaries from the order to ``as_of``. Optional filters:
    ``region`` (ignoring case and trailing spaces), ``promo`` (a fragment of
    any of the order's codes, ignoring case, with ``%`` and ``_`` as
    wildcards) and ``priority_threshold`` (inclusive).
    """
    t = X.resolve_instant(as_of)
    if last_24h:
        start, end = F.timestamp_add("HOUR", F.lit(-24), t), t
    else:
        start = X.day_start(t)
        end = F.timestamp_add("DAY", F.lit(1), start)
    orders = orders_between(src, start, end).select(
        "sales_order_id", "order_date", "customer_id", "sub_total", "total_due"
    )
    # Lines and customers are narrowed to the raw window rows' ids (a cheap
    # superset); the inner joins to ``orders`` below keep exactly the window's orders.
    candidates = window_candidates(src, start, end)
    lines = src.lines_of(candidates).select(
        "sales_order_id", "product_id", "special_offer_id", "order_qty", "unit_price", "line_total"
    )
    lines = lines.join(_line_products(src).withColumn("_found", F.lit(True)), "product_id", "left")
    lines = line_short_codes(src, lines, blank_is_code=False)
    valid = (
        F.col("_found").isNotNull()
        & (F.col("order_qty") > 0)
        & (F.col("unit_price") > 0)
        & (F.col("sell_end_date").isNull() | (F.col("sell_end_date") > t))
    )
    agg = lines.groupBy("sales_order_id").agg(
        F.count_if(valid).alias("lines_count"),
        F.sum(F.when(valid, F.col("line_total"))).alias("valid_total"),
        F.collect_set("promo_code").alias("codes"),
    )
    prof = _profile(src, "store_first_lenient", candidates).select("customer_id", "customer_name", "region")
    out = (
        orders.join(agg, "sales_order_id", "inner")
        .filter(F.col("lines_count") > 0)
        .filter(F.abs(F.col("sub_total") - F.col("valid_total")) <= F.lit(SHIP_TOLERANCE))
        .join(prof, "customer_id", "inner")
        .withColumn("priority_score", X.hours_crossed(F.col("order_date"), t))
    )
    if region is not None:
        out = out.filter(X.same_text(F.col("region"), region))
    if promo is not None:
        pattern = "%" + promo.replace("\\", "\\\\") + "%"
        out = out.filter(F.exists("codes", lambda c: c.ilike(pattern)))
    if priority_threshold is not None:
        out = out.filter(F.col("priority_score") >= F.lit(int(priority_threshold)))
    return out.select(
        F.col("sales_order_id").alias("order_id"),
        F.col("order_date").alias("order_date_time"),
        "customer_id",
        "customer_name",
        "region",
        F.col("lines_count").cast("int").alias("lines_count"),
        "total_due",
        F.lit("No").alias("exceptions_flag"),
        "priority_score",
        sorted_code_list(F.col("codes")).alias("promo_codes"),
    )


NEVER_SOLD_COLUMNS = ("product_id", "sku", "name", "unit_price", "discontinued_flag", "days_listed", "zero_sales_flag")


def never_sold_skus(src: Sources, rolling_7: bool = False, as_of=None, category=None, subcategory=None) -> DataFrame:
    """Products on sale at ``as_of`` with no online sale in the window before it.

    Window: the 7 days before ``as_of`` when ``rolling_7``, else from midnight
    of the Sunday that starts ``as_of``'s week. Any line of an online order in
    the window counts as a sale. Sellable products split exactly into these
    and the sold ones. The anti join keeps only product ids on the sold side.
    """
    t = X.resolve_instant(as_of)
    start = F.timestamp_add("DAY", F.lit(-7), t) if rolling_7 else X.week_start(t)
    sellable = sellable_products(src, t, category, subcategory)
    sold = products_sold_online(src, start, t)
    return sellable.join(sold, "product_id", "left_anti").select(
        "product_id",
        "sku",
        "name",
        "unit_price",
        "discontinued_flag",
        "days_listed",
        F.lit(True).alias("zero_sales_flag"),
    )


def conversion_gap(src: Sources, as_of=None, days: int = 30) -> DataFrame:
    """Named customers with no online order in the ``days`` before ``as_of``.

    Customers who never ordered, or only through resellers, are included.
    The name is the store-first rule; ``last_seen_date`` comes from
    ``customer_last_seen`` and is not capped at ``as_of``.
    """
    t = X.resolve_instant(as_of)
    named = with_last_seen(src, _profile(src, "store_first").filter(F.col("customer_name").isNotNull()))
    buyers = online_order_counts(src, F.timestamp_add("DAY", F.lit(-int(days)), t), t).select("customer_id")
    return named.join(buyers, "customer_id", "left_anti").select(
        "customer_id",
        "customer_name",
        "region",
        "last_seen_date",
        F.lit("No").alias("has_order_flag"),
        "segment",
    )


def top_orders(src: Sources, n: int = 10) -> DataFrame:
    """The ``n`` largest orders by header total due, ties by ascending id.

    Only orders whose customer row exists. A top-k is planned as a per-task
    bounded heap merged on one task, never a full sort.
    """
    heads = src.headers.select("sales_order_id", "customer_id", "order_date", "sub_total", "tax_amt", "freight", "total_due")
    largest = [F.col("total_due").desc(), F.col("sales_order_id").asc()]
    top = heads.join(src.sales_customer.select("customer_id"), "customer_id", "left_semi").orderBy(*largest).limit(int(n))
    # Only the customers of these few orders are joined with persons and stores.
    prof = _profile(src, "person_first", top).select("customer_id", "customer_name")
    return (
        top.join(prof, "customer_id", "inner")
        .orderBy(*largest)
        .select(
            "sales_order_id",
            F.to_date("order_date").alias("order_date"),
            "customer_name",
            "sub_total",
            "tax_amt",
            "freight",
            "total_due",
        )
    )
