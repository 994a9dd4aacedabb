"""Building blocks shared by the order reports.

Each function takes the ``Sources`` bundle (and parameters) and returns a lazy
DataFrame; none of them reads paths or collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import exprs as X
from martlet.sources.tables import Sources


def _window_cond(start: Column, end: Column, online=None) -> Column:
    cond = (F.col("order_date") >= start) & (F.col("order_date") < end)
    if online is not None:
        cond = cond & (F.col("online_order_flag") == F.lit(bool(online)))
    return cond


def window_candidates(src: Sources, start: Column, end: Column, online=None) -> DataFrame:
    """Order and customer ids of raw header rows in the window: a superset of
    ``orders_between``'s orders, from one filtered scan (see ``Sources``)."""
    return src.header_candidates(_window_cond(start, end, online))


def orders_between(src: Sources, start: Column, end: Column, online=None) -> DataFrame:
    """Current headers with ``start ≤ order_date < end``, optionally of one channel.

    The bare column is compared with literals, so the range reaches the
    Parquet scan as a pushed filter and row groups outside it are skipped;
    only orders with a row in the range are folded to their current row.
    """
    return src.headers_where(_window_cond(start, end, online))


def _profile(src: Sources, name_rule: str, customer_ids: DataFrame | None = None) -> DataFrame:
    """Customer rows with name, region, segment and the ids behind them.

    With ``customer_ids`` (a frame with ``customer_id``) only those customers
    are profiled, and the person and store rows are first narrowed to the
    ones they name, so a report on a few days of orders does not join every
    customer with every person.
    """
    rule = X.NAME_RULES[name_rule]
    c = src.sales_customer.select("customer_id", "person_id", "store_id", "territory_id", "modified_date")
    if customer_ids is not None:
        c = c.join(customer_ids.select("customer_id"), "customer_id", "left_semi")
    p = src.person.select(
        F.col("business_entity_id").alias("person_id"),
        F.col("first_name"),
        F.col("last_name"),
        F.col("modified_date").alias("person_modified"),
    )
    s = src.retail_store.select(
        F.col("business_entity_id").alias("store_id"),
        F.col("name").alias("store_name"),
        F.col("modified_date").alias("store_modified"),
    )
    if customer_ids is not None:
        p = p.join(c.select("person_id"), "person_id", "left_semi")
        s = s.join(c.select("store_id"), "store_id", "left_semi")
    t = src.sales_territory.select("territory_id", F.col("name").alias("region"))
    out = c.join(p, "person_id", "left").join(s, "store_id", "left").join(t, "territory_id", "left")
    segment = (
        F.when(F.col("person_id").isNotNull(), F.lit("Consumer"))
        .when(F.col("store_id").isNotNull(), F.lit("Store"))
        .otherwise(F.lit("Unknown"))
    )
    return out.withColumns(
        {
            "customer_name": rule(F.col("store_name"), F.col("first_name"), F.col("last_name")),
            "segment": segment,
        }
    )


def customer_profile(src: Sources, name_rule: str = "store_first") -> DataFrame:
    """Per customer: display name under ``name_rule``, territory name and segment.

    ``name_rule`` is ``store_first`` (store name, else first and last name,
    NULL if either is missing), ``store_first_lenient`` (the same with NULL
    parts read as empty, never NULL) or ``person_first`` (the person's name
    when complete, else the store's). The segment follows the ids, not the
    rows they point to: ``Consumer`` with a person id, else ``Store`` with a
    store id, else ``Unknown``.
    """
    return _profile(src, name_rule).select("customer_id", "customer_name", "region", "segment")


def _line_products(src: Sources) -> DataFrame:
    return src.product.select("product_id", "sell_end_date")


def valid_line_totals(src: Sources, as_of=None) -> DataFrame:
    """Per order, the count and exact sum of its valid lines at ``as_of``.

    A line is valid when its product exists, quantity and price are positive,
    and the product has not stopped selling by ``as_of``.
    """
    t = X.resolve_instant(as_of)
    lines = src.lines.select("sales_order_id", "product_id", "order_qty", "unit_price", "line_total")
    valid = lines.join(_line_products(src), "product_id", "inner").filter(
        (F.col("order_qty") > 0)
        & (F.col("unit_price") > 0)
        & (F.col("sell_end_date").isNull() | (F.col("sell_end_date") > t))
    )
    return valid.groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("lines_count"),
        F.sum("line_total").cast(X.LINE_TOTAL).alias("lines_subtotal"),
    )


def line_short_codes(src: Sources, lines: DataFrame, blank_is_code: bool) -> DataFrame:
    """Adds ``promo_code`` (the short report code) to ``lines``.

    The offer table is a fixed lookup and is broadcast.
    """
    offers = src.special_offer.select("special_offer_id", "description")
    return lines.join(offers, "special_offer_id", "left").withColumn(
        "promo_code", X.short_promo_code(F.col("description"), F.col("special_offer_id"), blank_is_code)
    ).drop("description")


def sorted_code_list(codes: Column) -> Column:
    """A set of codes as one comma-separated list in binary order."""
    return F.array_join(F.array_sort(codes), ",")


def order_promo_codes(src: Sources) -> DataFrame:
    """Per order, its lines' distinct short promo codes, sorted and comma-joined.

    Covers all lines, valid or not. A description of spaces only gives an
    empty code that still takes its place in the list. The set per order is
    bounded by the number of offers, and is built map-side.
    """
    lines = line_short_codes(src, src.lines.select("sales_order_id", "special_offer_id"), blank_is_code=False)
    return lines.groupBy("sales_order_id").agg(sorted_code_list(F.collect_set("promo_code")).alias("promo_codes"))


def window_lines(src: Sources, as_of=None, hours: int = 48) -> DataFrame:
    """Distinct lines of the orders placed in the ``hours`` before ``as_of``."""
    t = X.resolve_instant(as_of)
    orders = orders_between(src, F.timestamp_add("HOUR", F.lit(-hours), t), t).select("sales_order_id")
    return src.lines_of(orders)


def flagged_lines(src: Sources, as_of=None) -> DataFrame:
    """The 48-hour window's lines whose product exists, with their flags.

    ``is_negative_price`` marks a price at or below zero, ``is_discontinued``
    a product whose sell-end date is at or before ``as_of``, and
    ``promo_code`` is the short report code, ``SO<offer id>`` when blank.
    """
    t = X.resolve_instant(as_of)
    lines = window_lines(src, t).select(
        "sales_order_id", "sales_order_detail_id", "product_id", "special_offer_id", "line_total", "unit_price"
    )
    matched = lines.join(_line_products(src), "product_id", "inner")
    coded = line_short_codes(src, matched, blank_is_code=True)
    return coded.select(
        "sales_order_id",
        "sales_order_detail_id",
        "line_total",
        "unit_price",
        (F.col("unit_price") <= 0).alias("is_negative_price"),
        X.ended_by(F.col("sell_end_date"), t).alias("is_discontinued"),
        "promo_code",
    )


def _hierarchy(src: Sources) -> DataFrame:
    """Products with their subcategory and category ids and names."""
    sub = src.product_subcategory.select(
        "product_subcategory_id", "product_category_id", F.col("name").alias("subcategory")
    )
    cat = src.product_category.select("product_category_id", F.col("name").alias("category"))
    return src.product.join(sub, "product_subcategory_id", "left").join(cat, "product_category_id", "left")


def sellable_products(src: Sources, as_of=None, category=None, subcategory=None) -> DataFrame:
    """Products on sale at ``as_of``, with category, subcategory and days listed.

    On sale means started (or no start) and not yet ended (or no end). The
    optional names filter ignoring case and trailing spaces; a product
    without the matching level drops out once its filter is given.
    """
    t = X.resolve_instant(as_of)
    p = _hierarchy(src).filter(X.valid_at(F.col("sell_start_date"), F.col("sell_end_date"), t))
    if category is not None:
        p = p.filter(X.same_text(F.col("category"), category))
    if subcategory is not None:
        p = p.filter(X.same_text(F.col("subcategory"), subcategory))
    return p.select(
        "product_id",
        F.col("product_number").alias("sku"),
        "name",
        F.col("list_price").alias("unit_price"),
        "category",
        "subcategory",
        X.days_crossed(F.col("sell_start_date"), t).alias("days_listed"),
        X.ended_by(F.col("sell_end_date"), t).cast("int").alias("discontinued_flag"),
    )


def products_sold_online(src: Sources, start, end) -> DataFrame:
    """Distinct product ids on lines of online orders with ``start ≤ order_date < end``."""
    orders = orders_between(src, X.ts(start), X.ts(end), online=True).select("sales_order_id")
    return src.lines_of(orders).select("product_id").distinct()


def online_order_counts(src: Sources, start, end) -> DataFrame:
    """Per customer id, the online orders placed with ``start ≤ order_date < end``."""
    orders = orders_between(src, X.ts(start), X.ts(end), online=True)
    return orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("online_orders"))


def _last_order(src: Sources) -> DataFrame:
    return src.headers.groupBy("customer_id").agg(F.max("order_date").alias("last_order"))


def with_last_seen(src: Sources, profiles: DataFrame) -> DataFrame:
    """Adds ``last_seen_date`` to profiled customers: the latest of their last order
    (any channel, any time) and the modification times of their customer, person and store rows.

    ``greatest`` skips NULLs, so a missing row or a customer that never
    ordered simply contributes nothing.
    """
    seen = F.greatest("last_order", "modified_date", "person_modified", "store_modified")
    return profiles.join(_last_order(src), "customer_id", "left").withColumn("last_seen_date", seen)


def customer_last_seen(src: Sources) -> DataFrame:
    """Per customer, when they were last seen; see ``with_last_seen``."""
    return with_last_seen(src, _profile(src, "store_first")).select("customer_id", "last_seen_date")
