"""Mart facts: line amounts, per-order roll-ups, and the order and line facts.

Both the full load (``load_orders``, ``load_order_lines``) and the windowed
staging load (``stage_*``) are built here from the same line arithmetic.
Per-order work is keyed on ``sales_order_id``: the current headers come out
of their de-duplication hash-partitioned on it, so the joins to the per-order
aggregates reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import exprs as X
from martlet.sources.tables import Sources

ORDER_FACT_COLUMNS = (
    "sales_order_id",
    "customer_id",
    "order_date",
    "channel",
    "status",
    "status_desc",
    "territory_id",
    "tax_region",
    "sub_total",
    "tax_amt",
    "freight",
    "promo_code",
    "promo_rate",
    "total_due",
    "created_at",
    "updated_at",
)

LINE_FACT_COLUMNS = (
    "sales_order_id",
    "line_number",
    "product_id",
    "quantity",
    "unit_price",
    "discount_rate",
    "promo_code",
    "line_amount",
    "created_at",
    "updated_at",
)

STAGE_ORDER_COLUMNS = (
    "sales_order_id",
    "customer_id",
    "order_date",
    "channel",
    "status",
    "status_desc",
    "territory_id",
    "tax_region",
    "sub_total",
    "tax_amt",
    "freight",
    "dominant_product_id",
    "promo_rate",
    "total_due",
)


def _gross(qty: Column, price: Column) -> Column:
    return (qty * price).cast(X.MONEY)


def _capped_discount(discount: Column) -> Column:
    return X.capped(discount)


def _rounded_rate(discount: Column) -> Column:
    return F.round(_capped_discount(discount), 3).cast(X.RATE)


def _net(qty: Column, price: Column, discount: Column) -> Column:
    exact = qty * price * (F.lit(Decimal(1)) - _capped_discount(discount))
    return F.round(exact, 4).cast(X.MONEY)


def with_line_amounts(lines: DataFrame, gross="gross_amount", rate="disc_rate_capped", net="net_amount") -> DataFrame:
    """Adds gross (quantity × price), the capped rate rounded to 3 places, and
    the net amount computed with the unrounded capped rate, to 4 places."""
    q, p, d = F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount")
    return lines.withColumns({gross: _gross(q, p), rate: _rounded_rate(d), net: _net(q, p, d)})


def with_long_codes(src: Sources, lines: DataFrame) -> DataFrame:
    """Adds the mart promo code from the (broadcast) offer table."""
    offers = src.special_offer.select(
        "special_offer_id", F.col("category").alias("_cat"), F.col("type").alias("_type"), F.lit(True).alias("_offer")
    )
    return (
        lines.join(offers, "special_offer_id", "left")
        .withColumn("promo_code", X.long_promo_code(F.col("_cat"), F.col("_type"), F.col("_offer").isNotNull()))
        .drop("_cat", "_type", "_offer")
    )


def line_facts(src: Sources, lines: DataFrame | None = None) -> DataFrame:
    """Per distinct line (all, or those given): gross amount, capped rate, net amount and mart promo code."""
    lines = (src.lines if lines is None else lines).select(
        "sales_order_id", "sales_order_detail_id", "product_id", "special_offer_id", "order_qty", "unit_price",
        "unit_price_discount",
    )
    return with_long_codes(src, with_line_amounts(lines)).select(
        "sales_order_id", "sales_order_detail_id", "product_id", "gross_amount", "disc_rate_capped", "net_amount",
        "promo_code",
    )


def weighted_rate(weighted: Column, gross: Column) -> Column:
    """Σ(gross × rate) / Σ gross rounded exactly to 3 places, capped at 0.5.

    Undefined (either sum zero) gives 0; a negative ratio stays negative.
    """
    r = X.exact_ratio(weighted, gross, 3, num_scale=7, den_scale=4)
    positive = (weighted > 0) == (gross > 0)
    cap = F.lit(X.DISCOUNT_CAP)
    out = (
        F.when((weighted == 0) | (gross == 0), F.lit(Decimal(0)))
        .when(r.isNull() & positive, cap)
        .when(r > cap, cap)
        .otherwise(r)
    )
    return out.try_cast(X.RATE)


def _summary(lines: DataFrame, key: str, gross: str, rate: str, net: str) -> DataFrame:
    """Per order with lines, in one aggregate: weighted rate, net total, and the
    ``key`` carrying the largest Σ ``gross`` (ties to the smallest key).

    Sums are taken per (order, key) first and then per order; both levels
    are keyed on the order id, so lines partitioned on it (as ``Sources``
    folds them) are aggregated without another shuffle, and the best key is
    the minimum of (−Σ gross, key) rather than a ranking window.
    """
    per_key = lines.groupBy("sales_order_id", key).agg(
        F.sum(gross).cast(X.MONEY).alias("_g"),
        F.sum(F.col(gross) * F.col(rate)).alias("_w"),
        F.sum(net).alias("_n"),
    )
    best = F.min(F.struct((-F.col("_g")).alias("neg"), F.col(key).alias("k"), F.col("_g").alias("g")))
    return per_key.groupBy("sales_order_id").agg(
        F.sum("_w").alias("_weighted"),
        F.sum("_g").alias("_gross"),
        F.sum("_n").cast(X.MONEY).alias("net_total"),
        best.alias("_best"),
    ).select(
        "sales_order_id",
        weighted_rate(F.col("_weighted"), F.col("_gross")).alias("promo_rate"),
        "net_total",
        F.col("_best.k").alias(key),
        F.col("_best.g").alias("gross_amount"),
    )


def order_summary(facts: DataFrame) -> DataFrame:
    """Per order with lines: weighted rate, net total, dominant code and its gross amount."""
    return _summary(facts, "promo_code", "gross_amount", "disc_rate_capped", "net_amount")


def order_rollup(facts: DataFrame) -> DataFrame:
    """Per order with lines: amount-weighted promo rate and net total."""
    return order_summary(facts).select("sales_order_id", "promo_rate", "net_total")


def _best_per_order(df: DataFrame, key: str, amount: str) -> DataFrame:
    """Per order, the ``key`` with the largest Σ ``amount``, ties to the smallest key.

    The sum is taken per (order, key) first, combined map-side; the best key
    per order is then the minimum of (−Σ amount, key) over those few rows.
    """
    summed = df.groupBy("sales_order_id", key).agg(F.sum(amount).cast(X.MONEY).alias("_g"))
    best = F.min(F.struct((-F.col("_g")).alias("neg"), F.col(key).alias("k"), F.col("_g").alias("g")))
    return summed.groupBy("sales_order_id").agg(best.alias("_best")).select(
        "sales_order_id", F.col("_best.k").alias(key), F.col("_best.g").alias("gross_amount"))


def dominant_promo(facts: DataFrame) -> DataFrame:
    """Per order, the mart promo code carrying the largest gross amount."""
    return order_summary(facts).select("sales_order_id", "promo_code", "gross_amount")


def dominant_product(src: Sources) -> DataFrame:
    """Per order, the product carrying the largest gross amount (ids without a
    product row count like any other)."""
    lines = src.lines.select("sales_order_id", "product_id", _gross(F.col("order_qty"), F.col("unit_price")).alias("g"))
    return _best_per_order(lines, "product_id", "g").select("sales_order_id", "product_id", "gross_amount")


def with_tax_region(src: Sources, headers: DataFrame) -> DataFrame:
    """Adds ``tax_region``: the ship-to province code as stored, else the first
    four characters of the order territory's group, else NULL."""
    addr = src.address.select(
        F.col("address_id").alias("ship_to_address_id"), F.col("state_province_id").alias("_province")
    )
    prov = src.state_province.select(F.col("state_province_id").alias("_province"), "state_province_code")
    terr = src.sales_territory.select("territory_id", F.substring("territory_group", 1, 4).alias("_group4"))
    return (
        headers.join(addr, "ship_to_address_id", "left")
        .join(prov, "_province", "left")
        .join(terr, "territory_id", "left")
        .withColumn("tax_region", F.coalesce(F.col("state_province_code"), F.col("_group4")))
        .drop("_province", "state_province_code", "_group4")
    )


def tax_region(src: Sources) -> DataFrame:
    """Per current order, its tax region."""
    h = src.headers.select("sales_order_id", "ship_to_address_id", "territory_id")
    return with_tax_region(src, h).select("sales_order_id", "tax_region")


def _order_fact(headers: DataFrame) -> DataFrame:
    return headers.withColumns(
        {"channel": X.channel(F.col("online_order_flag")), "status_desc": X.status_desc(F.col("status"))}
    )


def _rate_or_zero() -> Column:
    """0 for an order without lines; a rate that does not fit its column stays NULL."""
    return F.when(F.col("_has_lines"), F.col("promo_rate")).otherwise(F.lit(Decimal(0))).cast(X.RATE)


def load_orders(src: Sources, loaded_at=None, where: Column | None = None) -> DataFrame:
    """The mart order fact, one row per current order, before validation.

    ``promo_code`` is the dominant code and ``promo_rate`` the weighted rate
    (0 without lines); ``total_due`` is the net total of the lines, without
    tax or freight, and NULL for an order without lines. ``where``, a
    condition on headers, narrows headers and lines to some orders first.
    """
    at = X.resolve_instant(loaded_at)
    facts = line_facts(src, None if where is None else src.lines_of(src.header_candidates(where)))
    h = (src.headers if where is None else src.headers_where(where)).select(
        "sales_order_id", "customer_id", "order_date", "online_order_flag", "status", "territory_id",
        "ship_to_address_id", "sub_total", "tax_amt", "freight",
    )
    summary = order_summary(facts).select("sales_order_id", "promo_rate", "net_total", "promo_code").withColumn("_has_lines", F.lit(True))
    joined = h.join(summary, "sales_order_id", "left")
    out = _order_fact(with_tax_region(src, joined)).withColumns(
        {
            "promo_rate": _rate_or_zero(),
            "total_due": F.col("net_total"),
            "created_at": at,
            "updated_at": at,
        }
    )
    return out.select(*ORDER_FACT_COLUMNS)


def numbered_lines(src: Sources) -> DataFrame:
    """Distinct lines numbered 1..N within their order by detail id."""
    w = Window.partitionBy("sales_order_id").orderBy("sales_order_detail_id")
    return src.lines.select(
        "sales_order_id", "sales_order_detail_id", "product_id", "special_offer_id", "order_qty", "unit_price",
        "unit_price_discount",
    ).withColumn("line_number", F.row_number().over(w))


def conform_lines(df: DataFrame, loaded_at) -> DataFrame:
    """Line rows in the mart's shape: rounded capped rate, exact amount, audit times."""
    at = X.resolve_instant(loaded_at)
    rate = _rounded_rate(F.col("unit_price_discount"))
    return df.select(
        "sales_order_id",
        F.col("line_number").cast("int"),
        "product_id",
        F.col("order_qty").alias("quantity"),
        "unit_price",
        rate.alias("discount_rate"),
        "promo_code",
        (F.col("order_qty") * F.col("unit_price") * (F.lit(Decimal(1)) - rate)).cast(X.LINE_AMOUNT).alias("line_amount"),
        at.alias("created_at"),
        at.alias("updated_at"),
    )


def load_order_lines(src: Sources, orders: DataFrame | None = None, products: DataFrame | None = None,
                     loaded_at=None) -> DataFrame:
    """The mart line fact.

    Lines are numbered before filtering, so a dropped line leaves a gap; a
    line is kept only when its order is in ``orders`` and its product in
    ``products`` (by default the order fact and all product rows).
    """
    if orders is None:
        orders = src.headers
    if products is None:
        products = src.product
    kept = (
        numbered_lines(src)
        .join(orders.select("sales_order_id"), "sales_order_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    return conform_lines(with_long_codes(src, kept), loaded_at).select(*LINE_FACT_COLUMNS)


def orders_in_load_window(src: Sources, start, end, online=None, end_inclusive: bool = True) -> DataFrame:
    """Current headers with ``start 00:00 ≤ order_date ≤ end 00:00`` and the channel.

    Of the last day only its midnight is inside; with ``end_inclusive``
    false the window is half-open and ends before ``end 00:00``. ``online``
    None means both channels.
    """
    lo, hi = X.day_start(start), X.day_start(end)
    before_end = F.col("order_date") <= hi if end_inclusive else F.col("order_date") < hi
    cond = (F.col("order_date") >= lo) & before_end
    if online is not None:
        cond = cond & (F.col("online_order_flag") == F.lit(bool(online)))
    return src.headers_where(cond)


def stage_customers(src: Sources, start, end, online=None) -> DataFrame:
    """Every customer, flagged 1 when it ordered in the window and channel."""
    buyers = orders_in_load_window(src, start, end, online).select("customer_id").distinct()
    buyers = buyers.withColumn("_bought", F.lit(1))
    return src.sales_customer.join(buyers, "customer_id", "left").select(
        "customer_id", "person_id", "store_id", "territory_id", "account_number",
        F.coalesce(F.col("_bought"), F.lit(0)).alias("awd_flag"),
    )


def stage_products(src: Sources, as_of=None) -> DataFrame:
    """Every product with category, subcategory, discontinued and eligibility flags."""
    t = X.resolve_instant(as_of)
    sub = src.product_subcategory.select("product_subcategory_id", F.col("product_category_id").alias("category_id"))
    ended = X.ended_by(F.col("sell_end_date"), t).cast("int")
    return src.product.join(sub, "product_subcategory_id", "left").select(
        "product_id", "name", "product_number", "color", "standard_cost", "list_price", "size", "weight",
        "category_id",
        F.col("product_subcategory_id").alias("subcategory_id"),
        ended.alias("discontinued_flag"),
        (F.lit(1) - ended).alias("awd_eligible"),
    )


def stage_lines(src: Sources, start, end, online=None, end_inclusive: bool = True) -> DataFrame:
    """Line facts of the window's orders, with full, capped and net amounts."""
    orders = orders_in_load_window(src, start, end, online, end_inclusive).select("sales_order_id")
    lines = src.lines_of(orders).select(
        "sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount"
    )
    return with_line_amounts(lines, "line_amount_full", "disc_rate_capped", "line_amount_net").select(
        "sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount",
        "line_amount_full", "disc_rate_capped", "line_amount_net",
    )


def stage_orders(src: Sources, start, end, online=None, lines: DataFrame | None = None,
                 end_inclusive: bool = True) -> DataFrame:
    """Order facts of the window, rolled up from the window's staged lines.

    The dominant product replaces the promo code; there are no audit times.
    """
    if lines is None:
        lines = stage_lines(src, start, end, online, end_inclusive)
    summary = _summary(lines, "product_id", "line_amount_full", "disc_rate_capped", "line_amount_net").select(
        "sales_order_id", "promo_rate", "net_total", F.col("product_id").alias("dominant_product_id"),
        F.lit(True).alias("_has_lines"),
    )
    h = orders_in_load_window(src, start, end, online, end_inclusive).select(
        "sales_order_id", "customer_id", "order_date", "online_order_flag", "status", "territory_id",
        "ship_to_address_id", "sub_total", "tax_amt", "freight",
    )
    joined = h.join(summary, "sales_order_id", "left")
    out = _order_fact(with_tax_region(src, joined)).withColumns(
        {
            "promo_rate": _rate_or_zero(),
            "total_due": F.col("net_total"),
        }
    )
    return out.select(*STAGE_ORDER_COLUMNS)
