"""Build, check, repair and extend the four-table sales mart.

The mart lives in one folder with a versioned table per entity (see
``martlet.sinks.writers``): ``customer``, ``product``, ``sales_order`` and
``sales_order_line``, plus ``*_quarantine`` tables for rows set aside and a
``_rule_state`` table recording which rules are disabled or untrusted.

Every step is transform → stage → validate → write. The candidate rows are
first written as a staging version, which cuts the lineage and gives the
checks and the final write one stable input, then the accepted and the
quarantined rows are written from it. Tables are written parents first.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from martlet.functions import exprs as X
from martlet.operators import facts, quality
from martlet.operators.quality import MART_RULES, TABLE_KEYS, find_rule
from martlet.sinks import writers as W
from martlet.sources.tables import SOURCE_SCHEMAS, Sources, table_schema

MART_TABLES = ("customer", "product", "sales_order", "sales_order_line")

BUILD_SOURCES = (
    "sales_order_header", "sales_order_detail", "sales_customer", "product", "special_offer", "address",
    "state_province", "sales_territory",
)


class RuleViolationError(ValueError):
    """Raised when a batch breaks an enabled rule and may not be written."""


@dataclass(frozen=True)
class Mart:
    """The folder of a mart and access to its current tables."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def table(self, name: str) -> DataFrame:
        return W.read_latest(self.spark, self.path(name))

    def tables(self) -> dict:
        return {t: self.table(t) for t in MART_TABLES}


def _stage(mart: Mart, name: str, df: DataFrame) -> DataFrame:
    """Write candidate rows to a staging version and read them back."""
    path = W.write_version(df, mart.path(f"_staging/{name}"))
    return mart.spark.read.parquet(path)


# Columns an order must have beside what the rules ask; a rate too large for its column is NULL.
REQUIRED = {"sales_order": ("promo_rate",)}


def flagged_rows(mart: Mart, table: str, staged: DataFrame, parents: dict) -> DataFrame:
    """The rows with the sorted names of the ``rules`` they break, written once, so that rules are evaluated once."""
    rules = [r for r in MART_RULES if r.table == table]
    flagged = quality.flag_violations(staged, rules, parents)
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in REQUIRED.get(table, ())]
    if missing:
        flagged = flagged.withColumn("rules", F.concat("rules", F.array_compact(F.array(*missing))))
    return _stage(mart, f"{table}_flagged", flagged.select(*staged.columns, F.array_sort("rules").alias("rules")))


def _write_checked(mart: Mart, table: str, staged: DataFrame, parents: dict, on_error: str) -> None:
    """Write the rows that break no rule, and the others with their rules to the quarantine."""
    flagged = flagged_rows(mart, table, staged, parents)
    broken = flagged.filter(F.size("rules") > 0)
    if on_error == "fail" and not broken.isEmpty():
        raise RuleViolationError(f"{table}: rows break the mart rules")
    accepted = flagged.filter(F.size("rules") == 0).drop("rules")
    W.write_version(accepted, mart.path(table), sort_within=list(TABLE_KEYS[table]))
    if on_error != "fail":
        W.write_version(broken, mart.path(f"{table}_quarantine"))


# Declared columns of the mart tables; the copies take those of their sources.
MART_SCHEMAS = {
    "customer": SOURCE_SCHEMAS["sales_customer"],
    "product": SOURCE_SCHEMAS["product"],
    "sales_order": table_schema(
        "sales_order_id long, customer_id long, order_date ts, channel str, status short?, status_desc str?, territory_id int?, "
        "tax_region str?, sub_total money?, tax_amt money?, freight money?, promo_code str?, promo_rate share, total_due money, "
        "created_at ts, updated_at ts"
    ),
    "sales_order_line": table_schema(
        "sales_order_id long, line_number int, product_id long, quantity int, unit_price money, discount_rate share, "
        "promo_code str?, line_amount amount, created_at ts, updated_at ts"
    ),
}


def create_empty_mart(mart: Mart) -> DataFrame:
    """Write the four tables without rows, in place of any earlier mart; returns their columns as read back.

    What an earlier mart set aside, recorded about its rules or noted about its refreshes goes too.
    """
    for table, schema in MART_SCHEMAS.items():
        W.write_version(mart.spark.createDataFrame([], schema), mart.path(table))
    for name in W.list_dirs(mart.spark, mart.root):
        if name.endswith("_quarantine") or name in ("_rule_state", "_applied_until", "reconciliation"):
            W.write_version(mart.table(name).limit(0), mart.path(name))
    columns = [(t, i + 1, c, kind) for t in MART_TABLES for i, (c, kind) in enumerate(mart.table(t).dtypes)]
    return mart.spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string")


def build_sales_mart(src: Sources, target: str, loaded_at=None, on_error: str = "quarantine") -> DataFrame:
    """Rebuild the mart at ``target`` from the sources; returns rows per table.

    Customers and products are copied whole; orders are ``load_orders`` and
    lines ``load_order_lines`` over the orders and products actually written.
    Each table is checked (keys, references, checks) before it is written.
    With ``on_error='quarantine'`` rows breaking a rule go to the table's
    quarantine with their rule names and the rest load; with ``'fail'`` any
    violation stops the build. Lines whose order or product was not written
    are dropped. Order totals are reconciled with the lines afterwards, into
    ``reconciliation``. Running twice on the same input gives equal tables,
    each build as a new version.
    """
    spark = src.spark
    quality.require_valid_sources(spark, src.folder, BUILD_SOURCES)
    mart = Mart(spark, target)
    at = X.resolve_instant(loaded_at)

    for table, source in (("customer", src.sales_customer), ("product", src.product)):
        staged = _stage(mart, table, source)
        _write_checked(mart, table, staged, {}, "fail")

    customers, products = mart.table("customer"), mart.table("product")
    orders = _stage(mart, "sales_order", facts.load_orders(src, at))
    _write_checked(mart, "sales_order", orders, {"customer": customers}, on_error)
    written_orders = mart.table("sales_order")

    lines = _stage(mart, "sales_order_line", facts.load_order_lines(src, written_orders, products, at))
    parents = {"customer": customers, "product": products, "sales_order": written_orders}
    _write_checked(mart, "sales_order_line", lines, parents, on_error)

    W.write_version(reconcile_totals(written_orders, mart.table("sales_order_line")), mart.path("reconciliation"))
    return mart_summary(mart)


def mart_summary(mart: Mart) -> DataFrame:
    """Rows written and distinct rows quarantined per mart table."""
    parts = []
    for t in MART_TABLES:
        written = mart.table(t).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(t).alias("table_name"), F.col("n").alias("rows_written"))
        q = W.latest_version(mart.spark, mart.path(f"{t}_quarantine"))
        if q is None:
            quarantined = F.lit(0).cast("bigint")
            parts.append(written.select("table_name", "rows_written", quarantined.alias("rows_quarantined")))
            continue
        qdf = mart.spark.read.parquet(q).drop("rules").distinct().agg(F.count(F.lit(1)).alias("rows_quarantined"))
        parts.append(written.join(qdf.withColumn("table_name", F.lit(t)), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_row_counts(mart: Mart) -> DataFrame:
    """One row holding the four table counts, from one union of counts."""
    counts = None
    for t in MART_TABLES:
        c = mart.table(t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n")
        counts = c if counts is None else counts.unionByName(c)
    return counts.agg(*[
        F.coalesce(F.sum(F.when(F.col("t") == t, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{t}_rows")
        for t in MART_TABLES
    ])


def reconcile_totals(orders: DataFrame, lines: DataFrame, tolerance=Decimal("0.01"), limit: int = 20) -> DataFrame:
    """Orders whose stored total differs from the sum of their line amounts.

    Orders without lines are skipped; differences strictly above
    ``tolerance`` are kept, largest first (ties by id), ``limit`` rows.
    """
    sums = lines.groupBy("sales_order_id").agg(F.sum("line_amount").cast(X.LINE_AMOUNT).alias("lines_total_due"))
    seven = "decimal(30,7)"  # subtracting wider decimals would round the result to six places
    delta = (F.col("header_total_due").cast(seven) - F.col("lines_total_due").cast(seven)).cast(X.LINE_AMOUNT)
    out = (
        orders.select("sales_order_id", F.col("total_due").alias("header_total_due"))
        .join(sums, "sales_order_id", "inner")
        .withColumn("delta", delta)
        .filter(F.abs(F.col("delta")) > F.lit(Decimal(str(tolerance))))
        .orderBy(F.abs(F.col("delta")).desc(), F.col("sales_order_id").asc())
    )
    out = out.select("sales_order_id", "header_total_due", "lines_total_due", "delta")
    return out.limit(int(limit)) if limit is not None else out


def lost_source_rows(mart: Mart, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Mart customers and products whose id the given sources lack, with the mart rows that depend on them.

    A customer's dependents are its mart orders, a product's its mart lines. Only rows of lost ids are counted.
    """
    parts = []
    for table, key, source, child in (("customer", "customer_id", customers, "sales_order"), ("product", "product_id", products, "sales_order_line")):
        lost = mart.table(table).select(key).join(source.select(key), key, "left_anti")
        used = mart.table(child).select(key).join(lost, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(lost.join(used, key, "left").select(
            F.lit(table).alias("table_name"), F.col(key).alias("id"), F.coalesce("n", F.lit(0)).alias("dependent_rows")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- rule state

STATE_SCHEMA = StructType([
    StructField("rule", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("disabled", BooleanType(), False),
    StructField("not_trusted", BooleanType(), False),
])


def rule_catalog(spark: SparkSession) -> DataFrame:
    """Every mart rule as (rule, table_name); a small fixed list."""
    return spark.createDataFrame([(r.name, r.table) for r in MART_RULES], "rule string, table_name string")


def read_rule_state(mart: Mart) -> DataFrame:
    """The recorded state; a rule never touched is enabled and trusted."""
    recorded = W.read_latest(mart.spark, mart.path("_rule_state"), STATE_SCHEMA)
    return rule_catalog(mart.spark).join(recorded, ["rule", "table_name"], "left").select(
        "rule", "table_name",
        F.coalesce("disabled", F.lit(False)).alias("disabled"),
        F.coalesce("not_trusted", F.lit(False)).alias("not_trusted"),
    )


def _set_state(mart: Mart, rule: str, table: str, disabled: bool, not_trusted: bool) -> None:
    state = read_rule_state(mart)
    hit = (F.col("rule") == rule) & (F.col("table_name") == table)
    new = state.select(
        "rule", "table_name",
        F.when(hit, F.lit(disabled)).otherwise(F.col("disabled")).alias("disabled"),
        F.when(hit, F.lit(not_trusted)).otherwise(F.col("not_trusted")).alias("not_trusted"),
    )
    W.write_version(new.coalesce(1), mart.path("_rule_state"))


def disabled_rules(mart: Mart, table: str) -> set:
    rows = read_rule_state(mart).filter((F.col("table_name") == table) & F.col("disabled")).select("rule").collect()
    return {r.rule for r in rows}


def disable_rule(mart: Mart, rule: str, table: str = "sales_order_line") -> None:
    """Disable a rule; a disabled rule is no longer trusted either."""
    _set_state(mart, rule, table, True, True)


def revalidate_rule(mart: Mart, rule_name: str, table: str | None = None) -> DataFrame:
    """Check existing rows against one rule: violations and whether it may be enabled.

    A rule that rows break is left disabled and not trusted.
    """
    r = find_rule(rule_name, table)
    n = quality.rule_violations(r, mart.tables()).count()
    if n:
        _set_state(mart, r.name, r.table, True, True)
    return mart.spark.createDataFrame(
        [(r.name, r.table, n, n == 0)], "rule string, table_name string, violations bigint, enable_ok boolean")


def enable_rule(mart: Mart, rule_name: str, table: str | None = None) -> bool:
    """Re-enable a rule after revalidating it; with violations it stays disabled."""
    r = find_rule(rule_name, table)
    ok = revalidate_rule(mart, r.name, r.table).first()["enable_ok"]
    if ok:
        _set_state(mart, r.name, r.table, False, False)
    return bool(ok)


def rule_standing(mart: Mart, rule_name: str, table: str) -> tuple[int, int, bool, bool]:
    """Rows of the rule's table, those that break it, and whether it is disabled and not trusted."""
    rule = find_rule(rule_name, table)
    state = read_rule_state(mart).filter((F.col("rule") == rule_name) & (F.col("table_name") == table)).first()
    return mart.table(table).count(), quality.rule_violations(rule, mart.tables()).count(), state.disabled, state.not_trusted


def constraint_status(mart: Mart) -> DataFrame:
    """Per mart rule: disabled, not trusted, and current rows breaking it."""
    tables = mart.tables()
    counts = None
    for t in MART_TABLES:
        c = (quality.table_violations(tables[t], t, tables).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
             .withColumn("table_name", F.lit(t)))
        counts = c if counts is None else counts.unionByName(c)
    return read_rule_state(mart).join(counts, ["rule", "table_name"], "left").select(
        "rule", "table_name", "disabled", "not_trusted",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )


# ---------------------------------------------------------------- appends and repair

def conform_line_batch(batch: DataFrame, loaded_at) -> DataFrame:
    """Line rows in the mart shape: missing audit times, discount and promo
    take their defaults (load time, 0, NULL) and the amount is computed."""
    at = X.resolve_instant(loaded_at)
    cols = set(batch.columns)

    def get(c, default):
        return F.col(c) if c in cols else default

    rate = F.coalesce(get("discount_rate", F.lit(None)), F.lit(Decimal(0))).cast(X.RATE)
    return batch.select(
        F.col("sales_order_id").cast("bigint"),
        F.col("line_number").cast("int"),
        F.col("product_id").cast("bigint"),
        F.col("quantity").cast("int"),
        F.col("unit_price").cast(X.MONEY),
        rate.alias("discount_rate"),
        get("promo_code", F.lit(None)).cast("string").alias("promo_code"),
        (F.col("quantity") * F.col("unit_price").cast(X.MONEY) * (F.lit(Decimal(1)) - rate)).cast(X.LINE_AMOUNT)
        .alias("line_amount"),
        F.coalesce(get("created_at", F.lit(None)).cast("timestamp_ntz"), at).alias("created_at"),
        F.coalesce(get("updated_at", F.lit(None)).cast("timestamp_ntz"), at).alias("updated_at"),
    )


def checked_append_lines(mart: Mart, batch: DataFrame, disabled=None, loaded_at=None) -> DataFrame:
    """Append ``batch`` to the line table only if it passes every enabled rule.

    The key is checked against the existing lines too. An accepted batch is
    added as new files of the current version; a rejected one leaves the
    table as it was. Returns (accepted, violations, rows_after).
    """
    if disabled is None:
        disabled = disabled_rules(mart, "sales_order_line")
    current = W.latest_version(mart.spark, mart.path("sales_order_line"))
    existing = mart.spark.read.parquet(current)
    b = conform_line_batch(batch, loaded_at)
    keys = ["sales_order_id", "line_number"]
    parents = {"product": mart.table("product"), "sales_order": mart.table("sales_order")}
    rules = set(disabled) | {"pk"}
    v = quality.table_violations(b, "sales_order_line", parents, disabled=rules)
    if "pk" not in set(disabled):
        # Only existing rows with a key of the batch matter; one violation per offending batch row.
        held = existing.select(*keys).join(b.select(*keys), keys, "left_semi").distinct().withColumn("_held", F.lit(True))
        counted = b.select(*keys).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        broken = F.col("_held").isNotNull() | (F.col("_n") > 1) | F.col(keys[0]).isNull() | F.col(keys[1]).isNull()
        v = v.unionByName(counted.join(held, keys, "left").filter(broken).select(*keys, F.lit("pk").alias("rule")))
    violations = v.count()
    accepted = violations == 0
    if accepted:
        W.append_to_version(b.select(*facts.LINE_FACT_COLUMNS), current)
    rows_after = mart.spark.read.parquet(current).count()
    return mart.spark.createDataFrame(
        [(accepted, violations, rows_after)], "accepted boolean, violations bigint, rows_after bigint"
    )


def conform_order_batch(batch: DataFrame, loaded_at) -> DataFrame:
    """Order rows in the mart shape: columns the batch lacks take their defaults, a given NULL stays NULL.

    Defaults are the online channel, a promo rate of 0 and the load time for both audit times; any other column is NULL.
    """
    at = X.resolve_instant(loaded_at)
    defaults = {"channel": F.lit("AWD"), "promo_rate": F.lit(0), "created_at": at, "updated_at": at}
    return batch.select(*[
        (F.col(f.name) if f.name in batch.columns else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in MART_SCHEMAS["sales_order"].fields])


def order_batch_violations(mart: Mart, batch: DataFrame) -> DataFrame:
    """(sales_order_id, rule) per row of a conformed order batch and rule or required column it breaks.

    A row's key breaks when it is NULL, repeated in the batch or in the order table already.
    """
    held = mart.table("sales_order").join(batch.select("sales_order_id"), "sales_order_id", "left_semi").select("sales_order_id", F.lit(True).alias("_held"))
    rules = [r for r in MART_RULES if r.table == "sales_order"]
    flagged = quality.flag_violations(batch, rules, {"customer": mart.table("customer")}).join(held, "sales_order_id", "left")
    taken = F.when(F.col("_held") & ~F.array_contains("rules", "pk"), F.lit("pk"))
    # A missing id or total is already broken as pk and total_required.
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in quality.MART_REQUIRED["sales_order"] if c not in ("sales_order_id", "total_due")]
    return flagged.select("sales_order_id", F.explode(F.concat("rules", F.array_compact(F.array(taken, *missing)))).alias("rule"))


def checked_append_orders(mart: Mart, batch: DataFrame, loaded_at=None) -> DataFrame:
    """Append ``batch`` to the order table only if every row passes the order rules; otherwise leave the table as it is.

    Returns batch_rows, violations (pairs of row and broken rule), accepted and rows_after.
    """
    current = W.latest_version(mart.spark, mart.path("sales_order"))
    rows = _stage(mart, "order_batch", conform_order_batch(batch, loaded_at))
    violations = order_batch_violations(mart, rows).count()
    if not violations:
        W.append_to_version(rows, current)
    return mart.spark.createDataFrame(
        [(rows.count(), violations, violations == 0, mart.spark.read.parquet(current).count())],
        "batch_rows bigint, violations bigint, accepted boolean, rows_after bigint")


def purge_orphan_lines(mart: Mart):
    """Write the line table without lines whose order is not in the order table.

    Lines with a NULL order id are kept (a NULL reference passes). Returns
    the repaired table and the number of rows removed.
    """
    lines = mart.table("sales_order_line")
    orders = mart.table("sales_order").select("sales_order_id")
    kept = lines.join(orders, "sales_order_id", "left_semi").unionByName(
        lines.filter(F.col("sales_order_id").isNull()))
    before = lines.count()
    path = W.write_version(kept.select(*facts.LINE_FACT_COLUMNS), mart.path("sales_order_line"),
                           sort_within=["sales_order_id", "line_number"])
    repaired = mart.spark.read.parquet(path)
    return repaired, before - repaired.count()


def merge_orders(existing: DataFrame, batch: DataFrame, loaded_at) -> DataFrame:
    """Upsert order facts: ids in ``batch`` take its row, keeping the existing
    ``created_at``; other ids keep their row; ``updated_at`` is the load time."""
    at = X.resolve_instant(loaded_at)
    old = existing.select("sales_order_id", F.col("created_at").alias("_created"))
    incoming = batch.join(old, "sales_order_id", "left").withColumns({
        "created_at": F.coalesce(F.col("_created"), F.col("created_at")),
        "updated_at": at,
    }).select(*facts.ORDER_FACT_COLUMNS)
    kept = existing.join(batch.select("sales_order_id"), "sales_order_id", "left_anti")
    return kept.select(*facts.ORDER_FACT_COLUMNS).unionByName(incoming)


def merge_window_into_mart(mart: Mart, src: Sources, start, end, loaded_at=None) -> DataFrame:
    """Merge one order-date window ``[start, end)`` of order facts into the mart.

    The merged table is written as a new version; merging the same window
    again gives the same rows.
    """
    quality.require_valid_sources(src.spark, src.folder, BUILD_SOURCES)
    at = X.resolve_instant(loaded_at)
    window = (F.col("order_date") >= X.ts(start)) & (F.col("order_date") < X.ts(end))
    batch = _stage(mart, "merge_window", facts.load_orders(src, at, window))
    merged = merge_orders(mart.table("sales_order"), batch, at)
    path = W.write_version(merged, mart.path("sales_order"), sort_within=["sales_order_id"])
    return mart.spark.read.parquet(path)


def order_lines(mart: Mart, sales_order_id: int) -> DataFrame:
    """One order with its lines, read from the lines laid out by order month; no rows without the order or a line.

    The order table, whose files are sorted by id, gives the order's month. Of the line table only that month's folder is
    listed, and in it only the row groups whose range of ids holds the order are read.
    """
    order = mart.table("sales_order").filter(F.col("sales_order_id") == sales_order_id).select(
        "sales_order_id", "order_date", "customer_id", "channel", "status_desc", "total_due")
    found = order.first()
    month = found.order_date.date().replace(day=1) if found else None
    lines = mart.table("sales_order_line_by_month").filter((F.col("order_month") == F.lit(month).cast("date")) & (F.col("sales_order_id") == sales_order_id))
    return order.join(lines.drop("order_date"), "sales_order_id").select(
        "sales_order_id", "line_number", "order_date", "customer_id", "channel", "status_desc", "total_due", "product_id",
        "quantity", "unit_price", "discount_rate", "promo_code", "line_amount")


def largest_order(mart: Mart) -> int | None:
    """Id of the mart order with the greatest total, ties to the smallest id; None without orders."""
    top = mart.table("sales_order").orderBy(F.desc_nulls_last("total_due"), "sales_order_id").select("sales_order_id").first()
    return top and top.sales_order_id


def partitioned_line_write(mart: Mart, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Write the line table laid out by order month; returns rows per month.

    Rows carry their order's date; each month is its own folder, files are
    sorted by order and line number, and the counts come from reading the
    written folder back.
    """
    dated = lines.join(orders.select("sales_order_id", "order_date"), "sales_order_id", "inner")
    path = W.write_by_month(dated, mart.path("sales_order_line_by_month"), "order_date",
                            ["sales_order_id", "line_number"])
    back = mart.spark.read.parquet(path)
    return back.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows"))
