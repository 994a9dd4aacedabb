"""Bring a built mart up to date from the source rows modified since its last load.

Everything the mart holds about an order follows from that order's own header and line rows and from the lookups. Rows
modified since the last load, however old their orders, therefore name the orders to compute anew; so do customers and
products that have come or gone. Only the rows of those orders are read, folded and checked. All other rows are carried
over from the present mart, and the result is what a full rebuild would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions import exprs as X
from martlet.operators import facts, quality
from martlet.operators.quality import TABLE_KEYS
from martlet.plans import mart as M
from martlet.sinks import writers as W
from martlet.sources.tables import Sources

AUDIT = ("created_at", "updated_at")
APPLIED = "_applied_until"


def applied_until(mart: M.Mart):
    """The instant up to which source rows have been applied, as the last refresh recorded it; None before any."""
    state = W.read_latest(mart.spark, mart.path(APPLIED), "applied_until timestamp_ntz").first()
    return state and state.applied_until


def _changes(old: DataFrame, new: DataFrame, keys: list[str], at) -> DataFrame:
    """Old and new rows by key: the row to keep, with ``change`` (added, changed, removed or same)."""
    values = [c for c in new.columns if c not in (*keys, *AUDIT)]
    audit = [c for c in AUDIT if c in new.columns]
    rest = [*values, *audit]
    o = old.select(*keys, F.struct(*values).alias("_was"), *[F.col(c).alias(f"_old_{c}") for c in audit])
    n = new.select(*keys, F.struct(*values).alias("_is"), *rest)
    same = F.col("_was").eqNullSafe(F.col("_is"))
    change = (F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed").when(same, "same").otherwise("changed"))
    out = n.join(o, keys, "full").withColumn("change", change)
    if audit:
        out = out.withColumns({
            "created_at": F.coalesce("_old_created_at", at),
            "updated_at": F.when(F.col("change") == "same", F.col("_old_updated_at")).otherwise(at)})
    return out.select(*new.columns, "change")


def _write(mart: M.Mart, table: str, fresh: DataFrame, affected: DataFrame | None, at) -> DataFrame:
    """Write the table with the rows of the affected orders (all rows when None) replaced; one row of change counts."""
    old, keys = mart.table(table), list(TABLE_KEYS[table])
    touched = old if affected is None else old.join(affected, "sales_order_id", "left_semi")
    changes = M._stage(mart, f"{table}_changes", _changes(touched, fresh, keys, at))
    rows = changes.filter("change != 'removed'").drop("change")
    if affected is not None:
        rows = old.join(affected, "sales_order_id", "left_anti").select(*rows.columns).unionByName(rows)
    written = mart.spark.read.parquet(W.write_version(rows, mart.path(table), sort_within=keys))
    counts = changes.agg(*[F.count_if(F.col("change") == c).alias(f"rows_{c}") for c in ("added", "changed", "removed")])
    return counts.select(F.lit(table).alias("table_name"), "*", written.agg(F.count(F.lit(1))).scalar().alias("rows_after"))


def _replace(mart: M.Mart, table: str, candidates: DataFrame, parents: dict, affected: DataFrame, at) -> DataFrame:
    """Check the candidate rows of the affected orders, then replace those orders' rows in the table and its quarantine."""
    flagged = M.flagged_rows(mart, table, M._stage(mart, table, candidates), parents)
    held = W.read_latest(mart.spark, mart.path(f"{table}_quarantine"), flagged.schema)
    kept = held.join(affected, "sales_order_id", "left_anti").select(*flagged.columns)
    W.write_version(kept.unionByName(flagged.filter(F.size("rules") > 0)), mart.path(f"{table}_quarantine"))
    return _write(mart, table, flagged.filter(F.size("rules") == 0).drop("rules"), affected, at)


def _come_or_gone(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys that only one of two tables holds."""
    a, b = old.select(key), new.select(key)
    return a.join(b, key, "left_anti").union(b.join(a, key, "left_anti"))


def affected_orders(src: Sources, since, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Ids of the orders with a header or line row modified at or after ``since``, or naming one of the given keys."""
    heads, lines = src.sales_order_header, src.sales_order_detail
    late = F.col("modified_date") >= since
    ids = heads.filter(late).select("sales_order_id").union(lines.filter(late).select("sales_order_id"))
    if not customers.isEmpty():
        ids = ids.union(heads.join(customers, "customer_id", "left_semi").select("sales_order_id"))
    if not products.isEmpty():
        ids = ids.union(lines.join(products, "product_id", "left_semi").select("sales_order_id"))
    return ids.distinct()


def refresh_mart(mart: M.Mart, src: Sources, since=None, loaded_at=None) -> DataFrame:
    """Apply the header and line rows modified at or after ``since``, by default since the last refresh.

    Returns rows_added, rows_changed, rows_removed and rows_after per mart table. A changed row keeps its ``created_at``;
    ``updated_at`` becomes ``loaded_at`` on added and changed rows only. Orders and lines that break a rule go to the
    quarantine, and leave it when later rows repair them. Each table is written as a new version, parents first, and the
    instant applied is recorded last: a refresh that stops half-way is simply run again. Changed offers, addresses,
    provinces or territories need a full build, as does the list of unreconciled totals.
    """
    spark, at = mart.spark, X.resolve_instant(loaded_at)
    quality.require_valid_sources(spark, src.folder, M.BUILD_SOURCES)
    since = applied_until(mart) if since is None else since
    if since is None:
        raise ValueError("no refresh has been recorded; say since when source rows are to be applied")

    copies = {t: M._stage(mart, t, src.table(s)) for t, s in (("customer", "sales_customer"), ("product", "product"))}
    for table, rows in copies.items():
        if not quality.key_violations(rows, TABLE_KEYS[table]).isEmpty():
            raise M.RuleViolationError(f"{table}: keys are missing or repeated")
    moved = [_come_or_gone(mart.table(t), rows, TABLE_KEYS[t][0]) for t, rows in copies.items()]
    affected = M._stage(mart, "affected_orders", affected_orders(src, X.ts(since), *moved))
    report = [_write(mart, t, rows, None, at) for t, rows in copies.items()]
    if not M.lost_source_rows(mart, src.sales_customer, src.product).isEmpty():
        raise M.RuleViolationError("mart customers or products have no source row")

    narrow, customers, products = src.of_orders(affected), mart.table("customer"), mart.table("product")
    report.append(_replace(mart, "sales_order", facts.load_orders(narrow, at), {"customer": customers}, affected, at))
    orders = mart.table("sales_order").join(affected, "sales_order_id", "left_semi")
    lines = facts.load_order_lines(narrow, orders, products, at)
    parents = {"customer": customers, "product": products, "sales_order": orders}
    report.append(_replace(mart, "sales_order_line", lines, parents, affected, at))

    newest = src.sales_order_header.select("modified_date").union(src.sales_order_detail.select("modified_date"))
    W.write_version(newest.agg(F.max("modified_date").alias("applied_until")), mart.path(APPLIED))
    out = report[0]
    for row in report[1:]:
        out = out.unionByName(row)
    return out
