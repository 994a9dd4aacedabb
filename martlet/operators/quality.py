"""Data-quality rules for the mart and the raw extracts, evaluated as Spark jobs.

Parquet tables cannot enforce keys or checks, so every rule is declared here
as data and evaluated by a job that returns the offending rows. A check
breaks only when its condition is FALSE: a NULL tested value passes, as in a
SQL ``CHECK`` constraint. Reference rules ignore NULL keys. All checks of one
table are evaluated in a single scan, emitting one row per row and broken rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martlet.sources.tables import SOURCE_SCHEMAS, Sources, table_path


@dataclass(frozen=True)
class Rule:
    """One mart rule.

    ``kind`` is ``check`` (``breaks`` gives the failing condition), ``pk``
    (``cols`` must be unique and present) or ``fk`` (``cols`` must appear in
    ``parent``'s ``parent_cols``; a NULL key passes).
    """

    name: str
    table: str
    kind: str
    cols: tuple = ()
    parent: str | None = None
    parent_cols: tuple = ()
    breaks: Callable[[], Column] | None = None


def _lt(col: str, v) -> Column:
    return F.coalesce(F.col(col) < F.lit(v), F.lit(False))


def _outside(col: str, lo, hi) -> Column:
    return F.coalesce((F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi)), F.lit(False))


ORDER_RULES = (
    Rule("pk", "sales_order", "pk", ("sales_order_id",)),
    Rule("customer_fk", "sales_order", "fk", ("customer_id",), "customer", ("customer_id",)),
    Rule("promo_rate_range", "sales_order", "check",
         breaks=lambda: _outside("promo_rate", Decimal("0"), Decimal("0.5"))),
    Rule("channel", "sales_order", "check",
         breaks=lambda: F.coalesce(~F.col("channel").isin("AWD", "B2B"), F.lit(False))),
    Rule("status", "sales_order", "check", breaks=lambda: _outside("status", 1, 5)),
    Rule("tax_region_length", "sales_order", "check",
         breaks=lambda: F.coalesce(~F.length(F.rtrim("tax_region")).between(2, 4), F.lit(False))),
    Rule("amounts", "sales_order", "check",
         breaks=lambda: _lt("sub_total", 0) | _lt("tax_amt", 0) | _lt("freight", 0) | _lt("total_due", 0)),
    Rule("total_required", "sales_order", "check", breaks=lambda: F.col("total_due").isNull()),
    Rule("audit_times", "sales_order", "check",
         breaks=lambda: F.coalesce(F.col("updated_at") < F.col("created_at"), F.lit(False))),
)

LINE_RULES = (
    Rule("pk", "sales_order_line", "pk", ("sales_order_id", "line_number")),
    Rule("order_fk", "sales_order_line", "fk", ("sales_order_id",), "sales_order", ("sales_order_id",)),
    Rule("product_fk", "sales_order_line", "fk", ("product_id",), "product", ("product_id",)),
    Rule("quantity", "sales_order_line", "check",
         breaks=lambda: F.coalesce(F.col("quantity") <= 0, F.lit(False))),
    Rule("unit_price", "sales_order_line", "check", breaks=lambda: _lt("unit_price", Decimal("0.01"))),
    Rule("discount_rate", "sales_order_line", "check",
         breaks=lambda: _outside("discount_rate", Decimal("0"), Decimal("0.5"))),
    Rule("line_number", "sales_order_line", "check", breaks=lambda: _lt("line_number", 1)),
    Rule("line_amount", "sales_order_line", "check", breaks=lambda: _lt("line_amount", 0)),
    Rule("promo_code_space", "sales_order_line", "check",
         breaks=lambda: F.coalesce(F.col("promo_code").contains(" "), F.lit(False))),
    Rule("audit_times", "sales_order_line", "check",
         breaks=lambda: F.coalesce(F.col("updated_at") < F.col("created_at"), F.lit(False))),
)

# The copies of the two dimension tables are keyed like their sources.
DIMENSION_RULES = (
    Rule("pk", "customer", "pk", ("customer_id",)),
    Rule("pk", "product", "pk", ("product_id",)),
)

MART_RULES = DIMENSION_RULES + ORDER_RULES + LINE_RULES

TABLE_KEYS = {
    "customer": ("customer_id",),
    "product": ("product_id",),
    "sales_order": ("sales_order_id",),
    "sales_order_line": ("sales_order_id", "line_number"),
}


def find_rule(name: str, table: str | None = None) -> Rule:
    hits = [r for r in MART_RULES if r.name == name and (table is None or r.table == table)]
    if not hits:
        raise KeyError(f"no mart rule {name!r} on {table!r}")
    if len(hits) > 1:
        # Several tables share a rule name (pk, audit_times); line rules are
        # the usual subject of a re-enable, so prefer them.
        hits = [r for r in hits if r.table == "sales_order_line"] or hits
    return hits[0]


def key_violations(df: DataFrame, cols) -> DataFrame:
    """Keys that occur more than once or have a NULL part, with their row counts."""
    cols = list(cols)
    null_part = F.lit(False)
    for c in cols:
        null_part = null_part | F.col(c).isNull()
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter((F.col("row_count") > 1) | null_part)
    )


def orphans(child: DataFrame, cols, parent: DataFrame, parent_cols=None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    cols = list(cols)
    parent_cols = list(parent_cols or cols)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)])
    return child.dropna(subset=cols).join(keys, cols, "left_anti")


def _parents(tables: dict) -> dict:
    return {"customer": tables.get("customer"), "product": tables.get("product"),
            "sales_order": tables.get("sales_order")}


def _pk_break(df: DataFrame, rule: Rule, flag: str):
    """Adds the row count of each row's key; a repeated key or a NULL part breaks."""
    null_part = F.lit(False)
    for c in rule.cols:
        null_part = null_part | F.col(c).isNull()
    counted = df.withColumn(flag, F.count(F.lit(1)).over(Window.partitionBy(*rule.cols)))
    return counted, (F.col(flag) > 1) | null_part


def _fk_break(df: DataFrame, rule: Rule, parent: DataFrame, flag: str):
    """Left-joins the parent, whose key is unique; a non-NULL key without a parent breaks.

    The parent is joined as it is: an aggregate in between would keep Spark from splitting a hot key.
    """
    keyed = parent.select(*[F.col(p).alias(c) for p, c in zip(rule.parent_cols, rule.cols)])
    joined = df.join(keyed.withColumn(flag, F.lit(True)), list(rule.cols), "left")
    present = F.lit(True)
    for c in rule.cols:
        present = present & F.col(c).isNotNull()
    return joined, present & F.col(flag).isNull()


def flag_violations(df: DataFrame, rules, tables: dict) -> DataFrame:
    """``df`` with an array column ``rules`` naming every rule each row breaks.

    One lineage for all rules: checks are plain expressions, a key rule is a
    window count over the key, and a reference rule a left join to the
    parent's distinct keys, so ``df`` is evaluated once however many rules
    apply. Only a FALSE check breaks; a NULL reference passes.
    """
    parents = _parents(tables)
    out, found = df, []
    for i, r in enumerate(rules):
        if r.kind == "pk":
            out, cond = _pk_break(out, r, f"_pk{i}")
        elif r.kind == "fk":
            out, cond = _fk_break(out, r, parents[r.parent], f"_fk{i}")
        else:
            cond = r.breaks()
        found.append(F.when(cond, F.lit(r.name)))
    names = F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")
    return out.withColumn("rules", names).drop(*[c for c in out.columns if c.startswith(("_pk", "_fk"))])


def rule_violations(rule: Rule, tables: dict) -> DataFrame:
    """The keys of the rows of ``tables[rule.table]`` that break ``rule``, one per row."""
    keys = list(TABLE_KEYS[rule.table])
    flagged = flag_violations(tables[rule.table], [rule], tables)
    return flagged.filter(F.size("rules") > 0).select(*keys)


def table_violations(df: DataFrame, table: str, tables: dict, disabled=()) -> DataFrame:
    """Every enabled rule of ``table`` broken by rows of ``df``: keys and rule name.

    All rules share one pass over ``df`` (see ``flag_violations``).
    """
    keys = list(TABLE_KEYS[table])
    rules = [r for r in MART_RULES if r.table == table and r.name not in set(disabled)]
    scoped = dict(tables)
    scoped[table] = df
    return flag_violations(df, rules, scoped).select(*keys, F.explode("rules").alias("rule"))


def quarantined_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order facts breaking the mart's order rules, one row per order and rule."""
    v = table_violations(orders, "sales_order", {"customer": customers})
    return v.select("sales_order_id", "rule").distinct()


def mart_check_violations(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every broken rule of the order and line facts, one row per row and rule."""
    tables = {"customer": customers, "product": products, "sales_order": orders}
    o = table_violations(orders, "sales_order", tables).select(
        F.lit("sales_order").alias("table_name"), "sales_order_id",
        F.lit(None).cast("int").alias("line_number"), "rule")
    ln = table_violations(lines, "sales_order_line", tables).select(
        F.lit("sales_order_line").alias("table_name"), "sales_order_id", "line_number", "rule")
    return o.unionByName(ln).distinct()


# Declared shape of the two fact tables: required columns, text limits and
# numeric types, used by the schema validator.
MART_REQUIRED = {
    "sales_order": ("sales_order_id", "customer_id", "order_date", "channel", "promo_rate", "total_due",
                    "created_at", "updated_at"),
    "sales_order_line": ("sales_order_id", "line_number", "product_id", "quantity", "unit_price",
                         "discount_rate", "line_amount", "created_at", "updated_at"),
}
MART_LENGTHS = {
    "sales_order": {"channel": 8, "status_desc": 20, "tax_region": 4, "promo_code": 32},
    "sales_order_line": {"promo_code": 32},
}
MART_RANGES = {
    "sales_order": {"status": (0, 255), "sub_total": DecimalType(19, 4), "tax_amt": DecimalType(19, 4),
                    "freight": DecimalType(19, 4), "total_due": DecimalType(19, 4),
                    "promo_rate": DecimalType(4, 3)},
    "sales_order_line": {"unit_price": DecimalType(19, 4), "discount_rate": DecimalType(4, 3)},
}


def schema_violations(df: DataFrame, table: str) -> DataFrame:
    """Rows not fitting the declared mart columns, one row per row and column.

    ``required``: NULL in a NOT NULL column; ``length``: text longer than its
    limit; ``range``: a value outside its declared type (a small unsigned
    integer for status, the declared precision for money and rates).
    """
    found = []
    for c in MART_REQUIRED[table]:
        found.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("required").alias("kind"))))
    for c, n in MART_LENGTHS[table].items():
        found.append(F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("kind"))))
    for c, spec in MART_RANGES[table].items():
        if isinstance(spec, tuple):
            bad = (F.col(c) < spec[0]) | (F.col(c) > spec[1])
        else:
            bad = F.col(c).isNotNull() & F.col(c).try_cast(spec).isNull()
        found.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("range").alias("kind"))))
    line = F.col("line_number").cast("int") if table == "sales_order_line" else F.lit(None).cast("int")
    return df.select(
        F.lit(table).alias("table_name"), "sales_order_id", line.alias("line_number"),
        F.inline(F.array_compact(F.array(*found))),
    )


def order_key_violations(headers: DataFrame) -> DataFrame:
    """Order ids in more than one raw header row: rows, distinct rows, top revision.

    The rows are partitioned once on the id; the distinct-row count and the
    per-id aggregate are both clustered by it, so the header table is
    shuffled once. An id has only a few rows (copies and revisions), so no
    partition is dominated by one id.
    """
    per_row = headers.repartition("sales_order_id").groupBy(*headers.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("sales_order_id")
        .agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("revision_number").alias("max_revision"),
        )
        .filter(F.col("row_count") > 1)
    )


def _key_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def line_key_violations(raw_lines: DataFrame, mart_lines: DataFrame) -> DataFrame:
    """Repeated raw detail ids, and repeated or partly NULL mart line keys."""
    detail = key_violations(raw_lines, ["sales_order_detail_id"]).filter(F.col("row_count") > 1).select(
        F.lit("detail_id").alias("key_kind"),
        F.col("sales_order_detail_id").cast("string").alias("key_value"),
        "row_count",
    )
    order_line = key_violations(mart_lines, ["sales_order_id", "line_number"]).select(
        F.lit("order_line").alias("key_kind"),
        F.concat(_key_text("sales_order_id"), F.lit(":"), _key_text("line_number")).alias("key_value"),
        "row_count",
    )
    return detail.unionByName(order_line)


def orphan_lines(src: Sources) -> DataFrame:
    """Distinct lines whose order has no header row of any revision."""
    heads = src.sales_order_header.select("sales_order_id")
    return orphans(src.lines, ["sales_order_id"], heads).select(
        "sales_order_detail_id", "sales_order_id", "product_id", "line_total"
    )


def orphan_order_customers(src: Sources) -> DataFrame:
    """Current headers whose customer id has no customer row."""
    return orphans(src.headers, ["customer_id"], src.sales_customer).select(
        "sales_order_id", "customer_id", "order_date", "total_due"
    )


def orphan_line_products(src: Sources) -> DataFrame:
    """Product ids on lines with no product row: lines, orders and their total."""
    lines = src.lines.select("sales_order_id", "sales_order_detail_id", "product_id", "line_total")
    # The few missing ids are found first, so that a product with very many lines never meets in one task.
    unknown = orphans(lines.select("product_id").distinct(), ["product_id"], src.product)
    missing = lines.join(unknown, "product_id", "left_semi")
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sales_order_id").alias("orders"),
        F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
    )


def source_extract_validation(spark, folder: str, tables=None) -> DataFrame:
    """One row per source table: schema check and row, key and value counts.

    The schema check compares the file's own schema with the declared one
    (extra columns allowed) from the file footers alone. The counts for all
    tables are one union of whole-table aggregates, run as a single job. A
    missing file gives ``schema_ok`` false and NULL counts; in one without its key column, every row lacks its key.
    """
    rows = []
    for name in tables or SOURCE_SCHEMAS:
        declared = SOURCE_SCHEMAS[name]
        try:
            df = spark.read.parquet(table_path(folder, name))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            rows.append(_missing_table(spark, name))
            continue
        have = {f.name: f.dataType for f in df.schema.fields}
        ok = all(have.get(f.name) == f.dataType for f in declared.fields)
        cols = [f.name for f in declared.fields if f.name in have]
        key = declared.fields[0].name
        if key not in have:  # all its rows lack the key
            df, cols = df.withColumn(key, F.lit(None).cast(declared.fields[0].dataType)), [key, *cols]
        required = [f.name for f in declared.fields if not f.nullable and f.name in cols]
        any_missing = F.lit(False)
        for c in required:
            any_missing = any_missing | F.col(c).isNull()
        # Partitioned once on the key: the distinct-row and per-key counts
        # below are both clustered by it, so each table is shuffled once.
        per_row = df.select(*cols).repartition(key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(key).agg(
            F.sum("_n").alias("_k"),
            F.count(F.lit(1)).alias("_d"),
            F.sum(F.when(any_missing, F.col("_n")).otherwise(0)).alias("_miss"),
        )
        stats = per_key.agg(
            F.sum("_k").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_k"))), F.lit(0)).alias("null_key_rows"),
            (F.sum("_k") - F.sum("_d")).alias("repeated_rows"),
            F.count_if(F.col("_k") > 1).alias("repeated_keys"),
            F.coalesce(F.sum("_miss"), F.lit(0)).alias("missing_required"),
        )
        rows.append(stats.select(
            F.lit(name).alias("table_name"), F.lit(ok).alias("schema_ok"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col("null_key_rows").cast("bigint"),
            F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
            F.col("repeated_keys").cast("bigint"),
            F.col("missing_required").cast("bigint"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _missing_table(spark, name: str) -> DataFrame:
    return spark.range(1).select(
        F.lit(name).alias("table_name"), F.lit(False).alias("schema_ok"),
        *[F.lit(None).cast("bigint").alias(c) for c in
          ("row_count", "null_key_rows", "repeated_rows", "repeated_keys", "missing_required")],
    )


class SourceSchemaError(ValueError):
    """Raised when a source extract does not have its declared columns."""


def require_valid_sources(spark, folder: str, tables) -> None:
    """Stop a load whose inputs lack declared columns or types (footers only)."""
    bad = []
    for name in tables:
        try:
            schema = spark.read.parquet(table_path(folder, name)).schema
        except Exception:
            bad.append(name)
            continue
        have = {f.name: f.dataType for f in schema.fields}
        if not all(have.get(f.name) == f.dataType for f in SOURCE_SCHEMAS[name].fields):
            bad.append(name)
    if bad:
        raise SourceSchemaError(f"source tables without their declared schema: {', '.join(bad)}")

