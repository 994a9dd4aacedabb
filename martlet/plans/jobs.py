"""Ready-to-run jobs: each takes a session and a folder of source extracts.

These are the standard runs of every report, load and check, with their
parameters fixed so that results are repeatable: reports are taken as of
the Saturday after Black Friday 2025 at noon, loads are stamped with a fixed load time, and the
windowed load uses the February 2025 online window. Jobs that write take a
fresh run folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import exprs as X
from martlet.operators import analyses, blocks, exceptions, facts, quality, reports
from martlet.plans import mart as M
from martlet.plans import publish, refresh
from martlet.plans import sql_text as S
from martlet.plans import staging
from martlet.plans import views
from martlet.plans.workspace import run_folder
from martlet.sinks import writers as W
from martlet.sources.tables import read_sources, table_path
from martlet.streaming import ingest

# Fixed parameters of the standard runs.
AS_OF = "2025-11-29 12:00:00"
# The shipping report runs on Black Friday 2024, when the Black Friday offers ran.
SHIP_AS_OF = "2024-11-29 12:00:00"
LOADED_AT = "2025-01-01 00:00:00"
MERGE_LOADED_AT = "2025-01-02 00:00:00"
ONLINE_WINDOW = ("2025-11-22 12:00:00", AS_OF)
LOAD_WINDOW = ("2025-02-11", "2025-02-28")
# The daily load runs day by day over the load window, its last day included.
DAILY_LOAD_END = "2025-03-01"
# The mart is refreshed with what came in from December 2025 on.
REFRESH_SINCE = "2025-12-01 00:00:00"
REFRESH_LOADED_AT = "2026-01-01 00:00:00"
SOURCES_SET_BACK_TO = "2025-10-01 00:00:00"
MERGE_EXISTING_BEFORE = "2024-11-15 00:00:00"
MERGE_WINDOW = ("2024-11-01 00:00:00", "2024-12-01 00:00:00")
FILTER_PROMO = "BLACK"
FILTER_PRIORITY = 12
FILTER_REGION = "north coast "
FILTER_TYPE = "discontinuedSKU"
FILTER_FRAGMENT = "disc"
CATEGORY = "Bicycles"


# The same parameters as SQL literals, for the statements that state what the
# standard runs return.
SQL_PARAMS = {
    "as_of": S.ts(AS_OF),
    "loaded_at": S.ts(LOADED_AT),
    "online_start": S.ts(ONLINE_WINDOW[0]),
    "online_end": S.ts(ONLINE_WINDOW[1]),
    "load_start": S.date(LOAD_WINDOW[0]),
    "load_end": S.date(LOAD_WINDOW[1]),
    "online": "true",
    "exception_type": "NULL",
    "region": "NULL",
    "promo": "NULL",
    "priority_threshold": "NULL",
    "category": "NULL",
    "subcategory": "NULL",
    "limit_clause": "",
    "last_24h": "false",
    "rolling_7": "false",
    "name_rule": S.text("store_first"),
    "n": "10",
    "days": "30",
    "load_end_inclusive": "true",
    "refresh_since": S.ts(REFRESH_SINCE),
    "set_back_to": S.ts(SOURCES_SET_BACK_TO),
    "companions": "5",
    "merge_existing_before": S.ts(MERGE_EXISTING_BEFORE),
    "merge_start": S.ts(MERGE_WINDOW[0]),
    "merge_end": S.ts(MERGE_WINDOW[1]),
    "merge_loaded_at": S.ts(MERGE_LOADED_AT),
    "line_input": S.statement("mart_lines_candidate"),
    "order_input": S.statement("mart_orders"),
}


FILTERED_SQL_PARAMS = {
    "exception_type": S.text(FILTER_TYPE),
    "region": S.text(FILTER_REGION),
    "promo": S.text(FILTER_FRAGMENT),
}


READY_SQL_PARAMS = {"as_of": S.ts(SHIP_AS_OF)}
READY_24H_SQL_PARAMS = {**READY_SQL_PARAMS, "last_24h": "true"}
READY_FILTERED_SQL_PARAMS = {
    **READY_SQL_PARAMS,
    "promo": S.text(FILTER_PROMO),
    "priority_threshold": str(FILTER_PRIORITY),
}


CATEGORY_SQL_PARAMS = {"rolling_7": "true", "category": S.text(CATEGORY)}


FACT_CHECK_SQL_PARAMS = {"line_input": S.statement("load_order_lines"), "order_input": S.statement("load_orders")}


DAILY_LOAD_SQL_PARAMS = {"load_end": S.date(DAILY_LOAD_END), "load_end_inclusive": "false"}
ALL_DAYS_SQL_PARAMS = {"limit_clause": ""}


def expected_sql(name: str, **params: str) -> str:
    """The DuckDB statement ``name`` for the standard run, with ``params`` overriding."""
    return S.render(name, {**SQL_PARAMS, **params})


def _src(spark, sf_dir):
    return read_sources(spark, sf_dir)


# ---------------------------------------------------------------- exceptions

def order_exceptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 48-hour exception grid; its summary and JSON are written beside it.

    The grid is computed once and written; the summary and the JSON value are
    derived from the written grid, so all three describe the same rows.
    """
    out = run_folder(spark, "order_exceptions")
    exceptions.order_exceptions(_src(spark, sf_dir), AS_OF).write.mode("errorifexists").parquet(f"{out}/grid")
    grid = spark.read.parquet(f"{out}/grid").orderBy("exception_type", "order_id")
    exceptions.exception_json(grid).write.mode("errorifexists").json(f"{out}/json")
    exceptions.exception_summary(grid).write.mode("errorifexists").parquet(f"{out}/summary")
    return grid


def order_exceptions_filtered(spark, sf_dir):
    return exceptions.order_exceptions(_src(spark, sf_dir), AS_OF, exception_type=FILTER_TYPE,
                                       region=FILTER_REGION, promo=FILTER_FRAGMENT)


def missing_customer_orders(spark, sf_dir):
    return exceptions.missing_customer_orders(_src(spark, sf_dir), AS_OF)


def orders_without_lines(spark, sf_dir):
    return exceptions.orders_without_lines(_src(spark, sf_dir), AS_OF)


def negative_price_orders(spark, sf_dir):
    return exceptions.negative_price_orders(_src(spark, sf_dir), AS_OF)


def discontinued_sku_orders(spark, sf_dir):
    return exceptions.discontinued_sku_orders(_src(spark, sf_dir), AS_OF)


def exception_summary(spark, sf_dir):
    return exceptions.exception_summary(exceptions.order_exceptions(_src(spark, sf_dir), AS_OF))


def exception_json(spark, sf_dir):
    return exceptions.exception_json(exceptions.order_exceptions(_src(spark, sf_dir), AS_OF))


def flagged_lines(spark, sf_dir):
    return blocks.flagged_lines(_src(spark, sf_dir), AS_OF)


def daily_exception_trend(spark, sf_dir):
    return exceptions.daily_exception_trend(_src(spark, sf_dir), 20)


def daily_exception_trend_by_region(spark, sf_dir):
    return exceptions.daily_exception_trend_by_region(_src(spark, sf_dir))


def approx_daily_exception_orders(spark, sf_dir):
    return exceptions.approx_daily_exception_orders(_src(spark, sf_dir))


def exceptions_json_lines_export(spark, sf_dir):
    """Export the grid as JSON lines and return what reading the files back gives."""
    grid = exceptions.order_exceptions(_src(spark, sf_dir), AS_OF)
    path = f"{run_folder(spark, 'exceptions_json_lines_export')}/grid"
    W.write_json_lines(grid.select(
        F.col("order_id").alias("OrderID"), F.col("exception_type").alias("ExceptionType"),
        F.col("count_affected_lines").alias("CountAffectedLines"), F.col("revenue_at_risk").alias("RevenueAtRisk"),
    ), path)
    back = spark.read.schema(
        "OrderID bigint, ExceptionType string, CountAffectedLines bigint, RevenueAtRisk decimal(38,6)").json(path)
    return back.select(
        F.col("OrderID").alias("order_id"), F.col("ExceptionType").alias("exception_type"),
        F.col("CountAffectedLines").alias("count_affected_lines"), F.col("RevenueAtRisk").alias("revenue_at_risk"),
    )


# ---------------------------------------------------------------- ready to ship and other reports

def ready_to_ship_today(spark, sf_dir):
    return reports.ready_to_ship(_src(spark, sf_dir), last_24h=False, as_of=SHIP_AS_OF)


def ready_to_ship_last_24h(spark, sf_dir):
    return reports.ready_to_ship(_src(spark, sf_dir), last_24h=True, as_of=SHIP_AS_OF)


def ready_to_ship_filtered(spark, sf_dir):
    return reports.ready_to_ship(_src(spark, sf_dir), last_24h=False, as_of=SHIP_AS_OF, promo=FILTER_PROMO,
                                 priority_threshold=FILTER_PRIORITY)


def valid_line_totals(spark, sf_dir):
    return blocks.valid_line_totals(_src(spark, sf_dir), AS_OF)


def order_promo_codes(spark, sf_dir):
    return blocks.order_promo_codes(_src(spark, sf_dir))


def customer_profile(spark, sf_dir):
    return blocks.customer_profile(_src(spark, sf_dir), "store_first")


def top_orders(spark, sf_dir):
    return reports.top_orders(_src(spark, sf_dir), 10)


def top_orders_csv(spark, sf_dir):
    """Write the top orders as CSV and return what reading the file back gives."""
    top = reports.top_orders(_src(spark, sf_dir), 10).select(
        "sales_order_id", "order_date", F.trim("customer_name").alias("customer_name"), "total_due")
    path = f"{run_folder(spark, 'top_orders_csv')}/top_orders"
    W.write_csv(top, path)
    return W.read_csv(spark, path, "sales_order_id bigint, order_date date, customer_name string, "
                                   "total_due decimal(19,4)")


def conversion_gap(spark, sf_dir):
    return reports.conversion_gap(_src(spark, sf_dir), AS_OF, 30)


def customer_last_seen(spark, sf_dir):
    return blocks.customer_last_seen(_src(spark, sf_dir))


def online_order_counts(spark, sf_dir):
    return blocks.online_order_counts(_src(spark, sf_dir), *ONLINE_WINDOW)


def never_sold_skus_week(spark, sf_dir):
    return reports.never_sold_skus(_src(spark, sf_dir), rolling_7=False, as_of=AS_OF)


def never_sold_skus_rolling(spark, sf_dir):
    return reports.never_sold_skus(_src(spark, sf_dir), rolling_7=True, as_of=AS_OF)


def never_sold_skus_by_category(spark, sf_dir):
    return reports.never_sold_skus(_src(spark, sf_dir), rolling_7=True, as_of=AS_OF, category=CATEGORY)


def sellable_products(spark, sf_dir):
    return blocks.sellable_products(_src(spark, sf_dir), AS_OF)


def products_sold_online(spark, sf_dir):
    return blocks.products_sold_online(_src(spark, sf_dir), *ONLINE_WINDOW)


def report_views(spark, sf_dir):
    """Register the reports as SQL views and table functions fixed at the standard instant; rows per view."""
    src = _src(spark, sf_dir)
    views.register_report_functions(src, AS_OF)
    return views.view_row_counts(src, list(views.REPORT_VIEWS))


# ---------------------------------------------------------------- mart facts

def current_order_headers(spark, sf_dir):
    return _src(spark, sf_dir).headers


def line_facts(spark, sf_dir):
    return facts.line_facts(_src(spark, sf_dir))


def order_rollup(spark, sf_dir):
    return facts.order_rollup(facts.line_facts(_src(spark, sf_dir)))


def dominant_promo(spark, sf_dir):
    return facts.dominant_promo(facts.line_facts(_src(spark, sf_dir)))


def dominant_product(spark, sf_dir):
    return facts.dominant_product(_src(spark, sf_dir))


def tax_region(spark, sf_dir):
    return facts.tax_region(_src(spark, sf_dir))


def load_orders(spark, sf_dir):
    return facts.load_orders(_src(spark, sf_dir), LOADED_AT)


def load_order_lines(spark, sf_dir):
    return facts.load_order_lines(_src(spark, sf_dir), loaded_at=LOADED_AT)


def snapshot_customers(spark, sf_dir):
    """Copy the customer source into a fresh mart folder and read it back."""
    path = W.write_version(_src(spark, sf_dir).sales_customer, f"{run_folder(spark, 'snapshot')}/customer")
    return spark.read.parquet(path)


def snapshot_products(spark, sf_dir):
    """Copy the product source into a fresh mart folder and read it back."""
    path = W.write_version(_src(spark, sf_dir).product, f"{run_folder(spark, 'snapshot')}/product")
    return spark.read.parquet(path)


def stage_customers(spark, sf_dir):
    return facts.stage_customers(_src(spark, sf_dir), *LOAD_WINDOW, online=True)


def stage_products(spark, sf_dir):
    return facts.stage_products(_src(spark, sf_dir), AS_OF)


def stage_lines(spark, sf_dir):
    return facts.stage_lines(_src(spark, sf_dir), *LOAD_WINDOW, online=True)


def stage_orders(spark, sf_dir):
    return facts.stage_orders(_src(spark, sf_dir), *LOAD_WINDOW, online=True)


def windowed_mart_load(spark, sf_dir):
    return staging.windowed_mart_load(_src(spark, sf_dir), run_folder(spark, "windowed_mart_load"),
                                      *LOAD_WINDOW, online=True, as_of=AS_OF)


def restartable_daily_load(spark, sf_dir):
    """Stop after five days, as a crash would, then resume to the end."""
    target = run_folder(spark, "restartable_daily_load")
    src = _src(spark, sf_dir)
    staging.restartable_daily_load(src, target, *LOAD_WINDOW, online=True, stop_after=5)
    return staging.restartable_daily_load(src, target, *LOAD_WINDOW, online=True)


# ---------------------------------------------------------------- mart build and checks

def _built_mart(spark, sf_dir, job: str) -> M.Mart:
    target = run_folder(spark, job)
    M.build_sales_mart(_src(spark, sf_dir), target, LOADED_AT)
    return M.Mart(spark, target)


def build_sales_mart(spark, sf_dir):
    return M.build_sales_mart(_src(spark, sf_dir), run_folder(spark, "build_sales_mart"), LOADED_AT)


def quarantined_orders(spark, sf_dir):
    src = _src(spark, sf_dir)
    return quality.quarantined_orders(facts.load_orders(src, LOADED_AT), src.sales_customer)


def mart_check_violations(spark, sf_dir):
    """Stage the order fact in a run folder, then check every rule on the facts.

    The order fact (one row per order) feeds the order rules, the choice of
    lines and the lines' order reference; staging it once cuts the lineage,
    so its plan is not recomputed for each use. The line fact is used once.
    """
    src = _src(spark, sf_dir)
    out = run_folder(spark, "mart_check_violations")
    orders = spark.read.parquet(W.write_version(facts.load_orders(src, LOADED_AT), f"{out}/sales_order"))
    lines = facts.load_order_lines(src, orders, src.product, LOADED_AT)
    return quality.mart_check_violations(orders, lines, src.sales_customer, src.product)


def mart_schema_violations(spark, sf_dir):
    src = _src(spark, sf_dir)
    return quality.schema_violations(facts.load_orders(src, LOADED_AT), "sales_order").unionByName(
        quality.schema_violations(facts.load_order_lines(src, loaded_at=LOADED_AT), "sales_order_line"))


def order_key_violations(spark, sf_dir):
    return quality.order_key_violations(_src(spark, sf_dir).sales_order_header)


def line_key_violations(spark, sf_dir):
    src = _src(spark, sf_dir)
    return quality.line_key_violations(src.sales_order_detail, facts.load_order_lines(src, loaded_at=LOADED_AT))


def orphan_lines(spark, sf_dir):
    return quality.orphan_lines(_src(spark, sf_dir))


def orphan_order_customers(spark, sf_dir):
    return quality.orphan_order_customers(_src(spark, sf_dir))


def orphan_line_products(spark, sf_dir):
    return quality.orphan_line_products(_src(spark, sf_dir))


def source_extract_validation(spark, sf_dir):
    return quality.source_extract_validation(spark, sf_dir)


def reconcile_totals(spark, sf_dir):
    m = _built_mart(spark, sf_dir, "reconcile_totals")
    return M.reconcile_totals(m.table("sales_order"), m.table("sales_order_line"))


def mart_row_counts(spark, sf_dir):
    return M.mart_row_counts(_built_mart(spark, sf_dir, "mart_row_counts"))


def revalidate_rule(spark, sf_dir):
    return M.revalidate_rule(_built_mart(spark, sf_dir, "revalidate_rule"), "order_fk", "sales_order_line")


def constraint_status(spark, sf_dir):
    return M.constraint_status(_built_mart(spark, sf_dir, "constraint_status"))


def partitioned_line_write(spark, sf_dir):
    src = _src(spark, sf_dir)
    m = M.Mart(spark, run_folder(spark, "partitioned_line_write"))
    return M.partitioned_line_write(m, facts.load_order_lines(src, loaded_at=LOADED_AT), src.headers)


def merge_window_into_mart(spark, sf_dir):
    """Merge November 2024 into a mart order table loaded up to mid-November."""
    src = _src(spark, sf_dir)
    m = M.Mart(spark, run_folder(spark, "merge_window_into_mart"))
    existing = facts.load_orders(src, LOADED_AT).filter(F.col("order_date") < F.lit(MERGE_EXISTING_BEFORE)
                                                        .cast("timestamp_ntz"))
    W.write_version(existing, m.path("sales_order"))
    return M.merge_window_into_mart(m, src, *MERGE_WINDOW, loaded_at=MERGE_LOADED_AT)


def create_empty_mart(spark, sf_dir):
    """Build a mart, then replace it with an empty one."""
    return M.create_empty_mart(_built_mart(spark, sf_dir, "create_empty_mart"))


def incremental_mart_refresh(spark, sf_dir):
    """Build the mart from what was known before December 2025, then apply the rows modified since."""
    src = _src(spark, sf_dir)
    m = M.Mart(spark, run_folder(spark, "incremental_mart_refresh"))
    M.build_sales_mart(src.known_before(X.ts(REFRESH_SINCE), "sales_order_header", "sales_order_detail"), m.root, LOADED_AT)
    return refresh.refresh_mart(m, src, REFRESH_SINCE, REFRESH_LOADED_AT)


def lost_source_rows(spark, sf_dir):
    """Compare a mart built from all rows with its customer and product sources as of October 2025."""
    m = _built_mart(spark, sf_dir, "lost_source_rows")
    earlier = _src(spark, sf_dir).known_before(X.ts(SOURCES_SET_BACK_TO), "sales_customer", "product")
    return M.lost_source_rows(m, earlier.sales_customer, earlier.product)


def checked_append_orders(spark, sf_dir):
    """Offer December 2025 to a mart that ends before it: as it is, without the rows that break a rule, and again."""
    m = M.Mart(spark, run_folder(spark, "checked_append_orders"))
    src = _src(spark, sf_dir)
    for table, source in (("customer", src.sales_customer), ("product", src.product)):
        W.write_version(source, m.path(table))
    orders = spark.read.parquet(W.write_version(facts.load_orders(src, LOADED_AT), m.path("_offered")))
    W.write_version(orders.limit(0), m.path("sales_order"))
    broken = M.order_batch_violations(m, orders).select("sales_order_id").distinct()
    good = orders.join(broken, "sales_order_id", "left_anti")
    late = F.col("order_date") >= X.ts(REFRESH_SINCE)
    W.write_version(good.filter(~late), m.path("sales_order"))
    offers = (orders.filter(late), good.filter(late), good.filter(late))
    done = [M.checked_append_orders(m, batch, LOADED_AT).select(F.lit(i + 1).alias("offer"), "*") for i, batch in enumerate(offers)]
    return done[0].unionByName(done[1]).unionByName(done[2])


def mart_order_lookup(spark, sf_dir):
    """Look up the order with the greatest total in the month layout."""
    src = _src(spark, sf_dir)
    m = M.Mart(spark, run_folder(spark, "mart_order_lookup"))
    W.write_version(facts.load_orders(src, LOADED_AT), m.path("sales_order"), sort_within=["sales_order_id"])
    M.partitioned_line_write(m, facts.load_order_lines(src, loaded_at=LOADED_AT), src.headers)
    return M.order_lines(m, M.largest_order(m))


# ---------------------------------------------------------------- analyses

def month_close_restatement(spark, sf_dir):
    return analyses.month_close_restatement(_src(spark, sf_dir))


def customer_retention(spark, sf_dir):
    return analyses.customer_retention(_src(spark, sf_dir))


def sales_cube(spark, sf_dir):
    m = _built_mart(spark, sf_dir, "sales_cube")
    return analyses.sales_cube(m.table("sales_order"), m.table("sales_order_line"))


def bought_together(spark, sf_dir):
    return analyses.bought_together(_src(spark, sf_dir))


def product_profit(spark, sf_dir):
    m = _built_mart(spark, sf_dir, "product_profit")
    return analyses.product_profit(m.table("sales_order"), m.table("sales_order_line"), m.table("product"))


def offer_terms_audit(spark, sf_dir):
    return analyses.offer_terms_audit(_src(spark, sf_dir))


def flat_sales_table(spark, sf_dir):
    """Build the mart and publish it as one flat table."""
    return publish.publish_flat_sales(_built_mart(spark, sf_dir, "flat_sales_table"), _src(spark, sf_dir))


# ---------------------------------------------------------------- streaming

def streaming_line_ingest(spark, sf_dir):
    src = _src(spark, sf_dir)
    return ingest.streaming_line_ingest(spark, table_path(sf_dir, "sales_order_detail"), src.sales_order_header,
                                        src.product, run_folder(spark, "streaming_line_ingest"))


def streaming_header_upsert(spark, sf_dir):
    return ingest.streaming_header_upsert(spark, table_path(sf_dir, "sales_order_header"),
                                          run_folder(spark, "streaming_header_upsert"))


def streaming_order_completeness(spark, sf_dir):
    return ingest.streaming_order_completeness(
        spark, table_path(sf_dir, "sales_order_header"), table_path(sf_dir, "sales_order_detail"),
        run_folder(spark, "streaming_order_completeness"))


def streaming_daily_exception_trend(spark, sf_dir):
    src = _src(spark, sf_dir)
    return ingest.streaming_daily_exception_trend(
        spark, table_path(sf_dir, "sales_order_detail"), src.headers, src.product,
        run_folder(spark, "streaming_daily_exception_trend"))
