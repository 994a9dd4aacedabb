"""Plan checks: the reports and loads run as built-in Spark operators only.

No Python evaluation, no cartesian product or nested-loop join, no window or
exchange that gathers a whole growing table into one partition.
"""

from __future__ import annotations

import re

import pytest

from martlet.plans import jobs

PURE_JOBS = (
    "order_exceptions_filtered", "missing_customer_orders", "flagged_lines", "daily_exception_trend",
    "daily_exception_trend_by_region", "approx_daily_exception_orders", "ready_to_ship_today",
    "ready_to_ship_last_24h", "ready_to_ship_filtered", "valid_line_totals", "order_promo_codes", "customer_profile",
    "top_orders", "conversion_gap", "customer_last_seen", "online_order_counts", "never_sold_skus_week",
    "never_sold_skus_rolling", "sellable_products", "products_sold_online", "current_order_headers", "line_facts",
    "order_rollup", "dominant_promo", "dominant_product", "tax_region", "load_orders", "load_order_lines",
    "stage_customers", "stage_products", "stage_lines", "stage_orders", "quarantined_orders", "order_key_violations",
    "line_key_violations", "orphan_lines", "orphan_order_customers", "orphan_line_products",
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_uses_built_in_operators(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"
    # A window must be partitioned: its spec starts with a partition column, not a sort order or the frame.
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            first = line.split("windowspecdefinition(", 1)[1].split(",", 1)[0]
            assert not (" ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe")), line
    # Only a top-k may gather rows into one partition.
    assert "Exchange SinglePartition" not in plan or name == "top_orders", name
