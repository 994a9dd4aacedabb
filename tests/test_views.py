"""The reports read through SQL views equal the DataFrame calls."""

from __future__ import annotations

import tempfile

from conftest import assert_same_rows, rows_of
from martlet.plans import jobs, views
from martlet.sources.tables import read_sources


def test_fixed_views_equal_the_reports(spark, sf01):
    src = read_sources(spark, sf01)
    names = views.register_report_views(src, jobs.AS_OF, prefix="fixed_")
    frames = views.report_frames(src, jobs.AS_OF)
    for name in views.REPORT_VIEWS:
        assert_same_rows(rows_of(spark.sql(f"SELECT * FROM fixed_{name}")), rows_of(frames[name]))
    counts = {r.view_name: r.view_rows for r in views.view_row_counts(src, names).collect()}
    assert counts["fixed_order_exceptions"] > 0


def test_live_views_run_as_of_now(spark, sf01):
    src = read_sources(spark, sf01)
    views.register_report_views(src, None, prefix="live_")
    # The tables end in 2025, so nothing falls in the 48 hours before today.
    assert spark.sql("SELECT * FROM live_order_exceptions").count() == 0
    assert spark.sql("SELECT * FROM live_conversion_gap").count() > 0


def test_table_functions_filter_as_the_dataframe_calls(spark, sf01):
    from martlet.operators import reports

    src = read_sources(spark, sf01)
    views.register_report_functions(src, jobs.SHIP_AS_OF, prefix="ship_")
    cases = [
        ("SELECT * FROM ship_ready_to_ship(promo => 'BLACK', priority_threshold => 12)",
         reports.ready_to_ship(src, last_24h=False, as_of=jobs.SHIP_AS_OF, promo="BLACK", priority_threshold=12)),
        ("SELECT * FROM ship_ready_to_ship(last_24h => true, region => 'north coast ')",
         reports.ready_to_ship(src, last_24h=True, as_of=jobs.SHIP_AS_OF, region="north coast ")),
        ("SELECT * FROM ship_ready_to_ship()", reports.ready_to_ship(src, last_24h=False, as_of=jobs.SHIP_AS_OF)),
    ]
    views.register_report_functions(src, jobs.AS_OF, prefix="now_")
    cases += [
        ("SELECT * FROM now_never_sold_skus(rolling_7 => true, category => 'bicycles')",
         reports.never_sold_skus(src, rolling_7=True, as_of=jobs.AS_OF, category="bicycles")),
        ("SELECT * FROM now_never_sold_skus()", reports.never_sold_skus(src, rolling_7=False, as_of=jobs.AS_OF)),
    ]
    for sql, frame in cases:
        want = rows_of(frame)
        assert want, sql
        assert_same_rows(rows_of(spark.sql(sql)), want)
