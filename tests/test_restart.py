"""The day-by-day staging load ends as one uninterrupted run would, wherever it stops."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from martlet.operators import facts
from martlet.plans import jobs, staging
from martlet.sources.tables import read_sources

FIRST, LAST = jobs.LOAD_WINDOW


def _rows(df):
    return sorted(rows_of(df), key=lambda r: r[0])


def test_stopped_runs_resume_to_the_uninterrupted_result(spark, sf01):
    src = read_sources(spark, sf01)
    whole = _rows(staging.restartable_daily_load(src, tempfile.mkdtemp(prefix="daily-"), FIRST, LAST, True))
    assert whole
    for per_pass, stop in ((1, 3), (4, 6)):
        target = tempfile.mkdtemp(prefix="daily-")
        partial = staging.restartable_daily_load(src, target, FIRST, LAST, True, stop_after=stop, days_per_pass=per_pass)
        assert len(_rows(partial)) < len(whole)
        resumed = staging.restartable_daily_load(src, target, FIRST, LAST, True, days_per_pass=per_pass)
        assert _rows(resumed) == whole
        again = staging.restartable_daily_load(src, target, FIRST, LAST, True, days_per_pass=per_pass)
        assert _rows(again) == whole


def test_an_unrecorded_attempt_is_never_read(spark, sf01):
    src = read_sources(spark, sf01)
    target = tempfile.mkdtemp(prefix="daily-")
    # A crashed attempt: rows written for the first day, but no progress record.
    day = facts.stage_orders(src, FIRST, "2025-02-12", True, end_inclusive=False).withColumn("day", F.lit(FIRST))
    day.unionByName(day).write.partitionBy("day").parquet(f"{target}/attempts/attempt=crashed")
    out = _rows(staging.restartable_daily_load(src, target, FIRST, LAST, True))
    fresh = _rows(staging.restartable_daily_load(src, tempfile.mkdtemp(prefix="daily-"), FIRST, LAST, True))
    assert out == fresh
    assert len({r[0] for r in out}) == len(out)
