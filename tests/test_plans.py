"""Plan properties: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from barwise.operators.volatility import months_from_panel
from barwise.plans import analytics, checks, loading
from barwise.sources.responses import read_bars
from barwise.plans.common import Tables

LAZY_JOBS = [
    analytics.clean_daily_panel, analytics.daily_returns, analytics.volatility_ranks,
    analytics.build_stock_volatility_profile, analytics.forward_returns, analytics.forward_returns_calendar,
    analytics.seasonal_patterns, analytics.january_effect, analytics.build_sector_seasonality,
    loading.flatten_bar_responses, loading.reconcile_responses_with_history, loading.duplicate_conflicts,
    checks.trading_gaps, checks.universe_coverage, checks.response_fetch_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(loading.catch_up_fetch_plan(spark, sf001))
    assert "ReadSchema: struct<ticker:string,date:date>" in plan


def test_fetch_window_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    tb = Tables(spark, sf001)
    day = tb.responses.where((F.col("fetched_at") >= F.lit("2025-02-18").cast("timestamp")))
    plan = _plan(read_bars(day, tb.universe, "2025-02-18", "2025-02-19"))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line and "fetched_at" in line)
    assert "IsNotNull(fetched_at)" in pushed and "GreaterThanOrEqual(fetched_at" in pushed


def test_fetch_days_do_not_depend_on_the_session_time_zone(spark, sf001):
    results = []
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(tuple(r) for r in checks.response_fetch_summary(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]


def test_compaction_collapses_copies_before_the_shuffle(spark, sf001):
    from barwise.operators.history import compact_history

    plan = _plan(compact_history(Tables(spark, sf001).history))
    shuffle = plan.index("Exchange hashpartitioning")
    assert "partial_max_by" in plan[shuffle:], "no map-side aggregate below the shuffle"


def test_months_to_rank_scan_history_once(spark, sf001):
    df = months_from_panel(Tables(spark, sf001).panel())
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("Scan parquet") == 1
    assert plan.count("Exchange hashpartitioning") <= 3


def test_no_window_holds_a_month_or_a_peer_group(spark, sf001):
    for job in (analytics.volatility_ranks, analytics.volatility_timeseries):
        windows = [line for line in _plan(job(spark, sf001)).splitlines() if "Window [" in line or "Window(" in line]
        assert not [w for w in windows if "[ticker" not in w]


def test_each_response_body_is_parsed_once(spark, sf001):
    plan = loading.flatten_bar_responses(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1
