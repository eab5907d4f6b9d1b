"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from barwise.operators import volatility as vo
from barwise.plans import analytics, checks
from barwise.plans.common import Tables


def _rank_ok(values, v, q, tol=0.01):
    below = sum(1 for x in values if x <= v) / len(values)
    return abs(below - q) <= tol + 1e-12


def _interpolated(ordered):
    def at(q):
        pos = q * (len(ordered) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(ordered) - 1)
        return ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])

    return at


def test_active_tickers_within_five_percent(spark, sf001):
    approx = {r.month_date: r for r in checks.approx_active_tickers(spark, sf001).collect()}
    exact = {
        r.month_date: r
        for r in Tables(spark, sf001).panel()
        .groupBy(F.trunc("trading_date", "month").alias("month_date"))
        .agg(F.count("*").alias("rows_in_month"), F.count_distinct("ticker").alias("active_tickers"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for month, row in exact.items():
        assert approx[month].rows_in_month == row.rows_in_month
        assert abs(approx[month].active_tickers - row.active_tickers) <= 0.05 * row.active_tickers


def test_daily_return_quantiles_hit_their_ranks(spark, sf001):
    tb = Tables(spark, sf001)
    returns = vo.daily_returns(tb.panel()).join(tb.dimension().select("ticker", "sector"), "ticker", "left")
    groups = defaultdict(list)
    for r in returns.select("sector", "month_date", "daily_return").collect():
        groups[(r.sector, r.month_date)].append(r.daily_return)
    approx = analytics.approx_daily_return_quantiles(spark, sf001).collect()
    assert len(approx) == len(groups)
    for row in approx:
        values = groups[(row.sector, row.month_date)]
        assert row.n_returns == len(values)
        exact = _interpolated(sorted(values))
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (v in values and _rank_ok(values, v, q)) or abs(v - exact(q)) < 1e-12


def test_approximate_outcomes_agree_with_the_exact_mart(spark, sf001):
    keys = ["volume_spike_category", "volume_price_pattern", "sector", "industry"]
    exact = {tuple(r[k] for k in keys): r for r in analytics.volume_price_outcomes(spark, sf001).collect()}
    approx = {tuple(r[k] for k in keys): r for r in analytics.approx_volume_price_outcomes(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.unique_tickers - e.unique_tickers) <= 0.05 * e.unique_tickers
        for column in ("pattern_occurrences", "next_1m_success_rate", "next_3m_success_rate", "high_volume_spike_frequency"):
            assert a[column] == e[column]
        for column in ("next_1m_return_5th_percentile", "next_1m_return_25th_percentile",
                       "next_1m_return_75th_percentile", "next_1m_return_95th_percentile"):
            assert (a[column] is None) == (e[column] is None)
            if e.pattern_occurrences <= 10_000 and e[column] is not None:
                assert abs(a[column] - e[column]) < 1e-9
