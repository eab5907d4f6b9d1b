"""Learned views and split detection: held-out behaviour and planted cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators.clean import clean_prices
from barwise.operators.learning import PROFILE_FEATURES, volatility_profile_clusters
from barwise.plans import analytics
from barwise.sources.tables import HISTORY_SCHEMA


def _auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_direction_model_is_out_of_time_and_repeatable(spark, sf001):
    scored = analytics.next_month_direction_model(spark, sf001)
    rows = scored.collect()
    assert rows and all(r.month_date >= dt.date(2024, 1, 1) for r in rows)
    assert all(0.0 <= r.p_positive <= 1.0 for r in rows)
    assert _auc([(r.label, r.p_positive) for r in rows]) >= 0.45
    again = {(r.ticker, r.month_date): r.p_positive for r in analytics.next_month_direction_model(spark, sf001).collect()}
    assert all(abs(again[(r.ticker, r.month_date)] - r.p_positive) < 1e-12 for r in rows)


def test_clusters_cover_every_profiled_ticker(spark, sf001):
    clusters = analytics.volatility_profile_clusters(spark, sf001)
    profile = analytics.build_stock_volatility_profile(spark, sf001)
    assert clusters.count() == profile.count()
    assert clusters.select("ticker").distinct().count() == clusters.count()
    top = clusters.where(F.col("cluster") == 0).agg(F.avg("high_vol_frequency")).first()[0]
    overall = clusters.agg(F.avg("high_vol_frequency")).first()[0]
    assert top >= overall


@pytest.mark.parametrize("tickers", [0, 1, 2])
def test_fewer_profiles_than_clusters(spark, tickers):
    rows = [(f"T{i}", "Energy", "Oil", *[i + 0.5] * len(PROFILE_FEATURES)) for i in range(tickers)]
    columns = ", ".join(f"{c} double" for c in PROFILE_FEATURES)
    profile = spark.createDataFrame(rows, f"ticker string, sector string, industry string, {columns}")
    clusters = volatility_profile_clusters(profile)
    assert clusters.schema["cluster"].dataType.simpleString() == "int"
    assert sorted(r["cluster"] for r in clusters.collect()) == list(range(tickers))


def _panel(spark, closes, start=dt.date(2024, 3, 1)):
    rows, d = [], start
    for c in closes:
        while d.weekday() >= 5:
            d += dt.timedelta(days=1)
        rows.append(("SPL", d, c, c, 1000.0, c, c, 1, d))
        d += dt.timedelta(days=1)
    return clean_prices(spark.createDataFrame(rows, HISTORY_SCHEMA))
