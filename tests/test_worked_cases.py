"""Small hand-built inputs with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.functions import surrogate_key
from barwise.operators import monthly as mo
from barwise.operators import volatility as vo
from barwise.operators import volume as vl
from barwise.operators.clean import clean_prices, clean_tickers
from barwise.operators.history import compact_history, purge_duplicates, tag_duplicates
from barwise.operators.quality import check_all_true, check_between
from barwise.sources.responses import flatten_bar_responses, response_rejects, skipped_bar_elements
from barwise.sources.tables import HISTORY_SCHEMA, RESPONSE_SCHEMA

D = dt.date


def history_rows(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def panel_from_closes(spark, ticker, days, closes, opens=None, volumes=None):
    rows = []
    for i, (d, c) in enumerate(zip(days, closes)):
        o = opens[i] if opens else c
        v = volumes[i] if volumes else 1000.0
        rows.append((ticker, d, o, c, v, max(o, c) if o else c, min(o, c) if o else c, 1, d))
    return clean_prices(history_rows(spark, rows))


def test_surrogate_key_matches_known_digest(spark):
    df = spark.createDataFrame([("AAA", D(2024, 1, 2))], "ticker string, date date")
    assert df.select(surrogate_key("ticker", "date")).first()[0] == "84962154ebec3646d9f3ca9c3cf68b32"


def test_flatten_defaults_and_skips(spark):
    # Vendor bodies below are made up for the test.
    body = '{"results":[{"t":1704171600000,"o":null,"c":10.5,"h":11,"l":10},{"t":0,"o":1},{"o":2},{"t":null}]}'
    rows = [
        (1, "AAA", D(2024, 1, 2), D(2024, 1, 2), dt.datetime(2024, 1, 2, 21), 200, body),
        (2, "AAA", D(2024, 1, 2), D(2024, 1, 2), dt.datetime(2024, 1, 2, 21), 200, "{}"),
        (3, "AAA", D(2024, 1, 2), D(2024, 1, 2), dt.datetime(2024, 1, 2, 21), 200, "{x"),
        (4, "AAA", D(2024, 1, 2), D(2024, 1, 2), dt.datetime(2024, 1, 2, 21), 429, '{"status":"ERROR"}'),
        (5, "AAA", D(2024, 1, 2), D(2024, 1, 2), dt.datetime(2024, 1, 2, 21), 504, None),
        (6, "AAA", D(2024, 1, 2), D(2024, 1, 2), dt.datetime(2024, 1, 2, 21), None, "{}"),
        (7, "AAA", D(2024, 1, 2), D(2024, 1, 2), dt.datetime(2024, 1, 2, 21), 200, None),
    ]
    responses = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    bars = flatten_bar_responses(responses).collect()
    assert len(bars) == 1
    bar = bars[0]
    assert bar.date == D(2024, 1, 2) and bar.open is None and bar.volume == 0.0 and bar.close == 10.5
    rejects = {r.response_id: r.reason for r in response_rejects(responses).collect()}
    assert rejects == {3: "unparseable", 4: "http_error", 5: "http_error", 6: "http_error", 7: "null_body"}
    skipped = {(r.position, r.reason) for r in skipped_bar_elements(responses).collect()}
    assert skipped == {(1, "t_zero"), (2, "t_absent"), (3, "t_null")}


def test_clean_prices_filters_and_nulls(spark):
    d = D(2024, 1, 2)
    rows = [
        ("AAA", d, 5.0, 0.0, 1.0, 6.0, 4.0, 1, d),
        ("AAA", d, 5.0, -1.0, 1.0, 6.0, 4.0, 1, d),
        ("AAA", d, 5.0, None, 1.0, 6.0, 4.0, 1, d),
        ("AAA", d, 5.0, float("nan"), 1.0, 6.0, 4.0, 1, d),
        ("AAA", d, 0.0, 10.0, 3e9, 11.0, 9.0, 1, d),
        (None, d, 1.0, 10.0, 3e9, 11.0, 9.0, 1, d),
    ]
    out = clean_prices(history_rows(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].open_price is None and out[0].trading_volume == 3_000_000_000


def test_volume_rounds_half_away_from_zero(spark):
    d = D(2024, 1, 2)
    rows = [("AAA", d, 1.0, 1.0, v, 1.0, 1.0, 1, d) for v in (2.5, 3.5, 0.4)]
    got = sorted(r.trading_volume for r in clean_prices(history_rows(spark, rows)).collect())
    assert got == [0, 3, 4]


def test_clean_tickers_fills_unknown(spark):
    df = spark.createDataFrame([("AAA", None, "Energy", None)], "ticker string, company_name string, sector string, industry string")
    row = clean_tickers(df).first()
    assert (row.company_name, row.sector, row.industry) == ("Unknown", "Energy", "Unknown")


def test_daily_returns_skip_invalid_close(spark):
    days = weekdays(D(2024, 1, 1), 4)
    rows = [("AAA", d, c, c, 100.0, c, c, 1, d) for d, c in zip(days, [100.0, 110.0, 0.0, 99.0])]
    returns = vo.daily_returns(clean_prices(history_rows(spark, rows))).orderBy("trading_date").collect()
    assert [round(r.daily_return, 12) for r in returns] == [0.1, -0.1]


def test_first_month_needs_sixteen_bars_for_volatility(spark):
    days = weekdays(D(2024, 1, 1), 15)
    panel = panel_from_closes(spark, "AAA", days, [100.0 + i for i in range(15)])
    assert mo.monthly_bars(panel).count() == 1
    assert vo.monthly_volatility(vo.daily_returns(panel)).count() == 0


def test_constant_close_gives_zero_sd_and_null_sharpe(spark):
    days = weekdays(D(2024, 1, 1), 17)
    panel = panel_from_closes(spark, "AAA", days, [50.0] * 17)
    row = vo.monthly_volatility(vo.daily_returns(panel)).first()
    assert row.daily_return_stddev == 0.0 and row.sharpe_ratio is None


def test_zero_first_open_gives_null_month_return(spark):
    days = weekdays(D(2024, 1, 1), 15)
    opens = [0.0] + [10.0] * 14
    row = mo.monthly_bars(panel_from_closes(spark, "AAA", days, [10.0] * 15, opens=opens)).first()
    assert row.month_open is None and row.monthly_return is None and row.monthly_price_range is None


def test_average_volume_differs_between_base_and_returns(spark):
    days = weekdays(D(2024, 1, 1), 16)
    panel = panel_from_closes(spark, "AAA", days, [10.0] * 16, volumes=[100.0] * 15 + [None])
    assert mo.monthly_base_metrics(panel).first().avg_daily_volume == 100.0
    assert mo.monthly_returns(panel).first().avg_daily_volume == 93.75


def _vol_rows(spark, values, month=D(2024, 1, 1)):
    rows = [(f"T{i:02d}", month, v) for i, v in enumerate(values)]
    vol = spark.createDataFrame(rows, "ticker string, month_date date, daily_return_stddev double").withColumns(
        {c: F.lit(None).cast("double") for c in ("avg_daily_return", "annualized_volatility", "sharpe_ratio", "max_daily_loss", "max_daily_gain", "daily_return_range")}
    ).withColumn("trading_days", F.lit(20).cast("bigint")).withColumn("volatility_id", surrogate_key("ticker", "month_date"))
    bars = spark.createDataFrame([(f"T{i:02d}", month) for i in range(len(values))], "ticker string, month_date date").withColumns(
        {c: F.lit(1.0) for c in ("month_open", "month_high", "month_low", "month_close", "monthly_return", "monthly_price_range")}
    ).withColumn("month_volume", F.lit(1).cast("bigint"))
    return vol, bars


def test_volatility_bands_for_eleven_tickers(spark):
    vol, bars = _vol_rows(spark, [0.01 * (i + 1) for i in range(11)])
    counts = {r[0]: r[1] for r in vo.volatility_ranks(vol, bars).groupBy("volatility_category").count().collect()}
    assert counts == {"Very Low": 1, "Low": 2, "Medium": 4, "High": 2, "Very High": 2}


def test_profile_needs_six_months(spark):
    rows = []
    for m in range(1, 7):
        rows.append(("AAA", D(2024, m, 1), 0.1, 1.0 if m <= 3 else 0.0))
    for m in range(1, 6):
        rows.append(("BBB", D(2024, m, 1), 0.1, 0.0))
    ranks = spark.createDataFrame(rows, "ticker string, month_date date, daily_return_stddev double, volatility_percentile double").withColumns(
        {c: F.lit(0.0) for c in ("monthly_return", "monthly_price_range", "sharpe_ratio")}
    ).withColumn("month_volume", F.lit(1).cast("bigint"))
    dim = spark.createDataFrame([("AAA", "S", "I")], "ticker string, sector string, industry string")
    out = vo.stock_volatility_profile(ranks, dim).collect()
    assert len(out) == 1 and out[0].ticker == "AAA"
    assert out[0].high_vol_frequency == 0.5 and out[0].volatility_consistency_category == "Frequently High"
    assert out[0].risk_adjusted_performance == "Poor"


def test_timeseries_changes_count_rows_not_months(spark):
    rows = [("AAA", D(2024, 1, 1), 0.25), ("AAA", D(2024, 3, 1), 0.5)]
    ranks = spark.createDataFrame(rows, "ticker string, month_date date, daily_return_stddev double").withColumns(
        {c: F.lit(0.0) for c in ("annualized_volatility", "sharpe_ratio", "monthly_return", "monthly_price_range", "volatility_percentile")}
    ).withColumns({"month_volume": F.lit(1).cast("bigint"), "volatility_rank": F.lit(1), "volatility_category": F.lit("Low")})
    dim = spark.createDataFrame([], "ticker string, company_name string, sector string, industry string")
    out = {r.month_date: r for r in vo.volatility_timeseries(ranks, dim).collect()}
    assert out[D(2024, 3, 1)].volatility_mom_change == 1.0 and out[D(2024, 3, 1)].volatility_trend == "Rising"
    assert out[D(2024, 1, 1)].volatility_trend == "Stable"
    assert out[D(2024, 3, 1)].relative_sector_volatility == 1.0


def _base(spark, values):
    rows = [("AAA", D(2024, m, 1), vol, ret) for m, (vol, ret) in enumerate(values, start=1)]
    return spark.createDataFrame(rows, "ticker string, month_date date, monthly_volume bigint, monthly_return double").withColumns(
        {"monthly_metric_id": surrogate_key("ticker", "month_date"), "avg_daily_volume": F.lit(1.0)}
    )


def test_volume_spike_ratios(spark):
    out = vl.volume_spikes(_base(spark, [(100, 0.0), (300, 0.1), (100, 0.0)])).orderBy("month_date").collect()
    assert [r.volume_ratio_to_6m_avg for r in out] == [None, 3.0, 0.5]
    assert [r.volume_spike_category for r in out] == ["Insufficient History", "Extreme Spike (3x+)", "Volume Decline (<0.8x)"]
    assert out[1].volume_price_pattern == "Strong Rally on High Volume"
    assert out[2].volume_price_pattern == "Low Volume Trading"


@pytest.mark.parametrize(
    "alignment,expected,cumulative",
    [("shifted", (0.04, 0.05, 0.06), 0.15752), ("calendar", (0.03, 0.04, 0.05), 0.12476)],
)
def test_forward_return_alignments(spark, alignment, expected, cumulative):
    spikes = vl.volume_spikes(_base(spark, [(100, 0.01 * m) for m in range(1, 7)]))
    out = {r.month_date: r for r in vl.forward_returns(spikes, alignment).collect()}
    feb = out[D(2024, 2, 1)]
    assert (feb.next_1m_return, feb.next_2m_return, feb.next_3m_return) == pytest.approx(expected)
    assert feb.next_3m_cumulative_return == pytest.approx(cumulative)
    assert D(2024, 1, 1) not in out


def test_forward_returns_past_the_end(spark):
    spikes = vl.volume_spikes(_base(spark, [(100, 0.01 * m) for m in range(1, 7)]))
    may = {r.month_date: r for r in vl.forward_returns(spikes).collect()}[D(2024, 5, 1)]
    assert (may.next_1m_return, may.next_2m_return, may.next_3m_return) == (None, None, None)
    assert may.next_3m_cumulative_return == 0.0 and may.next_1m_positive == 0 and may.next_3m_positive == 0


def test_outcome_percentiles_and_success_rate(spark):
    rows = [("AAA", D(2024, m, 1), r) for m, r in enumerate([1.0, 2.0, 4.0, None], start=1)]
    fwd = spark.createDataFrame(rows, "ticker string, month_date date, next_1m_return double").withColumns(
        {
            "volume_spike_category": F.lit("Normal Volume (0.8x-1.5x)"),
            "volume_price_pattern": F.lit("Normal Trading Pattern"),
            "volume_ratio_to_6m_avg": F.lit(1.0),
            "next_3m_cumulative_return": F.lit(0.0),
            "next_1m_positive": F.when(F.col("next_1m_return") > 0, 1).otherwise(0),
            "next_3m_positive": F.lit(0),
        }
    )
    dim = spark.createDataFrame([("AAA", "S", "I")], "ticker string, sector string, industry string")
    row = vl.volume_price_outcomes(fwd, dim).first()
    got = (row.next_1m_return_5th_percentile, row.next_1m_return_25th_percentile,
           row.next_1m_return_75th_percentile, row.next_1m_return_95th_percentile)
    assert got == pytest.approx((1.1, 1.5, 3.0, 3.8))
    assert row.next_1m_success_rate == 0.75 and row.high_volume_spike_frequency == 0.0


def _monthly_returns(spark, ticker, months, ret=0.01):
    rows = []
    for i in range(months):
        y, m = 2020 + i // 12, i % 12 + 1
        rows.append((ticker, D(y, m, 1), y, m, ret, 100))
    return spark.createDataFrame(rows, "ticker string, month_date date, year int, month_number int, monthly_return double, monthly_volume bigint")


def _patterns(spark, rows):
    return spark.createDataFrame(rows, "ticker string, year int, month_number int, monthly_return double").withColumns(
        {"sector": F.lit("S"), "industry": F.lit("I"), "volume_vs_12m_avg": F.lit(None).cast("double")}
    )


def test_between_check_bounds(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.01,), (None,)], "x double")
    assert [r.x for r in check_between(df, "x", 0.0, 1.0).collect()] == [1.01]


@pytest.mark.parametrize(
    "rows,passed",
    [([], False), ([(True, None)], True), ([(True, False)], False)],
)
def test_all_true_assertion(spark, rows, passed):
    df = spark.createDataFrame(rows, "a boolean, b boolean")
    assert check_all_true(df).first().passed is passed


def test_tag_purge_and_compact(spark):
    d = D(2024, 1, 2)
    batch1 = spark.createDataFrame([("AAA", d, 1.0, 1.0, 10.0, 1.0, 1.0), ("AAA", d, 1.0, 1.0, 5.0, 1.0, 1.0)], "ticker string, date date, open double, close double, volume double, high double, low double")
    batch2 = spark.createDataFrame([("AAA", d, 2.0, 2.0, 7.0, 2.0, 2.0)], batch1.schema)
    history = tag_duplicates(batch1, D(2024, 1, 2)).unionByName(tag_duplicates(batch2, D(2024, 1, 3)))
    assert sorted(r.rn for r in history.collect()) == [1, 1, 2]
    assert purge_duplicates(history).count() == 2
    compacted = compact_history(history).collect()
    assert len(compacted) == 1 and compacted[0].upload_d == D(2024, 1, 3)


def test_run_bounds_accept_day_first_dates():
    from barwise.sources.responses import parse_day

    assert parse_day("18-02-2025") == D(2025, 2, 18) == parse_day("2025-02-18")


def test_every_rule_kind_can_fail(spark):
    from barwise.operators.quality import Rule, run_rules

    # Deliberately broken rows, made up for the test.
    df = spark.createDataFrame(
        [("a", 1, 0.5, "x"), ("a", None, 1.5, "y"), ("b", 13, float("nan"), "Strong")],
        "key string, month_number int, ratio double, label string",
    )
    rules = [
        Rule("unique", "key"),
        Rule("not_null", "month_number"),
        Rule("accepted_values", "month_number", values=tuple(range(1, 13))),
        Rule("between", "ratio", lo=0.0, hi=1.0),
        Rule("accepted_values", "label", values=("Strong", "Moderate", "Weak")),
        Rule("column_type", "month_number", type_="BIGINT"),
    ]
    out = {(r.rule, r.column_name): r.failures for r in run_rules(spark, "dirty", df, rules).collect()}
    assert out == {
        ("unique", "key"): 2,
        ("not_null", "month_number"): 1,
        ("accepted_values", "month_number"): 1,
        ("between", "ratio"): 2,
        ("accepted_values", "label"): 2,
        ("column_type", "month_number"): 1,
    }


def test_snapshot_violations_on_a_broken_row(spark):
    from barwise.operators.snapshot import snapshot_violations
    from barwise.sources.tables import SNAPSHOT_SCHEMA

    # A made-up broken snapshot row: out of order, after c_date, before start, bad open, NULL volume.
    price = [(D(2025, 1, 31), 0.0, 1.0, None), (D(2025, 2, 1), 1.0, 1.0, 3), (D(2025, 1, 10), 1.0, 1.0, 3)]
    snap = spark.createDataFrame([("X", D(2025, 1, 30), D(2025, 1, 20), price)], SNAPSHOT_SCHEMA)
    got = sorted(tuple(r) for r in snapshot_violations(snap).collect())
    assert got == [("X", "after_c_date", 2), ("X", "bad_open", 1), ("X", "before_start", 1),
                   ("X", "not_newest_first", 1), ("X", "null_volume", 1)]
    empty = spark.createDataFrame([("Y", D(2025, 1, 30), D(2025, 1, 20), [])], SNAPSHOT_SCHEMA)
    assert [tuple(r) for r in snapshot_violations(empty).collect()] == [("Y", "empty", 1)]
