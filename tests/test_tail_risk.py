"""Rolling tail risk from stored monthly summaries."""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from barwise.operators.history import clean_daily_panel
from barwise.operators.tail_risk import TAILS, rolling_tail_risk
from barwise.operators.volatility import daily_returns
from barwise.plans.common import Tables
from barwise.plans.tail_risk import renew_summaries
from barwise.sources.tables import HISTORY_COLUMNS


def _months_back(month: dt.date, n: int) -> dt.date:
    i = month.year * 12 + month.month - 1 - n
    return dt.date(i // 12, i % 12 + 1, 1)


def _assert_right(history, dim, summaries):
    values = defaultdict(list)
    rows = daily_returns(clean_daily_panel(history)).join(dim, "ticker", "left").select("sector", "month_date", "daily_return")
    for sector, month, value in rows.collect():
        values[sector, month].append(value)
    got = {(r["sector"], r["month_date"]): r for r in rolling_tail_risk(summaries).collect()}
    assert got.keys() == values.keys()
    for (sector, month), row in got.items():
        window = sorted(v for n in range(12) for v in values.get((sector, _months_back(month, n)), []))
        assert row["n_returns"] == len(window)
        for name, q in TAILS.items():
            assert bisect_left(window, row[name]) / len(window) <= q + 0.01
            assert bisect_right(window, row[name]) / len(window) >= q - 0.01


def test_percentiles_hold_over_all_windows(spark, sf001, tmp_path):
    tb = Tables(spark, sf001)
    summaries, _ = renew_summaries(spark, tb.history, tb.dimension(), str(tmp_path))
    _assert_right(tb.history, tb.dimension(), summaries)
    assert renew_summaries(spark, tb.history, tb.dimension(), str(tmp_path))[1] == []


def test_a_load_renews_only_the_months_it_changed(spark, tmp_path):
    # Made-up bars: A trades in January, February and June, B in every month.
    def bars(ticker, months, price=10.0):
        return [(ticker, dt.date(2024, m, d), price + m + d / 7, dt.date(2024, 7, 1)) for m in months for d in range(1, 6)]

    def history(rows):
        df = spark.createDataFrame(rows, "ticker string, date date, close double, upload_d date")
        prices = {c: F.col("close") for c in ("open", "high", "low")}
        return df.withColumns(prices | {"volume": F.lit(5.0), "rn": F.lit(1).cast("bigint")}).select(*HISTORY_COLUMNS)

    dim = spark.createDataFrame([("A", "Energy"), ("B", "Energy")], "ticker string, sector string")
    first = bars("A", (1, 2, 6)) + bars("B", range(1, 7))
    _, months = renew_summaries(spark, history(first), dim, str(tmp_path))
    assert months == [dt.date(2024, m, 1) for m in range(1, 7)]
    april = os.path.join(tmp_path, "return_summaries", "month=2024-04")
    files = sorted(os.listdir(april))

    corrected = [*first, ("A", dt.date(2024, 2, 5), 99.0, dt.date(2024, 7, 2))]
    summaries, months = renew_summaries(spark, history(corrected), dim, str(tmp_path))
    assert months == [dt.date(2024, 2, 1), dt.date(2024, 6, 1)]  # June starts from February's last close
    assert sorted(os.listdir(april)) == files
    _assert_right(history(corrected), dim, summaries)

    removed = [r for r in corrected if r[1].month != 3]
    summaries, months = renew_summaries(spark, history(removed), dim, str(tmp_path))
    assert months == [dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    _assert_right(history(removed), dim, summaries)

    moved = spark.createDataFrame([("A", "Utilities")], "ticker string, sector string")  # B becomes unknown
    summaries, months = renew_summaries(spark, history(removed), moved, str(tmp_path))
    assert len(months) == 5
    _assert_right(history(removed), moved, summaries)


def test_no_history(spark, sf0001, tmp_path):
    tb = Tables(spark, sf0001)
    summaries, months = renew_summaries(spark, tb.history.limit(0), tb.dimension(), str(tmp_path))
    assert (months, rolling_tail_risk(summaries).collect()) == ([], [])
