"""Tickers shared by the top volatility groups of two months."""

from __future__ import annotations

from barwise.operators.volatility import volatile_group_overlap


def test_every_pair_of_months_is_counted(spark):
    groups = {"2024-01-01": "ABCD", "2024-02-01": "BDE", "2024-03-01": ""}
    rows = [(t, m, 0.9 if t in high else 0.89) for m, high in groups.items() for t in "ABCDEF"]
    ranks = spark.createDataFrame(rows, "ticker string, month_date string, volatility_percentile double")
    got = {(str(r[0]), str(r[1])): tuple(r)[2:] for r in volatile_group_overlap(ranks.withColumn("month_date", ranks.month_date.cast("date"))).collect()}
    assert got == {
        ("2024-01-01", "2024-02-01"): (4, 3, 2, 0.5),
        ("2024-01-01", "2024-03-01"): (4, 0, 0, 0.0),
        ("2024-02-01", "2024-03-01"): (3, 0, 0, 0.0),
    }


def test_no_months(spark):
    ranks = spark.createDataFrame([], "ticker string, month_date date, volatility_percentile double")
    assert volatile_group_overlap(ranks).collect() == []
