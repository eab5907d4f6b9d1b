"""Do monthly volume spikes precede price moves?

Each month's volume is compared with the mean of up to six earlier months,
labelled, and followed by later monthly returns, which are then summarised
per spike category, price pattern, sector and industry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.functions import band, flag, pattern_key, safe_div
from barwise.operators.quantiles import exact_percentiles
from barwise.sources.store import fresh_dir

# Spike label by the ratio of volume to its trailing mean, tried from the top.
SPIKE_BANDS = (
    (3.0, "Extreme Spike (3x+)"),
    (2.0, "Major Spike (2x-3x)"),
    (1.5, "Moderate Spike (1.5x-2x)"),
    (0.8, "Normal Volume (0.8x-1.5x)"),
)
VOLUME_DECLINE = "Volume Decline (<0.8x)"
INSUFFICIENT_HISTORY = "Insufficient History"
HIGH_SPIKES = ("Extreme Spike (3x+)", "Major Spike (2x-3x)")


def volume_spikes(base: DataFrame, lookback: int = 6) -> DataFrame:
    """Volume against the mean of up to `lookback` earlier rows, with labels.

    Rows, not calendar months, are counted, so the baseline reaches across
    dropped months; one earlier row is enough.
    """
    w = Window.partitionBy("ticker").orderBy("month_date")
    prev = F.avg("monthly_volume").over(w.rowsBetween(-lookback, -1))
    with_ratio = base.select(
        "monthly_metric_id", "ticker", "month_date", "monthly_volume", "avg_daily_volume", "monthly_return",
        prev.alias("prev_6m_avg_volume"),
    ).withColumn(
        "volume_ratio_to_6m_avg",
        F.when(F.col("prev_6m_avg_volume") > 0, safe_div(F.col("monthly_volume"), F.col("prev_6m_avg_volume"))),
    )
    r, m = F.col("volume_ratio_to_6m_avg"), F.col("monthly_return")
    category = F.when(r.isNull(), F.lit(INSUFFICIENT_HISTORY)).otherwise(band(r, SPIKE_BANDS, VOLUME_DECLINE))
    pattern = (
        F.when((r >= 2) & (m > 0.05), "Strong Rally on High Volume")
        .when((r >= 2) & (m < -0.05), "Strong Decline on High Volume")
        .when((r >= 1.5) & (m > 0), "Rally on Moderate Volume")
        .when((r >= 1.5) & (m < 0), "Decline on Moderate Volume")
        .when(r < 0.8, "Low Volume Trading")
        .otherwise("Normal Trading Pattern")
    )
    return with_ratio.withColumns({"volume_spike_category": category, "volume_price_pattern": pattern})


FORWARD_COLUMNS = [
    "monthly_metric_id", "ticker", "month_date", "volume_spike_category", "volume_price_pattern",
    "volume_ratio_to_6m_avg", "current_month_return", "next_1m_return", "next_2m_return", "next_3m_return",
    "next_3m_cumulative_return", "next_1m_positive", "next_3m_positive",
]


def _calendar_ahead(w: Window, months: int) -> Column:
    """Return of the same ticker's row for the calendar month `months` ahead.

    Rows are unique and increasing per ticker, so that month, when present,
    is at most `months` rows ahead: no join is needed.
    """
    target = F.add_months(F.col("month_date"), months)
    options = [
        F.when(F.lead("month_date", j).over(w) == target, F.lead("monthly_return", j).over(w))
        for j in range(1, months + 1)
    ]
    return F.coalesce(*options)


def forward_returns(spikes: DataFrame, alignment: str = "shifted") -> DataFrame:
    """Attach later monthly returns to each labelled month and compound them.

    `spikes` holds one row per monthly base row (as `volume_spikes` gives),
    so later months are read from the same ticker's rows.

    alignment="shifted": next_k is the return of the calendar month after
    the row k positions later (months t+2 to t+4 on gap-free data), the
    established definition of this mart.  alignment="calendar": next_k is
    the return of calendar month t+k, NULL where that month is absent.

    Rows labelled 'Insufficient History' are dropped after the look-ahead;
    a missing later return compounds as 0.
    """
    w = Window.partitionBy("ticker").orderBy("month_date")
    if alignment == "shifted":
        after = spikes.withColumn("after_return", _calendar_ahead(w, 1))
        nexts = {f"next_{k}m_return": F.lead("after_return", k).over(w) for k in (1, 2, 3)}
        ahead = after.withColumns(nexts)
    elif alignment == "calendar":
        ahead = spikes.withColumns({f"next_{k}m_return": _calendar_ahead(w, k) for k in (1, 2, 3)})
    else:
        raise ValueError(f"unknown alignment {alignment!r}; use 'shifted' or 'calendar'")
    n1, n2, n3 = (F.coalesce(F.col(f"next_{k}m_return"), F.lit(0.0)) for k in (1, 2, 3))
    out = (
        ahead.where(F.col("volume_spike_category") != INSUFFICIENT_HISTORY)
        .withColumn("current_month_return", F.col("monthly_return"))
        .withColumn("next_3m_cumulative_return", (1 + n1) * (1 + n2) * (1 + n3) - 1)
    )
    return out.withColumns(
        {
            "next_1m_positive": flag(F.col("next_1m_return") > 0),
            "next_3m_positive": flag(F.col("next_3m_cumulative_return") > 0),
        }
    ).select(*FORWARD_COLUMNS)


OUTCOME_KEYS = ["volume_spike_category", "volume_price_pattern", "sector", "industry"]
PERCENTILES = (0.05, 0.25, 0.75, 0.95)
PERCENTILE_COLUMNS = [
    "next_1m_return_5th_percentile", "next_1m_return_25th_percentile",
    "next_1m_return_75th_percentile", "next_1m_return_95th_percentile",
]


def _outcome_groups(forward: DataFrame, dim: DataFrame) -> DataFrame:
    unknown = F.lit("Unknown")
    joined = forward.join(dim.select("ticker", "sector", "industry"), "ticker")
    return joined.where(F.col("volume_spike_category").isNotNull()).withColumns(
        {k: F.coalesce(F.col(k), unknown) for k in OUTCOME_KEYS}
    )


def _outcome_aggregates(distinct_tickers: Column) -> list[Column]:
    n = F.count("*")
    return [
        n.alias("pattern_occurrences"),
        distinct_tickers.alias("unique_tickers"),
        F.avg("next_1m_return").alias("avg_next_1m_return"),
        F.stddev_samp("next_1m_return").alias("std_next_1m_return"),
        F.avg("next_3m_cumulative_return").alias("avg_next_3m_return"),
        F.stddev_samp("next_3m_cumulative_return").alias("std_next_3m_return"),
        F.least(F.count_if(F.col("next_1m_positive") == 1) / n, F.lit(1.0)).alias("next_1m_success_rate"),
        F.least(F.count_if(F.col("next_3m_positive") == 1) / n, F.lit(1.0)).alias("next_3m_success_rate"),
        F.avg("volume_ratio_to_6m_avg").alias("avg_volume_ratio"),
        F.max("volume_ratio_to_6m_avg").alias("max_volume_ratio"),
        F.least(F.count_if(F.col("volume_spike_category").isin(*HIGH_SPIKES)) / n, F.lit(1.0)).alias(
            "high_volume_spike_frequency"
        ),
    ]


def _outcome_select(agg: DataFrame) -> DataFrame:
    return agg.select(
        pattern_key(*OUTCOME_KEYS).alias("pattern_analysis_id"),
        *OUTCOME_KEYS,
        "pattern_occurrences", "unique_tickers", "avg_next_1m_return", "std_next_1m_return",
        "avg_next_3m_return", "std_next_3m_return", "next_1m_success_rate", "next_3m_success_rate",
        *PERCENTILE_COLUMNS,
        "avg_volume_ratio", "max_volume_ratio", "high_volume_spike_frequency",
    )


def volume_price_outcomes(forward: DataFrame, dim: DataFrame) -> DataFrame:
    """Distribution of later returns per spike category, pattern, sector and industry.

    Tickers missing from the dimension drop out (inner join).  Success rates
    divide by all rows, so a missing later return counts as a failure.
    Percentiles are exact and linearly interpolated, computed by
    `exact_percentiles`, which never gathers a whole group in one task.
    """
    return _outcomes(forward, dim, F.count_distinct("ticker"))


def _outcomes(forward: DataFrame, dim: DataFrame, distinct_tickers: Column) -> DataFrame:
    measures = [
        "next_1m_return", "next_3m_cumulative_return", "next_1m_positive", "next_3m_positive", "volume_ratio_to_6m_avg",
    ]
    grouped = _outcome_groups(forward, dim).select(*OUTCOME_KEYS, "ticker", *measures)
    # Two passes read the labelled rows, so they are written once.
    path = fresh_dir(forward.sparkSession, "outcome-rows")
    grouped.write.parquet(path)
    groups = forward.sparkSession.read.schema(grouped.schema).parquet(path)
    agg = groups.groupBy(*OUTCOME_KEYS).agg(*_outcome_aggregates(distinct_tickers))
    pct = exact_percentiles(groups, OUTCOME_KEYS, "next_1m_return", PERCENTILES, PERCENTILE_COLUMNS)
    return _outcome_select(agg.join(pct, OUTCOME_KEYS, "left"))


def approx_volume_price_outcomes(forward: DataFrame, dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """`volume_price_outcomes` with a mergeable sketch for the number of distinct tickers.

    The percentiles are exact for every group, whatever its size.
    """
    return _outcomes(forward, dim, F.approx_count_distinct("ticker", rsd))


def volume_return_correlation(forward: DataFrame) -> DataFrame:
    """Pearson correlation of the volume ratio with later returns, per spike category and overall.

    One rollup pass gives the per-category rows and the 'All' row.  The
    correlation is NULL with fewer than two pairs or when either side does not vary.
    """
    ratio = F.col("volume_ratio_to_6m_avg")
    n1, n3 = F.col("next_1m_return"), F.col("next_3m_cumulative_return")

    def correlation(later: Column) -> Column:
        paired = F.when(later.isNotNull(), ratio), F.when(ratio.isNotNull(), later)
        return F.try_divide(F.covar_pop(ratio, later), F.stddev_pop(paired[0]) * F.stddev_pop(paired[1]))

    agg = forward.rollup("volume_spike_category").agg(
        F.grouping("volume_spike_category").alias("is_total"),
        F.count_if(ratio.isNotNull() & n1.isNotNull()).alias("n_pairs_1m"),
        correlation(n1).alias("corr_ratio_next_1m"),
        F.count_if(ratio.isNotNull() & n3.isNotNull()).alias("n_pairs_3m"),
        correlation(n3).alias("corr_ratio_next_3m"),
    )
    category = F.when(F.col("is_total") == 1, F.lit("All")).otherwise(F.col("volume_spike_category"))
    return agg.select(
        category.alias("volume_spike_category"),
        "n_pairs_1m",
        F.when(F.col("n_pairs_1m") >= 2, F.col("corr_ratio_next_1m")).alias("corr_ratio_next_1m"),
        "n_pairs_3m",
        F.when(F.col("n_pairs_3m") >= 2, F.col("corr_ratio_next_3m")).alias("corr_ratio_next_3m"),
    )
