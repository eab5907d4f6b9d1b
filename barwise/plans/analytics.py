"""Analysis jobs: staging, the volatility, volume and seasonality models and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import monthly as mo
from barwise.operators import seasonality as se
from barwise.operators import spike_evidence as ev
from barwise.operators import tail_risk as tr
from barwise.operators import volatility as vo
from barwise.operators import volume as vl
from barwise.operators.clean import clean_prices as _clean_prices
from barwise.operators.history import compact_history
from barwise.operators.market import market_exposure as exposure
from barwise.operators.splits import adjust_for_splits
from barwise.plans.common import Tables, output_dir, publish_table
from barwise.plans.tail_risk import renew_summaries


# Staging -----------------------------------------------------------------

def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars cleaned row by row (no deduplication)."""
    return _clean_prices(Tables(spark, tables_dir).history)


def clean_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company dimension with 'Unknown' for missing attributes."""
    return Tables(spark, tables_dir).dimension()


def clean_daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History reduced to one bar per ticker and day, then cleaned."""
    return _clean_prices(compact_history(Tables(spark, tables_dir).history))


# Volatility ----------------------------------------------------------------

def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vo.daily_returns(Tables(spark, tables_dir).panel())


def monthly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vo.monthly_volatility(vo.daily_returns(Tables(spark, tables_dir).panel()))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.monthly_bars(Tables(spark, tables_dir).panel())


def _ranks(tb: Tables) -> DataFrame:
    return vo.ranks_from_panel(tb.panel())


def volatility_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranks(Tables(spark, tables_dir))


def build_stock_volatility_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volatility profile mart as a lazy plan (not written)."""
    tb = Tables(spark, tables_dir)
    return vo.stock_volatility_profile(_ranks(tb), tb.dimension())


def stock_volatility_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mart: how often each ticker is in its month's top volatility decile; written as a table."""
    path = output_dir(spark, out_dir, "marts") + "/stock_volatility_profile"
    return publish_table(build_stock_volatility_profile(spark, tables_dir), path)


def volatility_timeseries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mart: month-by-month volatility per ticker; written as a table."""
    tb = Tables(spark, tables_dir)
    path = output_dir(spark, out_dir, "marts") + "/volatility_timeseries"
    return publish_table(vo.volatility_timeseries(_ranks(tb), tb.dimension()), path)


def restated_volatility(spark: SparkSession, tables_dir: str, as_of: str = "2024-08-04") -> DataFrame:
    """Months whose volatility loads after `as_of` changed; the default is the eve of a vendor reload."""
    return vo.restated_volatility(Tables(spark, tables_dir).history, as_of)


def next_month_volatility_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of each ticker's volatility in the following month."""
    from barwise.operators.learning import next_month_volatility

    return next_month_volatility(monthly_volatility(spark, tables_dir))


def sector_volatility_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vo.sector_volatility_summary(build_stock_volatility_profile(spark, tables_dir))


def volatility_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return vo.volatility_streaks(vo.volatility_timeseries(_ranks(tb), tb.dimension()))


def top_volatile_per_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return vo.top_volatile_per_month(_ranks(tb), tb.dimension(), k)


def volatile_group_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tickers the top volatility deciles of any two months share."""
    return vo.volatile_group_overlap(_ranks(Tables(spark, tables_dir)))


def approx_daily_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return vo.approx_daily_return_quantiles(vo.daily_returns(tb.panel()), tb.dimension())


def rolling_tail_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percentiles of each sector's daily returns over twelve months, from summaries kept under `out_dir`."""
    tb = Tables(spark, tables_dir)
    summaries, _ = renew_summaries(spark, tb.history, tb.dimension(), output_dir(spark, out_dir, "tail-risk"))
    return tr.rolling_tail_risk(summaries)


def _adjusted_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean daily panel on today's share basis."""
    bars = compact_history(Tables(spark, tables_dir).history)
    return _clean_prices(adjust_for_splits(bars, split_detection(spark, tables_dir)))


def market_exposure(spark: SparkSession, tables_dir: str, benchmark: str = "ZXQM") -> DataFrame:
    """Each stock's yearly volatility, split into the benchmark's part and its own."""
    return exposure(_adjusted_panel(spark, tables_dir), benchmark)


# Volume spikes -------------------------------------------------------------

def monthly_base_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.monthly_base_metrics(Tables(spark, tables_dir).panel())


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.volume_spikes(mo.monthly_base_metrics(Tables(spark, tables_dir).panel()))


def _forward(tb: Tables, alignment: str) -> DataFrame:
    return vl.forward_returns(vl.volume_spikes(mo.monthly_base_metrics(tb.panel())), alignment)


def forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forward(Tables(spark, tables_dir), "shifted")


def forward_returns_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forward(Tables(spark, tables_dir), "calendar")


def volume_price_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mart: later-return distribution per spike category, pattern, sector, industry; written."""
    tb = Tables(spark, tables_dir)
    path = output_dir(spark, out_dir, "marts") + "/volume_price_outcomes"
    return publish_table(vl.volume_price_outcomes(_forward(tb, "shifted"), tb.dimension()), path)


def approx_volume_price_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    tb = Tables(spark, tables_dir)
    return vl.approx_volume_price_outcomes(_forward(tb, "shifted"), tb.dimension())


def volume_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.volume_return_correlation(_forward(Tables(spark, tables_dir), "shifted"))


def spike_outcome_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether returns after volume spikes differ from other months' by more than chance."""
    return ev.spike_outcome_confidence(_forward(Tables(spark, tables_dir), "calendar"))


def spike_strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of holding each month the stocks whose volume had just spiked, against holding all."""
    spikes = vl.volume_spikes(mo.monthly_base_metrics(_adjusted_panel(spark, tables_dir)))
    return ev.spike_strategy_backtest(vl.forward_returns(spikes, "calendar"))


# Seasonality ---------------------------------------------------------------

def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.monthly_returns(Tables(spark, tables_dir).panel())


def _patterns(tb: Tables) -> DataFrame:
    return se.seasonal_patterns(mo.monthly_returns(tb.panel()), tb.dimension())


def seasonal_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _patterns(Tables(spark, tables_dir))


def january_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.january_effect(_patterns(Tables(spark, tables_dir)), "januaries")


def january_effect_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.january_effect(_patterns(Tables(spark, tables_dir)), "calendar")


def build_sector_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    patterns = _patterns(Tables(spark, tables_dir))
    return se.sector_seasonality(patterns, se.january_effect(patterns, "januaries"))


def sector_seasonality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mart: sector returns per calendar month and year with a January summary; written."""
    path = output_dir(spark, out_dir, "marts") + "/sector_seasonality"
    return publish_table(build_sector_seasonality(spark, tables_dir), path)


def january_effect_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.january_effect_trend(build_sector_seasonality(spark, tables_dir))


# Learned and exploratory views ----------------------------------------------

def next_month_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-time logistic scores of next month's direction (train before 2024, score after)."""
    from barwise.operators.learning import next_month_direction_model as fit_and_score

    return fit_and_score(_forward(Tables(spark, tables_dir), "calendar"))


def volatility_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means clusters of the tickers' volatility profiles."""
    from barwise.operators.learning import volatility_profile_clusters as cluster

    return cluster(build_stock_volatility_profile(spark, tables_dir))


def split_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unadjusted split jumps in history as first loaded, checked against responses and later loads."""
    from barwise.operators.monitoring import latest_response_bars
    from barwise.operators.clean import clean_prices as clean
    from barwise.operators.splits import first_loaded_bars, reloaded_bars
    from barwise.operators.splits import split_detection as detect
    from barwise.sources.responses import flatten_bar_responses

    tb = Tables(spark, tables_dir)
    panel = clean(first_loaded_bars(tb.history))
    return detect(panel, latest_response_bars(flatten_bar_responses(tb.responses)), reloaded_bars(tb.history))


def volume_price_outcomes_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volume-spike outcome mart over calendar-aligned later returns (months t+1 to t+3)."""
    tb = Tables(spark, tables_dir)
    return vl.volume_price_outcomes(_forward(tb, "calendar"), tb.dimension())
