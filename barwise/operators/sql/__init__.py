"""Independent SQL statements of the models, for checking the Spark results.

Each ``<model>.sql`` file is one SELECT written directly from the model's
definition in the DuckDB dialect.  It reads the raw tables (as views named
after them) or other models by name; `checking_query` chains a model with
the models it reads as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# The models each statement reads, besides the raw tables.
READS: dict[str, tuple[str, ...]] = {
    "compact_history": (),
    "clean_prices": (),
    "clean_tickers": (),
    "clean_daily_panel": ("compact_history",),
    "daily_returns": ("clean_daily_panel",),
    "monthly_volatility": ("daily_returns",),
    "monthly_bars": ("clean_daily_panel",),
    "volatility_ranks": ("monthly_volatility", "monthly_bars"),
    "stock_volatility_profile": ("volatility_ranks", "clean_tickers"),
    "volatility_timeseries": ("volatility_ranks", "clean_tickers"),
    "sector_volatility_summary": ("stock_volatility_profile",),
    "volatility_streaks": ("volatility_timeseries",),
    "top_volatile_per_month": ("volatility_ranks", "clean_tickers"),
    "monthly_base_metrics": ("clean_daily_panel",),
    "monthly_returns": ("clean_daily_panel",),
    "seasonal_patterns": ("monthly_returns", "clean_tickers"),
    "january_effect": ("seasonal_patterns",),
    "january_effect_calendar": ("seasonal_patterns",),
    "usable_responses": (),
    "bar_elements": ("usable_responses",),
    "flatten_bar_responses": ("bar_elements",),
    "response_rejects": (),
    "skipped_bar_elements": ("bar_elements",),
    "read_bars": ("flatten_bar_responses",),
    "tag_duplicates": ("read_bars",),
    "response_fetch_summary": ("flatten_bar_responses", "response_rejects"),
    "reconcile_responses_with_history": ("flatten_bar_responses", "compact_history"),
    "purge_duplicates": (),
    "audit_duplicates": (),
    "duplicate_conflicts": (),
    "load_batch_summary": (),
    "catch_up_fetch_plan": (),
    "universe_coverage": (),
    "universe_symbol_anomalies": (),
    "ohlc_violations": (),
    "trading_gaps": ("clean_daily_panel",),
    "stale_tickers": ("clean_daily_panel",),
    "data_freshness": (),
    "check_unique": ("clean_prices",),
    "check_not_null": (),
    "check_accepted_values": (),
    "check_between": (),
    "check_all_true": (),
    "daily_incremental_load": ("flatten_bar_responses",),
    "range_backfill_load": ("flatten_bar_responses",),
    "backfill_then_replicate": ("range_backfill_load",),
    "history_replication": (),
    "publish_mart": ("stock_volatility_profile",),
    "streaming_bar_ingest": ("flatten_bar_responses",),
    "streaming_latest_close": ("flatten_bar_responses",),
    "streaming_duplicate_audit": ("flatten_bar_responses",),
    "streaming_monthly_bars": ("streaming_bar_ingest",),
}

READS["snapshot_violations"] = ()

# Statements that are building blocks of others, not results of their own.
BUILDING_BLOCKS = ("usable_responses", "bar_elements")


def statement(name: str) -> str:
    """The SELECT of one model, as stored beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in READS.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def checking_query(name: str) -> str:
    """A self-contained query for `name`: its inputs as CTEs, then its SELECT."""
    parts = [f"{dep} AS (\n{statement(dep)}\n)" for dep in _order(name, [])[:-1]]
    ctes = ",\n".join(parts)
    body = statement(name)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result" if ctes else body
