"""Full rebuild of the sixteen analysis tables, with their data tests.

Models are built in dependency order.  Each is tested with its declared rules
while it is written to this run's build folder, and published to
`<out_dir>/<model>` (replacing the previous build) only when its rules pass
and every model it reads was published.  A model that is held back leaves
the previous published version in place.  Publishing moves the files, so each
model is computed and written once.  Later models read what was written.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import monthly as mo
from barwise.operators import seasonality as se
from barwise.operators import volatility as vo
from barwise.operators import volume as vl
from barwise.operators.clean import clean_prices, clean_tickers
from barwise.operators.history import compact_by_month
from barwise.operators.quality import MODEL_RULES, RESULT_SCHEMA, Rule, write_tested
from barwise.plans.published import PART, by_period, publish_model
from barwise.sources.store import fresh_dir, remove_own_dir

log = logging.getLogger(__name__)

Inputs = dict[str, DataFrame]

# Each model: the models (or raw inputs) it reads and how it is computed.
MODELS: list[tuple[str, tuple[str, ...], Callable[[Inputs], DataFrame]]] = [
    ("clean_prices", ("history",), lambda t: clean_prices(compact_by_month(t["history"]))),
    ("clean_tickers", ("details",), lambda t: clean_tickers(t["details"])),
    ("daily_returns", ("clean_prices",), lambda t: vo.daily_returns_by_month(t["clean_prices"])),
    ("monthly_volatility", ("daily_returns",), lambda t: vo.monthly_volatility(t["daily_returns"])),
    ("monthly_bars", ("clean_prices",), lambda t: mo.monthly_bars(t["clean_prices"])),
    ("volatility_ranks", ("monthly_volatility", "monthly_bars"), lambda t: vo.volatility_ranks(t["monthly_volatility"], t["monthly_bars"])),
    ("stock_volatility_profile", ("volatility_ranks", "clean_tickers"), lambda t: vo.stock_volatility_profile(t["volatility_ranks"], t["clean_tickers"])),
    ("volatility_timeseries", ("volatility_ranks", "clean_tickers"), lambda t: vo.volatility_timeseries(t["volatility_ranks"], t["clean_tickers"])),
    ("monthly_base_metrics", ("clean_prices",), lambda t: mo.monthly_base_metrics(t["clean_prices"])),
    ("volume_spikes", ("monthly_base_metrics",), lambda t: vl.volume_spikes(t["monthly_base_metrics"])),
    ("forward_returns", ("volume_spikes",), lambda t: vl.forward_returns(t["volume_spikes"])),
    ("volume_price_outcomes", ("forward_returns", "clean_tickers"), lambda t: vl.volume_price_outcomes(t["forward_returns"], t["clean_tickers"])),
    ("monthly_returns", ("clean_prices",), lambda t: mo.monthly_returns(t["clean_prices"])),
    ("seasonal_patterns", ("monthly_returns", "clean_tickers"), lambda t: se.seasonal_patterns(t["monthly_returns"], t["clean_tickers"])),
    ("january_effect", ("seasonal_patterns",), lambda t: se.january_effect(t["seasonal_patterns"])),
    ("sector_seasonality", ("seasonal_patterns", "january_effect"), lambda t: se.sector_seasonality(t["seasonal_patterns"], t["january_effect"])),
]

REPORT_SCHEMA = "model string, rule string, column_name string, failures bigint, passed boolean, held_back boolean"


SUMMARY_SCHEMA = "model string, rows_written bigint, failed_rules bigint, held_back boolean"


def build_models(
    spark: SparkSession,
    history: DataFrame,
    details: DataFrame,
    out_dir: str,
    rules: Mapping[str, Sequence[Rule]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Build, test and publish all models under `out_dir`, stored by period.

    `rules` are the data tests of each model, by default the declared ones.
    Returns (one row per model, rule results).  The rule results are also
    published as `<out_dir>/quality_report`.
    """
    rules = MODEL_RULES if rules is None else rules
    build_dir = f"{out_dir}/_build-{uuid.uuid4().hex[:12]}"  # on the file system of the published tables
    tables: Inputs = {"history": history, "details": details}
    ok = {"history": True, "details": True}
    summary: list[tuple] = []
    report: list[tuple] = []
    try:
        for name, reads, compute in MODELS:
            rows = by_period(compute(tables))
            built, n, results = write_tested(rows, f"{build_dir}/{name}", rules.get(name, []), (PART,))
            failed = sum(1 for _, _, f in results if f)
            inputs_ok = all(ok.get(r, False) for r in reads)
            ok[name] = failed == 0 and inputs_ok
            summary.append((name, n, failed, not ok[name]))
            report += [(name, kind, col, f, f == 0, not ok[name]) for kind, col, f in results]
            if ok[name]:
                built = publish_model(built, f"{build_dir}/{name}", f"{out_dir}/{name}", n)
            else:
                log.warning("holding back %s: %d rules failed, inputs ok: %s", name, failed, inputs_ok)
            tables[name] = built.drop(PART)
        spark.createDataFrame(report, REPORT_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/quality_report")
    finally:
        remove_own_dir(spark, build_dir)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA), spark.read.parquet(f"{out_dir}/quality_report")


def quality_report(spark: SparkSession, history: DataFrame, details: DataFrame) -> DataFrame:
    """Every declared rule of every model, evaluated on a build in a work folder.

    One row per rule: model, rule, column_name, failures, passed, and
    held_back, which is true when the model's rules or any of its inputs
    failed.  Models are written once to the work folder and tested on the way.
    """
    build_dir = fresh_dir(spark, "quality-build")
    tables: Inputs = {"history": history, "details": details}
    ok = {"history": True, "details": True}
    report: list[tuple] = []
    read_by_others = {r for _, reads, _ in MODELS for r in reads}
    try:
        for name, reads, compute in MODELS:
            if not MODEL_RULES.get(name) and name not in read_by_others:
                continue  # no rules and no readers: nothing to test or hold back
            tables[name], _, results = write_tested(compute(tables), f"{build_dir}/{name}", MODEL_RULES.get(name, []))
            ok[name] = all(f == 0 for _, _, f in results) and all(ok.get(r, False) for r in reads)
            report += [(name, kind, col, f, f == 0, not ok[name]) for kind, col, f in results]
    finally:
        remove_own_dir(spark, build_dir)
    return spark.createDataFrame(report, REPORT_SCHEMA)


__all__ = ["MODELS", "RESULT_SCHEMA", "build_models", "quality_report"]
