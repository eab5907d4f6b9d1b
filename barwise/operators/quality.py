"""Data tests: generic checks and the declared rules of every model.

A check returns the violating rows (or values), so an empty result passes.
Many rules of one table are evaluated in as few passes as possible: all
not-null, accepted-value and range rules share one aggregate, each unique rule
is one grouped count, and type rules read only the schema.  `write_tested`
takes the shared aggregate while the table is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows in which the column is NULL (NaN is not NULL)."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted set, with their row count.

    Comparison is exact: case, spaces and Unicode matter.
    """
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count("*").alias("rows"))
    )


def _outside(c, lo, hi):
    return c.isNotNull() & ((c < lo) | (c > hi) | F.isnan(c))


def check_between(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value is outside the inclusive bounds; NULL passes, NaN fails."""
    c = F.col(column)
    return df.where(_outside(c, F.lit(lo), F.lit(hi)))


def type_name(data_type: T.DataType) -> str:
    """Spark SQL type name in upper case, such as DATE or BIGINT."""
    return data_type.simpleString().upper()


def check_column_type(spark: SparkSession, df: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Declared columns against their actual types; reads no rows of `df`."""
    actual = {f.name: type_name(f.dataType) for f in df.schema.fields}
    rows = [(name, want.upper(), actual.get(name), actual.get(name) == want.upper()) for name, want in declared.items()]
    schema = "column_name string, declared_type string, actual_type string, passed boolean"
    return spark.createDataFrame(rows, schema)


def check_all_true(df: DataFrame) -> DataFrame:
    """One row: fails on an empty result or any false boolean cell; NULL cells pass."""
    flags = [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]
    false_cells = sum((F.count_if(~F.col(c)) for c in flags), F.lit(0))
    out = df.agg(F.count("*").alias("rows_checked"), false_cells.cast("bigint").alias("false_cells"))
    return out.withColumn("passed", (F.col("rows_checked") > 0) & (F.col("false_cells") == 0))


# Declared rules ---------------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    """One declared data test of a model column."""

    kind: str  # unique | not_null | accepted_values | between | column_type
    column: str
    values: tuple = field(default=())
    lo: float | None = None
    hi: float | None = None
    type_: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}({self.column})"


def _key(col: str) -> list[Rule]:
    return [Rule("unique", col), Rule("not_null", col)]


def _not_null(*cols: str) -> list[Rule]:
    return [Rule("not_null", c) for c in cols]


MONTHS = tuple(range(1, 13))
UNIT = (0.0, 1.0)
SEASONAL_STRENGTH_LABELS = ("Very Strong", "Strong", "Neutral", "Weak", "Very Weak")
JANUARY_STRENGTH_LABELS = ("Strong", "Moderate", "Weak")

# The data tests declared for each model.
MODEL_RULES: dict[str, list[Rule]] = {
    "clean_prices": _key("row_id") + _not_null("ticker", "trading_date", "close_price")
    + [Rule("column_type", "trading_date", type_="DATE"), Rule("column_type", "upload_date", type_="DATE")],
    "clean_tickers": _key("ticker") + _key("ticker_id"),
    "daily_returns": _key("return_id") + _not_null("ticker", "trading_date"),
    "monthly_volatility": _key("volatility_id") + _not_null("ticker", "month_date"),
    "monthly_bars": _key("monthly_price_id") + _not_null("ticker", "month_date"),
    "volatility_ranks": _key("volatility_id") + _not_null("ticker", "month_date"),
    "stock_volatility_profile": _key("ticker"),
    "volatility_timeseries": [],
    "monthly_base_metrics": _key("monthly_metric_id") + _not_null("ticker", "month_date"),
    "volume_spikes": _key("monthly_metric_id") + _not_null("ticker", "month_date"),
    "forward_returns": _key("monthly_metric_id") + _not_null("ticker", "month_date"),
    "volume_price_outcomes": _key("pattern_analysis_id")
    + _not_null(
        "volume_spike_category", "volume_price_pattern", "sector", "industry", "pattern_occurrences",
        "unique_tickers", "next_1m_success_rate", "next_3m_success_rate", "high_volume_spike_frequency",
    )
    + [Rule("between", c, lo=0.0, hi=1.0) for c in ("next_1m_success_rate", "next_3m_success_rate", "high_volume_spike_frequency")],
    "monthly_returns": _key("monthly_return_id") + _not_null("ticker", "month_date", "year", "month_number")
    + [Rule("accepted_values", "month_number", values=MONTHS)],
    "seasonal_patterns": _key("seasonal_pattern_id") + _not_null("ticker", "year", "month_number", "month_observations")
    + [Rule("accepted_values", "month_number", values=MONTHS), Rule("accepted_values", "is_positive_return", values=(0, 1))],
    "january_effect": _key("january_effect_id") + _not_null("ticker", "year")
    + [
        Rule("accepted_values", "january_outperformed", values=(0, 1)),
        Rule("accepted_values", "january_effect_strength", values=JANUARY_STRENGTH_LABELS),
    ],
    "sector_seasonality": _key("seasonal_analysis_id")
    + _not_null(
        "sector", "month_number", "year", "stocks_count", "avg_sector_return", "std_sector_return",
        "avg_volume_ratio", "positive_return_ratio", "seasonal_strength",
    )
    + [
        Rule("accepted_values", "month_number", values=MONTHS),
        Rule("accepted_values", "seasonal_strength", values=SEASONAL_STRENGTH_LABELS),
    ]
    + [
        Rule("between", c, lo=0.0, hi=1.0)
        for c in ("positive_return_ratio", "january_outperformance_ratio", "strong_effect_ratio", "historical_significance_ratio")
    ],
}

RESULT_SCHEMA = "model string, rule string, column_name string, failures bigint, passed boolean"


def _scan_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.kind in ("not_null", "accepted_values", "between")]


def scan_counts(rules: Sequence[Rule]) -> list[Column]:
    """Aggregates over one pass of a table: its `rows`, and the failures of each rule on single values."""
    counts = [F.count("*").alias("rows")]
    for i, r in enumerate(_scan_rules(rules)):
        c = F.col(r.column)
        if r.kind == "not_null":
            bad = c.isNull()
        elif r.kind == "accepted_values":
            bad = c.isNotNull() & ~c.isin(*r.values)
        else:
            bad = _outside(c, F.lit(r.lo), F.lit(r.hi))
        counts.append(F.count_if(bad).alias(f"r{i}"))
    return counts


def _repeated_values(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Rows with a repeated value, per column with a unique rule; one job that reads only these columns."""
    columns = [r.column for r in rules if r.kind == "unique"]
    if not columns:
        return {}
    # Values are long and their hashes short: only a column in which a hash repeats is compared by value.
    hashes = [
        df.where(F.col(c).isNotNull()).groupBy(F.xxhash64(F.col(c).cast("string")).alias("h")).count().where("count > 1")
        .agg(F.count("*").alias("repeated")).withColumn("column_name", F.lit(c))
        for c in columns
    ]
    suspects = {r["column_name"] for r in reduce(DataFrame.unionByName, hashes).collect() if r["repeated"]}
    failures = dict.fromkeys(columns, 0)
    for c in suspects:
        failures[c] = int(check_unique(df, c).agg(F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0])
    return failures


def _results(df: DataFrame, rules: Sequence[Rule], counts: Mapping[str, int]) -> tuple[int, list[tuple[str, str, int]]]:
    failures = {(r.kind, r.column): int(counts[f"r{i}"]) for i, r in enumerate(_scan_rules(rules))}
    failures |= {("unique", c): n for c, n in _repeated_values(df, rules).items()}
    actual = {f.name: type_name(f.dataType) for f in df.schema.fields}
    failures |= {(r.kind, r.column): int(actual.get(r.column) != r.type_) for r in rules if r.kind == "column_type"}
    return int(counts["rows"]), [(r.kind, r.column, failures[r.kind, r.column]) for r in rules]


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> tuple[int, list[tuple[str, str, int]]]:
    """Row count of a table and [(rule, column, failures), ...] in rule order."""
    return _results(df, rules, df.agg(*scan_counts(rules)).first().asDict())


def write_tested(
    df: DataFrame, path: str, rules: Sequence[Rule], partition_by: Sequence[str] = ()
) -> tuple[DataFrame, int, list[tuple[str, str, int]]]:
    """Write a table and test it; returns the stored table with the results of `rule_counts`.

    Failures of single values are counted while the rows are written.  Only the
    columns that must be unique are read again.  Most bytes are hexadecimal keys,
    which Zstandard stores in half the space.
    """
    written = Observation()
    df.observe(written, *scan_counts(rules)).write.mode("overwrite").option("compression", "zstd").parquet(path, partitionBy=list(partition_by) or None)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored, *_results(stored, rules, written.get)


def run_rules(spark: SparkSession, model: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate rules on one table; one row per rule with its failure count."""
    _, results = rule_counts(df, rules)
    rows = [(model, kind, column, failures, failures == 0) for kind, column, failures in results]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
