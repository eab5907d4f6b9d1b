"""Small column expressions used across the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price and volume columns of a stored bar, in the order a bar is preferred
# when two copies of the same ticker and day compete.
BAR_VALUE_COLUMNS = ("volume", "close", "open", "high", "low")


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(_as_col(num), _as_col(den))


def relative_change(now: str | Column, then: str | Column) -> Column:
    """(now - then) / then, NULL unless `then` is positive."""
    now_c, then_c = _as_col(now), _as_col(then)
    return F.when(then_c > 0, safe_div(now_c - then_c, then_c))


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0 (a NULL predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def band(value: str | Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label by the first threshold the value reaches (value >= threshold)."""
    v = _as_col(value)
    expr = None
    for threshold, label in bands:
        expr = F.when(v >= threshold, F.lit(label)) if expr is None else expr.when(v >= threshold, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def round_half_away(value: str | Column) -> Column:
    """Round to a whole number, halves away from zero, as BIGINT.

    NaN and values outside the BIGINT range give NULL instead of failing.
    """
    return F.round(_as_col(value), 0).try_cast("bigint")


def bar_preference(prefix: str = "") -> list[Column]:
    """Sort order that puts the preferred copy of a bar first.

    Larger volume first, then close, open, high and low, each descending
    with NULLs last.
    """
    return [F.col(prefix + c).desc_nulls_last() for c in BAR_VALUE_COLUMNS]


def bar_preference_key(prefix: str = "", leading: Sequence[Column] = (), trailing: Sequence[Column] = ()) -> Column:
    """A struct whose maximum is the preferred copy of a bar.

    `leading` columns are compared first, then the bar values as in
    `bar_preference`, then `trailing`; in each, larger wins and NULL is
    lowest.  Usable with `max_by`, so the choice is made by a partial
    (map-side) aggregate instead of a sort of every copy.
    """
    parts = list(leading) + [F.col(prefix + c) for c in BAR_VALUE_COLUMNS] + list(trailing)
    return F.struct(*[c.alias(f"v{i}") for i, c in enumerate(parts)])  # within a struct, NULL is below every value


SECONDS_PER_DAY = 86_400


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_as_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day) -> Column:
    """The instant a UTC calendar day starts, as a TIMESTAMP literal.

    Independent of the session time zone and constant-folded, so filters on
    it reach the Parquet scan.
    """
    return F.lit(f"{day.isoformat()}T00:00:00+00:00").cast("timestamp")
