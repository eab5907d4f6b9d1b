"""Landed vendor responses: validation and flattening into daily bars.

Each landed response is one request for one ticker and date range.  Its body
is JSON text with a ``results`` array of bars ``{t, o, c, h, l, v, ...}``
where ``t`` is the session start in epoch milliseconds.  Bodies are parsed
once into Spark's VARIANT type on the executors; no row reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Bar fields of a results element and the bar columns they become.
BAR_FIELDS = (("o", "open"), ("c", "close"), ("v", "volume"), ("h", "high"), ("l", "low"))


def parse_day(value: str | dt.date) -> dt.date:
    """A run bound as a date: ISO 'YYYY-MM-DD' or day-first 'DD-MM-YYYY'."""
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return dt.datetime.strptime(text, "%d-%m-%Y").date()


def _as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(parse_day(value).isoformat()).cast("date")


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add `doc` (the parsed body) and `reject_reason` (NULL when usable).

    The first reason that applies: 'http_error' for a status other than 200
    (NULL included), 'null_body', 'unparseable' when the body is not a JSON
    object.  A parseable object without results is usable and gives no bars.
    """
    doc = F.try_parse_json("body")
    is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    status = F.col("http_status")
    reason = (
        F.when(status.isNull() | (status != 200), F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("unparseable"))
    )
    return responses.withColumn("doc", doc).withColumn("reject_reason", reason)


def response_rejects(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the first reason that applies."""
    return (
        with_parsed_body(responses)
        .where(F.col("reject_reason").isNotNull())
        .select("response_id", "ticker", "fetched_at", "http_status", F.col("reject_reason").alias("reason"))
    )


def _results(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.results", "array<variant>")


def bar_elements(responses: DataFrame) -> DataFrame:
    """One row per results element of every usable response, with its position.

    A body that is null, unparseable or no JSON object has no results, so the
    status is the only filter needed and each body is parsed once.
    """
    results = _results(F.try_parse_json("body"))
    return responses.where(F.col("http_status") == 200).select(
        "response_id", "ticker", "fetched_at", F.posexplode(results).alias("position", "element")
    )


def _timestamp_ms(element: Column) -> Column:
    return F.try_variant_get(element, "$.t", "bigint")


def _bar_field(element: Column, field: str) -> Column:
    # An absent field becomes 0.0; an explicit JSON null stays NULL.
    present = F.variant_get(element, f"$.{field}", "variant")
    return F.when(present.isNull(), F.lit(0.0)).otherwise(F.try_variant_get(element, f"$.{field}", "double"))


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant (no time zone needed)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def flatten_bar_responses(responses: DataFrame) -> DataFrame:
    """One row per daily bar of the usable responses.

    Elements whose ``t`` is absent, null or 0 are skipped.  The ticker is the
    requested one, not the body's.  Nothing is deduplicated.
    """
    elements = bar_elements(responses)
    t = _timestamp_ms(F.col("element"))
    bars = elements.where(t.isNotNull() & (t != 0))
    return bars.select(
        "response_id",
        "ticker",
        epoch_ms_to_date(t).alias("date"),
        *[_bar_field(F.col("element"), field).alias(name) for field, name in BAR_FIELDS],
        "fetched_at",
    )


def skipped_bar_elements(responses: DataFrame) -> DataFrame:
    """Elements of usable responses that flattening drops, with the reason.

    'reason' is 't_absent' (no t field), 't_null' (t is JSON null) or
    't_zero' (t is 0).
    """
    t_any = F.variant_get(F.col("element"), "$.t", "variant")
    t = _timestamp_ms(F.col("element"))
    reason = (
        F.when(t_any.isNull(), F.lit("t_absent"))
        .when(F.is_variant_null(t_any), F.lit("t_null"))
        .when(t == 0, F.lit("t_zero"))
    )
    return (
        bar_elements(responses)
        .select("response_id", "ticker", F.col("position").cast("int").alias("position"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_bars(
    responses: DataFrame,
    universe: DataFrame,
    start: str | dt.date | Column,
    end: str | dt.date | Column,
) -> DataFrame:
    """Daily bars of universe tickers within [start, end], from landed responses.

    Tickers match the universe strings exactly; a symbol listed twice does not
    double its bars (semi join).  Re-fetched responses give repeated rows.
    """
    bars = flatten_bar_responses(responses)
    listed = universe.select("ticker")
    return (
        bars.join(listed, "ticker", "left_semi")
        .where(F.col("date").between(_as_date(start), _as_date(end)))
        .select("ticker", "date", "open", "close", "volume", "high", "low")
    )


def bars_per_response(responses: DataFrame) -> DataFrame:
    """Per response: its reject reason and the number of bars it gives.

    Counts the usable elements inside each body with an array filter, so no
    explode or shuffle is needed.
    """
    parsed = with_parsed_body(responses)
    results = _results(F.col("doc"))
    usable = F.filter(results, lambda e: F.coalesce(_timestamp_ms(e), F.lit(0)) != 0)
    n_bars = F.when(F.col("reject_reason").isNull(), F.coalesce(F.size(usable), F.lit(0)))
    return parsed.select(
        "response_id", "ticker", "fetched_at", "http_status", "reject_reason", n_bars.alias("bars")
    )
