"""Volume alerts from streamed responses, and a snapshot stream that starts from nothing."""

from __future__ import annotations

import datetime as dt
import json
import random

from barwise.plans import streams
from barwise.plans.common import Tables
from barwise.sources.responses import flatten_bar_responses
from barwise.sources.tables import RESPONSE_SCHEMA, SNAPSHOT_SCHEMA
from barwise.streaming.ingest import latest_copies

DAY = dt.date(2025, 1, 30)


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def _response(i: int, ticker: str, volumes: dict[int, float]) -> tuple:
    """A made-up response with one bar per day number."""
    epoch = lambda n: 86_400_000 * (_day(n) - dt.date(1970, 1, 1)).days + 50_000_000
    bars = [{"t": epoch(n), "o": 1.0, "c": 1.0, "h": 1.0, "l": 1.0, "v": v} for n, v in volumes.items()]
    body = json.dumps({"ticker": ticker, "status": "OK", "results": bars})
    values = {"response_id": i, "ticker": ticker, "range_from": DAY, "range_to": _day(60), "http_status": 200, "body": body,
              "fetched_at": dt.datetime(2025, 4, 1) + dt.timedelta(minutes=i)}
    return tuple(values.get(f.name) for f in RESPONSE_SCHEMA.fields)


def _tables(spark, folder, snapshot) -> str:
    spark.createDataFrame(snapshot, SNAPSHOT_SCHEMA).write.parquet(f"{folder}/rolling_history.parquet")
    return str(folder)


def _land(spark, folder, *responses) -> None:
    spark.createDataFrame(responses, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/bar_responses.parquet")


def _alerts(spark, tables, out) -> dict:
    rows = streams.streaming_volume_alerts(spark, tables, out_dir=str(out)).collect()
    return {(r["ticker"], (r["date"] - DAY).days): (r["base_volume"], r["volume_ratio"], r["alert"]) for r in rows}


def test_alerts_equal_a_plain_loop_over_all_bars(spark, tmp_path, sf001):
    tb = Tables(spark, sf001)
    volumes: dict[str, dict] = {r["ticker"]: {e["d"]: e["volume"] for e in r["price"]} for r in tb.snapshot.collect()}
    streamed = [r for r in latest_copies(flatten_bar_responses(tb.responses)).collect() if r["date"] > DAY]
    for r in streamed:
        volumes.setdefault(r["ticker"], {})[r["date"]] = r["volume"]
    want = set()
    for r in streamed:
        days = volumes[r["ticker"]]
        before = [days[d] for d in sorted(d for d in days if d < r["date"])[-7:] if days[d]]
        if before and r["volume"] is not None and r["volume"] / (sum(before) / len(before)) >= 2:
            want.add((r["ticker"], r["date"]))
    assert want
    # The same responses in another order and in several files.
    tables = _tables(spark, tmp_path, tb.snapshot.collect())
    rows = tb.responses.collect()
    random.Random(4).shuffle(rows)
    for part in (rows[::2], rows[1::2]):
        _land(spark, tables, *part)
        got = streams.streaming_volume_alerts(spark, tables, out_dir=str(tmp_path / "out"))
    assert {(r["ticker"], r["date"]) for r in got.collect()} == want


def test_snapshot_stream_starts_without_a_snapshot(spark, tmp_path):
    tables = _tables(spark, tmp_path, [])
    _land(spark, tables, _response(1, "A", {n: float(n) for n in range(1, 10)}))
    row = streams.streaming_rolling_snapshot(spark, tables, end=str(_day(12))).collect()
    assert [(r["ticker"], r["c_date"], r["start_date"], [e["volume"] for e in r["price"]]) for r in row] == [
        ("A", _day(12), _day(1), [9, 8, 7, 6, 5, 4, 3])
    ]
