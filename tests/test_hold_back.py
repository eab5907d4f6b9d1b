"""A model whose rules fail is held back, with the models that read it."""

from __future__ import annotations

import os

from barwise.operators.quality import Rule
from barwise.plans import build


def test_failing_rules_hold_back_a_model_and_its_readers(spark, tmp_path, monkeypatch):
    models = [
        ("base", ("details",), lambda t: t["details"]),
        ("mart", ("base",), lambda t: t["base"].selectExpr("ticker", "sector")),
        ("other", ("history",), lambda t: t["history"]),
    ]
    monkeypatch.setattr(build, "MODELS", models)
    monkeypatch.setattr(build, "MODEL_RULES", {"base": [Rule("unique", "ticker")], "mart": [Rule("not_null", "ticker")]})
    out = str(tmp_path)

    def run(tickers, day):
        details = spark.createDataFrame([(t, "Energy") for t in tickers], "ticker string, sector string")
        _, report = build.build_models(spark, spark.createDataFrame([(day,)], "day int"), details, out)
        return {r.model: (r.failures > 0, r.held_back) for r in report.collect()}

    def published(model, column):
        return sorted(r[0] for r in spark.read.parquet(os.path.join(out, model)).select(column).collect())

    assert run(["A", "B"], 1) == {"base": (False, False), "mart": (False, False)}
    assert run(["C", "C"], 2) == {"base": (True, True), "mart": (False, True)}
    assert published("base", "ticker") == published("mart", "ticker") == ["A", "B"]  # the last good build stays
    assert published("other", "day") == [2]


def test_added_rule_holds_back_without_changing_row_counts(spark, tmp_path, monkeypatch):
    models = [("base", ("details",), lambda t: t["details"]), ("mart", ("base",), lambda t: t["base"]), ("other", ("history",), lambda t: t["history"])]
    monkeypatch.setattr(build, "MODELS", models)
    details = spark.createDataFrame([("A", None), ("B", "Energy")], "ticker string, sector string")
    history = spark.createDataFrame([(1,)], "day int")

    def run(rules):
        summary, _ = build.build_models(spark, history, details, str(tmp_path), rules)
        return {tuple(r) for r in summary.collect()}

    assert run({}) == {("base", 2, 0, False), ("mart", 2, 0, False), ("other", 1, 0, False)}
    assert run({"base": [Rule("not_null", "sector")]}) == {("base", 2, 1, True), ("mart", 2, 0, True), ("other", 1, 0, False)}
