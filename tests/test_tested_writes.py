"""Data tests counted while a table is written."""

from __future__ import annotations

import pytest

from barwise.operators.quality import Rule, rule_counts, write_tested

RULES = [
    Rule("unique", "k"), Rule("not_null", "k"), Rule("between", "share", lo=0.0, hi=1.0),
    Rule("accepted_values", "label", values=("a", "b")), Rule("column_type", "share", type_="DOUBLE"),
    Rule("column_type", "k", type_="DATE"), Rule("unique", "label"),
]
SCHEMA = "k int, share double, label string"


@pytest.mark.parametrize(
    ("rows", "failures"),
    [
        ([(1, 0.5, "a"), (1, 1.5, "c"), (None, float("nan"), None), (None, None, "b"), (2, 0.0, "b")], [2, 2, 2, 1, 0, 1, 2]),
        ([], [0, 0, 0, 0, 0, 1, 0]),
    ],
)
def test_failures_counted_in_the_write(spark, tmp_path, rows, failures):
    # Spread and grouped first, so that the counts come from several tasks behind a shuffle.
    df = spark.createDataFrame(rows, SCHEMA).repartition(4, "label")
    stored, n, results = write_tested(df, str(tmp_path / "table"), RULES)
    assert (n, [f for _, _, f in results]) == (len(rows), failures)
    assert [(kind, column) for kind, column, _ in results] == [(r.kind, r.column) for r in RULES]
    assert stored.count() == len(rows)
    assert rule_counts(stored, RULES) == (n, results)


def test_table_without_rules(spark, tmp_path):
    stored, n, results = write_tested(spark.range(3), str(tmp_path / "table"), [])
    assert (stored.count(), n, results) == (3, 3, [])
