"""Generated histories: compaction and tagging agree with brute force in Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barwise.operators.history import audit_duplicates, compact_history, tag_duplicates
from barwise.sources.tables import HISTORY_SCHEMA

maybe_price = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0]))
rows = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB", None]),
        st.sampled_from([dt.date(2024, 1, 2), dt.date(2024, 1, 3)]),
        maybe_price, maybe_price, maybe_price, maybe_price, maybe_price,
        st.one_of(st.none(), st.integers(1, 3)),
        st.one_of(st.none(), st.sampled_from([dt.date(2024, 1, 3), dt.date(2024, 2, 1)])),
    ),
    min_size=0,
    max_size=25,
)


def _desc_nulls_last(v):
    return (0, 0) if v is None else (1, v)


def brute_compact(data):
    best = {}
    for r in data:
        if r[0] is None:
            continue
        t, d, o, c, v, h, lo, rn, up = r
        key = (_desc_nulls_last(up), _desc_nulls_last(v), _desc_nulls_last(c), _desc_nulls_last(o),
               _desc_nulls_last(h), _desc_nulls_last(lo), (0, 0) if rn is None else (1, -rn))
        if (t, d) not in best or key > best[(t, d)][0]:
            best[(t, d)] = (key, r)
    return sorted((r for _, r in best.values()), key=repr)


settings.register_profile("spark", max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


@given(rows)
def test_compaction_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, HISTORY_SCHEMA)
    got = sorted((tuple(r) for r in compact_history(df).collect()), key=repr)
    assert got == brute_compact(data)


@given(rows)
def test_tags_number_each_key_without_gaps(spark, data):
    batch = spark.createDataFrame(data, HISTORY_SCHEMA).where("ticker IS NOT NULL").select(
        "ticker", "date", "open", "close", "volume", "high", "low"
    )
    per_key = {}
    for r in tag_duplicates(batch, dt.date(2024, 3, 1)).collect():
        per_key.setdefault((r.ticker, r.date), []).append(r.rn)
    for ranks in per_key.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


@given(rows)
def test_audit_counts_match_brute_force(spark, data):
    row = audit_duplicates(spark.createDataFrame(data, HISTORY_SCHEMA)).first()
    keyed = [(r[0], r[1]) for r in data if r[0] is not None]
    copies = {k: keyed.count(k) for k in set(keyed)}
    assert row.total_rows == len(data)
    assert row.rows_rn_over_1 == sum(1 for r in data if r[7] is not None and r[7] > 1)
    assert row.repeated_keys == sum(1 for n in copies.values() if n > 1)
    assert row.surplus_rows == len(keyed) - len(copies)
    assert row.passed == (row.rows_rn_over_1 == 0)


@given(rows)
def test_batch_audit_equals_audit_of_tagged_batch(spark, data):
    from barwise.operators.history import audit_batch, tag_duplicates

    batch = spark.createDataFrame(data, HISTORY_SCHEMA).where("ticker IS NOT NULL").select(
        "ticker", "date", "open", "close", "volume", "high", "low"
    )
    direct = tuple(audit_batch(batch).first())
    tagged = tuple(audit_duplicates(tag_duplicates(batch, dt.date(2024, 3, 1))).first())
    assert direct == tagged
