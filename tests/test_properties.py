"""Laws of the detector, checked on generated tables against an exact model."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daywatch.operators import reports, scope
from daywatch.operators.scoring import Thresholds, detect, flag_days, score_days, scored_events

D0 = dt.date(2025, 1, 1)
ENTITIES = st.sampled_from(["a", "B", "b ", "c", None])
ROWS = st.lists(
    st.tuples(ENTITIES, st.integers(0, 24), st.integers(1, 30)),
    min_size=1,
    max_size=60,
)


def _expand(spec):
    rows = []
    for e, day, c in spec:
        rows += [(e, D0 + dt.timedelta(days=day))] * c
    return rows


def _model(rows, z=3, min_days=10, min_count=1):
    per = defaultdict(Counter)
    for e, d in rows:
        per[e][d] += 1
    out = {}
    for e, cnt in per.items():
        n, s, q = len(cnt), sum(cnt.values()), sum(v * v for v in cnt.values())
        v = n * q - s * s
        for d, c in cnt.items():
            if n >= min_days and c >= min_count and v > 0 and (n * c - s) ** 2 >= Fraction(z) ** 2 * v:
                out[(e, d)] = c
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "orderservice string, transaction_date date")


def _keys(df):
    return {(r["orderservice"], r["transaction_date"]): r["txn_count"] for r in df.collect()}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(ROWS)
def test_detector_matches_exact_model(spark, spec):
    rows = _expand(spec)
    assert _keys(detect(_df(spark, rows), "orderservice")) == _model(rows)


@SETTINGS
@given(ROWS, st.sampled_from([1.5, 2.0, 2.5]))
def test_higher_threshold_gives_subset(spark, spec, z):
    df = _df(spark, _expand(spec))
    low = _keys(detect(df, "orderservice", Thresholds(z=z, min_days=5)))
    high = _keys(detect(df, "orderservice", Thresholds(z=z + 1.0, min_days=5)))
    longer = _keys(detect(df, "orderservice", Thresholds(z=z, min_days=8)))
    assert set(high) <= set(low) and set(longer) <= set(low)


@SETTINGS
@given(ROWS)
def test_entity_filter_commutes_with_scoring(spark, spec):
    df = _df(spark, _expand(spec))
    t = Thresholds(z=1.5, min_days=3)
    full = {k: v for k, v in _keys(detect(df, "orderservice", t)).items() if k[0] in ("a", "B")}
    part = _keys(detect(scope.only_entities(df, "orderservice", ["a", "B"]), "orderservice", t))
    assert part == full


@SETTINGS
@given(ROWS)
def test_order_and_partitioning_do_not_matter(spark, spec):
    rows = _expand(spec)
    a = _keys(detect(_df(spark, rows).repartition(7), "orderservice", Thresholds(z=1.5, min_days=3)))
    b = _keys(detect(_df(spark, rows[::-1]).coalesce(1), "orderservice", Thresholds(z=1.5, min_days=3)))
    assert a == b


@SETTINGS
@given(ROWS)
def test_daily_counts_sum_to_rows(spark, spec):
    rows = _expand(spec)
    scored = scored_events(_df(spark, rows), "orderservice")
    m = reports.summarize(scored, "orderservice").collect()[0]
    assert m["total_txns"] == len(rows)
    for r in scored.collect():
        assert r["z_score"] ** 2 <= r["days_observed"] - 1 + 1e-9


def test_huge_counts_are_ranked(spark):
    """A thousand days of about 10**11 rows each, one of them twice as many."""
    rows = [("big", dt.date(2022, 1, 1) + dt.timedelta(i), 10**11 * (1 + (i == 500)) + i) for i in range(1000)]
    rows += [("small", dt.date(2022, 1, 1) + dt.timedelta(i), 1 + 8 * (i == 3)) for i in range(20)]
    daily = spark.createDataFrame(rows, "k string, transaction_date date, txn_count long")
    found = reports.ranked(flag_days(score_days(daily, "k", keep_exact=True), keep_exact=True), "k", limit=5).collect()
    assert [r["k"] for r in found] == ["big", "small"]
