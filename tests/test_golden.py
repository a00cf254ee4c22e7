"""The detector's semantics on the hand-built fixture."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest

from daywatch.operators import reports, scope
from daywatch.operators.scoring import Thresholds, daily_counts, detect, flag_days, score_days, scored_events
from daywatch.sources.normalise import prepare_events
from tests import golden

E = "entity"


@pytest.fixture(scope="module")
def events(spark):
    return prepare_events(golden.events(spark), time_col="ts").cache()


def _flagged(df):
    return sorted(((r[E] or "<null>"), r["transaction_date"]) for r in df.collect())


def test_fixture_size(events):
    assert events.count() == 506


def test_scores_per_series(events):
    scored = score_days(daily_counts(scope.between_dates(events), E), E)
    rows = {(r[E], r["transaction_date"]): r for r in scored.collect()}
    last = {k: r for k, r in rows.items()}
    spike = max((r for r in last.values() if r[E] == "spike"), key=lambda r: r["txn_count"])
    assert spike["mean_count"] == pytest.approx(3.0)
    assert spike["std_count"] == pytest.approx(4.358899, abs=1e-6)
    assert spike["z_score"] == pytest.approx(4.358899, abs=1e-6)
    dip = min((r for r in last.values() if r[E] == "dip"), key=lambda r: r["txn_count"])
    assert dip["z_score"] == pytest.approx(-4.358899, abs=1e-6)
    flat = [r for r in last.values() if r[E] == "flat"]
    assert all(r["z_score"] == 0.0 and r["std_count"] == 0.0 for r in flat)
    edge = max((r for r in last.values() if r[E] == "edge"), key=lambda r: r["txn_count"])
    assert edge["z_score"] == 3.0
    single = [r for r in last.values() if r[E] == "single"]
    assert single[0]["z_score"] == 0.0 and single[0]["days_observed"] == 1
    gaps = [r for r in last.values() if r[E] == "gaps"]
    assert len(gaps) == 10 and all(r["mean_count"] == 4.0 for r in gaps)
    for r in scored.collect():
        assert abs(r["z_score"]) <= math.sqrt(r["days_observed"] - 1) + 1e-12


CASES = [
    # (thresholds, start, end, entities, flagged entities, total, days, flagged events, daily rows)
    (Thresholds(), None, None, None, {"spike", "dip", "edge", "<null>"}, 476, 4, 25, 112),
    (Thresholds(min_count=2), None, None, None, {"spike", "edge", "<null>"}, 476, 3, 24, 112),
    (Thresholds(z=2.5), None, None, None, {"spike", "dip", "edge", "<null>"}, 476, 4, 25, 112),
    (Thresholds(z=2.5, min_days=5), None, None, None, {"spike", "dip", "edge", "short", "<null>"}, 476, 5, 75, 112),
    (Thresholds(z=3.5), None, None, None, {"spike", "dip", "<null>"}, 476, 3, 23, 112),
    (Thresholds(z=5.0), None, None, None, set(), 476, 0, 0, 112),
    (Thresholds(), "2024-01-01", "2024-01-19", None, {"edge"}, 433, 1, 2, 109),
    (Thresholds(), None, None, ["spike", "flat"], {"spike"}, 120, 1, 22, 32),
    (Thresholds(), "2024-02-01", "2024-02-02", None, set(), 0, 0, 0, 0),
]


@pytest.mark.parametrize("t,start,end,ents,flagged,total,days,fevents,daily", CASES)
def test_dashboard_cases(events, t, start, end, ents, flagged, total, days, fevents, daily):
    scoped = scope.only_entities(scope.between_dates(events, start, end), E, ents)
    scored = scored_events(scoped, E)
    anomalies = detect(scoped, E, t)
    assert {e for e, _ in _flagged(anomalies)} == flagged
    m = reports.summarize(scored, E, t).collect()[0]
    assert (m["total_txns"], m["flagged_days"], m["flagged_txns"]) == (total, days, fevents)
    assert m["flagged_share"] == (0.0 if total == 0 else pytest.approx(fevents / total))
    assert scored.count() == daily
    keys = reports.flagged_keys(anomalies, E)
    assert reports.flagged_events(scoped, keys, E).count() == fevents


def test_no_date_filter_counts_null_day(events):
    flagged = detect(events, E)
    got = {(r[E] or "<null>"): r for r in flagged.collect()}
    assert set(got) == {"spike", "dip", "edge", "<null>", "undated"}
    und = got["undated"]
    assert und["transaction_date"] is None and und["txn_count"] == 30
    assert und["z_score"] == pytest.approx(3.162278, abs=1e-6)
    m = reports.summarize(scored_events(events, E), E).collect()[0]
    assert (m["total_txns"], m["flagged_days"], m["flagged_txns"]) == (506, 5, 25)


def test_annotated_series_marks_joinable_days_only(events):
    series = reports.annotate(scored_events(scope.between_dates(events), E), E).collect()
    assert len(series) == 112
    marked = [r for r in series if r["is_anomaly"]]
    assert sorted(r[E] for r in marked) == ["dip", "edge", "spike"]
    unmarked = [r for r in series if not r["is_anomaly"]]
    assert len(unmarked) == 109
    assert all(r["z_score"] is None and r["mean_count"] is None and r["std_count"] is None for r in unmarked)


def test_ranking_breaks_ties_by_entity_then_day(events):
    ranked = reports.ranked(detect(scope.between_dates(events), E, keep_exact=True), E).collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]
    # spike, dip and the NULL entity all reach |z| = sqrt(19); NULL sorts first
    assert [r[E] for r in ranked] == [None, "dip", "spike", "edge"]


def test_ranking_without_limit_numbers_every_row(events):
    scored = score_days(daily_counts(scope.between_dates(events), E), E, keep_exact=True)
    ranked = reports.ranked(scored, E, limit=None).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 113))
    mags = [abs(r["z_score"]) for r in ranked]
    assert mags == sorted(mags, reverse=True)


def test_equal_scores_rank_by_entity(spark):
    # 12/sqrt(12) and 36/sqrt(108) are equal, but differ in the last bit as floating-point numbers.
    exact = "decimal(38,0)"
    rows = spark.createDataFrame([("b", 12, 12), ("a", 36, 108), ("c", -4, 1), ("d", 0, 0)], f"{E} string, d long, v long")
    scored = rows.selectExpr(
        E, "date'2025-01-01' as transaction_date", "1L as txn_count", "1D as mean_count", "1D as std_count", "12L as days_observed",
        "if(v = 0, 0D, d / sqrt(v)) as z_score", f"cast(d as {exact}) as _dev", f"cast(v as {exact}) as _var",
    )
    assert [r[E] for r in reports.ranked(scored, E).collect()] == ["c", "a", "b", "d"]


@pytest.mark.parametrize("z", [1.5, 2.5, 3.0, 3.5])
def test_threshold_is_exact(spark, z):
    chance = random.Random(6)
    series = {f"e{i}": [chance.choice((1, 1, 1, 2, 4, 6, 9)) for _ in range(chance.randint(10, 16))] for i in range(300)}
    # The last day's score is 2.49981.
    series["just below"] = [1, 1, 2, 4, 1, 1, 1, 1, 1, 6]
    rows = [(e, dt.date(2025, 1, 1 + day), c) for e, counts in series.items() for day, c in enumerate(counts)]
    daily = spark.createDataFrame(rows, f"{E} string, transaction_date date, txn_count long")
    got = {(r[E], r["transaction_date"]) for r in flag_days(score_days(daily, E, keep_exact=True), Thresholds(z=z)).collect()}
    want = set()
    for e, day, c in rows:
        n, s, q = len(series[e]), sum(series[e]), sum(x * x for x in series[e])
        spread = n * q - s * s
        if spread and Fraction((n * c - s) ** 2, spread) >= Fraction(z) ** 2:
            want.add((e, day))
    assert got == want
