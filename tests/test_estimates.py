"""Queries without an exact answer: held-out quality of the fraud score and the
error bounds of the estimates, checked on the feed tables."""

import json
import math
import os

import pytest

from daywatch.plans import classifier, detector
from daywatch.plans import reference_sql as R
from tests.compare import duck


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_fraud_score_quality_and_outputs(spark, sf01, tmp_path):
    out = str(tmp_path / "model")
    scores = classifier.fraud_scores(spark, sf01, out=out)
    report = json.loads(spark.read.text(f"{out}/quality").collect()[0][0])
    assert report["features"] == classifier.FEATURES
    assert report["pooled_auc"] >= 0.75
    assert os.path.isdir(f"{out}/model")
    rows = scores.collect()
    assert len(rows) == detector.order_daily_scores(spark, sf01).count()
    assert all(0.0 <= r["fraud_score"] <= 1.0 for r in rows)
    again = {(r[0], r[1]): r[2] for r in classifier.fraud_scores(spark, sf01, out=str(tmp_path / "m2")).collect()}
    assert all(math.isclose(again[(r[0], r[1])], r[2], rel_tol=1e-9, abs_tol=1e-12) for r in rows[:500])


def test_estimates_against_exact_counts(spark, sf001):
    exact = duck(sf001, f"SELECT COUNT(DISTINCT orderservice) FROM ({R.DISTINCT_ORDERS})")[1][0][0]
    est = detector.approx_distinct_orders(spark, sf001).collect()[0][0]
    assert abs(est - exact) / exact <= 0.05

    _, daily = duck(sf001, R.DAILY_COUNTS)
    per = {}
    for os_, _, c in daily:
        per.setdefault(os_, []).append(c)
    got = {r["orderservice"]: r for r in detector.approx_quantiles(spark, sf001).collect()}
    assert set(got) == set(per)
    for key, counts in per.items():
        counts.sort()
        n = len(counts)
        assert got[key]["days_observed"] == n
        for col, p in (("p50", 0.5), ("p95", 0.95)):
            target = math.ceil(p * n - 1e-9)
            ranks = [i + 1 for i, v in enumerate(counts) if v == got[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)

    total = sum(c for _, _, c in daily)
    volume = {}
    for os_, _, c in daily:
        volume[os_] = volume.get(os_, 0) + c
    heavy = {r["orderservice"]: r for r in detector.heavy_orders(spark, sf001).collect()}
    must = {k for k, v in volume.items() if k is not None and v >= 0.01 * total}
    never = {k for k, v in volume.items() if v < 0.009 * total}
    assert must <= set(heavy) and not (never & set(heavy))
    for k, r in heavy.items():
        assert abs(r["approx_txns"] - volume[k]) <= 0.001 * total
        assert r["share"] == pytest.approx(r["approx_txns"] / total)
