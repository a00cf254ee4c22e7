"""Alternative baselines and estimates against brute-force Python versions on
small tables built here, with odd rows (NULL keys, repeated rows, gaps)."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from math import sqrt

import pytest

from daywatch import runtime
from daywatch.functions.keys import canonical_key
from daywatch.operators import baselines, sketches, versions
from daywatch.operators.scoring import daily_counts
from daywatch.plans import detector
from daywatch.sources.tables import SERVICE_TXNS_SCHEMA

D0 = dt.date(2025, 1, 1)


def _events(seed: int, entities=("a", "b", "c", None), days=60):
    rng = random.Random(seed)
    rows = []
    for e in entities:
        base = rng.randint(1, 6)
        for d in range(days):
            if rng.random() < 0.15:
                continue  # a gap: no rows that day
            c = base + rng.randint(0, 2)
            if rng.random() < 0.05:
                c += rng.randint(10, 40)  # a burst
            rows += [(e, D0 + dt.timedelta(days=d))] * c
    return rows


def _daily(rows):
    per = defaultdict(Counter)
    for e, d in rows:
        per[e][d] += 1
    return per


@pytest.fixture(scope="module")
def sample(spark):
    rows = _events(7)
    df = spark.createDataFrame(rows, "orderservice string, transaction_date date")
    return rows, daily_counts(df, "orderservice").cache()


def _key(e, d):
    return (e, d)


def test_trailing_matches_brute_force(sample):
    rows, daily = sample
    want = {}
    for e, cnt in _daily(rows).items():
        for d, c in cnt.items():
            window = [v for k, v in cnt.items() if d - dt.timedelta(days=28) <= k <= d - dt.timedelta(days=1)]
            n, s, q = len(window), sum(window), sum(v * v for v in window)
            v = n * q - s * s
            if n >= 10 and v > 0 and (n * c - s) ** 2 >= 9 * v:
                want[_key(e, d)] = (c, s / n, sqrt(v) / n, n, (n * c - s) / sqrt(v))
    got = {_key(r[0], r[1]): tuple(r[2:]) for r in baselines.trailing(daily, "orderservice").collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def _trim_model(counts, z=3, min_days=10, min_count=1):
    t2 = Fraction(z) ** 2
    rounds, r = {}, 0
    while True:
        free = [i for i in range(len(counts)) if i not in rounds]
        n, s, q = len(free), sum(counts[i] for i in free), sum(counts[i] ** 2 for i in free)
        v = n * q - s * s
        new = [i for i in free if n >= min_days and counts[i] >= min_count and v > 0 and (n * counts[i] - s) ** 2 >= t2 * v]
        if not new:
            return rounds, (n, s, v)
        for i in new:
            rounds[i] = r
        r += 1


def test_trimmed_matches_iterative_model(sample):
    rows, daily = sample
    want = {}
    for e, cnt in _daily(rows).items():
        days = sorted(cnt)
        counts = [cnt[d] for d in days]
        rounds, (n, s, v) = _trim_model(counts)
        for i, rd in rounds.items():
            z = 0.0 if v == 0 else (n * counts[i] - s) / sqrt(v)
            want[_key(e, days[i])] = (counts[i], s / n, sqrt(v) / n, n, z, rd)
    got = {_key(r[0], r[1]): tuple(r[2:]) for r in baselines.trimmed(daily, "orderservice").collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)
    assert any(v[-1] > 0 for v in want.values())


def test_robust_matches_median_model(sample):
    rows, daily = sample
    want = {}
    for e, cnt in _daily(rows).items():
        vals = list(cnt.values())
        med = statistics.median(vals)
        mad = statistics.median([abs(v - med) for v in vals])
        for d, c in cnt.items():
            rz = 0.0 if mad == 0 else (c - med) / (1.4826 * mad)
            if len(vals) >= 10 and abs(rz) >= 3.5:
                want[_key(e, d)] = (c, med, mad, len(vals), rz)
    got = {_key(r[0], r[1]): tuple(r[2:]) for r in baselines.robust(daily, "orderservice").collect()}
    assert set(got) == set(want) and want
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_amount_scores(spark):
    rows = []
    for d in range(20):
        rows += [("a", D0 + dt.timedelta(days=d), 10.0), ("a", D0 + dt.timedelta(days=d), None)]
    rows += [("a", D0 + dt.timedelta(days=20), 500.0), ("b", D0, None), ("a", D0 + dt.timedelta(days=21), -30.0)]
    df = spark.createDataFrame(rows, "orderservice string, transaction_date date, amount double")
    got = baselines.amount_scores(df, "orderservice").collect()
    totals = [10.0] * 20 + [500.0, -30.0]
    mean = sum(totals) / len(totals)
    std = sqrt(sum((x - mean) ** 2 for x in totals) / len(totals))
    assert [(r["transaction_date"], r["daily_amount"]) for r in got] == [(D0 + dt.timedelta(days=20), 500.0)]
    assert got[0]["z_score"] == pytest.approx((500.0 - mean) / std)


def test_canonical_key_folds_spellings(spark):
    # made-up order identifiers in the spellings the feed is known to carry
    df = spark.createDataFrame(
        [("OS-000-0000001",), ("os-000-0000001",), ("OS-000-0000001 ",), ("OS‐000‐0000001",), ("   ",), (None,)], "k string"
    )
    got = [r[0] for r in df.select(canonical_key("k")).collect()]
    assert got == ["OS-000-0000001"] * 4 + [None, None]


def test_sketch_bounds(spark):
    rng = random.Random(3)
    rows = [(f"k{rng.randint(0, 2000)}",) for _ in range(20000)] + [("hot",)] * 9000 + [(None,)] * 10
    df = spark.createDataFrame(rows, "orderservice string")
    exact = len({r[0] for r in rows if r[0] is not None})
    est = sketches.approx_distinct(df, "orderservice").collect()[0][0]
    assert abs(est - exact) / exact <= 0.05
    heavy = {r[0]: r for r in sketches.heavy_entities(df, "orderservice").collect()}
    assert set(heavy) == {"hot"}
    assert heavy["hot"]["approx_txns"] == 9000.0


def test_quantile_ranks_within_bound(sample):
    rows, daily = sample
    got = {r[0]: r for r in sketches.approx_count_quantiles(daily, "orderservice").collect()}
    for e, cnt in _daily(rows).items():
        vals = sorted(cnt.values())
        n = len(vals)
        for col, p in (("p50", 0.5), ("p95", 0.95)):
            target = -(-int(p * n * 100) // 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[e][col]]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
        assert got[e]["days_observed"] == n


def test_latest_versions_and_redeliveries(spark):
    t = dt.datetime(2025, 1, 1, 10)
    rows = [
        (1, 1, t), (1, 1, t), (1, 2, t + dt.timedelta(days=2)),
        (2, 1, t), (3, 1, t + dt.timedelta(days=1)), (3, 1, t + dt.timedelta(days=1)), (3, 1, t + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, "txn_id long, revision int, ingested_at timestamp")
    latest = {(r["txn_id"], r["revision"]) for r in versions.latest_versions(df).collect()}
    assert latest == {(1, 2), (2, 1), (3, 1)}
    rep = {r["ingested_date"]: (r["txn_rows"], r["extra_copies"]) for r in versions.redeliveries(df).collect()}
    assert rep == {dt.date(2025, 1, 1): (3, 1), dt.date(2025, 1, 2): (3, 2), dt.date(2025, 1, 3): (1, 0)}


def _partitioned_by(df, capsys):
    """The plan's shuffles by keys, as text."""
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]


def test_tasks_of_latest_versions_do_not_grow_with_the_table(spark, monkeypatch, capsys):
    monkeypatch.setattr(runtime, "TASK_ROWS", 10)
    txns = spark.range(200).selectExpr("id as txn_id", "1 as revision")
    shuffles = _partitioned_by(versions.latest_versions(txns), capsys)
    assert len(shuffles) == 1 and ", 20)" in shuffles[0]


def test_tasks_of_redeliveries_do_not_grow_with_the_table(spark, monkeypatch, capsys):
    monkeypatch.setattr(runtime, "TASK_ROWS", 10)
    txns = spark.range(200).selectExpr("id as txn_id", "id % 3 as revision", "timestamp'2025-01-01' as ingested_at")
    by_key = [s for s in _partitioned_by(versions.redeliveries(txns), capsys) if "txn_id" in s]
    assert len(by_key) == 1 and ", 20)" in by_key[0]


def test_tasks_of_channel_and_payment_counts_do_not_grow_with_the_feed(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(runtime, "TASK_ROWS", 10)
    made = {"orderservice": "cast(id as string)", "transaction_timestamp": "'2025-01-05 10:00:00'"}
    columns = [f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in SERVICE_TXNS_SCHEMA]
    spark.range(200).selectExpr(columns).write.parquet(f"{tmp_path}/service_txns.parquet")
    shuffles = _partitioned_by(detector.channel_payment_anomalies(spark, str(tmp_path)), capsys)
    # The second one has a row for the channel and one for the payment method.
    assert [", 20)" in s or ", 40)" in s for s in shuffles] == [True, True]
