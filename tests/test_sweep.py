"""The settings sweep equals one separate detector run per setting."""

import datetime as dt
import random

from daywatch.operators import scope
from daywatch.operators.scoring import Thresholds, daily_counts, detect
from daywatch.operators.sweep import sweep_flags, sweep_metrics, with_scope_ids

D0 = dt.date(2025, 1, 1)


def _events(spark):
    rng = random.Random(11)
    rows = []
    for e in ["A", "B", "C", None]:
        for d in range(40):
            c = rng.randint(1, 4) + (25 if rng.random() < 0.06 else 0)
            rows += [(e, D0 + dt.timedelta(days=d))] * c
    return spark.createDataFrame(rows, "orderservice string, transaction_date date")


# Made-up saved settings: shared scopes, lists in another order or with repeats,
# an empty list (all orders), an empty date range and open bounds.
SETTINGS = [
    (1, 3.0, 10, 1, None, None, None),
    (2, 2.0, 10, 1, None, None, []),
    (3, 1.5, 5, 3, None, None, None),
    (4, 2.0, 8, 1, D0 + dt.timedelta(days=5), D0 + dt.timedelta(days=30), None),
    (5, 1.5, 5, 1, None, None, ["B", "A"]),
    (6, 2.5, 5, 1, None, None, ["A", "B", "A"]),
    (7, 2.0, 5, 1, D0 + dt.timedelta(days=20), D0 + dt.timedelta(days=10), None),
    (8, 1.0, 5, 1, D0 + dt.timedelta(days=10), None, ["C"]),
]
SCHEMA = (
    "setting_id long, z_threshold double, min_days int, min_count int, start_date date, end_date date, "
    "orderservices array<string>"
)


def test_each_setting_equals_a_separate_run(spark):
    events = _events(spark)
    settings = spark.createDataFrame(SETTINGS, SCHEMA)
    got = {}
    for r in sweep_flags(daily_counts(events, "orderservice"), settings, "orderservice").collect():
        got.setdefault(r["setting_id"], set()).add(tuple(r)[1:])
    metrics = {r["setting_id"]: r for r in sweep_metrics(daily_counts(events, "orderservice"), settings, "orderservice").collect()}
    for sid, z, md, mc, start, end, orders in SETTINGS:
        scoped = scope.only_entities(scope.between_dates(events, start, end), "orderservice", orders)
        want = {tuple(r) for r in detect(scoped, "orderservice", Thresholds(z=z, min_days=md, min_count=mc)).collect()}
        assert got.get(sid, set()) == want, sid
        assert metrics[sid]["total_txns"] == scoped.count()
        assert metrics[sid]["flagged_days"] == len(want)


def test_days_meet_scopes_by_equal_keys(spark):
    flags = sweep_flags(daily_counts(_events(spark), "orderservice"), spark.createDataFrame(SETTINGS, SCHEMA), "orderservice")
    assert "NestedLoop" not in flags._jdf.queryExecution().executedPlan().toString()


def test_equal_scopes_share_an_id(spark):
    ids = {r["setting_id"]: r["scope_id"] for r in with_scope_ids(spark.createDataFrame(SETTINGS, SCHEMA)).collect()}
    assert ids[1] == ids[2] == ids[3]
    assert ids[5] == ids[6]
    assert len(set(ids.values())) == 5
