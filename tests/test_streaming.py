"""Streaming jobs on small feed files written here: restarts neither lose nor
double-count rows, flags follow the latest counts, and late rows beyond the
watermark are dropped."""

import datetime as dt
import json

import pytest

from daywatch.operators.scoring import detect
from daywatch.sources.batchlog import BatchLog
from daywatch.sources.normalise import prepare_events
from daywatch.sources.tables import SERVICE_TXNS_SCHEMA
from daywatch.streaming import daily
from tests.compare import same_rows, spark_rows

T0 = dt.datetime(2025, 1, 1, 12, 0)


def _rows(spec, ingested):
    """Made-up feed rows for the tests. ``spec``: (order, day offset, count);
    timestamps as raw text."""
    out = []
    txn = 0
    for order, day, count in spec:
        for i in range(count):
            txn += 1
            ts = (T0 + dt.timedelta(days=day, minutes=i)).strftime("%Y-%m-%d %H:%M:%S")
            out.append((txn + day * 1000, 1, order, ts, 1, 1, "X", "", 1, 1.0, "card", "app", "posted", ingested))
    return out


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SERVICE_TXNS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _history(order, days, base, burst_day=None, burst=0):
    return [(order, d, base + (burst if d == burst_day else 0)) for d in range(days)]


@pytest.mark.parametrize("every", [None, 2])
def test_daily_counts_survive_restart(spark, tmp_path, every):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = _rows(_history("A", 12, 2) + [(None, 0, 3)], T0)
    second = _rows(_history("A", 12, 1) + [("B", 3, 4), (None, 0, 1)], T0 + dt.timedelta(days=30))
    # copies of earlier rows delivered again: each copy counts
    second += first[:5]
    _write(spark, first, src)
    daily.start_daily_counts(spark, src, out, ck, max_files=1, snapshot_every=every)
    for part in (second[:10], second[10:20], second[20:]):
        _write(spark, part, src)
    daily.start_daily_counts(spark, src, out, ck, max_files=1, snapshot_every=every)
    daily.start_daily_counts(spark, src, out, ck, snapshot_every=every)
    got = daily.current_daily_counts(spark, out)
    if every:
        assert BatchLog(spark, out).base() > 0
    events = prepare_events(spark.createDataFrame(first + second, SERVICE_TXNS_SCHEMA))
    want = events.groupBy("orderservice", "transaction_date").count()
    ok, why = same_rows(spark_rows(got), spark_rows(want))
    assert ok, why


@pytest.mark.parametrize("every", [None, 1])
def test_anomaly_state_follows_latest_counts(spark, tmp_path, every):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # a burst on day 11 is flagged at first...
    first = _rows(_history("A", 12, 2, burst_day=11, burst=20), T0)
    _write(spark, first, src)
    daily.start_anomaly_state(spark, src, out, ck, snapshot_every=every)
    flagged = daily.current_anomalies(spark, out).collect()
    assert [(r["orderservice"], r["txn_count"]) for r in flagged] == [("A", 22)]
    # ...and withdrawn once late rows make every day as busy
    late = _rows([("A", d, 20) for d in range(11)], T0 + dt.timedelta(days=40))
    _write(spark, late[: len(late) // 2], src)
    _write(spark, late[len(late) // 2 :], src)
    daily.start_anomaly_state(spark, src, out, ck, max_files=1, snapshot_every=every)
    got = daily.current_anomalies(spark, out)
    want = detect(prepare_events(spark.createDataFrame(first + late, SERVICE_TXNS_SCHEMA)), "orderservice")
    ok, why = same_rows(spark_rows(got), spark_rows(want))
    assert ok, why
    assert got.count() == 0
    if every:
        assert BatchLog(spark, out).base() > 0


def test_alerts_drop_rows_beyond_watermark(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # days 14 and 15 move the watermark past the end of the burst day
    hist = _history("A", 16, 2, burst_day=12, burst=30)
    batches = [_rows([h], T0 + dt.timedelta(days=h[1], hours=1)) for h in hist]
    # a far-future stamp is not trusted to move event time
    batches.append(_rows([("A", 400, 1)], T0 + dt.timedelta(days=16)))
    for b in batches:
        _write(spark, b, src)
    daily.start_alerts(spark, src, out, ck, lateness="1 day", max_files=1, snapshot_every=4)
    # rows for day 2 arriving now are far behind the watermark and must be dropped
    _write(spark, _rows([("A", 2, 50)], T0 + dt.timedelta(days=17)), src)
    daily.start_alerts(spark, src, out, ck, lateness="1 day", max_files=1, snapshot_every=4)
    alerts = daily.stored_alerts(spark, out).collect()
    assert [(r["orderservice"], r["transaction_date"], r["txn_count"]) for r in alerts] == [
        ("A", (T0 + dt.timedelta(days=12)).date(), 32)
    ]


def test_totals_of_all_days_are_kept_on_disk(spark, tmp_path):
    _write(spark, _rows(_history("A", 3, 2), T0), str(tmp_path / "in"))
    query = daily.start_daily_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    states = [s for p in query.recentProgress for s in json.loads(p.json)["stateOperators"]]
    assert states and all(any("rocksdb" in name for name in s["customMetrics"]) for s in states)
    assert all(spark.conf.get(name, None) is None for name in daily.DISK_STATE)


@pytest.fixture
def written(monkeypatch):
    """Tables that a stream writes, with the data frames written to them."""
    frames, write = {}, BatchLog.write
    monkeypatch.setattr(BatchLog, "write", lambda log, table, df, batch: (frames.setdefault(table, df), write(log, table, df, batch))[1])
    return frames


def test_a_micro_batch_is_aggregated_once(spark, tmp_path, written):
    _write(spark, _rows(_history("A", 3, 2), T0), str(tmp_path / "in"))
    daily.start_anomaly_state(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert written["touched"].inputFiles()


def test_alerts_join_the_stored_days_once(spark, tmp_path, written, capsys):
    _write(spark, _rows(_history("A", 3, 2), T0), str(tmp_path / "in"))
    daily.start_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    capsys.readouterr()
    written["alerts"].explain()
    assert capsys.readouterr().out.count("Join ") == 1
