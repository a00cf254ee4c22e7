"""Storing jobs: reruns replace, incremental runs agree with a full run for any
split of the feed into batches, and a stopped run is redone without double counting."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daywatch.operators import scope, versions
from daywatch.operators.scoring import detect
from daywatch.plans import feed, jobs
from daywatch.sources.batchlog import BatchLog
from tests.compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def raw(spark, small):
    return feed.raw_feed(spark, small).cache()


def _full_anomalies(spark, small):
    return spark_rows(detect(feed.dated_events(spark, small), "orderservice"))


def _cuts(raw, n):
    """``n - 1`` ingestion instants splitting the feed into ``n`` batches."""
    if n == 1:
        return []
    qs = raw.select(F.percentile_approx(F.unix_micros("ingested_at"), [i / n for i in range(1, n)], 1000)).collect()[0][0]
    return list(qs)


@pytest.mark.parametrize("n,every", [(1, None), (3, None), (7, 2), (7, 8)])
def test_incremental_equals_full_run_for_any_split(spark, small, raw, tmp_path, n, every):
    root = str(tmp_path / f"inc{n}-{every}")
    for cut in _cuts(raw, n):
        jobs.refresh_once(raw, root, until=cut, snapshot_every=every)
    jobs.refresh_once(raw, root, snapshot_every=every)
    assert not jobs.refresh_once(raw, root, snapshot_every=every)
    if every == 2:
        assert BatchLog(spark, root).base() > 1
    ok, why = same_rows(spark_rows(jobs.stored_anomalies(spark, root)), _full_anomalies(spark, small))
    assert ok, why


def test_incremental_redoes_a_stopped_run(spark, small, raw, tmp_path):
    root = str(tmp_path / "stopped")
    cut = _cuts(raw, 2)[0]
    jobs.refresh_once(raw, root, until=cut)
    # A second run that stopped after writing part of its batch and before committing.
    log = BatchLog(spark, root)
    partial = raw.limit(5).select("orderservice").distinct()
    log.write("touched", partial, 2)
    log.write("counts", spark.createDataFrame([("x", dt.date(2025, 1, 1), 999)], "orderservice string, transaction_date date, txn_count bigint"), 2)
    assert log.last_commit()[0] == 1
    jobs.refresh_once(raw, root)
    ok, why = same_rows(spark_rows(jobs.stored_anomalies(spark, root)), _full_anomalies(spark, small))
    assert ok, why


@pytest.mark.parametrize("n,every", [(1, None), (4, 2)])
def test_state_merge_equals_latest_versions(spark, raw, tmp_path, n, every):
    root = str(tmp_path / f"merge{n}-{every}")
    for cut in _cuts(raw, n):
        jobs.merge_once(raw, root, until=cut, snapshot_every=every)
    jobs.merge_once(raw, root, snapshot_every=every)
    got = jobs.stored_state(spark, root).select(*raw.columns)
    ok, why = same_rows(spark_rows(got), spark_rows(versions.latest_versions(raw)))
    assert ok, why


def test_state_merge_keeps_higher_revision_only(spark, tmp_path):
    # made-up transaction revisions arriving in two batches
    cols = "txn_id long, revision int, orderservice string, ingested_at timestamp"
    t0 = dt.datetime(2025, 1, 1)
    first = spark.createDataFrame([(1, 2, "new", t0), (2, 1, "a", t0)], cols)
    root = str(tmp_path / "rev")
    jobs.merge_once(first, root)
    late = spark.createDataFrame(
        [(1, 2, "new", t0), (1, 1, "old", t0 + dt.timedelta(days=1)), (2, 1, "a", t0), (3, 1, "b", t0 + dt.timedelta(days=1))],
        cols,
    )
    jobs.merge_once(late, root)
    got = {r["txn_id"]: r["orderservice"] for r in jobs.stored_state(spark, root).collect()}
    assert got == {1: "new", 2: "a", 3: "b"}


def test_nightly_scan_rerun_replaces(spark, small, tmp_path):
    out = str(tmp_path / "nightly")
    first = jobs.nightly_scan(spark, small, out=out).count()
    second = jobs.nightly_scan(spark, small, out=out)
    assert second.count() == first
    ok, why = same_rows(spark_rows(second), _full_anomalies(spark, small))
    assert ok, why
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.columns == ["txn_id", "revision", "orderservice", "raw_timestamp", "ingested_at"]


def test_curated_load_rerun_replaces_covered_days(spark, small, tmp_path):
    out = str(tmp_path / "curated")
    a = jobs.curated_load(spark, small, out=out)
    n = a.count()
    b = jobs.curated_load(spark, small, out=out)
    assert b.count() == n == feed.dated_events(spark, small).count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert n + quarantined == feed.raw_feed(spark, small).count()


def test_export_holds_exactly_the_flagged_rows(spark, small, tmp_path):
    out = str(tmp_path / "export")
    jobs.flagged_export(spark, small, out=out)
    got = jobs.flagged_export(spark, small, out=out)
    events = feed.dated_events(spark, small)
    keys = detect(events, "orderservice").select("orderservice", "transaction_date")
    want = events.join(keys, ["orderservice", "transaction_date"]).select(*events.columns)
    ok, why = same_rows(spark_rows(got), spark_rows(want))
    assert ok, why


def test_dashboard_report_outputs(spark, small, tmp_path):
    report = jobs.build_dashboard(feed.raw_feed(spark, small))
    bounds = report.bounds.collect()[0]
    assert bounds["min_date"] <= bounds["max_date"]
    assert report.picklist.count() <= 5000
    m = report.metrics.collect()[0]
    assert m["flagged_days"] == report.ranking.count() or report.ranking.count() == 1000
    series = report.series
    assert series.where("is_anomaly").count() <= m["flagged_days"]
    assert series.count() == scope.between_dates(feed.events(spark, small)).groupBy("orderservice", "transaction_date").count().count()


def test_jobs_on_an_empty_feed(spark, small, tmp_path):
    empty = feed.raw_feed(spark, small).limit(0)
    root = str(tmp_path / "empty")
    assert not jobs.refresh_once(empty, root)
    assert jobs.stored_anomalies(spark, root) is None
    assert not jobs.merge_once(empty, root + "-merge")
    report = jobs.build_dashboard(empty)
    m = report.metrics.collect()[0]
    assert (m["total_txns"], m["flagged_days"], m["flagged_txns"], m["flagged_share"]) == (0, 0, 0, 0.0)
    assert report.bounds.collect()[0]["min_date"] is None
    assert report.ranking.count() == 0 and report.series.count() == 0


def test_curated_load_keeps_days_it_does_not_cover(spark, small, tmp_path):
    out = str(tmp_path / "curated-dynamic")
    first = jobs.curated_load(spark, small, out=out)
    n = first.count()
    # a made-up day outside the feed, written as if by an earlier load
    extra = first.limit(3).withColumn("transaction_date", F.lit(dt.date(1999, 1, 1)))
    extra.write.mode("append").partitionBy("transaction_date").parquet(f"{out}/transactions")
    again = jobs.curated_load(spark, small, out=out)
    assert again.count() == n
    stored = spark.read.parquet(f"{out}/transactions")
    assert stored.count() == n + 3
    assert stored.where(F.col("transaction_date") == F.lit(dt.date(1999, 1, 1))).count() == 3


def test_a_snapshot_is_read_without_a_shuffle(spark, tmp_path, capsys):
    # made-up transaction revisions arriving in two batches
    t0, root = dt.datetime(2025, 1, 1), str(tmp_path / "snapshot")
    for n in (1, 2):
        rows = [(1, n, t0 + dt.timedelta(days=n)), (n + 1, 1, t0 + dt.timedelta(days=n))]
        jobs.merge_once(spark.createDataFrame(rows, "txn_id long, revision int, ingested_at timestamp"), root, snapshot_every=2)
    state = jobs.stored_state(spark, root)
    assert {(r["txn_id"], r["revision"]) for r in state.collect()} == {(1, 2), (2, 1), (3, 1)}
    state.explain()
    assert "Exchange" not in capsys.readouterr().out
