"""Jobs for investigators on small made-up rows, and the laws they keep."""

import datetime as dt
import os

from pyspark.sql import functions as F

from daywatch.operators.billing import overpriced, repeated_elsewhere
from daywatch.operators.explanations import explain_days
from daywatch.operators.scoring import detect
from daywatch.plans import audit, jobs
from daywatch.sources.batchlog import BatchLog
from tests.compare import same_rows, spark_rows

BILL = "txn_id long, vehicle_id long, service_code string, workshop_id long, transaction_date date, amount double, quantity int"


def bill(txn, workshop, day, vehicle=1, code="A", amount=5.0):
    return (txn, vehicle, code, workshop, day and dt.date(2025, 1, 1) + dt.timedelta(day), amount, 1)


def test_repeat_billing_looks_back_thirty_days(spark):
    rows = [bill(1, 1, 1), bill(2, 1, 20), bill(3, 2, 31), bill(4, 2, 32), bill(5, 1, 32), bill(6, 3, 90), bill(7, 2, 33, code="B")]
    rows += [bill(8, 9, 33, amount=-1.0), bill(9, None, 33), bill(10, 4, None), bill(11, 2, 34, vehicle=None), bill(12, 2, 40, amount=None)]
    found = repeated_elsewhere(spark.createDataFrame(rows, BILL)).collect()
    day = dt.date(2025, 1, 1)
    got = {r.txn_id: (r.other_billings, (r.latest_other_date - day).days) for r in found}
    assert got == {3: (2, 20), 4: (2, 32), 5: (2, 32), 12: (2, 32)}


def test_one_price_far_above_the_others_is_found(spark):
    rows = [bill(i, 1, 1, amount=10.0 + i % 2) for i in range(30)] + [bill(30, 1, 1, amount=90.0), bill(31, 1, 1, amount=float("inf"))]
    rows += [bill(40 + i, 1, 1, code="same") for i in range(20)] + [bill(70, 1, 1, code="few", amount=1e9), bill(71, 1, 1, code="few")]
    assert [r.txn_id for r in overpriced(spark.createDataFrame(rows, BILL)).collect()] == [30]


def test_excesses_add_up_to_that_of_the_day(spark, sf001):
    events = jobs.feed.dated_events(spark, sf001)
    flagged = detect(events, "orderservice")
    told = explain_days(events, flagged, "orderservice", ["service_code", "workshop_id"])
    summed = told.groupBy("orderservice", "transaction_date", "dimension").agg(F.abs(F.sum("excess_txns")).alias("excess"))
    joined = flagged.join(summed, flagged.orderservice.eqNullSafe(summed.orderservice) & (flagged.transaction_date == summed.transaction_date), "left")
    rows = joined.select("excess", F.abs(F.col("txn_count") - F.col("mean_count")).alias("least")).collect()
    assert len(rows) == 2 * flagged.count() and all(r.excess >= r.least - 1e-6 for r in rows)


def test_repairing_twice_adds_nothing(spark, data_root, tmp_path):
    data_dir, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    loaded = jobs.curated_load(spark, data_dir, out).count()
    for _ in range(2):
        repaired = jobs.repair_timestamps(spark, data_dir, out).count()
        assert repaired > 0 and spark.read.parquet(f"{out}/transactions").count() == loaded + repaired
    left = spark.read.parquet(f"{out}/unrepairable")
    assert left.where("transaction_timestamp is null").count() == 0
    assert left.count() + repaired == jobs.feed.quarantine_malformed(spark, data_dir).count()


def test_dashboard_run_keeps_the_chosen_orders(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    every = {tuple(r) for r in jobs.dashboard_run(spark, data_dir, out=str(tmp_path / "all")).collect()}
    chosen = {r[0] for r in every if r[0] is not None and r[0][-1] in "13579"}
    some = {tuple(r) for r in jobs.dashboard_run(spark, data_dir, out=str(tmp_path / "some"), entities=sorted(chosen)).collect()}
    assert every and some == {r for r in every if r[0] in chosen}
    empty = jobs.dashboard_run(spark, data_dir, out=str(tmp_path / "none"), start="2025-03-02", end="2025-03-01")
    assert empty.count() == 0 and spark.read.parquet(str(tmp_path / "none" / "metrics")).first()[0] == 0


def test_a_stopped_audit_logs_each_entry_once(spark, data_root, tmp_path):
    data_dir, whole, parts = os.path.join(data_root, "sf0.01"), str(tmp_path / "whole"), str(tmp_path / "parts")
    every = spark_rows(audit.audit_log(spark, data_dir, whole))
    first = spark_rows(audit.audit_log(spark, data_dir, parts, runs=3))
    # A fourth run that wrote some entries and stopped before its commit.
    BatchLog(spark, parts).write("log", audit.audit_log(spark, data_dir, parts, runs=0).limit(2), 4)
    assert spark_rows(audit.audit_log(spark, data_dir, parts, runs=0)) == first
    ok, why = same_rows(spark_rows(audit.audit_log(spark, data_dir, parts)), every)
    assert ok, why
    last = {}
    for entry in sorted(every, key=lambda x: x[0]):
        last[entry[1:3]] = entry[3]
    events = jobs.feed.dated_events(spark, data_dir)
    assert {k for k, action in last.items() if action == "raised"} == {tuple(r) for r in detect(events, "orderservice").select("orderservice", "transaction_date").collect()}
