"""Physical plan shapes: exchanges, pushdown, pruning, and no Python in the hot path."""

import os

import pytest

from daywatch.operators import reports, scope
from daywatch.operators.scoring import detect, scored_events
from daywatch.plans import detector, feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lineitem_events(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "lineitem.parquet"))
    return df.withColumnRenamed("l_shipdate", "transaction_timestamp")


def test_detector_has_two_exchanges_and_no_python(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(detector.order_anomalies(spark, os.path.join(data_root, "sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "partial_count" in plan


def test_each_timestamp_is_parsed_once(spark, data_root):
    plan = detector.order_anomalies(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("transaction_timestamp") and plan.lower().count("cast(transaction_timestamp") + plan.lower().count("cast(trim(transaction_timestamp") == 1, plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(detector.order_anomalies(spark, os.path.join(data_root, "sf0.01")))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "orderservice" in read_schema and "transaction_timestamp" in read_schema
    assert "item_description" not in read_schema and "amount" not in read_schema


def test_headline_and_series_have_no_join(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    for df in (detector.headline(spark, d), detector.annotated_series(spark, d)):
        plan = _plan(df)
        assert "Join" not in plan


def test_entity_list_reaches_the_scan(spark, data_root):
    plan = _plan(detector.anomalies_selected(spark, os.path.join(data_root, "sf0.01")))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "In(orderservice" in pushed


def test_date_range_reaches_a_timestamp_scan(spark, lineitem_events):
    from daywatch.sources.normalise import prepare_events

    ev = scope.between_dates(prepare_events(lineitem_events), "1995-01-01", "1995-03-31")
    plan = _plan(detect(ev, "l_suppkey"))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "GreaterThanOrEqual(l_shipdate" in pushed and "LessThan(l_shipdate" in pushed


def test_flagged_rows_broadcast_the_checked_key_set(spark, data_root):
    plan = _plan(detector.flagged_rows(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_k_is_a_bounded_sort(spark, data_root):
    plan = _plan(detector.ranked_anomalies(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_reports_share_one_scored_relation(spark):
    df = spark.createDataFrame([("a", "2025-01-01 10:00:00")], "orderservice string, transaction_timestamp string")
    from daywatch.sources.normalise import prepare_events

    scored = scored_events(prepare_events(df), "orderservice")
    assert reports.summarize(scored, "orderservice").collect()[0]["total_txns"] == 1
    assert feed.ENTITY == "orderservice"
