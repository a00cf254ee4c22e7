"""The detector bound to the shared tables, with their own entity and time columns.

The same operators score any (entity, timestamp) table; these jobs apply them
to suppliers' shipped line items, customers' orders and product events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators import reports, scope
from daywatch.operators.scoring import DEFAULT, Thresholds, detect, flag_days, scored_events
from daywatch.runtime import use_utc
from daywatch.sources.normalise import prepare_events
from daywatch.sources.tables import read_table


def _bound(spark: SparkSession, data_dir: str, table: str, entity: str, time_col: str, t: Thresholds) -> DataFrame:
    use_utc(spark)
    events = prepare_events(read_table(spark, data_dir, table).select(entity, time_col), time_col=time_col)
    return detect(scope.between_dates(events), entity, t)


def supplier_shipment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier-days whose number of shipped line items is unusual for the supplier."""
    return _bound(spark, data_dir, "lineitem", "l_suppkey", "l_shipdate", DEFAULT)


def customer_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-days with an unusual number of orders; exact thresholds matter
    here, since many customers sit exactly on |z| = 3."""
    return _bound(spark, data_dir, "orders", "o_custkey", "o_orderdate", DEFAULT)


def event_type_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types with an unusual daily volume at z 2, where dips appear."""
    return _bound(spark, data_dir, "events", "event_type", "ts", Thresholds(z=2.0))


def user_event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with an unusual number of events on a day."""
    return _bound(spark, data_dir, "events", "user_id", "ts", DEFAULT)


def _supplier_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    events = prepare_events(read_table(spark, data_dir, "lineitem").select("l_suppkey", "l_shipdate"), time_col="l_shipdate")
    return scored_events(scope.between_dates(events), "l_suppkey")


def supplier_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most extreme supplier-days at z 2.  Many days share the same
    |z| around the cut, so the entity-then-day tie-break decides which are in."""
    t = Thresholds(z=2.0)
    return reports.ranked(flag_days(_supplier_scored(spark, data_dir), t, keep_exact=True), "l_suppkey", limit=1000)


def supplier_capped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annotated supplier-day series cut to its first 5,000 rows in
    (supplier, day) order, as a chart would take it."""
    series = reports.annotate(_supplier_scored(spark, data_dir), "l_suppkey")
    return reports.capped(series, "l_suppkey", limit=5000)
