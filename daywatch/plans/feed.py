"""Loading, checking and scoping the service transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.operators import scope
from daywatch.runtime import use_utc
from daywatch.sources.catalog import read_first_table, require_columns, verify_tables
from daywatch.sources.normalise import normalise_epoch, normalise_transactions, quarantine_view, split_malformed
from daywatch.sources.tables import read_table, register_tables

ENTITY = "orderservice"
FEED = "service_txns"
LEGACY = "legacy_service_txns"

# A chosen list of service orders: the fleet contract and the first forty orders.
SELECTED_ORDERS = ["OS-FLEET-0001"] + [f"OS-000-{i:07d}" for i in range(1, 41)]
# The short list used to demonstrate the order filter.
FILTER_ORDERS = ["OS-FLEET-0001", "OS-000-0000001", "OS-000-0000002"]


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as stored, in a UTC session."""
    use_utc(spark)
    return read_table(spark, data_dir, FEED)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its timestamp parsed and its UTC day added."""
    return normalise_transactions(raw_feed(spark, data_dir))


def dated_events(spark: SparkSession, data_dir: str, start=None, end=None, orders=None) -> DataFrame:
    """Feed rows in a date range (full range by default, dropping NULL days),
    optionally restricted to a list of orders."""
    ev = scope.between_dates(events(spark, data_dir), start, end)
    return scope.only_entities(ev, ENTITY, orders)


def legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return normalise_epoch(read_table(spark, data_dir, LEGACY))


def normalise_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw timestamp text becomes an instant and the UTC day is added; every row
    and column is kept, malformed text giving NULL."""
    return events(spark, data_dir)


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose timestamp text is present but unreadable, with the raw text."""
    _, bad = split_malformed(raw_feed(spark, data_dir))
    return quarantine_view(bad)


def legacy_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy table with epoch seconds turned into an instant and a UTC day."""
    return legacy_events(spark, data_dir)


def first_available(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """The first resolvable table among candidate names: a name that is not in
    the catalog, then the feed, then the legacy table."""
    use_utc(spark)
    register_tables(spark, data_dir, [FEED, LEGACY])
    candidates = names or ["missing_service_txns", FEED, LEGACY]
    _, df = read_first_table(spark, candidates)
    return df


def checked_source(spark: SparkSession, data_dir: str, table: str = FEED) -> DataFrame:
    """The feed admitted as an event source after the required-column check."""
    use_utc(spark)
    return require_columns(read_table(spark, data_dir, table))


def verify_sources(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """Existence and column check for each candidate table name, in order."""
    use_utc(spark)
    register_tables(spark, data_dir, [FEED, LEGACY, "service_orders"])
    candidates = names or ["no_such_table", "service_orders", FEED, LEGACY]
    return verify_tables(spark, candidates)


def feed_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest transaction day of the whole feed."""
    return scope.date_bounds(events(spark, data_dir))


def march_transactions(spark: SparkSession, data_dir: str, start="2025-03-01", end="2025-03-31") -> DataFrame:
    """Feed rows whose day lies in an inclusive range (March 2025 by default)."""
    return scope.between_dates(events(spark, data_dir), start, end)


def chosen_order_transactions(spark: SparkSession, data_dir: str, orders=None) -> DataFrame:
    """Feed rows of a list of orders (exact match); an empty list keeps all."""
    return dated_events(spark, data_dir, orders=FILTER_ORDERS if orders is None else orders)


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order value present among dated rows, NULL included."""
    return scope.distinct_entities(dated_events(spark, data_dir), ENTITY)


def order_picklist(spark: SparkSession, data_dir: str, limit: int = 5000) -> DataFrame:
    """The first 5,000 orders in ascending binary order, NULL first, numbered."""
    return scope.entity_picklist(dated_events(spark, data_dir), ENTITY, limit)


def combined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy rows together as (order, day); repeats kept."""
    cur = events(spark, data_dir).select(ENTITY, "transaction_date")
    old = legacy_events(spark, data_dir).select(ENTITY, "transaction_date")
    return scope.between_dates(cur.unionByName(old))


def ingested_by(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    """Feed rows ingested at or before ``cutoff`` (UTC), normalised; the filter
    reaches the parquet scan."""
    raw = raw_feed(spark, data_dir).where(F.col("ingested_at") <= F.to_timestamp(F.lit(cutoff)))
    return scope.between_dates(normalise_transactions(raw))
