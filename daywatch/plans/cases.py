"""Jobs for investigators: why a day was flagged, and single bills to look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators import billing, versions
from daywatch.operators.explanations import explain_days
from daywatch.operators.scoring import DATE, DEFAULT, Thresholds, detect
from daywatch.plans import feed
from daywatch.plans.feed import ENTITY
from daywatch.sources.normalise import normalise_transactions


def anomaly_explanations(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    """The service codes and workshops behind each flagged order-day's excess or shortfall."""
    events = feed.dated_events(spark, data_dir)
    return explain_days(events, detect(events, ENTITY, t), ENTITY, ["service_code", "workshop_id"])


def repeat_billing(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Bills for a vehicle and service that another workshop had billed within ``days``."""
    bills = billing.valid_bills(versions.latest_versions(normalise_transactions(feed.raw_feed(spark, data_dir))))
    columns = ["txn_id", ENTITY, "vehicle_id", "service_code", "workshop_id", DATE, "amount", "other_billings", "latest_other_date"]
    return billing.repeated_elsewhere(bills, days).select(columns)


def overpriced_bills(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    """Bills priced far above what all workshops charge for the same service."""
    bills = billing.valid_bills(versions.latest_versions(feed.raw_feed(spark, data_dir)))
    columns = ["txn_id", ENTITY, "workshop_id", "service_code", "unit_price", "mean_price", "std_price", "bills_observed", "z_score"]
    return billing.overpriced(bills, t).select(columns)
