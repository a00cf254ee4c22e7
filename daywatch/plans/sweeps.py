"""Saved parameter sets and investigators' verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators import reviews, sweep
from daywatch.plans import detector
from daywatch.plans.feed import ENTITY
from daywatch.runtime import use_utc
from daywatch.sources.tables import read_table


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_settings")


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current verdict per reviewed order-day."""
    use_utc(spark)
    return reviews.latest_labels(read_table(spark, data_dir, "case_reviews"))


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged order-days of every saved parameter set, tagged with its id."""
    daily = detector.order_daily_counts(spark, data_dir)
    return sweep.sweep_flags(daily, _settings(spark, data_dir), ENTITY)


def settings_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every saved parameter set."""
    daily = detector.order_daily_counts(spark, data_dir)
    return sweep.sweep_metrics(daily, _settings(spark, data_dir), ENTITY)


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of each setting against verdicts."""
    labels = review_labels(spark, data_dir)
    flags = settings_sweep(spark, data_dir)
    return reviews.agreement(flags, labels, _settings(spark, data_dir))
