"""Revisions, redeliveries and feed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.operators.scoring import DATE
from daywatch.runtime import brought_together


def latest_versions(txns: DataFrame, key: str = "txn_id", version: str = "revision", rows: int | None = None) -> DataFrame:
    """One row per transaction: its highest revision.  Rows equal in key and
    revision are identical copies, so redeliveries collapse to one.  The shuffle
    is on the transaction id, which is close to unique and cannot be skewed.
    ``rows`` is the number of rows, where it is known."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return brought_together(txns, key, rows=rows).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def redeliveries(txns: DataFrame) -> DataFrame:
    """Per UTC ingestion day: rows and extra copies beyond the first of each
    copy group (the copy with the earliest ``ingested_at``).

    One shuffle of three columns brings the copies together; the grouping and the
    window both use it.
    """
    together = brought_together(txns.select("txn_id", "revision", "ingested_at"), "txn_id", "revision")
    per_day = together.groupBy("txn_id", "revision", F.to_date("ingested_at").alias("ingested_date")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ingested_at").alias("_first")
    )
    w = Window.partitionBy("txn_id", "revision")
    first_day = F.min_by(F.col("ingested_date"), F.col("_first")).over(w)
    tagged = per_day.withColumn("_first_day", first_day)
    extra = F.col("_rows") - F.when(F.col("ingested_date") == F.col("_first_day"), 1).otherwise(0)
    return tagged.groupBy("ingested_date").agg(
        F.sum("_rows").cast("bigint").alias("txn_rows"),
        F.sum(extra).cast("bigint").alias("extra_copies"),
    )


def unknown_entities(txns: DataFrame, orders: DataFrame, entity: str = "orderservice") -> DataFrame:
    """Entity values of the feed with no exactly equal order, with their volume.

    The feed is aggregated per entity before the anti-join, so only one row per
    entity meets the order register."""
    per = txns.where(F.col(entity).isNotNull()).groupBy(entity).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    known = orders.select(F.col("orderservice").alias(entity))
    return per.join(known, entity, "left_anti")


def late_arrivals(
    events: DataFrame,
    time_col: str = "transaction_timestamp",
    date_col: str = DATE,
    late_after_seconds: int = 172_800,
) -> DataFrame:
    """Per event day: rows, rows ingested more than ``late_after_seconds`` after
    they happened, and the largest lag in whole seconds (rounded down)."""
    micros = F.unix_micros("ingested_at") - F.unix_micros(time_col)
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    dated = events.where(F.col(date_col).isNotNull()).withColumn("_lag", lag)
    return dated.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.count_if(F.col("_lag") > late_after_seconds).cast("bigint").alias("late_rows"),
        F.max("_lag").alias("max_lag_seconds"),
    )
