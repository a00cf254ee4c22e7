"""Cheap estimates for refresh-time monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.operators.scoring import COUNT


def approx_distinct(events: DataFrame, entity: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL entity values.  Each task
    builds a fixed-size sketch, so the cost does not grow with cardinality."""
    return events.agg(F.approx_count_distinct(entity, rsd).cast("double").alias("approx_orderservices"))


def approx_count_quantiles(
    daily: DataFrame, entity: str, accuracy: int = 10_000
) -> DataFrame:
    """Per entity: exact number of active days and approximate median and 95th
    percentile of its daily counts (Greenwald-Khanna summaries merged per
    entity; the rank error is at most ``n / accuracy``)."""
    q = F.percentile_approx(COUNT, [0.5, 0.95], accuracy)
    return daily.groupBy(entity).agg(F.count(F.lit(1)).alias("days_observed"), q.alias("_q")).select(
        entity,
        "days_observed",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
    )


def heavy_entities(events: DataFrame, entity: str, share: float = 0.01, tracked: int = 50_000) -> DataFrame:
    """Entities carrying at least ``share`` of all rows, with their estimated volume.

    One scan builds a sketch of the most frequent values on each task; the sketches
    are merged.  Each keeps about ``tracked`` values, so its size does not grow with
    the number of entities, and no estimate is off by more than some 4 in ``tracked``
    of all rows.  Entities up to 5 % below ``share`` are returned too."""
    most = int(1 / share) + 10
    found = events.agg(F.expr(f"approx_top_k(`{entity}`, {most}, {tracked}) filter (where `{entity}` is not null)").alias("top"), F.count("*").alias("n"))
    each = found.select("n", F.inline("top"))
    return each.where(F.col("count") >= 0.95 * share * F.col("n")).select(
        F.col("item").alias(entity), F.col("count").cast("double").alias("approx_txns"), (F.col("count") / F.col("n")).alias("share")
    )
