"""Investigators' verdicts as labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.runtime import materialize


def latest_labels(reviews: DataFrame) -> DataFrame:
    """One current verdict per reviewed (order, day): the latest non-pending
    verdict by ``reviewed_at``, ties to the larger ``review_id``.  ``reviews``
    counts every row of the pair, pending ones included; pairs that are still
    all pending are left out.  One aggregate with partial combining."""
    decided = F.col("verdict").isNotNull()
    order = F.when(decided, F.struct("reviewed_at", "review_id"))
    latest = F.max_by(F.struct("verdict", "reviewed_at", "review_id"), order)
    agg = reviews.groupBy("orderservice", "service_date").agg(
        latest.alias("_l"),
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(decided).alias("_decided"),
    )
    return agg.where(F.col("_decided") > 0).select(
        "orderservice",
        "service_date",
        F.col("_l.verdict").alias("verdict"),
        F.col("_l.reviewed_at").alias("reviewed_at"),
        F.col("_l.review_id").alias("review_id"),
        "reviews",
    )


def binary_labels(labels: DataFrame) -> DataFrame:
    """fraud = 1, legitimate = 0; other verdicts are not labels."""
    v = F.col("verdict")
    return labels.where(v.isin("fraud", "legitimate")).select(
        "orderservice",
        "service_date",
        F.when(v == "fraud", 1).otherwise(0).alias("label"),
    )


def agreement(flags: DataFrame, labels: DataFrame, settings: DataFrame) -> DataFrame:
    """Confusion counts of each setting's flags against binary labels.

    Only labelled days that a setting flagged need a join; the misses follow
    from the two label totals, so labels are never paired with every setting.
    """
    lab = materialize(binary_labels(labels))
    pos, neg = lab.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).collect()[0]
    hits = flags.join(
        lab,
        (flags["orderservice"] == lab["orderservice"]) & (flags["transaction_date"] == lab["service_date"]),
    )
    per = hits.groupBy("setting_id").agg(
        F.count_if(F.col("label") == 1).alias("tp"), F.count_if(F.col("label") == 0).alias("fp")
    )
    base = settings.select("setting_id").join(per, "setting_id", "left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("bigint")
    fn = (F.lit(pos) - tp).cast("bigint")
    tn = (F.lit(neg) - fp).cast("bigint")

    def ratio(a, b):
        return F.when(b == 0, F.lit(None).cast("double")).otherwise(a.cast("double") / b.cast("double"))

    return base.select(
        "setting_id",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )
