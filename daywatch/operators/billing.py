"""Checks of single bills: services billed twice by different workshops, and prices far above the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.operators.scoring import DATE, DEFAULT, Thresholds

SERVICE = ["vehicle_id", "service_code"]


def valid_bills(latest: DataFrame) -> DataFrame:
    """Transactions that still stand, in their latest version."""
    return latest.where("coalesce(status, '') not in ('cancelled', 'reversed')")


def repeated_elsewhere(bills: DataFrame, days: int = 30) -> DataFrame:
    """Bills for a vehicle and service that other workshops billed on the same day or up to ``days`` earlier.

    Adds ``other_billings`` and ``latest_other_date``.  Bills are first counted by
    day and workshop, and the counts are compared in windows, so that a service
    billed very often is never paired with itself.  Bills without a vehicle,
    service, workshop or day, and those below zero, take no part."""
    bills = bills.where("vehicle_id is not null and service_code is not null and workshop_id is not null")
    bills = bills.where(F.col(DATE).isNotNull() & (F.coalesce("amount", F.lit(0)) >= 0))
    counted = bills.groupBy(*SERVICE, DATE, "workshop_id").agg(F.count("*").alias("n"))
    by_day = counted.groupBy(*SERVICE, DATE).agg(F.sum("n").alias("every"), F.collect_list(F.struct("workshop_id", "n")).alias("held"))
    by_day = by_day.withColumn("day", F.unix_date(DATE)).withColumn("only", F.when(F.size("held") == 1, F.col("held")[0]["workshop_id"]))
    ordered = Window.partitionBy(*SERVICE).orderBy("day")
    by_day = by_day.withColumn("until_now", F.sum("every").over(ordered.rangeBetween(-days, 0)))
    # A workshop alone on a day looks back to the last day before its own unbroken run of days.
    run_ends = F.when(~F.col("only").eqNullSafe(F.lead("only").over(ordered)) | F.col("only").isNull(), F.col(DATE))
    by_day = by_day.withColumn("run_ends", run_ends)
    before = F.last("run_ends", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    by_day = by_day.withColumn("latest_other_date", F.when(F.col("only").isNull(), F.col(DATE)).otherwise(before))
    each = by_day.select(*SERVICE, DATE, "day", "until_now", "latest_other_date", F.inline("held"))
    own = F.sum("n").over(Window.partitionBy(*SERVICE, "workshop_id").orderBy("day").rangeBetween(-days, 0))
    others = each.withColumn("other_billings", F.col("until_now") - own).where("other_billings > 0")
    return bills.join(others.select(*SERVICE, DATE, "workshop_id", "other_billings", "latest_other_date"), [*SERVICE, DATE, "workshop_id"])


def overpriced(bills: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Bills whose unit price lies at least ``t.z`` standard deviations above the mean of their service.

    Services with fewer than ``t.min_days`` bills are left out.  Prices are summed
    up per service on each task first; only one row per service meets the bills."""
    amount = F.col("amount")
    finite = (amount > 0) & (amount < float("inf")) & ~F.isnan(amount)
    priced = bills.where(finite & (F.col("quantity") >= 1) & F.col("service_code").isNotNull()).withColumn("unit_price", amount / F.col("quantity"))
    price = F.col("unit_price")
    usual = priced.groupBy("service_code").agg(
        F.avg(price).alias("mean_price"),
        F.when(F.min(price) == F.max(price), 0.0).otherwise(F.stddev_pop(price)).alias("std_price"),
        F.count("*").alias("bills_observed"),
    )
    judged = priced.join(usual.where((F.col("bills_observed") >= t.min_days) & (F.col("std_price") > 0)), "service_code")
    return judged.withColumn("z_score", (price - F.col("mean_price")) / F.col("std_price")).where(F.col("z_score") >= t.z)
