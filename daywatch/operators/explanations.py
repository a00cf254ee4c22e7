"""What makes up the excess of a flagged day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.operators.scoring import DATE
from daywatch.runtime import stored


def explain_days(events: DataFrame, flagged: DataFrame, entity: str, dimensions: list[str]) -> DataFrame:
    """For each flagged day the values of each dimension that are over their own mean on a spike, or under it on a dip.

    ``flagged`` are days as the detector returns them.  Every value that the entity
    has on any day counts, absent ones as 0, so the excesses of a dimension add up
    to at least that of the day.  NULL is a value.  Events are counted once per
    value and day; flagged days only meet these counts."""
    flagged = stored(flagged.select(F.col(entity).alias("_entity"), F.col(DATE).alias("_date"), "days_observed", F.sign("z_score").alias("_side")))
    counts = events.groupBy(entity, DATE, *dimensions).agg(F.count("*").alias("n"))
    values = F.inline(F.array(*(F.struct(F.lit(x).alias("dimension"), F.col(x).cast("string").alias("value")) for x in dimensions)))
    daily = stored(counts.select(entity, DATE, "n", values).groupBy(entity, DATE, "dimension", "value").agg(F.sum("n").alias("day_txns")))
    totals = daily.groupBy(entity, "dimension", "value").agg(F.sum("day_txns").alias("_total"))
    wanted = totals.join(flagged, F.col(entity).eqNullSafe(F.col("_entity"))).drop("_entity").withColumnRenamed("_date", DATE)
    keys = [entity, DATE, "dimension", "value"]
    here = daily.select(*(F.col(x).alias(f"_{x}") for x in keys), "day_txns")
    same = reduce(lambda a, b: a & b, (F.col(x).eqNullSafe(F.col(f"_{x}")) for x in keys))
    day, total, days = F.coalesce("day_txns", F.lit(0)), F.col("_total"), F.col("days_observed")
    told = wanted.join(here, same, "left").where(F.sign(day * days - total) == F.col("_side"))
    mean = total / days
    return told.select(*keys, day.cast("bigint").alias("day_txns"), mean.alias("mean_txns"), (day - mean).alias("excess_txns"))
