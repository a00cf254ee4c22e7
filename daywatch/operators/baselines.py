"""Alternative baselines for the daily-count detector.

All of them start from daily counts, so the per-entity work is bounded by the
number of active days, however many events a hot entity has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.functions import moments as M
from daywatch.operators.scoring import COUNT, DATE
from daywatch.runtime import materialize

# Scale factor that turns a median absolute deviation into a standard-deviation
# estimate for normally distributed data.
MAD_SCALE = 1.4826


def trailing(
    daily: DataFrame,
    entity: str,
    lookback_days: int = 28,
    z: float = 3.0,
    min_days: int = 10,
    date_col: str = DATE,
) -> DataFrame:
    """Score each day against the entity's active days in the previous
    ``lookback_days`` calendar days only (the day itself and later days excluded).

    A range frame over the day number does this in one window pass per entity.
    ``days_observed`` is the number of days in the frame.
    """
    w = (
        Window.partitionBy(entity)
        .orderBy(F.col("_dn"))
        .rangeBetween(-lookback_days, -1)
    )
    c = F.col(COUNT)
    m = daily.withColumn("_dn", F.unix_date(F.col(date_col))).select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum(c).over(w).alias("_s"),
        F.sum(M.exact(c) * M.exact(c)).over(w).alias("_q"),
    )
    n, s = F.col("_n"), F.coalesce(F.col("_s"), F.lit(0))
    var = M.spread(n, s, F.coalesce(F.col("_q"), F.lit(0)))
    dev = M.deviation(n, s, c)
    out = (
        m.withColumn("_var", var)
        .withColumn("_dev", dev)
        .where((n >= min_days) & M.reaches(F.col("_dev"), F.col("_var"), z))
    )
    return out.select(
        entity,
        date_col,
        COUNT,
        M.mean_of(n, s).alias("mean_count"),
        M.std_of(n, F.col("_var")).alias("std_count"),
        n.alias("days_observed"),
        M.z_of(F.col("_dev"), F.col("_var")).alias("z_score"),
    )


def robust(
    daily: DataFrame,
    entity: str,
    z: float = 3.5,
    min_days: int = 10,
    date_col: str = DATE,
) -> DataFrame:
    """Median and median absolute deviation per entity; ``robust_z = (c - median)
    / (1.4826 * mad)``, 0 when mad is 0.  Both medians are exact (mean of the two
    middle values for an even count) and computed as windows over the entity's
    days, which share one shuffle."""
    w = Window.partitionBy(entity)
    c = F.col(COUNT).cast("double")
    med = daily.withColumn("median_count", F.median(c).over(w)).withColumn(
        "days_observed", F.count(F.lit(1)).over(w)
    )
    mad = med.withColumn("mad_count", F.median(F.abs(c - F.col("median_count"))).over(w))
    rz = F.when(F.col("mad_count") == 0, F.lit(0.0)).otherwise(
        (c - F.col("median_count")) / (F.lit(MAD_SCALE) * F.col("mad_count"))
    )
    scored = mad.withColumn("robust_z", rz)
    return scored.where((F.col("days_observed") >= min_days) & (F.abs("robust_z") >= z)).select(
        entity, date_col, COUNT, "median_count", "mad_count", "days_observed", "robust_z"
    )


def amount_scores(
    events: DataFrame,
    entity: str,
    amount_col: str = "amount",
    z: float = 3.0,
    min_days: int = 10,
    date_col: str = DATE,
) -> DataFrame:
    """Detector on each day's total value instead of its row count.

    ``daily_amount`` sums non-NULL amounts (0.0 when all are NULL; refunds are
    negative), and the baseline is the mean and population deviation of those
    totals.  Values are real numbers, so the threshold test is floating point.
    """
    daily = events.groupBy(entity, date_col).agg(
        F.coalesce(F.sum(amount_col), F.lit(0.0)).alias("daily_amount")
    )
    w = Window.partitionBy(entity)
    a = F.col("daily_amount")
    scored = (
        daily.withColumn("mean_amount", F.avg(a).over(w))
        .withColumn("std_amount", F.stddev_pop(a).over(w))
        .withColumn("days_observed", F.count(F.lit(1)).over(w))
    )
    zs = F.when(F.col("std_amount") == 0, F.lit(0.0)).otherwise(
        (a - F.col("mean_amount")) / F.col("std_amount")
    )
    scored = scored.withColumn("z_score", zs)
    return scored.where((F.col("days_observed") >= min_days) & (F.abs("z_score") >= z)).select(
        entity, date_col, "daily_amount", "mean_amount", "std_amount", "days_observed", "z_score"
    )


def _unflagged_moments(state: DataFrame, entity: str) -> DataFrame:
    """Per entity, ``n``, ``S`` and ``Q`` over its not-yet-flagged days, with the
    exact deviation and spread of every day against that baseline."""
    w = Window.partitionBy(entity)
    free = F.col("round").isNull()
    c = F.col(COUNT)
    m = state.select(
        "*",
        F.sum(F.when(free, F.lit(1)).otherwise(F.lit(0))).over(w).alias("_n"),
        F.sum(F.when(free, c).otherwise(F.lit(0))).over(w).alias("_s"),
        F.sum(F.when(free, M.exact(c) * M.exact(c)).otherwise(F.lit(0))).over(w).alias("_q"),
    )
    n, s = F.col("_n"), F.col("_s")
    return m.withColumn("_var", M.spread(n, s, F.col("_q"))).withColumn("_dev", M.deviation(n, s, c))


def trimmed(
    daily: DataFrame,
    entity: str,
    z: float = 3.0,
    min_days: int = 10,
    min_count: int = 1,
    date_col: str = DATE,
) -> DataFrame:
    """Flagged days leave the baseline and the rest are rescored until no new
    day is flagged; flags are never withdrawn.

    Each round is one window pass over the entity's days that sums only the
    unflagged ones.  Only entities that gained a flag in a round can change in
    the next, so each round works on those alone and the others are set aside
    as settled.  The live set is checkpointed between rounds, which keeps the
    plan short and the entity partitioning of the first shuffle; the loop ends
    when no entity gained a flag, after at most as many rounds as an entity has
    days.  ``round`` is the round that flagged a day; its statistics
    are against the final baseline of unflagged days.
    """
    c = F.col(COUNT)
    cols = [entity, date_col, COUNT, "round"]
    w = Window.partitionBy(entity)
    live = materialize(daily.select(entity, date_col, COUNT).withColumn("round", F.lit(None).cast("int")))
    settled = []
    r = 0
    while True:
        m = _unflagged_moments(live, entity)
        new = (
            F.col("round").isNull()
            & (F.col("_n") >= min_days)
            & (c >= min_count)
            & M.reaches(F.col("_dev"), F.col("_var"), z)
        )
        step = m.withColumn("_new", new).withColumn("round", F.when(F.col("_new"), F.lit(r)).otherwise(F.col("round")))
        step = materialize(step.withColumn("_moved", F.max(F.col("_new").cast("int")).over(w)).select(*cols, "_moved"))
        # An entity with no new flag keeps its baseline, so it cannot change again; without any flag it has no result.
        if r:
            settled.append(step.where(F.col("_moved") == 0).drop("_moved"))
        live = step.where(F.col("_moved") == 1).drop("_moved")
        if live.isEmpty():
            break
        r += 1
    state = live
    for part in settled:
        state = state.unionByName(part)
    m = _unflagged_moments(state, entity)
    n = F.col("_n")
    return m.where(F.col("round").isNotNull()).select(
        entity,
        date_col,
        COUNT,
        F.when(n > 0, M.mean_of(n, F.col("_s"))).alias("mean_count"),
        F.when(n > 0, M.std_of(n, F.col("_var"))).alias("std_count"),
        n.cast("bigint").alias("days_observed"),
        F.when(n > 0, M.z_of(F.col("_dev"), F.col("_var"))).alias("z_score"),
        F.col("round").cast("int").alias("round"),
    )
