"""The daily-volume detector.

``events -> daily counts -> per-entity baseline -> z-score -> thresholds``.

The physical plan has two exchanges: the daily count is a partial aggregate on
each task followed by a shuffle on (entity, day), so a hot entity collapses to one
row per day per task before anything moves; the baseline is a window partitioned
by entity whose partitions hold one row per active day, which bounds them no
matter how many events an entity has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywatch.functions import moments as M

DATE = "transaction_date"
COUNT = "txn_count"
# Exact helper columns carried between scoring and flagging.
_DEV, _VAR = "_dev", "_var"


@dataclass(frozen=True)
class Thresholds:
    """Flagging parameters; the defaults are the dashboard's."""

    z: float = 3.0
    min_days: int = 10
    min_count: int = 1


DEFAULT = Thresholds()


def dated_counts(events: DataFrame, entity: str, date_col: str = DATE) -> DataFrame:
    """Daily counts of the rows that have a day.

    A filter on the day would move below its computation, and each timestamp would
    be parsed once for the filter and once for the day.  Counting days needs none."""
    return events.groupBy(entity, date_col).agg(F.count(date_col).alias(COUNT)).where(F.col(COUNT) > 0)


def daily_counts(events: DataFrame, entity: str, date_col: str = DATE) -> DataFrame:
    """Rows per (entity, day) that has any; repeated rows each count, NULL keys
    are values of their own, and days without rows do not appear."""
    return events.groupBy(entity, date_col).agg(F.count(F.lit(1)).alias(COUNT))


def _moments(daily: DataFrame, partition: list[str], count_col: str) -> DataFrame:
    w = Window.partitionBy(*partition)
    n = F.count(F.lit(1)).over(w)
    s = F.sum(F.col(count_col)).over(w)
    q = F.sum(M.exact(count_col) * M.exact(count_col)).over(w)
    # One select, so the three sums share a single Window operator.
    return daily.select("*", n.alias("_n"), s.alias("_s"), q.alias("_q"))


def score_days(
    daily: DataFrame,
    entity: str | list[str],
    count_col: str = COUNT,
    keep_exact: bool = False,
) -> DataFrame:
    """Attach each entity's baseline to its days.

    ``mean_count = S/n``, ``std_count = sqrt(n*Q - S^2)/n`` (population) and
    ``z_score = (n*c - S)/sqrt(n*Q - S^2)``, 0 when the spread is 0.  The baseline
    covers all of the entity's days in scope, the scored day included.
    ``entity`` may be a list to score several independent runs at once (for
    example one per parameter set).  With ``keep_exact`` the exact deviation and
    spread stay on the rows for threshold tests.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    m = _moments(daily, keys, count_col)
    n, s, q, c = F.col("_n"), F.col("_s"), F.col("_q"), F.col(count_col)
    scored = (
        m.withColumn(_VAR, M.spread(n, s, q))
        .withColumn(_DEV, M.deviation(n, s, c))
        .withColumn("mean_count", M.mean_of(n, s))
        .withColumn("std_count", M.std_of(n, F.col(_VAR)))
        .withColumn("days_observed", n)
        .withColumn("z_score", M.z_of(F.col(_DEV), F.col(_VAR)))
        .drop("_n", "_s", "_q")
    )
    return scored if keep_exact else scored.drop(_DEV, _VAR)


def flag_condition(
    z: float | Column = DEFAULT.z,
    min_days: int | Column = DEFAULT.min_days,
    min_count: int | Column = DEFAULT.min_count,
    count_col: str = COUNT,
) -> Column:
    """Enough history, enough volume and ``|z| >= z`` compared exactly; two-sided
    and inclusive.  Needs rows scored with ``keep_exact``."""
    md = min_days if isinstance(min_days, Column) else F.lit(min_days)
    mc = min_count if isinstance(min_count, Column) else F.lit(min_count)
    return (
        (F.col("days_observed") >= md)
        & (F.col(count_col) >= mc)
        & M.reaches(F.col(_DEV), F.col(_VAR), z)
    )


def flag_days(scored_exact: DataFrame, t: Thresholds = DEFAULT, count_col: str = COUNT, keep_exact: bool = False) -> DataFrame:
    """Keep flagged days of exactly scored rows; drop the exact helpers unless a ranking needs them."""
    flagged = scored_exact.where(flag_condition(t.z, t.min_days, t.min_count, count_col))
    return flagged if keep_exact else flagged.drop(_DEV, _VAR)


def most_extreme_first() -> list[Column]:
    """Descending ``|z_score|`` compared exactly, for rows scored with ``keep_exact``."""
    return [key.desc() for key in M.extremity(F.col(_DEV), F.col(_VAR))]


def detect(
    events: DataFrame,
    entity: str,
    t: Thresholds = DEFAULT,
    date_col: str = DATE,
    keep_exact: bool = False,
) -> DataFrame:
    """Flagged (entity, day) rows with count, baseline and z-score.

    Output columns: entity, day, txn_count, mean_count, std_count,
    days_observed, z_score.
    """
    daily = daily_counts(events, entity, date_col)
    return flag_days(score_days(daily, entity, keep_exact=True), t, keep_exact=keep_exact)


def scored_events(events: DataFrame, entity: str, date_col: str = DATE) -> DataFrame:
    """Every active day scored, with exact helpers kept, for reports that need
    both the flagged and the unflagged days."""
    return score_days(daily_counts(events, entity, date_col), entity, keep_exact=True)


def flag_changes(
    events: DataFrame,
    entity: str,
    earlier: Column,
    t: Thresholds = DEFAULT,
    date_col: str = DATE,
) -> DataFrame:
    """Days whose flag differs between the rows matching ``earlier`` and all rows.

    Both runs come from one scan and one aggregate: each (entity, day) gets its
    count over all rows and over the earlier rows, and one window per entity
    scores both side by side (a day with no earlier rows is not active in the
    earlier run).  Output: entity, day, ``then_count``, ``now_count``,
    ``flag_then``, ``flag_now`` for the days where the flags differ.
    """
    daily = events.groupBy(entity, date_col).agg(
        F.count(F.lit(1)).alias("now_count"),
        F.count_if(earlier).cast("bigint").alias("then_count"),
    )
    w = Window.partitionBy(entity)
    sums = []
    for run in ("now", "then"):
        c = F.col(f"{run}_count")
        active = c > 0
        sums += [
            F.sum(F.when(active, F.lit(1)).otherwise(F.lit(0))).over(w).alias(f"_n_{run}"),
            F.sum(c).over(w).alias(f"_s_{run}"),
            F.sum(M.exact(c) * M.exact(c)).over(w).alias(f"_q_{run}"),
        ]
    # One select, so all six sums share a single Window operator.
    m = daily.select("*", *sums)

    def flagged(run: str) -> Column:
        c = F.col(f"{run}_count")
        n, s, q = F.col(f"_n_{run}"), F.col(f"_s_{run}"), F.col(f"_q_{run}")
        dev, var = M.deviation(n, s, c), M.spread(n, s, q)
        return (c > 0) & (n >= t.min_days) & (c >= t.min_count) & M.reaches(dev, var, t.z)

    scored = m.select(entity, date_col, "now_count", "then_count", flagged("now").alias("flag_now"), flagged("then").alias("flag_then"))
    return scored.where(F.col("flag_now") != F.col("flag_then"))
