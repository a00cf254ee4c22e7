"""Running the detector once per saved parameter set, in a single job.

A setting's scope (its date range and entity list) decides the baselines; its
thresholds only decide which scored days are flagged.  Settings whose scopes
are equal therefore share one scoring: the daily counts are scored once per
distinct scope, and each setting's thresholds are applied to its scope's
scored days afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywatch.operators.scoring import COUNT, DATE, flag_condition, score_days
from daywatch.runtime import materialize, stored

THRESHOLD_COLUMNS = ("setting_id", "z_threshold", "min_days", "min_count")


def with_scope_ids(settings: DataFrame) -> DataFrame:
    """Settings with ``scope_id``: equal for settings whose date range and entity
    list are equal (an empty list means all, like NULL; list order and repeats
    do not matter).  It is a digest of the scope, so settings need not be compared."""
    lst = F.col("orderservices")
    norm = F.when(lst.isNull() | (F.size(lst) == 0), F.lit(None)).otherwise(F.array_sort(F.array_distinct(lst)))
    s = settings.select(*THRESHOLD_COLUMNS, "start_date", "end_date", norm.alias("scope_list"))
    return s.withColumn("scope_id", F.md5(F.to_json(F.struct("start_date", "end_date", "scope_list"))))


def scored_per_scope(daily: DataFrame, settings: DataFrame, entity: str, date_col: str = DATE) -> tuple[DataFrame, DataFrame]:
    """Exactly scored days of every distinct scope, and the settings with their
    scope ids.

    Filtering daily counts by a scope equals counting the filtered events,
    because both filters are on the daily count's grouping keys; so the feed is
    scanned and counted once for all settings.  Daily rows meet their scopes by
    equal keys: the entity for scopes with a list, the day for those with only a
    date range.  The scope without any restriction takes all rows, without a join.
    """
    ids = stored(with_scope_ids(settings))
    daily = materialize(daily.where(F.col(date_col).isNotNull()).select(entity, date_col, COUNT))
    scopes = ids.select("scope_id", "start_date", "end_date", "scope_list").dropDuplicates(["scope_id"])
    start, end, listed = F.col("start_date"), F.col("end_date"), F.col("scope_list").isNotNull()
    free = ~listed & start.isNull() & end.isNull()

    by_entity = scopes.where(listed).select("scope_id", "start_date", "end_date", F.explode("scope_list").alias(entity))
    d = F.col(date_col)
    in_range = (start.isNull() | (d >= start)) & (end.isNull() | (d <= end))
    # Open ends of date ranges stop at the data's first and last day.
    first, last = daily.agg(F.min(date_col), F.max(date_col)).first()
    ranges = scopes.where(~listed & ~free).select(
        "scope_id", F.greatest(start, F.lit(first).cast("date")).alias("_from"), F.least(end, F.lit(last).cast("date")).alias("_to")
    )
    by_day = ranges.where("_from <= _to").select("scope_id", F.explode(F.sequence("_from", "_to")).alias(date_col))
    columns = ["scope_id", *daily.columns]
    scoped = daily.join(by_entity, entity).where(in_range).select(columns).union(daily.join(by_day, date_col).select(columns))
    unrestricted = ids.where(free).select("scope_id").first()
    if unrestricted:
        scoped = scoped.union(daily.select(F.lit(unrestricted["scope_id"]), *daily.columns))
    return score_days(scoped, ["scope_id", entity], keep_exact=True), ids


def _per_setting(scored: DataFrame, ids: DataFrame) -> DataFrame:
    """Scored days of each scope paired with the thresholds of every setting of
    that scope (an equi-join on the scope id against the small settings table)."""
    return scored.join(ids.select("scope_id", *THRESHOLD_COLUMNS), "scope_id")


def _setting_flag() -> Column:
    return flag_condition(F.col("z_threshold"), F.col("min_days"), F.col("min_count"))


def sweep_flags(daily: DataFrame, settings: DataFrame, entity: str, date_col: str = DATE) -> DataFrame:
    """Flagged days of every setting, tagged with its id."""
    scored, ids = scored_per_scope(daily, settings, entity, date_col)
    return _per_setting(scored, ids).where(_setting_flag()).select(
        "setting_id", entity, date_col, COUNT, "mean_count", "std_count", "days_observed", "z_score"
    )


def sweep_metrics(daily: DataFrame, settings: DataFrame, entity: str, date_col: str = DATE) -> DataFrame:
    """Headline figures per setting; settings whose scope is empty still get a
    row of zeros."""
    scored, ids = scored_per_scope(daily, settings, entity, date_col)
    flagged = _setting_flag()
    joinable = F.col(entity).isNotNull() & F.col(date_col).isNotNull()
    per = _per_setting(scored, ids).groupBy("setting_id").agg(
        F.sum(COUNT).alias("_total"),
        F.count_if(flagged).alias("_days"),
        F.sum(F.when(flagged & joinable, F.col(COUNT))).alias("_ftx"),
    )
    out = ids.select("setting_id").join(per, "setting_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("bigint")
    ftx = F.coalesce(F.col("_ftx"), F.lit(0)).cast("bigint")
    share = F.when(total == 0, F.lit(0.0)).otherwise(ftx.cast("double") / total.cast("double"))
    return out.select(
        "setting_id",
        total.alias("total_txns"),
        F.coalesce(F.col("_days"), F.lit(0)).cast("bigint").alias("flagged_days"),
        ftx.alias("flagged_txns"),
        share.alias("flagged_share"),
    )
