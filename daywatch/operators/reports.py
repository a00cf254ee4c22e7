"""Reports derived from one scored-days relation.

The dashboard's figures all come from the exactly scored days, so one scan and
one detector evaluation feed the counts, the ranking and the chart data:

* total rows in scope is the sum of daily counts;
* rows on flagged days is that sum over flagged days whose keys are non-NULL
  (the equality join to the events never matches a NULL key);
* the annotated series is a projection, not a second aggregate and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywatch.operators.scoring import (
    COUNT,
    DATE,
    DEFAULT,
    Thresholds,
    flag_condition,
    most_extreme_first,
)
from daywatch.runtime import materialize, stored

ANOMALY_COLUMNS = ("txn_count", "mean_count", "std_count", "days_observed", "z_score")


def _joinable(entity: str, date_col: str) -> Column:
    return F.col(entity).isNotNull() & F.col(date_col).isNotNull()


def summarize(scored_exact: DataFrame, entity: str, t: Thresholds = DEFAULT, date_col: str = DATE) -> DataFrame:
    """Headline figures in one aggregate: rows in scope, flagged days, rows on
    flagged days (NULL keys never count) and their share (0.0 with no rows)."""
    flagged = flag_condition(t.z, t.min_days, t.min_count)
    on_join = flagged & _joinable(entity, date_col)
    agg = scored_exact.agg(
        F.coalesce(F.sum(COUNT), F.lit(0)).cast("bigint").alias("total_txns"),
        F.count_if(flagged).cast("bigint").alias("flagged_days"),
        F.coalesce(F.sum(F.when(on_join, F.col(COUNT))), F.lit(0)).cast("bigint").alias("flagged_txns"),
    )
    share = F.when(F.col("total_txns") == 0, F.lit(0.0)).otherwise(
        F.col("flagged_txns").cast("double") / F.col("total_txns").cast("double")
    )
    return agg.withColumn("flagged_share", share)


def flagged_keys(anomalies: DataFrame, entity: str, date_col: str = DATE) -> DataFrame:
    """The (entity, day) keys of flagged days; already unique after the daily count."""
    return anomalies.select(entity, date_col)


def flagged_events(events: DataFrame, keys: DataFrame, entity: str, date_col: str = DATE) -> DataFrame:
    """Event rows on flagged days, repeats kept; NULL keys never match.

    The flagged keys are stored first, so that Spark knows their size: few of them
    are broadcast and the event table is filtered where it is read, without a
    shuffle; more of them take a shuffled semi-join, where Spark's
    runtime Bloom filter on the key side prunes event rows before the shuffle
    and adaptive execution splits skewed partitions.
    """
    kept = events.join(stored(keys.where(_joinable(entity, date_col))), [entity, date_col], "left_semi")
    return kept.select(*events.columns)


def ranked(anomalies: DataFrame, entity: str, date_col: str = DATE, limit: int | None = 1000) -> DataFrame:
    """Largest ``|z_score|`` first, then entity ascending NULL first, then day.

    With a ``limit`` the ordered cut runs as a top-k (each task keeps only its
    best ``limit`` rows) and ``rank`` numbers the survivors.  Without one the
    whole set is range-partitioned and sorted, and ``rank`` comes from per
    partition offsets, so no single task holds every row.  Scores are compared
    exactly, so rows need to be scored with ``keep_exact``.
    """
    order = [*most_extreme_first(), F.col(entity).asc_nulls_first(), F.col(date_col).asc()]
    cols = [entity, date_col, *ANOMALY_COLUMNS]
    if limit is not None:
        top = anomalies.orderBy(*order).limit(limit)
        rank = F.row_number().over(Window.orderBy(*order)).cast("int")
        return top.select(rank.alias("rank"), *cols)
    return _global_rank(anomalies, order).select("rank", *cols)


def _global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number a sorted DataFrame 1..N without a single-partition window.

    The sort range-partitions the rows; after materializing it, each partition's
    size gives its offset, and a row's rank is its partition's offset plus its
    position inside the partition.  Only one row per partition is gathered.
    """
    srt = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = srt.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = srt.join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    return out.select(rank.alias("rank"), *df.columns)


def annotate(scored_exact: DataFrame, entity: str, t: Thresholds = DEFAULT, date_col: str = DATE) -> DataFrame:
    """Every active day with its count; statistics and ``is_anomaly`` only on
    flagged days whose keys are both non-NULL, as a left join on the keys shows."""
    mark = flag_condition(t.z, t.min_days, t.min_count) & _joinable(entity, date_col)

    def keep(c: str) -> Column:
        return F.when(mark, F.col(c)).alias(c)

    return scored_exact.select(
        entity,
        date_col,
        COUNT,
        keep("z_score"),
        keep("mean_count"),
        keep("std_count"),
        F.coalesce(mark, F.lit(False)).alias("is_anomaly"),
    )


def capped(series: DataFrame, entity: str, date_col: str = DATE, limit: int = 5000) -> DataFrame:
    """The first ``limit`` rows of a daily series in (entity, day) order."""
    return series.orderBy(F.col(entity).asc_nulls_first(), F.col(date_col).asc()).limit(limit)


def entity_history(anomalies: DataFrame, entity: str, date_col: str = DATE) -> DataFrame:
    """Per entity with any flagged day: how many, how extreme, first and last."""
    return anomalies.groupBy(entity).agg(
        F.count(F.lit(1)).alias("flagged_days"),
        F.max(F.abs("z_score")).alias("max_abs_z"),
        F.min(date_col).alias("first_flagged"),
        F.max(date_col).alias("last_flagged"),
        F.max("days_observed").alias("days_observed"),
    )


def calendar_summary(scored_exact: DataFrame, entity: str, t: Thresholds = DEFAULT, date_col: str = DATE) -> DataFrame:
    """Per day: entities active and flagged, rows, and rows on flagged days.

    Each scored row is one (entity, day), so distinct entity counts are plain
    row counts and the whole summary is one aggregate by day.
    """
    flagged = flag_condition(t.z, t.min_days, t.min_count)
    return scored_exact.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("active_orderservices"),
        F.count_if(flagged).cast("bigint").alias("flagged_orderservices"),
        F.sum(COUNT).cast("bigint").alias("txns"),
        F.coalesce(F.sum(F.when(flagged & F.col(entity).isNotNull(), F.col(COUNT))), F.lit(0))
        .cast("bigint")
        .alias("flagged_txns"),
    )


def enrich(anomalies: DataFrame, orders: DataFrame, workshops: DataFrame, entity: str = "orderservice") -> DataFrame:
    """Attach the service order's attributes and its workshop to flagged days.

    Both dimensions are unique on their keys, so no flagged day is lost or
    repeated.  Orders are joined by shuffle (their table grows with the feed);
    Spark broadcasts the workshop register if its size allows.
    """
    o = orders.select(
        F.col("orderservice").alias("_os"),
        "workshop_id",
        "service_category",
        "customer_segment",
    )
    w = workshops.select(F.col("workshop_id").alias("_wid"), "workshop_name", "state_code")
    with_orders = anomalies.join(o, anomalies[entity] == o["_os"], "left").drop("_os")
    out = with_orders.join(w, with_orders["workshop_id"] == F.col("_wid"), "left")
    return out.drop("_wid")


def workshop_summary(enriched: DataFrame, entity: str = "orderservice") -> DataFrame:
    """Per workshop of the flagged orders: flagged days, distinct orders and the
    most extreme score; unmatched orders form one NULL group."""
    return enriched.groupBy("workshop_id").agg(
        F.first("workshop_name", ignorenulls=True).alias("workshop_name"),
        F.count(F.lit(1)).alias("flagged_days"),
        F.count_distinct(entity).alias("flagged_orderservices"),
        F.max(F.abs("z_score")).alias("max_abs_z"),
    )


def unreviewed(anomalies: DataFrame, reviews: DataFrame, entity: str = "orderservice", date_col: str = DATE) -> DataFrame:
    """Flagged days that no review row names (any verdict, pending included)."""
    r = reviews.select(F.col("orderservice").alias("_os"), F.col("service_date").alias("_d"))
    cond = (anomalies[entity] == r["_os"]) & (anomalies[date_col] == r["_d"])
    return anomalies.join(r, cond, "left_anti")
