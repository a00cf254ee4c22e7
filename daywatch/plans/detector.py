"""The detector and its reports over the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.functions import moments as M
from daywatch.functions.keys import canonical_key
from daywatch.operators import baselines, reports, scope, sketches, versions
from daywatch.operators.scoring import (
    COUNT,
    DATE,
    DEFAULT,
    Thresholds,
    daily_counts,
    dated_counts,
    detect,
    flag_changes,
    flag_days,
    score_days,
)
from daywatch.plans import feed
from daywatch.plans.feed import ENTITY, SELECTED_ORDERS
from daywatch.runtime import brought_together
from daywatch.sources.normalise import normalise_transactions, with_local_days
from daywatch.sources.tables import read_table

AS_OF = "2025-04-01 00:00:00"


def _daily(spark, data_dir, start=None, end=None, orders=None) -> DataFrame:
    """Rows per (order, day) in scope."""
    if start is None and end is None:
        return dated_counts(scope.only_entities(feed.events(spark, data_dir), ENTITY, orders), ENTITY)
    return daily_counts(feed.dated_events(spark, data_dir, start, end, orders), ENTITY)


def _scored(spark, data_dir, **scope_args) -> DataFrame:
    return score_days(_daily(spark, data_dir, **scope_args), ENTITY, keep_exact=True)


# -- daily counts and scores ---------------------------------------------------


def order_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (order, day) over the full date range."""
    return _daily(spark, data_dir)


def order_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active order-day with its order's baseline and z-score."""
    return score_days(order_daily_counts(spark, data_dir), ENTITY)


def order_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One baseline row per order: active days, rows, mean and population spread."""
    daily = order_daily_counts(spark, data_dir)
    agg = daily.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.sum(COUNT).alias("total_count"),
        F.sum(M.exact(COUNT) * M.exact(COUNT)).alias("_q"),
    )
    n, s = F.col("days_observed"), F.col("total_count")
    var = M.spread(n, s, F.col("_q"))
    return agg.select(
        ENTITY, "days_observed", "total_count", M.mean_of(n, s).alias("mean_count"), M.std_of(n, var).alias("std_count")
    )


def undated_scores(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    """The detector without a date filter: a NULL day is one more active day."""
    return detect(feed.events(spark, data_dir), ENTITY, t)


# -- the detector at several settings -------------------------------------------


def order_anomalies(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT, **scope_args) -> DataFrame:
    """Flagged order-days: two-sided, inclusive, exact threshold."""
    return flag_days(_scored(spark, data_dir, **scope_args), t)


def anomalies_at_z2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower sensitivity threshold (z 2), where dips appear."""
    return order_anomalies(spark, data_dir, Thresholds(z=2.0))


def anomalies_busy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only days with at least five rows can be flagged; quiet days still shape
    the baseline."""
    return order_anomalies(spark, data_dir, Thresholds(min_count=5))


def anomalies_spring(spark: SparkSession, data_dir: str, start="2025-03-01", end="2025-04-30") -> DataFrame:
    """The detector over a date range; the baseline sees only days in range."""
    return order_anomalies(spark, data_dir, start=start, end=end)


def anomalies_selected(spark: SparkSession, data_dir: str, orders=None) -> DataFrame:
    """The detector restricted to a list of orders."""
    return order_anomalies(spark, data_dir, orders=SELECTED_ORDERS if orders is None else orders)


def dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days unusually quiet for their order (z 2, negative scores only)."""
    return anomalies_at_z2(spark, data_dir).where(F.col("z_score") < 0)


def mature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conservative: at least 60 active days and z 3.5."""
    return order_anomalies(spark, data_dir, Thresholds(z=3.5, min_days=60))


# -- reports ---------------------------------------------------------------------


def flagged_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the flagged order-days."""
    return reports.flagged_keys(order_anomalies(spark, data_dir), ENTITY)


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows on flagged order-days."""
    keys = reports.flagged_keys(order_anomalies(spark, data_dir), ENTITY)
    return reports.flagged_events(feed.dated_events(spark, data_dir), keys, ENTITY)


def ranked_anomalies(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """The 1,000 most extreme flagged order-days, ranked."""
    return reports.ranked(detect(feed.dated_events(spark, data_dir), ENTITY, keep_exact=True), ENTITY, limit=limit)


def headline(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT, **scope_args) -> DataFrame:
    """Rows in scope, flagged order-days, rows on them and their share."""
    return reports.summarize(_scored(spark, data_dir, **scope_args), ENTITY, t)


def headline_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for March 2025 and the chosen orders."""
    return headline(spark, data_dir, start="2025-03-01", end="2025-03-31", orders=SELECTED_ORDERS)


def annotated_series(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT, **scope_args) -> DataFrame:
    """Every active order-day, marked and carrying statistics where flagged."""
    return reports.annotate(_scored(spark, data_dir, **scope_args), ENTITY, t)


def capped_series(spark: SparkSession, data_dir: str, limit: int = 5000) -> DataFrame:
    """The annotated series cut to 5,000 rows in (order, day) order."""
    return reports.capped(annotated_series(spark, data_dir), ENTITY, limit=limit)


def drilldown_series(spark: SparkSession, data_dir: str, order: str = "OS-FLEET-0001") -> DataFrame:
    """The annotated series of one order, by day.  Scoring only that order's rows
    gives the same values, so the order filter reaches the scan."""
    s = annotated_series(spark, data_dir, orders=[order])
    return s.orderBy("transaction_date")


def anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with any flagged day: count, most extreme score, first and last."""
    return reports.entity_history(order_anomalies(spark, data_dir), ENTITY)


def flag_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: orders active and flagged, rows, rows on flagged order-days."""
    return reports.calendar_summary(_scored(spark, data_dir), ENTITY)


def enriched_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged order-days with the order's attributes and its workshop."""
    orders = read_table(spark, data_dir, "service_orders")
    shops = read_table(spark, data_dir, "workshops")
    return reports.enrich(order_anomalies(spark, data_dir), orders, shops, ENTITY)


def workshop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workshop of the flagged orders: flagged days, orders, worst score."""
    return reports.workshop_summary(enriched_anomalies(spark, data_dir), ENTITY)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged order-days nobody has reviewed, most extreme first."""
    reviews = read_table(spark, data_dir, "case_reviews")
    open_days = reports.unreviewed(detect(feed.dated_events(spark, data_dir), ENTITY, keep_exact=True), reviews, ENTITY)
    return reports.ranked(open_days, ENTITY, limit=None)


# -- the detector bound to other keys --------------------------------------------


def workshop_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workshops whose daily volume is unusual for that workshop."""
    return detect(feed.dated_events(spark, data_dir), "workshop_id")


def service_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service codes with an unusual daily run."""
    return detect(feed.dated_events(spark, data_dir), "service_code")


def vehicle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles serviced unusually often on one day."""
    return detect(feed.dated_events(spark, data_dir), "vehicle_id")


def segment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments with unusual daily volume.

    Rows are first counted per (order, day), so a hot order reaches the join
    with the order register as one row per day; the counts are then summed per
    (segment, day).  Orders without a register row or segment form NULL.
    """
    per_order = daily_counts(feed.dated_events(spark, data_dir), ENTITY)
    orders = read_table(spark, data_dir, "service_orders").select(
        F.col("orderservice").alias("_os"), "customer_segment"
    )
    joined = per_order.join(orders, per_order[ENTITY] == orders["_os"], "left")
    daily = joined.groupBy("customer_segment", "transaction_date").agg(F.sum(COUNT).cast("bigint").alias(COUNT))
    return flag_days(score_days(daily, "customer_segment", keep_exact=True))


def legacy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector on the legacy feed, reached through the fallback name."""
    return detect(scope.between_dates(feed.legacy_events(spark, data_dir)), ENTITY)


def combined_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector over legacy and current rows together."""
    return detect(feed.combined_events(spark, data_dir), ENTITY)


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-days whose total value is unusual for the order."""
    return baselines.amount_scores(feed.dated_events(spark, data_dir), ENTITY)


def local_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector with days cut at the posting workshop's local midnight."""
    shops = read_table(spark, data_dir, "workshops")
    local = with_local_days(feed.events(spark, data_dir), shops)
    return detect(scope.between_dates(local), ENTITY)


def canonical_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector after folding order spelling variants into one key."""
    ev = feed.dated_events(spark, data_dir).withColumn(ENTITY, canonical_key(ENTITY))
    return detect(ev, ENTITY)


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each transaction: highest revision, copies collapsed."""
    return versions.latest_versions(feed.raw_feed(spark, data_dir))


def deduplicated_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector counting each transaction once, on its latest revision."""
    current = versions.latest_versions(feed.raw_feed(spark, data_dir))
    ev = scope.between_dates(normalise_transactions(current))
    return detect(ev, ENTITY)


# -- alternative baselines and estimates ------------------------------------------


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day against the order's previous 28 calendar days only."""
    return baselines.trailing(order_daily_counts(spark, data_dir), ENTITY)


def trimmed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged days leave the baseline until nothing new is flagged."""
    return baselines.trimmed(order_daily_counts(spark, data_dir), ENTITY)


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median / MAD outliers that one burst cannot distort."""
    return baselines.robust(order_daily_counts(spark, data_dir), ENTITY)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct orders."""
    return sketches.approx_distinct(feed.dated_events(spark, data_dir), ENTITY)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each order's daily counts."""
    return sketches.approx_count_quantiles(order_daily_counts(spark, data_dir), ENTITY)


def heavy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders carrying at least 1% of all dated rows."""
    return sketches.heavy_entities(feed.dated_events(spark, data_dir), ENTITY)


# -- validation and timeliness ---------------------------------------------------


def unknown_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed orders with no exactly equal service order, with their volume."""
    return versions.unknown_entities(feed.raw_feed(spark, data_dir), read_table(spark, data_dir, "service_orders"))


def redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and extra copies per ingestion day."""
    return versions.redeliveries(feed.raw_feed(spark, data_dir))


def late_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction day: rows, rows more than two days late, largest lag."""
    return versions.late_arrivals(feed.events(spark, data_dir))


def anomalies_as_of(spark: SparkSession, data_dir: str, cutoff: str = AS_OF) -> DataFrame:
    """What the detector showed using only rows ingested by ``cutoff``."""
    return detect(feed.ingested_by(spark, data_dir, cutoff), ENTITY)


def restatements(spark: SparkSession, data_dir: str, cutoff: str = AS_OF) -> DataFrame:
    """Order-days whose flag changed once late rows arrived: flagged using only
    rows ingested by ``cutoff`` but not with all rows ('withdrawn'), or the
    reverse ('added'), for days before the cutoff day.  One scan scores both."""
    moment = F.to_timestamp(F.lit(cutoff))
    changed = flag_changes(feed.dated_events(spark, data_dir), ENTITY, F.col("ingested_at") <= moment)
    return changed.where(F.col("transaction_date") < F.to_date(moment)).select(
        ENTITY,
        "transaction_date",
        F.when(F.col("flag_then"), F.lit("withdrawn")).otherwise(F.lit("added")).alias("change"),
        F.col("then_count").alias("txn_count_then"),
        F.col("now_count").alias("txn_count_now"),
    )


# -- finer entities -----------------------------------------------------------------


def weekday_anomalies(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    """Order-days unusual among the same weekdays of their order, so that quiet
    weekends are no dips and do not hide bursts."""
    daily = order_daily_counts(spark, data_dir).where(F.col(DATE).isNotNull()).withColumn("_weekday", F.dayofweek(DATE))
    return flag_days(score_days(daily, [ENTITY, "_weekday"], keep_exact=True), t).drop("_weekday")


def channel_payment_anomalies(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    """Days on which an order has unusually many or few transactions through one
    channel, or by one payment method.

    The feed is counted once by both; the counts are then summed for each."""
    rows = feed.raw_feed(spark, data_dir).count()
    events = feed.dated_events(spark, data_dir).select(ENTITY, "channel", "payment_method", DATE)
    both = brought_together(events, *events.columns, rows=rows).groupBy(events.columns).agg(F.count(F.lit(1)).alias("n"))
    kinds = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in ("channel", "payment_method")])
    each = brought_together(both.select(ENTITY, DATE, "n", F.inline(kinds)), "dimension", ENTITY, "value", rows=2 * rows)
    daily = each.groupBy("dimension", ENTITY, "value", DATE).agg(F.sum("n").alias("txn_count"))
    return flag_days(score_days(daily, ["dimension", ENTITY, "value"], keep_exact=True), t)
