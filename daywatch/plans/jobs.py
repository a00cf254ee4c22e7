"""Batch jobs that store tables: the dashboard report, the nightly scan, the
curated load, the drill-down export, the incremental refresh and the
transaction state merge.

Stored tables live under ``out`` when given, else under the job's folder in the
shared folder named by ``spark.checkpoint.dir``.  Reruns replace what a job
wrote (whole tables, or only the partitions a run covers), never append.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.functions.timestamps import day_first_instant, day_of
from daywatch.operators import reports, scope, versions
from daywatch.operators.scoring import DEFAULT, Thresholds, daily_counts, detect, flag_days, score_days, scored_events
from daywatch.plans import feed
from daywatch.plans.feed import ENTITY, FEED
from daywatch.runtime import job_dir, materialize, stored, use_utc
from daywatch.sources.batchlog import BatchLog, due_for_snapshot, semi_join_null_safe
from daywatch.sources.catalog import read_first_table, require_columns
from daywatch.sources.normalise import prepare_events, quarantine_view, split_malformed
from daywatch.sources.tables import SERVICE_TXNS_SCHEMA, read_declared, register_tables, table_path

DATE = "transaction_date"


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written partitioned by day with the writer's schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _write_by_day(df: DataFrame, path: str, replace: str = "static") -> None:
    """Write partitioned by day.  ``static`` replaces the whole table; ``dynamic``
    replaces only the days present in ``df``.  Rebalancing gathers the rows of a
    quiet day into one file and splits a busy day over several tasks."""
    (
        df.hint("rebalance", DATE).write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .partitionBy(DATE)
        .parquet(path)
    )


# -- the dashboard as one batch job ------------------------------------------------


@dataclass(frozen=True)
class DashboardReport:
    bounds: DataFrame
    picklist: DataFrame
    metrics: DataFrame
    anomalies: DataFrame
    ranking: DataFrame
    series: DataFrame


def build_dashboard(
    raw: DataFrame,
    entity: str = ENTITY,
    time_col: str = "transaction_timestamp",
    t: Thresholds = DEFAULT,
    start=None,
    end=None,
    entities=None,
    top: int = 1000,
    pick: int = 5000,
) -> DashboardReport:
    """Every output of the dashboard from one evaluation of the detector.

    The source must carry the entity and time columns.  Scored days are
    materialized once and the metrics, ranking and series are derived from
    them, instead of re-running the detector for each figure.
    """
    events = prepare_events(require_columns(raw, [time_col, entity]), time_col=time_col)
    in_range = scope.between_dates(events, start, end)
    scoped = scope.only_entities(in_range, entity, entities)
    scored = materialize(scored_events(scoped, entity))
    return DashboardReport(
        bounds=scope.date_bounds(events),
        picklist=scope.entity_picklist(in_range, entity, pick),
        metrics=reports.summarize(scored, entity, t),
        anomalies=flag_days(scored, t),
        ranking=reports.ranked(flag_days(scored, t, keep_exact=True), entity, limit=top),
        series=reports.annotate(scored, entity, t),
    )


def dashboard_report(spark: SparkSession, data_dir: str, out: str | None = None, **settings) -> DataFrame:
    """Load and check the feed, score it, store every output of the dashboard, and
    return the ranked anomalies.  ``settings`` are those of ``build_dashboard``."""
    return _store_dashboard(spark, build_dashboard(feed.raw_feed(spark, data_dir), **settings), out or job_dir(spark, "dashboard_report", data_dir))


def table_report(spark: SparkSession, names: Sequence[str], out: str | None = None, **settings) -> DataFrame:
    """The dashboard report on the first catalog table of ``names`` that exists."""
    use_utc(spark)
    name, raw = read_first_table(spark, names)
    return _store_dashboard(spark, build_dashboard(raw, **settings), out or job_dir(spark, "dashboard_report", name))


def _store_dashboard(spark: SparkSession, report: DashboardReport, out: str) -> DataFrame:
    for name in ("bounds", "picklist", "metrics", "series", "anomalies", "ranking"):
        getattr(report, name).write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.schema(report.ranking.schema).parquet(f"{out}/ranking")


def dashboard_run(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("missing_service_txns", FEED),
    out: str | None = None,
    start="2025-02-01",
    end="2025-05-31",
    t: Thresholds = Thresholds(z=2.5, min_days=15, min_count=3),
    entities: Sequence[str] = (),
) -> DataFrame:
    """The dashboard as a user sets it: on the first table of ``names`` that exists, for their own dates, thresholds and orders.

    The tables of ``data_dir`` are put into the catalog first.  Every output is
    stored, and all flagged days in scope are returned."""
    register_tables(spark, data_dir, [FEED])
    out = out or job_dir(spark, "dashboard_run", data_dir)
    table_report(spark, names, out, start=start, end=end, t=t, entities=list(entities))
    return spark.read.parquet(f"{out}/anomalies")


# -- nightly scan, curated load and export ---------------------------------------


def nightly_scan(spark: SparkSession, data_dir: str, out: str | None = None, t: Thresholds = DEFAULT) -> DataFrame:
    """Quarantine unreadable timestamps, score every dated row with the defaults
    and replace the stored anomalies table (partitioned by day)."""
    out = out or job_dir(spark, "nightly_anomaly_scan", data_dir)
    raw = require_columns(feed.raw_feed(spark, data_dir))
    readable, bad = split_malformed(raw)
    quarantine_view(bad).write.mode("overwrite").parquet(f"{out}/quarantine")
    anomalies = detect(scope.between_dates(prepare_events(readable)), ENTITY, t)
    _write_by_day(anomalies, f"{out}/anomalies")
    return _read_back(spark, f"{out}/anomalies", anomalies)


def curated_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the feed once into a typed, day-partitioned table.

    The declared schema is checked (a missing column or another type fails the
    load, naming it); rows without a readable day go to a quarantine folder with
    their original text; the rest are written partitioned by day, and a rerun
    replaces only the days it covers.
    """
    use_utc(spark)
    out = out or job_dir(spark, "curated_transactions", data_dir)
    raw = read_declared(spark, table_path(data_dir, FEED), SERVICE_TXNS_SCHEMA)
    ts = raw["transaction_timestamp"]
    events = prepare_events(raw.withColumn("_raw_ts", ts))
    dated = events.where(F.col(DATE).isNotNull()).drop("_raw_ts")
    undated = events.where(F.col(DATE).isNull()).withColumn("transaction_timestamp", F.col("_raw_ts")).drop(
        "_raw_ts", DATE
    )
    undated.write.mode("overwrite").parquet(f"{out}/quarantine")
    _write_by_day(dated, f"{out}/transactions", replace="dynamic")
    # Days that only earlier loads covered are in the table, but not in this load.
    return _read_back(spark, f"{out}/transactions", dated).join(materialize(dated.select(DATE).distinct()), DATE, "left_semi").select(*dated.columns)


def repair_timestamps(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows whose timestamp was sent day first (``DD/MM/YYYY HH:MM``, read as UTC), repaired and added to the curated table.

    Their days are written anew, with the readable rows of the feed and the repaired
    ones, so that a rerun adds nothing twice.  What names no existing date or time
    stays in the quarantine folder, with its text."""
    use_utc(spark)
    out = out or job_dir(spark, "curated_transactions", data_dir)
    readable, bad = split_malformed(read_declared(spark, table_path(data_dir, FEED), SERVICE_TXNS_SCHEMA))
    instant = day_first_instant("transaction_timestamp")
    repaired = bad.withColumn("transaction_timestamp", instant).where("transaction_timestamp is not null")
    repaired = stored(repaired.withColumn(DATE, day_of("transaction_timestamp")))
    bad.where(instant.isNull()).write.mode("overwrite").parquet(f"{out}/unrepairable")
    same_days = prepare_events(readable).join(repaired.select(DATE).distinct(), DATE, "left_semi").select(repaired.columns)
    _write_by_day(same_days.unionByName(repaired), f"{out}/transactions", replace="dynamic")
    return repaired


def flagged_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the transactions behind every flagged order-day to a folder
    partitioned by day, replacing an earlier export."""
    out = out or job_dir(spark, "flagged_transactions_export", data_dir)
    rows = feed_flagged_rows(spark, data_dir)
    _write_by_day(rows, f"{out}/transactions")
    return _read_back(spark, f"{out}/transactions", rows)


def feed_flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    events = feed.dated_events(spark, data_dir)
    keys = reports.flagged_keys(detect(events, ENTITY), ENTITY)
    return reports.flagged_events(events, keys, ENTITY)


# -- incremental refresh --------------------------------------------------------


def _next_rows(raw: DataFrame, high_water: int | None, until: int | None) -> DataFrame:
    """Rows ingested in between.  Instants are microseconds since 1970 in UTC, so
    that the time zone of the process that runs the job plays no part."""
    cond = F.lit(True)
    if high_water is not None:
        cond = cond & (F.col("ingested_at") > F.timestamp_micros(F.lit(high_water)))
    if until is not None:
        cond = cond & (F.col("ingested_at") <= F.timestamp_micros(F.lit(until)))
    return raw.where(cond)


def refresh_once(
    raw: DataFrame,
    root: str,
    until: int | None = None,
    entity: str = ENTITY,
    t: Thresholds = DEFAULT,
    snapshot_every: int | None = 8,
) -> bool:
    """Fold rows ingested after the last committed high-water mark (and up to
    ``until``) into the stored daily counts, rescore the entities whose counts
    changed and replace their rows of the stored anomalies.

    Returns False when there was nothing new.  A run stopped before its commit
    is simply redone: readers never see an uncommitted batch.
    """
    spark = raw.sparkSession
    log = BatchLog(spark, root)
    last, high_water = log.last_commit()
    new = _next_rows(raw, high_water, until)
    bound = new.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    if bound is None:
        return False
    batch = last + 1
    delta = daily_counts(scope.between_dates(prepare_events(new)), entity)
    changed = log.write("touched", delta.select(entity).distinct(), batch)
    previous = log.current("counts", "touched", [entity], last)
    merged = delta if previous is None else delta.unionByName(semi_join_null_safe(previous, changed, [entity]))
    counts = merged.groupBy(entity, DATE).agg(F.sum("txn_count").cast("bigint").alias("txn_count"))
    counts = log.write("counts", counts, batch)
    log.write("anomalies", flag_days(score_days(counts, entity, keep_exact=True), t), batch)
    log.commit(batch, bound)
    if due_for_snapshot(log, snapshot_every):
        snapshot_entity_tables(log, entity, batch, bound, ("counts", "anomalies"))
    return True


def snapshot_entity_tables(log: BatchLog, entity: str, batch: int, high_water, tables) -> None:
    """Snapshot per-entity tables replaced through the ``touched`` marks: every
    entity ever touched, and each table's current rows."""
    state = {t: log.current(t, "touched", [entity], batch) for t in tables}
    state["touched"] = log.batches("touched", batch).select(entity).distinct()
    log.snapshot(state, batch, high_water)


def stored_anomalies(spark: SparkSession, root: str, entity: str = ENTITY) -> DataFrame | None:
    log = BatchLog(spark, root)
    last, _ = log.last_commit()
    return log.current("anomalies", "touched", [entity], last)


def ingestion_months(raw: DataFrame) -> list[int]:
    """End of each ingestion month present, as refresh bounds for a backlog."""
    month = F.date_trunc("month", "ingested_at")
    end = F.unix_micros(F.add_months(month, 1).cast("timestamp"))
    return [r["end"] for r in raw.where("ingested_at is not null").select(end.alias("end")).distinct().orderBy("end").collect()]


def incremental_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bring the stored anomalies up to date, catching up on a backlog one
    ingestion month at a time, and return the stored table."""
    root = out or job_dir(spark, "incremental_anomaly_refresh", data_dir)
    raw = feed.raw_feed(spark, data_dir)
    for until in ingestion_months(raw):
        refresh_once(raw, root, until=until)
    refresh_once(raw, root)
    stored = stored_anomalies(spark, root)
    if stored is None:
        # nothing ingested yet: an empty table with the anomalies' columns
        return detect(scope.between_dates(prepare_events(raw.limit(0))), ENTITY)
    return stored


# -- transaction state merge ---------------------------------------------------


def merge_once(
    raw: DataFrame,
    root: str,
    until: int | None = None,
    key: str = "txn_id",
    version: str = "revision",
    snapshot_every: int | None = 8,
) -> bool:
    """Upsert the next ingested batch into the stored current-state table: a row
    replaces the stored one only with a greater revision; new keys are inserted.
    Only changed keys are written, as a new committed batch."""
    spark = raw.sparkSession
    log = BatchLog(spark, root)
    last, high_water = log.last_commit()
    new = _next_rows(raw, high_water, until)
    bound, rows = new.agg(F.unix_micros(F.max("ingested_at")), F.count("*")).first()
    if bound is None:
        return False
    batch = last + 1
    incoming = versions.latest_versions(new, key, version, rows=rows)
    stored = log.latest_row("state", [key], last)
    if stored is not None:
        old = stored.select(F.col(key).alias("_k"), F.col(version).alias("_v"))
        joined = incoming.join(old, incoming[key] == old["_k"], "left")
        incoming = joined.where(F.col("_v").isNull() | (F.col(version) > F.col("_v"))).drop("_k", "_v")
    log.write("state", incoming, batch)
    log.commit(batch, bound)
    if due_for_snapshot(log, snapshot_every):
        log.snapshot({"state": log.latest_row("state", [key], batch)}, batch, bound)
    return True


def stored_state(spark: SparkSession, root: str, key: str = "txn_id") -> DataFrame | None:
    log = BatchLog(spark, root)
    last, _ = log.last_commit()
    return log.latest_row("state", [key], last)


def state_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the feed into the stored current-state table, one ingestion month
    per batch, and return the table."""
    root = out or job_dir(spark, "transaction_state_merge", data_dir)
    raw = feed.raw_feed(spark, data_dir)
    for until in ingestion_months(raw):
        merge_once(raw, root, until=until)
    merge_once(raw, root)
    stored = stored_state(spark, root)
    return raw.limit(0) if stored is None else stored.select(*raw.columns)

