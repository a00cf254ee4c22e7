"""Structured Streaming jobs over a folder that receives feed files over time.

All three jobs read the folder as a file stream with a declared schema, parse
times exactly as the batch jobs do, and write through ``foreachBatch`` into the
batch-committed tables of :mod:`daywatch.sources.batchlog`.  Spark's checkpoint
records which files each micro-batch consumed and the aggregation state; the
sink writes batch ``k`` into folders of its own and commits last, so a
micro-batch replayed after a failure overwrites its own output and is never
counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daywatch.operators import scope
from daywatch.operators.scoring import COUNT, DATE, DEFAULT, Thresholds, daily_counts, flag_days, score_days
from daywatch.sources.batchlog import BATCH, BatchLog, due_for_snapshot, semi_join_null_safe
from daywatch.sources.normalise import prepare_events
from daywatch.sources.tables import SERVICE_TXNS_SCHEMA

ENTITY = "orderservice"
# Micro-batches between snapshots of the stored state.
SNAPSHOT_EVERY = 16
# State on the executors' disks, of which each micro-batch stores only the changes.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def feed_stream(
    spark: SparkSession, source_dir: str, schema: StructType = SERVICE_TXNS_SCHEMA, max_files: int | None = None
) -> DataFrame:
    """Normalised rows of the feed files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return prepare_events(reader.parquet(source_dir))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB: totals of all days do not fit the executors' memory.

    What the session sets itself stays.  A stream goes on with the kind of state that its checkpoint has."""
    chosen = {name: value for name, value in DISK_STATE.items() if spark.conf.get(name, None) is None}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in chosen:
            spark.conf.unset(name)


def _run(df: DataFrame, sink, checkpoint: str, mode: str, until_done: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    # Only totals that are updated for ever are a large state.
    with _state_on_disk(df.sparkSession) if mode == "update" else nullcontext():
        query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        query.awaitTermination()
    return query


def _changed_entities_counts(log: BatchLog, changed: DataFrame, entity: str, upto: int) -> DataFrame:
    """All current daily counts of the changed entities (latest total per day)."""
    return _latest_counts(semi_join_null_safe(log.batches("counts", upto), changed, [entity]), entity)


def start_daily_counts(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    entity: str = ENTITY,
    max_files: int | None = None,
    until_done: bool = True,
    snapshot_every: int | None = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep daily counts per (entity, day) current as files arrive.

    A streaming aggregation holds the running totals in Spark's state store;
    nothing is dropped for lateness, so a late row updates its own day.  Each
    micro-batch's updated totals are stored as one committed batch.
    """
    counts = daily_counts(scope.between_dates(feed_stream(spark, source_dir, max_files=max_files)), entity)
    log = BatchLog(spark, out)

    def sink(updated: DataFrame, batch_id: int) -> None:
        k = batch_id + 1
        log.write("counts", updated, k)
        log.commit(k, None)
        if due_for_snapshot(log, snapshot_every):
            log.snapshot({"counts": _latest_counts(log.batches("counts", k), entity)}, k, None)

    return _run(counts, sink, checkpoint, "update", until_done)


def _latest_counts(rows: DataFrame, entity: str) -> DataFrame:
    """The latest running total of each (entity, day)."""
    return rows.groupBy(entity, DATE).agg(F.max_by(COUNT, BATCH).alias(COUNT))


def current_daily_counts(spark: SparkSession, out: str, entity: str = ENTITY) -> DataFrame | None:
    log = BatchLog(spark, out)
    last, _ = log.last_commit()
    rows = log.batches("counts", last)
    return None if rows is None else _latest_counts(rows, entity)


def start_anomaly_state(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    entity: str = ENTITY,
    t: Thresholds = DEFAULT,
    max_files: int | None = None,
    until_done: bool = True,
    snapshot_every: int | None = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep the set of flagged days current as files arrive.

    Each micro-batch stores its updated daily totals, then rescores only the
    entities whose counts changed, over all of their days, and replaces those
    entities' flagged days.  Flags can be withdrawn when later rows move a
    baseline.
    """
    counts = daily_counts(scope.between_dates(feed_stream(spark, source_dir, max_files=max_files)), entity)
    log = BatchLog(spark, out)

    def sink(updated: DataFrame, batch_id: int) -> None:
        k = batch_id + 1
        # What is stored is read from there: to use ``updated`` again would aggregate the micro-batch again.
        stored = log.write("counts", updated, k)
        changed = log.write("touched", stored.select(entity).distinct(), k)
        days = _changed_entities_counts(log, changed, entity, k)
        log.write("anomalies", flag_days(score_days(days, entity, keep_exact=True), t), k)
        log.commit(k, None)
        if due_for_snapshot(log, snapshot_every):
            log.snapshot(
                {
                    "counts": _latest_counts(log.batches("counts", k), entity),
                    "anomalies": log.current("anomalies", "touched", [entity], k),
                    "touched": log.batches("touched", k).select(entity).distinct(),
                },
                k,
                None,
            )

    return _run(counts, sink, checkpoint, "update", until_done)


def current_anomalies(spark: SparkSession, out: str, entity: str = ENTITY) -> DataFrame | None:
    log = BatchLog(spark, out)
    last, _ = log.last_commit()
    return log.current("anomalies", "touched", [entity], last)


def start_alerts(
    spark: SparkSession,
    source_dir: str,
    out: str,
    checkpoint: str,
    lateness: str = "3 days",
    entity: str = ENTITY,
    t: Thresholds = DEFAULT,
    max_files: int | None = None,
    until_done: bool = True,
    snapshot_every: int | None = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Alert on flagged days as soon as they are final.

    Rows are counted per entity and UTC day in event time with a watermark of
    ``lateness``: a day is final once the watermark passes its end, and rows
    arriving after that are dropped.  Rows stamped later than their own
    ingestion cannot be trusted to advance event time and are left out.  Each
    final day is scored against all final days of its entity so far, and an
    alert is stored when it is flagged.
    """
    ev = feed_stream(spark, source_dir, max_files=max_files)
    ts = F.col("transaction_timestamp")
    trusted = ev.where(ts.isNotNull() & (ts <= F.col("ingested_at")))
    days = (
        trusted.withWatermark("transaction_timestamp", lateness)
        .groupBy(entity, F.window("transaction_timestamp", "1 day").alias("_w"))
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select(entity, F.to_date(F.col("_w.start")).alias(DATE), COUNT)
    )
    log = BatchLog(spark, out)

    def sink(final_days: DataFrame, batch_id: int) -> None:
        k = batch_id + 1
        fresh = log.write("days", final_days, k)
        history = semi_join_null_safe(log.batches("days", k), fresh.select(entity), [entity])
        # A day becomes final once, so that the fresh days are those of this batch.
        alerts = flag_days(score_days(history, entity, keep_exact=True).where(F.col(BATCH) == k), t).drop(BATCH)
        log.write("alerts", alerts.withColumn("alert_batch", F.lit(k)), k)
        log.commit(k, None)
        if due_for_snapshot(log, snapshot_every):
            log.snapshot(
                {"days": log.batches("days", k).drop(BATCH), "alerts": log.batches("alerts", k).drop(BATCH)}, k, None
            )

    return _run(days, sink, checkpoint, "append", until_done)


def stored_alerts(spark: SparkSession, out: str) -> DataFrame | None:
    log = BatchLog(spark, out)
    last, _ = log.last_commit()
    rows = log.batches("alerts", last)
    return None if rows is None else rows.drop(BATCH)
