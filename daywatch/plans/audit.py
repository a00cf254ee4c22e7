"""An append-only log of when flags were raised and withdrawn as data arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.operators.scoring import COUNT, DATE, DEFAULT, Thresholds, flag_condition, score_days
from daywatch.plans import feed
from daywatch.plans.feed import ENTITY
from daywatch.runtime import job_dir, stored
from daywatch.sources.batchlog import BatchLog

ENTRY = ["run_month", ENTITY, DATE, "action", COUNT, "mean_count", "z_score"]


def _entries(counts: DataFrame, logged: DataFrame | None, month, t: Thresholds) -> DataFrame:
    """What a run over everything ingested up to ``month`` adds to the log."""
    daily = counts.where(F.col("month") <= F.lit(month)).groupBy(ENTITY, DATE).agg(F.sum(COUNT).cast("bigint").alias(COUNT))
    scored = score_days(daily, ENTITY, keep_exact=True).withColumn("flagged", flag_condition(t.z, t.min_days, t.min_count))
    if logged is None:
        changed = scored.where("flagged")
    else:
        held = logged.where("action = 'raised'").select(F.col(ENTITY).alias("_entity"), F.col(DATE).alias("_date"))
        same = F.col(ENTITY).eqNullSafe(F.col("_entity")) & (F.col(DATE) == F.col("_date"))
        changed = scored.join(held, same, "left").where(F.col("flagged") != F.col("_date").isNotNull())
    action = F.when(F.col("flagged"), "raised").otherwise("withdrawn")
    return changed.withColumns({"run_month": F.lit(month), "action": action}).select(ENTRY)


def audit_log(spark: SparkSession, data_dir: str, out: str | None = None, t: Thresholds = DEFAULT, runs: int | None = None) -> DataFrame:
    """Log every flag change, month by month of ingestion, and return the whole log.

    Months that are logged already are not run again, and a run that stopped midway
    is redone as a whole, so each entry is written once.  ``runs`` limits how many
    months are caught up on.  The feed is counted once, by order, day and month."""
    events = feed.events(spark, data_dir).withColumn("month", F.trunc("ingested_at", "month"))
    counts = stored(events.groupBy(ENTITY, DATE, "month").agg(F.count("*").alias(COUNT)))
    log = BatchLog(spark, out or job_dir(spark, "anomaly_audit_log", data_dir))
    done, last = log.last_commit()
    days = F.unix_date("month").cast("long")
    later = counts.where(F.lit(True) if last is None else days > last).select("month", days.alias("mark")).distinct()
    dated = counts.where(F.col(DATE).isNotNull())
    for month, mark in sorted(later.collect())[:runs]:
        log.write("log", _entries(dated, log.latest_row("log", [ENTITY, DATE], done), month, t), done + 1)
        done += 1
        log.commit(done, mark)
    entries = log.batches("log", done)
    return entries.select(ENTRY) if entries is not None else _entries(dated, None, None, t).limit(0)
