"""Turning raw event rows into timestamped, dated events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daywatch.functions.timestamps import (
    day_of,
    epoch_seconds_instant,
    is_malformed,
    local_day_of,
    parse_instant,
)
from daywatch.sources.catalog import require_columns

DATE_COL = "transaction_date"


def prepare_events(
    df: DataFrame,
    time_col: str = "transaction_timestamp",
    date_col: str = DATE_COL,
    lenient: bool = True,
) -> DataFrame:
    """Replace ``time_col`` with its timestamp cast and add its calendar day.

    Every row and every other column is kept; an existing ``date_col`` is
    overwritten in place.  With ``lenient`` malformed text becomes NULL instead of
    raising under ANSI mode.  Days follow the session time zone.
    """
    ts = parse_instant(time_col, lenient=lenient)
    return df.withColumn(time_col, ts).withColumn(date_col, day_of(time_col))


def normalise_transactions(txns: DataFrame, lenient: bool = True) -> DataFrame:
    """Check the feed carries the two required columns, then parse its time."""
    return prepare_events(require_columns(txns), lenient=lenient)


def split_malformed(
    txns: DataFrame, time_col: str = "transaction_timestamp"
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (readable or NULL time, present but unreadable time).

    The second part keeps the original text in ``raw_timestamp`` for repair.
    The predicate is evaluated once per row on each side of the split, so both
    sides stay in whole-stage code generation and read the source lazily.
    """
    bad = is_malformed(F.col(time_col).cast(StringType()))
    good = txns.where(~bad)
    quarantined = txns.where(bad)
    return good, quarantined


def quarantine_view(quarantined: DataFrame, time_col: str = "transaction_timestamp") -> DataFrame:
    """The columns investigators need to repair an unreadable timestamp."""
    return quarantined.select(
        "txn_id",
        "revision",
        "orderservice",
        F.col(time_col).alias("raw_timestamp"),
        "ingested_at",
    )


def normalise_epoch(legacy: DataFrame, time_col: str = "transaction_timestamp") -> DataFrame:
    """Legacy rows keep time as epoch seconds; give them the same instant and day
    columns as the current feed."""
    ts = epoch_seconds_instant(time_col)
    return legacy.select(
        "legacy_id",
        "orderservice",
        ts.alias(time_col),
        day_of(ts).alias(DATE_COL),
        "workshop_id",
        "amount",
    )


def with_local_days(
    events: DataFrame,
    workshops: DataFrame,
    time_col: str = "transaction_timestamp",
    date_col: str = DATE_COL,
) -> DataFrame:
    """Re-cut days at local midnight of the posting workshop.

    ``events`` must already carry the parsed instant.  Rows whose workshop is
    NULL, unknown or has no time zone keep the UTC day.  The workshop register
    is a small dimension that Spark broadcasts, so the event table is not shuffled
    on a (possibly hot) workshop; a register too large for that takes a shuffle
    join with adaptive skew handling.
    """
    zones = workshops.select(
        F.col("workshop_id").alias("_wid"), F.col("time_zone").alias("_tz")
    ).dropDuplicates(["_wid"])
    joined = events.join(zones, events["workshop_id"] == zones["_wid"], "left")
    return joined.withColumn(date_col, local_day_of(time_col, F.col("_tz"))).drop("_wid", "_tz")
