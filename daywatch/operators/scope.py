"""Scoping a table of dated events: date range, entity list, bounds and pick lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def _as_date(value: DateLike):
    if value is None:
        return None
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def between_dates(
    events: DataFrame, start: DateLike = None, end: DateLike = None, date_col: str = "transaction_date"
) -> DataFrame:
    """Keep rows whose day lies in ``[start, end]``; a missing bound is open.

    NULL days are always dropped, so the full range means "every dated row".
    An end before the start keeps nothing.  On a table whose time column is a
    stored timestamp Catalyst pushes the range down to the scan.
    """
    d = F.col(date_col)
    cond = d.isNotNull()
    lo, hi = _as_date(start), _as_date(end)
    if lo is not None:
        cond = cond & (d >= F.lit(lo))
    if hi is not None:
        cond = cond & (d <= F.lit(hi))
    return events.where(cond)


def only_entities(events: DataFrame, entity: str, values: Sequence | None) -> DataFrame:
    """Keep rows whose entity equals a listed value exactly; an empty or missing
    list keeps all rows.  NULL never matches.  The list becomes a scan filter."""
    if not values:
        return events
    return events.where(F.col(entity).isin(list(values)))


def date_bounds(events: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """One row with the earliest and latest non-NULL day; both NULL when none."""
    return events.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def distinct_entities(events: DataFrame, entity: str) -> DataFrame:
    """Every entity value present, NULL as one value."""
    return events.select(entity).distinct()


def entity_picklist(events: DataFrame, entity: str, limit: int = 5000) -> DataFrame:
    """The first ``limit`` distinct entities in ascending binary order, NULL first,
    numbered from 1.  Distinct is computed with partial aggregation; the ordered
    cut is a top-k, so only ``limit`` rows per task reach the final sort."""
    top = distinct_entities(events, entity).orderBy(F.col(entity).asc_nulls_first()).limit(limit)
    pos = F.row_number().over(Window.orderBy(F.col(entity).asc_nulls_first())).cast("int")
    return top.select(pos.alias("position"), entity)
