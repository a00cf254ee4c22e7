"""Names for passing columns that cannot clash with those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with a number after it if ``rows`` has a column of this name, however it is capitalised."""
    taken = {column.lower() for column in rows.columns}
    return next(x for x in (name, *(f"{name}{n}" for n in range(len(taken)))) if x.lower() not in taken)
