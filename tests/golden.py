"""A hand-built event table whose every series isolates one scoring rule.

Each series starts on 2024-01-01 and moves one day per listed count; a count
of ``c`` is ``c`` rows on that day at 12:00, 12:01 and so on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

START = dt.datetime(2024, 1, 1, 12, 0)

SERIES = {
    "spike": [2] * 19 + [22],
    "dip": [10] * 19 + [1],
    "flat": [5] * 12,
    "short": [1] * 8 + [50],
    "edge": [1] * 9 + [2],
    "single": [7],
    None: [1] * 19 + [20],
    "undated": [1] * 10,
}


def rows() -> list[tuple]:
    out = []
    for entity, counts in SERIES.items():
        for day, c in enumerate(counts):
            for i in range(c):
                out.append((entity, START + dt.timedelta(days=day, minutes=i)))
    # four rows on every other day: January 1, 3, ..., 19
    for day in range(0, 20, 2):
        for i in range(4):
            out.append(("gaps", START + dt.timedelta(days=day, minutes=i)))
    out += [("undated", None)] * 30
    return out


def events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows(), "entity string, ts timestamp_ntz")
