"""Catalog lookups: the first table that resolves, and the required source columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

# Columns an event table must carry, in the order they are checked.
REQUIRED_COLUMNS = ("transaction_timestamp", "orderservice")

# Error classes that mean "this name does not resolve here", so the next
# candidate may be tried.  Anything else (permissions, I/O) is a real failure.
_UNRESOLVED = (
    "TABLE_OR_VIEW_NOT_FOUND",
    "REQUIRES_SINGLE_PART_NAMESPACE",
    "SCHEMA_NOT_FOUND",
    "CATALOG_NOT_FOUND",
)


class TableNotFound(ValueError):
    """None of the candidate table names resolved."""


class MissingColumn(ValueError):
    """A required column is absent from an event source."""


def _unresolved(err: AnalysisException) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else None
    if cond is None:
        cond = err.getErrorClass() or ""
    return any(cond.startswith(u) for u in _UNRESOLVED)


def try_table(spark: SparkSession, name: str) -> DataFrame | None:
    """``spark.table(name)``, or None when the name does not resolve."""
    try:
        df = spark.table(name)
        df.schema  # force analysis so a missing table surfaces here
        return df
    except AnalysisException as err:
        if _unresolved(err):
            return None
        raise


def read_first_table(spark: SparkSession, names: Sequence[str]) -> tuple[str, DataFrame]:
    """Read the first candidate name that resolves.

    Only a name that does not resolve moves on to the next candidate; any other
    error propagates.  Raises ``TableNotFound`` naming every candidate in order.
    """
    for name in names:
        df = try_table(spark, name)
        if df is not None:
            return name, df
    raise TableNotFound(f"none of these tables exists: {', '.join(names)}")


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Admit ``df`` as an event source only if it has every required column.

    Names match exactly, case included.  Fails naming the first missing column;
    otherwise returns ``df`` unchanged.
    """
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise MissingColumn(f"an event source needs the column '{name}'")
    return df


VERIFY_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("table_name", StringType(), False),
        StructField("found", BooleanType(), False),
        StructField("has_timestamp", BooleanType(), False),
        StructField("has_orderservice", BooleanType(), False),
        StructField("chosen", BooleanType(), False),
    ]
)


def _spelled_alike(spark: SparkSession, name: str) -> bool:
    """Whether the catalog has the name in just this spelling; Spark itself ignores case."""
    *space, table = name.replace("`", "").split(".")
    try:
        return table in {t.name for t in spark.catalog.listTables(".".join(space) or None)}
    except AnalysisException as err:
        if _unresolved(err):
            return False
        raise


def verify_tables(
    spark: SparkSession,
    names: Sequence[str],
    timestamp_col: str = REQUIRED_COLUMNS[0],
    entity_col: str = REQUIRED_COLUMNS[1],
) -> DataFrame:
    """One row per candidate name: does it resolve, does it carry the two required
    columns, and is it the table the analysis would read (the first found).

    Names match exactly, case included.  Only catalog metadata is read, never table rows; a missing table or column is
    reported, not raised.
    """
    rows = []
    chosen_done = False
    for pos, name in enumerate(names, start=1):
        df = try_table(spark, name) if _spelled_alike(spark, name) else None
        found = df is not None
        cols = set(df.columns) if found else set()
        chosen = found and not chosen_done
        chosen_done = chosen_done or found
        rows.append((pos, name, found, timestamp_col in cols, entity_col in cols, chosen))
    return spark.createDataFrame(rows, VERIFY_SCHEMA)
