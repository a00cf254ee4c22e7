"""Parquet tables in a folder, and the declared schema of the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw transaction feed as the workshops' systems deliver it.
SERVICE_TXNS_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("revision", IntegerType()),
        StructField("orderservice", StringType()),
        StructField("transaction_timestamp", StringType()),
        StructField("workshop_id", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("service_code", StringType()),
        StructField("item_description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("amount", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("channel", StringType()),
        StructField("status", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Expose parquet tables of a folder as temporary views under their own names,
    so that catalog lookups such as ``spark.table(name)`` resolve them."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or carries it with another type."""


def check_declared_schema(df: DataFrame, declared: StructType) -> DataFrame:
    """Return ``df`` restricted to the declared columns, in declared order.

    Fails naming the first declared column that is missing or has another type.
    Extra columns are dropped, so downstream code sees exactly the declared shape.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"column '{field.name}' is missing from the source")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column '{field.name}' has type {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[field.name for field in declared.fields])


def read_declared(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read parquet at ``path`` and check it against a declared schema."""
    return check_declared_schema(spark.read.parquet(path), declared)
