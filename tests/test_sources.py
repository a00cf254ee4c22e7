"""Catalog fallback, required source columns and timestamp parsing."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from daywatch.sources.catalog import MissingColumn, TableNotFound, read_first_table, require_columns, verify_tables
from daywatch.sources.normalise import normalise_epoch, prepare_events, quarantine_view, split_malformed
from daywatch.sources.tables import SERVICE_TXNS_SCHEMA, SchemaMismatch, check_declared_schema


@pytest.fixture(scope="module")
def views(spark):
    spark.createDataFrame([("a", "2024-01-01")], "orderservice string, transaction_timestamp string").createOrReplaceTempView(
        "first_feed"
    )
    spark.createDataFrame([("b", "2024-01-02")], "orderservice string, transaction_timestamp string").createOrReplaceTempView(
        "second_feed"
    )
    spark.createDataFrame([("c",)], "Orderservice string").createOrReplaceTempView("odd_case")
    yield
    for v in ("first_feed", "second_feed", "odd_case"):
        spark.catalog.dropTempView(v)


def test_first_resolving_name_wins(spark, views):
    name, df = read_first_table(spark, ["no_such_table", "second_feed", "first_feed"])
    assert name == "second_feed" and df.collect()[0][0] == "b"
    name, _ = read_first_table(spark, ["first_feed", "second_feed"])
    assert name == "first_feed"


def test_unsupported_multi_part_name_moves_on(spark, views):
    name, _ = read_first_table(spark, ["cat.db.missing_table", "first_feed"])
    assert name == "first_feed"


def test_no_candidate_names_all(spark, views):
    with pytest.raises(TableNotFound) as err:
        read_first_table(spark, ["nope_one", "nope_two"])
    assert "nope_one, nope_two" in str(err.value)


def test_required_columns_match_exactly(spark, views):
    assert require_columns(spark.table("first_feed")).count() == 1
    with pytest.raises(MissingColumn, match="transaction_timestamp"):
        require_columns(spark.table("odd_case"))
    only_ts = spark.createDataFrame([("x",)], "transaction_timestamp string")
    with pytest.raises(MissingColumn, match="orderservice"):
        require_columns(only_ts)


def test_verify_tables_reports_without_failing(spark, views):
    rows = verify_tables(spark, ["nothing_here", "odd_case", "first_feed", "second_feed"]).collect()
    assert [r["found"] for r in rows] == [False, True, True, True]
    assert [r["has_timestamp"] for r in rows] == [False, False, True, True]
    assert [r["has_orderservice"] for r in rows] == [False, False, True, True]
    assert [r["chosen"] for r in rows] == [False, True, False, False]


# Made-up timestamp texts covering each accepted and rejected shape.
PARSE = [
    ("2024-01-01 23:59:59.999999", dt.date(2024, 1, 1)),
    ("2024-01-02", dt.date(2024, 1, 2)),
    ("2024-01-01T23:30:00-03:00", dt.date(2024, 1, 2)),
    ("2024-02-29T12:00:00Z", dt.date(2024, 2, 29)),
    ("  2024-03-01 10:00:00  ", dt.date(2024, 3, 1)),
    ("2023-02-29 00:00:00", None),
    ("01/02/2024", None),
    ("junk", None),
    ("", None),
    ("N/A", None),
    (None, None),
]


def test_lenient_parse_and_utc_days(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(PARSE)], "id int, transaction_timestamp string")
    got = {r["id"]: r["transaction_date"] for r in prepare_events(df).collect()}
    assert [got[i] for i in range(len(PARSE))] == [d for _, d in PARSE]


def test_offset_gives_same_instant_as_utc(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00-03:00",), ("2024-01-02T02:30:00Z",)], "transaction_timestamp string")
    a, b = [r[0] for r in prepare_events(df).collect()]
    assert a == b


def test_strict_parse_raises_under_ansi(spark):
    df = spark.createDataFrame([("junk",)], "transaction_timestamp string")
    with pytest.raises(PySparkException):
        prepare_events(df, lenient=False).collect()


def test_existing_date_column_is_overwritten(spark):
    df = spark.createDataFrame([("2024-05-05 10:00:00", "stale")], "transaction_timestamp string, transaction_date string")
    out = prepare_events(df)
    assert out.columns == ["transaction_timestamp", "transaction_date"]
    assert out.collect()[0]["transaction_date"] == dt.date(2024, 5, 5)


def test_epoch_seconds(spark):
    df = spark.createDataFrame(
        [(1, "a", 1704067200, 7, 1.0), (2, None, None, 7, 2.0)],
        "legacy_id long, orderservice string, transaction_timestamp long, workshop_id long, amount double",
    )
    rows = normalise_epoch(df).orderBy("legacy_id").collect()
    assert rows[0]["transaction_date"] == dt.date(2024, 1, 1)
    assert rows[1]["transaction_timestamp"] is None and rows[1]["transaction_date"] is None


def test_quarantine_partitions_rows(spark):
    data = [(i, 1, "os", s, dt.datetime(2025, 1, 1)) for i, (s, _) in enumerate(PARSE)]
    df = spark.createDataFrame(data, "txn_id long, revision int, orderservice string, transaction_timestamp string, ingested_at timestamp")
    good, bad = split_malformed(df)
    q = quarantine_view(bad).collect()
    assert sorted(r["raw_timestamp"] for r in q) == sorted(["2023-02-29 00:00:00", "01/02/2024", "junk", "", "N/A"])
    assert good.count() + len(q) == len(PARSE)
    assert good.where("transaction_timestamp is null").count() == 1


def test_declared_schema_names_offending_column(spark):
    df = spark.createDataFrame([(1,)], "txn_id long")
    with pytest.raises(SchemaMismatch, match="revision"):
        check_declared_schema(df, SERVICE_TXNS_SCHEMA)
    cols = [(f.name, f.dataType.simpleString()) for f in SERVICE_TXNS_SCHEMA.fields]
    wrong = ", ".join(f"{n} {'string' if n == 'quantity' else t}" for n, t in cols)
    with pytest.raises(SchemaMismatch, match="quantity"):
        check_declared_schema(spark.createDataFrame([], wrong), SERVICE_TXNS_SCHEMA)
