"""Workshop-local days and folded order spellings."""

import datetime as dt

from daywatch.functions.keys import canonical_key
from daywatch.operators.scoring import detect
from daywatch.sources.normalise import prepare_events, with_local_days


def test_local_day_follows_workshop_zone(spark):
    # made-up workshops: one behind UTC, one with no zone, one ahead of UTC
    shops = spark.createDataFrame(
        [(1, "America/Sao_Paulo"), (2, None), (3, "Asia/Tokyo")], "workshop_id long, time_zone string"
    )
    rows = [
        (0, 1, "2025-03-01", dt.date(2025, 2, 28)),  # midnight UTC is the evening before in Sao Paulo
        (1, 1, "2025-03-01T02:00:00Z", dt.date(2025, 2, 28)),
        (2, 2, "2025-03-01T02:00:00Z", dt.date(2025, 3, 1)),  # no zone: UTC day
        (3, 9, "2025-03-01T02:00:00Z", dt.date(2025, 3, 1)),  # unknown workshop: UTC day
        (4, None, "2025-03-01T02:00:00Z", dt.date(2025, 3, 1)),
        (5, 3, "2025-03-01T20:00:00Z", dt.date(2025, 3, 2)),  # already the next day in Tokyo
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "id int, workshop_id long, transaction_timestamp string")
    got = {r["id"]: r["transaction_date"] for r in with_local_days(prepare_events(df), shops).collect()}
    assert got == {r[0]: r[3] for r in rows}


def test_canonical_detector_ignores_spelling(spark):
    base = []
    for d in range(12):
        base += [("OS-000-0000001", dt.date(2025, 1, 1) + dt.timedelta(days=d))] * (2 if d < 11 else 30)
    # the same rows with made-up spelling variants of the order id
    variants = ["os-000-0000001", "OS-000-0000001 ", "OS‐000‐0000001", " OS-000-0000001"]
    spelled = [(variants[i % len(variants)], d) for i, (_, d) in enumerate(base)]

    def run(rows):
        df = spark.createDataFrame(rows, "orderservice string, transaction_date date")
        folded = df.withColumn("orderservice", canonical_key("orderservice"))
        return sorted(tuple(r) for r in detect(folded, "orderservice").collect())

    assert run(base) == run(spelled)
    assert len(run(base)) == 1
