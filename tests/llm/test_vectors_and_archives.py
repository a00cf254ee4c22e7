"""Vector search against all inner products, and archives read back, on made-up rows."""

import hashlib
import random

import pytest

from daywatch.llm import archive, vectors


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 60)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 10)
    chance = random.Random(5)
    rows = {i: [chance.uniform(-1, 1) for _ in range(6)] for i in range(200)} | {i: [0.5] * 6 for i in range(200, 300)}
    odd = {300: None, 301: [0.1, None], 302: [float("nan")] * 6, 303: [float("inf")] * 6, 304: [0.9] * 3}
    table = spark.createDataFrame(list((rows | odd).items()), "vec_id long, embedding array<float>")
    points = vectors.whole_vectors(table, 64)
    whole = {r.id: r.vector for r in points.collect()}
    assert set(whole) == set(rows) | {304}
    want = set()
    for q in range(0, 305, 20):
        if q in whole:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
            want |= {(q, n, i, -score) for n, (score, i) in enumerate(scored[:7], 1)}
    assert {tuple(r) for r in vectors.top_products(points, points.where("id % 20 = 0"), 7).collect()} == want
    assert vectors.top_products(points.limit(0), points.limit(0), 7).count() == 0


def test_query_blocks_are_not_broadcast_once_per_shard(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 60)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 10)
    points = spark.range(300).selectExpr("id", "array(id % 7, id % 11, -id) as vector")
    found = vectors.top_products(points, points.where("id % 20 = 0"), 7)
    assert found.count() == 15 * 7
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [shard" in plan
    assert "BroadcastHashJoin [shard" not in plan


def test_archives_give_back_every_payload(spark):
    long = "<p>déjà vu</p>" * 200
    payloads = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 7: long + "!", 8: "\r\n\r\nWARC/1.1\r\n" * 100}
    table = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", p) for i, p in payloads.items()], "record_id long, uri string, payload string")
    read = {r.record_id: r for r in archive.read_archives(spark, archive.write_archives(table)).collect()}
    assert set(read) == set(payloads)
    for i, text in payloads.items():
        whole = (text or "").encode()
        assert (read[i].payload_bytes, read[i].payload_digest) == (len(whole), hashlib.sha1(whole).hexdigest())
        assert read[i].refers_to == (2 if i == 1 else None)
        assert read[i].payload == (None if i == 1 else whole)


def test_broken_archives_are_refused():
    zstandard = pytest.importorskip("zstandard")
    frame = zstandard.ZstdCompressor().compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
    (record,) = archive.read_records(frame)
    with pytest.raises(ValueError, match="malformed"):
        archive.parse_record(record)
    with pytest.raises(ValueError, match="ends within"):
        list(archive.read_records(frame[:-6]))
    with pytest.raises(ValueError, match="no Zstandard frame"):
        list(archive.read_records(frame + b"junk"))
