"""Web archives (WARC 1.1) compressed with Zstandard.

An archive begins with a skippable frame that holds a dictionary, followed by one
frame per record, so any record can be read on its own.  Spark's text writer puts
the frames into files, with its own commit of finished tasks and in any store it
knows; what it writes between two rows is an empty skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.runtime import shared_dir

DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")
FRAME_MAGIC = bytes.fromhex("28b52ffd")
#: An empty skippable frame; all its bytes are ASCII.
BETWEEN = "P*M\x18\0\0\0\0"
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The dictionary is trained on at most this many payload beginnings, each of at most 4 KB.
SAMPLE_ROWS, DICTIONARY_BYTES = 500, 32_768
END = b"\r\n\r\n"


def _record(row: dict) -> bytes:
    """One WARC record.  The HTTP header gives the length of the whole payload, also where the payload itself is left out."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{row['record_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        # A line end inside an address would begin a new field.
        "WARC-Target-URI": " ".join((row["uri"] or "").split()) or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Profile": IDENTICAL if revisit else None,
        "WARC-Refers-To": f"<urn:record:{row['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n" + block + END


def _train(pages: DataFrame) -> bytes:
    rows = pages.select(F.substring("payload", 1, 4096).alias("start")).where(F.length("start") > 64).limit(SAMPLE_ROWS).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r["start"]) for r in rows]).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples
        return b""


def write_archives(pages: DataFrame, path: str | None = None) -> str:
    """Write one record per row of ``record_id`` (whole number), ``uri`` and ``payload`` (text or bytes); return the folder.

    Of equal payloads of at least ``REVISIT_BYTES``, that with the largest id is
    stored; the others become revisits that refer to it.  Null payloads are
    stored as empty ones.  ``path`` must not exist; by default it is a new folder
    in the shared one.  A task writes one archive, so archives are as large as
    the partitions of the input."""
    path = path or f"{shared_dir(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    pages = pages.select("record_id", "uri", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    trained = _train(pages)
    pages = pages.withColumn("digest", F.sha1("payload"))
    # Digests are counted without the payloads; only repeated ones are joined back.
    repeated = (
        pages.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("record_id").alias("kept"))
        .where("copies > 1")
        .select("digest", "kept")
    )
    large = F.when(F.length("payload") >= REVISIT_BYTES, F.col("digest"))
    told = pages.withColumn("large", large).join(repeated.withColumnRenamed("digest", "large"), "large", "left")
    rows = told.select("record_id", "uri", "payload", "digest", F.when(F.col("kept") != F.col("record_id"), F.col("kept")).alias("refers_to"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = [DICTIONARY_MAGIC + len(trained).to_bytes(4, "little") + trained]
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, write_checksum=True)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                packed = lead + [packer.compress(_record(row)) for row in batch.slice(start, 256).to_pylist()]
                lead = []
                yield pa.RecordBatch.from_pydict({"frame": pa.array(packed, pa.binary())})

    rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option("lineSep", BETWEEN).text(path)
    return path


def _frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame at ``start`` ends, from the sizes of its blocks."""
    head = zstandard.get_frame_parameters(data[start : start + 18])
    at, last = start + zstandard.frame_header_size(data[start : start + 18]), False
    while not last:
        block = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
        if at > len(data):
            raise ValueError("the archive ends within a record")
    return at + 4 * head.has_checksum


def read_records(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame each; the first skippable frame may hold their dictionary."""
    view, at, trained = memoryview(data), 0, None
    while at < len(view):
        if view[at + 1 : at + 4] == DICTIONARY_MAGIC[1:] and view[at] >> 4 == 5:
            size = int.from_bytes(view[at + 4 : at + 8], "little")
            if at == 0 and view[0] == DICTIONARY_MAGIC[0] and size:
                held = bytes(view[8 : 8 + size])
                if held.startswith(FRAME_MAGIC):
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                trained = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        if view[at : at + 4] != FRAME_MAGIC:
            raise ValueError("no Zstandard frame where one should begin")
        end = _frame_end(view, at)
        yield zstandard.ZstdDecompressor(dict_data=trained).decompressobj().decompress(view[at:end])
        at = end


def _number(uri: str | None) -> int | None:
    return int(uri.strip("<>").rpartition(":")[2]) if uri else None


def parse_record(record: bytes) -> dict:
    """Fields of a record after checking its header, lengths and digest."""
    head, found, rest = record.partition(END)
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields.get("content-length", -1))
    if not found or not version.startswith("WARC/1.") or len(rest) != size + len(END) or not rest.endswith(END):
        raise ValueError(f"malformed record {fields.get('warc-record-id')}")
    http, _, payload = rest[:size].partition(END)
    told = int(next(line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if fields["warc-type"] != "revisit" and (len(payload) != told or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"payload of {fields['warc-record-id']} differs from its header")
    return {
        "record_id": _number(fields["warc-record-id"]),
        "uri": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _number(fields.get("warc-refers-to")),
        "payload_bytes": told,
        "payload_digest": digest,
        "payload": None if fields["warc-type"] == "revisit" else payload,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, with the full payload's length and SHA-1.

    The payload of a revisit is null.  A broken frame, header, length or digest
    fails the job.  An archive is read by one task as a whole."""
    kinds = "record_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    fields = pa.schema(
        [("record_id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in read_records(content.as_py()):
                    rows.append(parse_record(record))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, fields)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, kinds)
