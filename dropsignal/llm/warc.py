"""Web archives as seekable Zstandard bundles.

A bundle is one file of WARC records. Records are grouped into frames that decompress on
their own, and a seek table at the end of the file gives every frame's size, so a reader
fetches one record by decompressing one frame. A skippable frame before the table maps
record identifiers to frame number and offset. Any Zstandard tool can read the whole file.

Spark's text writer stores the bundles: each is one row, and the seek table's closing magic
number is the row separator. So they reach any file system that Spark writes to, and a
failed task leaves nothing behind.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored
from dropsignal.workers import ship_package

# Frame types and closing magic number of the seekable format, which ends each file.
_TABLE_FRAME, _INDEX_FRAME = 0x184D2A5E, 0x184D2A5D
_CLOSING = bytes.fromhex("b1ea928f")
# Smaller payloads are always stored whole.
MIN_REVISIT_BYTES = 100
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 16 << 20
_DATE = "1970-01-01T00:00:00Z"


def _record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit has the HTTP header of its payload and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {_DATE}", f"WARC-Payload-Digest: sha256:{digest}"]
    head.append(f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>")
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = http + (b"" if refers_to is not None else payload or b"")
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def pack(records: list[tuple[int | None, bytes]], frame_bytes: int = FRAME_BYTES) -> bytes:
    """A bundle of (identifier, record) pairs, without the closing magic number."""
    frames, index, frame, size = [], [], [], 0
    squeeze = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def close() -> None:
        if frame:
            frames.append((squeeze.compress(b"".join(frame)), size))
            frame.clear()

    for name, record in records:
        if frame and size + len(record) > frame_bytes:
            close()
            size = 0
        index.append((name, len(frames), size, len(record)))
        frame.append(record)
        size += len(record)
    close()
    listing = zstandard.ZstdCompressor().compress(json.dumps(index).encode())
    frames.append((struct.pack("<II", _INDEX_FRAME, len(listing)) + listing, 0))
    table = b"".join(struct.pack("<II", len(data), size) for data, size in frames)
    footer = struct.pack("<IB", len(frames), 0)
    length = len(table) + len(footer) + len(_CLOSING)
    return b"".join([*(data for data, _ in frames), struct.pack("<II", _TABLE_FRAME, length), table, footer])


def _frames(bundle: bytes) -> list[tuple[int, int]]:
    """(start, end) of each frame, from the seek table; the index frame is the last."""
    if bundle[-4:] != _CLOSING:
        raise ValueError("not a seekable bundle: the closing magic number is missing")
    (count,) = struct.unpack("<I", bundle[-9:-5])
    sizes = [x[0] for x in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9])]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, starts[1:], strict=False))


def record_index(bundle: bytes) -> list[tuple[int | None, int, int, int]]:
    """(identifier, frame, offset in the frame, length) of every record."""
    start, end = _frames(bundle)[-1]
    return [tuple(x) for x in json.loads(zstandard.ZstdDecompressor().decompress(bundle[start + 8 : end]))]


def unpack(bundle: bytes, wanted: set | None = None) -> Iterator[tuple[int | None, bytes]]:
    """The records of a bundle, or those ``wanted``. Only frames that hold them are read."""
    frames, open_frame, data = _frames(bundle), -1, b""
    for name, frame, offset, length in record_index(bundle):
        if wanted is not None and name not in wanted:
            continue
        if frame != open_frame:
            data = zstandard.ZstdDecompressor().decompress(bundle[slice(*frames[frame])])
            open_frame = frame
        yield name, data[offset : offset + length]


def parse(record: bytes) -> dict:
    """Type, original and payload of a WARC record. A revisit's payload is described by
    its headers; a response's is measured."""
    head, body = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    if fields["WARC-Type"] == "response":
        return {"record_type": "response", "refers_to": None, "payload": payload,
                "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    size = next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return {"record_type": "revisit", "refers_to": int(fields["WARC-Refers-To"][10:-1]), "payload": None,
            "payload_bytes": int(size[16:]), "payload_digest": fields["WARC-Payload-Digest"][7:]}


def write_bundles(pages: DataFrame, path: str, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as bundles under ``path``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
    smallest id is stored whole and the others refer to it. A null html is an empty
    payload. Rows that repeat an id repeat its record, and rows without an id are written
    without one. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
                        F.sha2(payload, 256).alias("digest"))
    firsts = stored(
        rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "warc",
    )
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # Payloads are joined by page, so a payload with very many copies does not fill one task.
    same = stored(
        rows.select("page_id", "digest").distinct().join(firsts, "digest").select("page_id", "digest", revisits.alias("refers_to"))
        .where("refers_to is not null"),
        "warc",
    )
    matched = rows.join(same, rows.page_id.eqNullSafe(same.page_id) & (rows.digest == same.digest), "left").select(
        rows.page_id, "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", rows.digest, "refers_to")

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bundle() -> pa.RecordBatch:
            return pa.record_batch([pa.array([pack(records, frame_bytes)], pa.binary())], ["bundle"])

        records, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records.append((row[0], _record(*row)))
                size += len(records[-1][1])
                if size >= bundle_bytes:
                    yield bundle()
                    records, size = [], 0
        if records:
            yield bundle()

    (
        matched.mapInArrow(bundles, "bundle binary").select(F.col("bundle").cast("string"))
        .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
        .option("lineSep", _CLOSING.decode("ISO-8859-1")).text(path)
    )


def _bundle_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("path", "content")


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: ``page_id``, type, original, size, digest and payload
    (null for revisits)."""
    ship_package(spark)
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for name, record in unpack(content.as_py()):
                    rows.append({"page_id": name} | parse(record))
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return _bundle_files(spark, path).mapInArrow(
        records, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def locations(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies: ``path``, ``page_id``, the ``start`` and ``size`` of its frame in
    the file, and its ``offset`` and ``length`` in the unpacked frame."""
    ship_package(spark)
    names = ["page_id", "start", "size", "offset", "length"]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))

    def places(bundle: bytes) -> list[dict]:
        frames = _frames(bundle)
        return [
            dict(zip(names, (page_id, frames[frame][0], frames[frame][1] - frames[frame][0], offset, length), strict=True))
            for page_id, frame, offset, length in record_index(bundle)
        ]

    @F.arrow_udf("array<struct<page_id:long,start:long,size:long,offset:long,length:long>>")
    def index(contents: pa.Array) -> pa.Array:
        return pa.array([places(c.as_py()) for c in contents], kind)

    return _bundle_files(spark, path).select("path", F.explode(index("content")).alias("at")).select("path", "at.*")


def fetch_record(spark: SparkSession, place: Row) -> dict:
    """The record at a row of :func:`locations`, as :func:`parse` gives it. Only its frame is
    read from the file."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place["path"])
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        stream.seek(place["start"])
        frame = bytes(stream.readNBytes(place["size"]))
    finally:
        stream.close()
    data = zstandard.ZstdDecompressor().decompress(frame)
    return parse(data[place["offset"] : place["offset"] + place["length"]])
