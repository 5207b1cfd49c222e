"""Web archives: revisit records for repeated payloads, a writer, and a splittable reader.

Archives are gzip files with one member per record, so a member can be read on
its own once its start is known. The reader cuts files into byte ranges, looks
for gzip magic in each range, and accepts a place only when the bytes there
decode to a record header. A record belongs to the range its first byte lies in.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.llm.batches import by_size

MAGIC = b"\x1f\x8b\x08"
# Bytes a file is read by, and compressed bytes that must be enough to show a record header.
READ_BYTES, PROBE_BYTES = 1 << 20, 1 << 12
# A writer starts another file beyond this size.
FILE_BYTES = 1 << 30
MANIFEST_SCHEMA = "path string, length long, n_records long"
RECORD_SCHEMA = ("path string, offset long, record_type string, record_id string, target_uri string, date string, "
                 "payload_digest string, refers_to string, payload_bytes long, payload binary")


def mark_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "html",
                  min_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    Of the pages with equal payloads of at least ``min_bytes``, the one with the
    largest id is the response and the others revisit it. Smaller payloads are
    all responses. A null payload is an empty one. Rows that share the largest
    id are all responses, and so are all rows of a payload that has no id.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    own = pages.withColumns({"payload_digest": F.sha1(body), "payload_bytes": F.octet_length(body).cast("long")})
    first = (own.where(F.col("payload_bytes") >= min_bytes)
             .groupBy("payload_digest").agg(F.max(page_id).alias("_response"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    revisits = F.col("_response").isNotNull() & ~F.col(page_id).eqNullSafe(F.col("_response"))
    return (own.join(first, "payload_digest", "left")
            .withColumns({"record_type": F.when(revisits, "revisit").otherwise("response"),
                          "refers_to": F.when(revisits, F.col("_response"))})
            .drop("_response"))


def _record(row: dict, date: str) -> bytes:
    """One record, uncompressed. A revisit keeps the HTTP headers and leaves the payload out."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"] and quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, out_dir: str, date: str) -> DataFrame:
    """Write records to gzip archives under ``out_dir`` and return the files as ``(path, length, n_records)``.

    ``records`` has ``record_id``, ``record_type``, ``target_uri``,
    ``payload_digest``, ``refers_to`` and ``payload`` (binary). The list of
    files is itself a table written when the job succeeds: files left by a task
    that was lost and run again are not in it.
    """
    spark = records.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(out_dir)
        store.create_dir(root, recursive=True)
        out, path, length, n = None, "", 0, 0
        done = []
        for batch in by_size(batches, "payload"):
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, length, n = f"{out_dir.rstrip('/')}/{name}", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(row, date)) + packer.flush()
                out.write(member)
                length, n = length + len(member), n + 1
                if length >= FILE_BYTES:
                    out.close()
                    out = None
                    done.append((path, length, n))
        if out is not None:
            out.close()
            done.append((path, length, n))
        if done:
            yield pa.record_batch(list(map(pa.array, zip(*done))), names=["path", "length", "n_records"])

    columns = ["record_id", "record_type", "target_uri", "payload_digest", "refers_to", "payload"]
    manifest = f"{out_dir.rstrip('/')}/manifest"
    records.select(*columns).mapInArrow(write, MANIFEST_SCHEMA).write.parquet(manifest)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archive files under a folder as ``(path, length)``, for archives from elsewhere."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
            .option("recursiveFileLookup", "true").load(path).select("path", "length"))


class _Window:
    """Bytes of a file from ``start`` on, read forward by blocks; what lies behind is let go."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        block = self.file.read(READ_BYTES)
        self.data += block
        return bool(block)

    def fill(self, n: int) -> None:
        while len(self.data) < n and self.more():
            pass

    def skip(self, n: int) -> None:
        self.data, self.start = self.data[n:], self.start + n


def _is_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data[:PROBE_BYTES], 64).startswith(b"WARC/")
    except zlib.error:
        return False


def _member(window: _Window) -> bytes | None:
    """Decode the member at the window's start and step over it; None, without a step, if it is damaged."""
    unpack, parts, at = zlib.decompressobj(31), [], 0
    try:
        while not unpack.eof:
            if at == len(window.data) and not window.more():
                return None
            parts.append(unpack.decompress(window.data[at:]))
            at = len(window.data) - len(unpack.unused_data)
    except zlib.error:
        return None
    window.skip(at)
    return b"".join(parts)


def _members(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """``(offset, record)`` of each record whose first byte lies in ``[start, end)``."""
    window = _Window(file, start)
    while window.start < end:
        window.fill(PROBE_BYTES)
        if not window.data:
            return
        if window.data.startswith(MAGIC) and _is_record(window.data):
            offset = window.start
            record = _member(window)
            if record is not None:
                yield offset, record
                continue
        found = window.data.find(MAGIC, 1)
        # The last two bytes may begin a magic number that the next block completes.
        window.skip(found if found > 0 else max(1, len(window.data) - 2))


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    size = fields.get("content-length", "")
    block = rest[:int(size)] if size.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": int(length[1]) if revisit and length else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """Records of gzip archives; ``files`` has ``path`` and ``length``.

    Tasks take byte ranges, so one large file is read by many. Damaged members
    are passed over and reading goes on at the next record. An archive that a
    crawler stored inside a record is not told apart from the outer one when a
    range happens to begin within it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]]
                 for x in RECORD_SCHEMA.split(", ")]
        schema = pa.schema(list(zip(names, types)))
        for part in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(part["path"])
            rows, held = [], 0
            with store.open_input_file(path) as file:
                for offset, record in _members(file, part["start"], part["start"] + split_bytes):
                    rows.append({"path": part["path"], "offset": offset} | _parse(record))
                    held += len(record)
                    if held > READ_BYTES * 4:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    ranges = files.where("length > 0").select("path", starts.alias("start"))
    tasks = int(ranges.count())
    return ranges.repartition(max(1, tasks)).mapInArrow(read, RECORD_SCHEMA)
