"""Web archives (WARC 1.1): one gzip member a record, read back in parallel.

Payloads that repeat are stored once; the other pages get revisit records.  The
reader splits files at any byte: a task looks for the first gzip member in its
range that opens with a WARC header, and owns the records that start inside.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.session import new_run_dir

#: Smaller payloads are repeated, as a revisit record would save little.
LEAST_REVISITED = 1000
RANGE_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
MAGIC = b"\x1f\x8b\x08"
#: Enough of a member to see whether a WARC header follows.
PEEK_BYTES = 512
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FILE_SCHEMA = "path string, bytes long, records long"
_RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
_RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record.  A revisit keeps the HTTP header and drops the body."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        # A header line cannot hold control characters.
        header.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    else:
        block += payload
    header.append(f"Content-Length: {len(block)}")
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``folder``.

    ``folder`` must be one that every executor can write to.  Returns the files
    written: path, bytes, records.  Files of failed attempts may stay in the
    folder, but are not listed.  The payload is the html in UTF-8, NULL being
    empty.  Of equal payloads of ``LEAST_REVISITED`` bytes or more, the one with
    the largest page_id is stored and the others refer to it.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = (pages.where(F.length("payload") >= LEAST_REVISITED).groupBy("digest")
                .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    records = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, top = _opened(folder)
        system.create_dir(top, recursive=True)
        number, out, count, size = 0, None, 0, 0
        name = lambda: f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{number}.warc.gz"
        listed = lambda: pa.RecordBatch.from_pylist([{"path": f"{folder}/{name()}", "bytes": size, "records": count}])
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    out, count, size = system.open_output_stream(f"{top}/{name()}", compression=None), 0, 0
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(*row, date)) + packer.flush()
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= FILE_BYTES:
                    out.close()
                    yield listed()
                    out, number = None, number + 1
        if out is not None:
            out.close()
            yield listed()

    return stored(records.mapInArrow(write, _FILE_SCHEMA), "warc-files")


class _Bytes:
    """A file's bytes from some position on, in chunks."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.held = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        chunk = self.file.read(CHUNK_BYTES)
        self.held += chunk
        return bool(chunk)

    def skip(self, count: int) -> None:
        self.held, self.at = self.held[count:], self.at + count


def _opens_record(start: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(start, 8).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _find_record(source: _Bytes, end: int) -> bool:
    """Move to the first record that starts before ``end``."""
    while source.at < end:
        while len(source.held) < PEEK_BYTES and source.more():
            pass
        found = source.held.find(MAGIC)
        if found < 0:
            if len(source.held) < PEEK_BYTES:
                return False
            source.skip(len(source.held) - len(MAGIC) + 1)
            continue
        source.skip(found)
        while len(source.held) < PEEK_BYTES and source.more():
            pass
        if _opens_record(source.held[:PEEK_BYTES]):
            return source.at < end
        source.skip(1)
    return False


def _members(source: _Bytes, end: int) -> Iterator[bytes]:
    """The unpacked records that start before ``end``."""
    while _find_record(source, end):
        unpacker, parts = zlib.decompressobj(31), []
        while True:
            parts.append(unpacker.decompress(source.held))
            source.skip(len(source.held) - len(unpacker.unused_data))
            if unpacker.eof:
                break
            if not source.more():
                raise ValueError("an archive ends within a record")
        yield b"".join(parts)


def _fields(header: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])}


def _page(value: str | None) -> int | None:
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _parsed(record: bytes) -> dict:
    header, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(header)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = warc["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} does not match its digest")
    return {"page_id": _page(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "payload": None if revisit else payload,
            "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload), "payload_digest": digest,
            "record_type": warc["warc-type"], "refers_to": _page(warc.get("warc-refers-to"))}


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of ``files`` (path, bytes), each file in ranges of ``range_bytes``.

    Returns page_id, url, payload (NULL in revisit records), payload_bytes,
    payload_digest (hexadecimal SHA-1), record_type and refers_to.  A payload
    that does not match its digest, or a file that ends within a record, is an
    error.  No files give no records.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes"), F.lit(range_bytes).cast("long"))).alias("start"))
    tasks = max(1, ranges.count())
    ranges = ranges.repartition(min(tasks, 100_000))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, path = _opened(row["path"])
            with system.open_input_file(path) as file:
                rows, held = [], 0
                for record in _members(_Bytes(file, row["start"]), min(row["start"] + range_bytes, row["bytes"])):
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > 8 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    return ranges.mapInArrow(read, _RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages`` and list the records as read back from the archives."""
    files = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_run_dir(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
