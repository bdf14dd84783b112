"""Writes pages to compressed WARC archives and reads archives back in splits.

Each record is a gzip member of its own. Of records with equal payloads, the one
with the largest id is a response and the others are revisits that refer to it.

The reader shares out byte ranges of the archives. A task looks for gzip's magic
bytes in its range, tests each candidate by decoding its header, and owns the
records that start inside, reading the last of them to its end beyond the range. So
one large archive keeps many tasks busy, and memory follows the longest record.

Archives lie in a folder that all nodes see. Every task writes a file of its own
name and reports it when it is complete; only reported files are read, so a task that
is lost and run again leaves no half or double records.

Results for odd rows: a NULL page is an empty payload; a NULL id is not written to the
record, and comes back as NULL; of repeated rows, all that have the largest id are responses; an empty table
makes no archive and reads back empty.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.session import run_folder, stage
from gleaner.sources.fs import store_of
from gleaner.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The tables hold no time of capture, and every record needs a date.
NO_DATE = "1970-01-01T00:00:00Z"

FILES = "path string, bytes bigint, records bigint"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")
_ARROW_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
           refers_to: int | None, date: str = NO_DATE) -> bytes:
    """One WARC record as a gzip member. A revisit has the HTTP header alone, which
    still tells the payload's size."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid4()}"
    address = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "") or name
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Writes a record per row below ``folder``, and returns the path, size and
    number of records of each archive."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    # Revisits are found among digests alone; then payloads move by id, so copies of a common page don't meet.
    digests = rows.select("id", "sha1")
    responses = digests.groupBy("sha1").agg(F.max("id").alias("refers_to"))
    revisits = digests.where("id is not null").distinct().join(responses, "sha1").where("id < refers_to")
    rows = rows.join(revisits, ["id", "sha1"], "left").select(
        "id", "url", "sha1", F.octet_length("payload").alias("size"), "refers_to",
        F.when(F.col("refers_to").isNotNull(), F.lit(b"")).otherwise(F.col("payload")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size, count = f"{folder}/{uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "size", "sha1", "refers_to")),
                           strict=True):
                if out is None:
                    store, name = store_of(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(name, compression=None)
                page, address, content, length, sha1, refers_to = (v.as_py() for v in row)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                size += out.write(record(page, address, content, length, digest, refers_to))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [count]})

    return stage(rows.mapInArrow(write, FILES), "archives")


def parse_record(content: bytes, with_payload: bool = True) -> dict:
    """The fields of one decoded record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")

    def number(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"\r\nContent-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if with_payload and fields["WARC-Type"] == "response" else None}


def next_magic(file, at: int, end: int, chunk: int = 1 << 20) -> int | None:
    """The first place from ``at`` and before ``end`` where gzip's magic bytes start."""
    while at < end:
        file.seek(at)
        data = file.read(min(chunk, end - at) + len(MAGIC) - 1)
        if (found := data.find(MAGIC)) >= 0:
            return at + found
        at += chunk
    return None


def member(file, at: int, chunk: int = 1 << 16) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at`` and where the member ends; None if
    the bytes there only look like the start of one."""
    file.seek(at)
    unpacker, parts, read = zlib.decompressobj(wbits=31), [], 0
    while not unpacker.eof:
        data = file.read(chunk)
        read += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            if parts and b"".join(parts[:2]).startswith(b"WARC/"):
                raise
            return None
        if (start := b"".join(parts[:2])[:5]) != b"WARC/"[:len(start)]:
            return None
        if not data and not unpacker.eof:
            if start != b"WARC/":
                return None
            raise EOFError(f"the archive ends within the record at byte {at}")
    return b"".join(parts), at + read - len(unpacker.unused_data)


def records_between(file, start: int, end: int) -> Iterator[bytes]:
    """The records that start at or after ``start`` and before ``end``."""
    at = next_magic(file, start, end)
    while at is not None:
        if found := member(file, at):
            yield found[0]
        at = next_magic(file, found[1] if found else at + 1, end)


def read_archives(files: DataFrame, split_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``files`` (path, bytes); revisits have
    no payload."""
    splits = files.select("path", F.explode(F.sequence(F.lit(0), F.col("bytes"), F.lit(split_bytes))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, name = store_of(path)
                with store.open_input_file(name) as file:
                    for content in records_between(file, start, min(start + split_bytes, file.size())):
                        rows.append(parse_record(content, with_payload))
                        held += len(rows[-1]["payload"] or b"") + 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORDS)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ARROW_RECORDS)

    # A split is a tiny row that means much reading, so each gets a task of its own.
    return splits.repartition(max(1, splits.count())).mapInArrow(read, RECORDS)


def query_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, and lists the records as they read back."""
    files = write_archives(read_table(spark, folder, "pages"), run_folder(spark, "warc"))
    return read_archives(files, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
