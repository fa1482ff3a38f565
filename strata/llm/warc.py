"""WARC archives as chunked record tables.

Writing: each task streams its records into gzipped archives, payloads in chunks.
A payload that occurs several times is stored once, as a response; the others are
revisits that refer to it.  Reading: each task streams through an archive and
returns rows of record id and chunk number.  Each row carries the digest of the
payload so far, so the last chunk has the whole payload's digest and no task ever
holds a whole record.

Defined results: a null payload is empty; a null or unusable address reads
``about:blank``; records with a null id are stored without one and never referred
to; repeated rows of the record that others refer to are all responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table
from strata.session import new_run_folder, staged

CHUNK_BYTES = 1 << 20
# Rows of chunks leave a task once they hold so many bytes; an archive is closed once it is so large.
BATCH_BYTES = 16 << 20
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = pa.schema(
    [
        ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int64()), ("data", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()),
    ]
)
CHUNKS_DDL = (
    "record_id bigint, record_type string, refers_to bigint, chunk bigint, data binary, "
    "payload_bytes bigint, payload_digest string, last boolean"
)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _chunks(payload: memoryview) -> Iterator[memoryview]:
    return (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))


def record_head(record_id: int | None, url: str | None, refers_to: int | None, size: int, digest: str, date: str) -> bytes:
    """The lines of a record before its payload: the archive's own and those of the HTTP answer."""
    name = "none" if record_id is None else record_id
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    revisit = [] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join((url or '').split()) or 'about:blank'}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *revisit,
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(answer) + (size if refers_to is None else 0)}",
    ]
    return ("\r\n".join(lines) + "\r\n\r\n" + answer).encode()


def write_archives(records: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (``record_id, url, refers_to, payload_digest, payload``) and return the ``path`` of each archive.

    An attempt writes files of its own names and only finished attempts report
    theirs, so a lost executor leaves no half archive in the list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        task, paths, out = TaskContext.get(), [], None
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:4]]
            for row, (record_id, url, refers_to, digest) in enumerate(zip(*columns)):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    paths.append(f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{len(paths)}.warc.gz")
                    out = store.open_output_stream(f"{root}/{paths[-1]}", compression=None)
                payload = memoryview(batch.column(4)[row].as_buffer() or b"")
                packed = zlib.compressobj(3, wbits=31)  # each record is a gzip member of its own
                out.write(packed.compress(record_head(record_id, url, refers_to, len(payload), base32(digest), date)))
                for chunk in _chunks(payload) if refers_to is None else ():
                    out.write(packed.compress(chunk))
                out.write(packed.compress(b"\r\n\r\n") + packed.flush())
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    ordered = records.select("record_id", "url", "refers_to", "payload_digest", "payload")
    return staged(ordered.mapInArrow(run, "path string"), "archive-list")


def _head(stream: io.BufferedReader) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case; empty at the end of the archive."""
    fields: dict[str, str] = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def read_chunks(stream: io.BufferedReader) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for each record; an empty or referring record has one row without data."""
    while fields := _head(stream):
        before = int(fields["content-length"])
        answer = _head_bytes(stream)
        left = before - len(answer)
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", answer)
        known = (_page(fields["warc-record-id"]), fields["warc-type"], _page(fields.get("warc-refers-to")))
        digest, done, number = hashlib.sha1(), 0, 0
        if fields["warc-type"] == "revisit":
            yield *known, 0, b"", int(length[1]), fields["warc-payload-digest"].removeprefix("sha1:"), True
        else:
            while left or not number:
                data = stream.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError("the archive ends within a record")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                yield *known, number, data, done, base32(digest.digest()), not left
                number += 1
        stream.read(4)


def _head_bytes(stream: io.BufferedReader) -> bytes:
    lines = [stream.readline()]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    return b"".join(lines)


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunks of all records in the archives at ``path``, one task per archive at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = _store(path)
            with store.open_input_stream(name, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) as stream:
                for row in read_chunks(stream):
                    rows.append(row)
                    held += len(row[4]) + 100
                    if held > BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
        yield _batch(rows)

    return archives.repartition(max(1, archives.count())).mapInArrow(run, CHUNKS_DDL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(CHUNKS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CHUNKS)], schema=CHUNKS)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Records for ``write_archives`` from ``page_id, url, html``.

    Of equal payloads of at least ``min_bytes`` the record with the largest id is
    stored in full and the others refer to it.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(F.col("page_id").alias("record_id"), "url", payload.alias("payload"))
    records = records.withColumn("sha1", F.unhex(F.sha1("payload")))
    long = F.octet_length("payload") >= min_bytes
    kept = staged(records.filter(long).groupBy("sha1").agg(F.max("record_id").alias("kept")), "kept-payloads")
    joined = records.join(kept.hint("shuffle_hash"), "sha1", "left")
    refers = F.when(long & ~F.col("record_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return joined.select("record_id", "url", refers.alias("refers_to"), F.col("sha1").alias("payload_digest"), "payload")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and return what each record holds."""
    records = with_revisits(read_table(spark, folder, "pages"))
    chunks = read_archives(write_archives(records, new_run_folder(spark, "archives")))
    return chunks.filter("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
