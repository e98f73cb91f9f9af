"""Web archives (WARC 1.1) written and read as a table of payload chunks.

A payload is never held whole: it travels as rows of (record, chunk number,
chunk), is compressed and hashed chunk by chunk while an archive is written,
and comes back as the same kind of rows with the length and the SHA-256 digest
up to each chunk. Every record is a gzip member of its own, as archive tools
expect. Of records with equal payloads, one holds the payload and the others
revisit it.

Tasks write files under new names and return those names. A task that runs
again writes new files, and only the names that its last run returned are read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.llm.exact import digest_columns, digest_groups, text_digest
from ovenline.session import stored

CHUNK = 1 << 20
FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder given as a path or as the address of a shared store."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add payload size, digest and ``refers_to``, the smallest id with the same payload if that is another."""
    large = pages.select(F.col("record_id").alias("item_id"), *digest_columns(F.col("payload"))).where(F.col("size") >= least_bytes)
    copies = digest_groups(large, keep_largest=False).where("keep_id < item_id")
    revisits = copies.select(
        F.col("item_id").alias("record_id"), F.lower(F.hex("digest")).alias("payload_digest"), F.col("keep_id").alias("refers_to")
    ).distinct()
    described = pages.select(
        "record_id", "uri", "payload", text_digest(F.col("payload")).alias("payload_digest"),
        F.octet_length(F.coalesce("payload", F.lit(""))).cast("long").alias("payload_bytes"),
    )
    return described.join(revisits, ["record_id", "payload_digest"], "left")


def in_chunks(records: DataFrame, chunk: int) -> DataFrame:
    """One row per chunk of a payload, in order; revisits and empty payloads have one empty chunk."""
    stored = F.when(F.col("refers_to").isNull(), F.coalesce("payload", F.lit(""))).otherwise("")
    pieces = F.expr(
        f"if(length(stored) <= {chunk}, array(stored), transform(sequence(0, (length(stored) - 1) div {chunk}),"
        f" n -> substring(stored, int(n * {chunk} + 1), {chunk})))"
    )
    return records.withColumn("stored", stored).select(
        F.col("record_id").cast("string").alias("record_id"), "uri", F.col("refers_to").cast("string").alias("refers_to"),
        "payload_digest", "payload_bytes", F.posexplode(pieces).alias("chunk_no", "chunk"),
    )


def record_head(row: dict, date: str) -> bytes:
    """The lines before the payload: the archive's own and those of the web server's answer."""
    revisit = row["refers_to"] is not None
    answer = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    ).encode()
    uri = quote(row["uri"] or f"urn:record:{row['record_id']}", safe="!#$%&'()*+,/:;=?@[]~")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:record:{row['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(answer) + (0 if revisit else row['payload_bytes'])}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:record:{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*lines, "", ""]).encode() + answer


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, chunk: int = CHUNK) -> DataFrame:
    """Archive (``record_id``, ``uri``, ``payload``) rows below ``folder``; returns the paths of the files.

    ``folder`` must be reachable from every executor. Payloads of at least
    ``least_bytes`` that equal that of a smaller id are stored as revisits. A null
    payload counts as empty, a null address becomes the record's own.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        names, out, packer = [], None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                if row["chunk_no"] == 0:
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    if out and out.tell() >= FILE_BYTES:
                        out.close()
                        out = None
                    if not out:
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = system.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    packer = zlib.compressobj(wbits=31)
                    out.write(packer.compress(record_head(row, date)))
                out.write(packer.compress(row["chunk"].encode()))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array([f"{folder}/{name}" for name in names], pa.string())})

    return stored(in_chunks(with_revisits(pages, least_bytes), chunk).mapInArrow(write, "path string"))


def read_head(stream) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name; empty at the end of the file."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
    ("chunk_no", pa.int64()), ("chunk", pa.binary()), ("is_last", pa.bool_()),
    ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("stated_digest", pa.string()),
])


def bare_id(value: str | None) -> str | None:
    return value and value.removeprefix("<urn:record:").removesuffix(">")


def chunk_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNKS)], schema=CHUNKS)


def record_chunks(stream, chunk: int) -> Iterator[tuple]:
    """Chunk rows of every record in an unpacked archive."""
    while fields := read_head(stream):
        before = stream.tell()
        answer = read_head(stream)
        left = int(fields["content-length"]) - (stream.tell() - before)
        digest, size, number = hashlib.sha256(), 0, 0
        stated = fields["warc-payload-digest"].removeprefix("sha256:")
        start = (bare_id(fields["warc-record-id"]), fields["warc-type"], bare_id(fields.get("warc-refers-to")), fields["warc-target-uri"])
        while True:
            data = stream.read(min(left, chunk))
            if left and not data:
                raise EOFError(f"record {start[0]} is cut off")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            revisit = fields["warc-type"] == "revisit"
            yield (
                *start, number, data, not left, int(answer["content-length"]) if revisit else size,
                stated if revisit else digest.copy().hexdigest(), stated,
            )
            number += 1
            if not left:
                break
        stream.read(4)


def read_archives(paths: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The records of the archives in column ``path`` as chunk rows.

    ``bytes_so_far`` and ``digest_so_far`` cover the payload up to and with the
    chunk, so the row with ``is_last`` has those of the whole payload. Revisits
    have one empty chunk and state the length and digest of the payload they refer to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, path = file_system(path)
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                    for row in record_chunks(stream, chunk):
                        rows.append(row)
                        size += len(row[5])
                        if size >= BATCH_BYTES or len(rows) >= 10_000:
                            yield chunk_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield chunk_batch(rows)

    return paths.select("path").mapInArrow(
        read,
        "record_id string, record_type string, refers_to string, uri string, chunk_no long, chunk binary,"
        " is_last boolean, bytes_so_far long, digest_so_far string, stated_digest string",
    )
