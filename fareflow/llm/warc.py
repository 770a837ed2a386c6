"""WARC archives: write them, normalise whole-file gzip, and read records by offset.

Some crawlers compress a whole archive as one gzip stream, which can only be read from its
start. The normaliser inflates such a stream once, writes every record as a gzip member of
its own and notes each member's offset in an index beside the archive, so that any record
can be read alone afterwards. Tasks read and write the archives themselves, in a folder
that all executors share; payloads of any length pass through in small pieces.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import open_store
from fareflow.session import broadcast_if_small, cut_lineage, run_folder

#: Shorter payloads are stored again rather than referred to.
REVISIT_MIN_BYTES = 100
#: Most payload groups that are sent to every executor; more are joined by a shuffle.
BROADCAST_GROUPS = 200_000
#: Bytes that pass through memory at a time.
PIECE = 1 << 20
#: Level of compression of the archives.
LEVEL = 3

PAGE_URN = "urn:fareflow:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string"


def record_head(page_id: int | None, url: str | None, digest: str, payload_bytes: int,
                refers_to: int | None, date: str) -> bytes:
    """Everything of a record before its payload; that of a revisit ends there."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~-._')}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    length = len(http) + (payload_bytes if refers_to is None else 0)
    return ("\r\n".join([*lines, f"Content-Length: {length}"]) + "\r\n\r\n" + http).encode()


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        path, out = f"{uuid.uuid4().hex}.warc.gz", None  # a repeated task writes a file of its own
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{path}", compression=None)
                packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
            columns = (batch[x] for x in ("page_id", "url", "payload", "digest", "refers_to"))
            for page_id, url, payload, digest, refers_to in zip(*columns):
                data, first = payload.as_buffer(), refers_to.as_py()
                out.write(packer.compress(record_head(page_id.as_py(), url.as_py(), digest.as_py(), data.size, first, date)))
                if first is None:
                    out.write(packer.compress(data))
                out.write(packer.compress(b"\r\n\r\n"))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{path}"]})
    return run


def headers(stream) -> tuple[bytes, dict[str, str]]:
    """Header lines up to and with the next empty line, and their fields by name in lower case.

    Both are empty at the end of the stream.
    """
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    lines, fields = [first], {}
    while lines[-1].strip():
        lines.append(stream.readline())
        name, colon, value = lines[-1].decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.lower()] = value.strip()
    return b"".join(lines), fields


def _raw_records(stream) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Header fields and the pieces of each record; the pieces must be used up in between."""
    def pieces(head: bytes, left: int) -> Iterator[bytes]:
        yield head
        while left:
            piece = stream.read(min(left, PIECE))
            if not piece:
                raise EOFError("the archive ends within a record")
            left -= len(piece)
            yield piece
        yield b"\r\n\r\n"

    while (found := headers(stream))[0]:
        head, fields = found
        yield fields, pieces(head, int(fields["content-length"]))


def _normalise(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch["path"].to_pylist()):
            source, at = open_store(path)
            store, base = open_store(folder)
            name, rows, offset = uuid.uuid4().hex, [], 0
            store.create_dir(base, recursive=True)
            with (source.open_input_stream(at, compression=None) as packed, gzip.open(packed) as stream,
                  store.open_output_stream(f"{base}/{name}.warc.gz", compression=None) as out,
                  store.open_output_stream(f"{base}/{name}.index.tsv", compression=None) as index):
                for head, pieces in _raw_records(stream):
                    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                    for piece in pieces:
                        out.write(packer.compress(piece))
                    out.write(packer.flush())
                    length = out.tell() - offset
                    row = (f"{folder}/{name}.warc.gz", offset, length, head.get("warc-record-id"), head.get("warc-type"))
                    index.write(("\t".join(map(str, row[1:])) + "\n").encode())
                    rows.append(row)
                    offset += length
                    if len(rows) == 10_000:
                        yield _index_rows(rows)
                        rows = []
            yield _index_rows(rows)
    return run


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ("path", "offset", "length", "record_id", "record_type")
    types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``path``) with one gzip member per record.

    Takes archives of one or many members and writes each to ``folder`` under a new name,
    with a tab-separated index (offset, length, record id, type) beside it. Returns the
    index as a table: path, offset, length, record_id, record_type.
    """
    return cut_lineage(archives.select("path").mapInArrow(_normalise(folder), INDEX_SCHEMA))


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for path, rows in groupby(batch.to_pylist(), lambda r: r["path"]):
            store, at = open_store(path)
            with store.open_input_file(at) as file:
                for row in rows:
                    file.seek(row["offset"])
                    with gzip.open(pa.BufferReader(file.read_buffer(row["length"]))) as stream:
                        (_, head), (_, http) = headers(stream), headers(stream)
                        length, digest = int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha256:")
                        if head["warc-type"] == "response":
                            length, found, left = 0, hashlib.sha256(), length
                            while left and (piece := stream.read(min(left, PIECE))):
                                found.update(piece)
                                length, left = length + len(piece), left - len(piece)
                            digest = found.hexdigest()
                    out.append((_page_id(head["warc-record-id"]), length, digest, head["warc-type"],
                                _page_id(head.get("warc-refers-to"))))
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        yield pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                              ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index lists, each by its offset.

    Length and digest of a response are taken from its payload, those of a revisit from
    its header fields.
    """
    return index.mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page to whole-file gzip archives, one for each task.

    ``pages`` has page_id, url and html; a null html counts as empty. Of pages with equal
    payloads of at least REVISIT_MIN_BYTES the one with the smallest id is stored, the
    others refer to it; rows that repeat that id are stored again. An empty table writes
    nothing. Returns the archives' paths.
    """
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                        F.coalesce(pages["html"].cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    groups = (rows.where(F.length("payload") >= REVISIT_MIN_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("size")).where("size > 1"))
    groups = broadcast_if_small(cut_lineage(groups.select("digest", "first_id")), BROADCAST_GROUPS)
    again = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return cut_lineage(rows.join(groups, "digest", "left").withColumn("refers_to", again)
                       .select("page_id", "url", "payload", "digest", "refers_to")
                       .mapInArrow(_write(folder, date), "path string"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back."""
    folder = run_folder(spark, "page-archives")
    archives = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{folder}/whole")
    return read_records(normalise_archives(archives, f"{folder}/records"))
