"""Web archives in ZIP packages: written by tasks, read back by ranges.

A package holds one WARC file whose records are compressed one by one, and an
index that tells where each record lies.  Both members are stored without
compression, so a reader that has found them in the ZIP directory can fetch any
single record by its range of bytes; nothing is extracted.

Pages with equal payloads are stored once: the page with the largest number is
the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votestar.llm.common import blocks, read_table, shared_folder, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_PACKAGE = 32 << 20  # bytes of pages in a package
MOST_TASKS = 20_000  # that read packages
_TAIL = 1 << 16  # the end record lies within so many bytes and its own length
_DATE = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisits: bool) -> bytes:
    """One WARC record, compressed.  A revisit keeps the response's header lines, not its payload."""
    clean = "".join((url or "").split())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisits else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisits else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
             f"WARC-Date: {_DATE}", f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if revisits:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The headers of a compressed record, those of its HTTP response, and the payload."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = lambda part: dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])
    warc = headers(head)
    http, _, payload = body[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Offset and length of every stored member's data, from the central
    directory; ``file`` needs ``seek``, ``read`` and ``size``.  Sizes and
    offsets beyond 32 bits come from the ZIP64 records."""
    def at(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    size = file.size()
    tail_at = max(0, size - _TAIL - 22)
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = at(tail_at + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("no ZIP64 directory")
        count, length, start = struct.unpack_from("<QQQ", at(struct.unpack_from("<Q", locator, 8)[0], 56), 32)
    directory, place, members = at(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, place + 20)
        offset, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size:place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, held = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds just the fields that don't fit above, in this order
                wide = iter(struct.unpack_from(f"<{held // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + held:]
        place += 46 + name_size + extra_size + note_size
        if method == 0:
            local = struct.unpack("<HH", at(offset + 26, 4))
            members[name] = (offset + 30 + sum(local), packed)
    return members


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder; Hadoop writes local ones as ``file:/...``."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if "://" not in folder else folder)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``payload``, ``refers_to``,
    ``revisits``) below ``folder``, which all machines share, and return the
    packages' ``path`` and number of ``records``.  Every attempt of a task
    writes files of its own; only those of successful ones are listed."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        for batch in blocks(batches, "payload", _PACKAGE):
            path, index = f"{root}/{uuid.uuid4().hex}.zip", io.StringIO()
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                    offset = 0
                    for page, url, payload, refers_to, revisits in zip(*(c.to_pylist() for c in batch.columns)):
                        data = record(page, url, payload, refers_to, revisits)
                        member.write(data)
                        index.write(json.dumps({"page": page, "offset": offset, "length": len(data)}) + "\n")
                        offset += len(data)
                package.writestr(zipfile.ZipInfo(INDEX), index.getvalue())
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [batch.num_rows]})

    pages = pages.select("page_id", "url", "payload", "refers_to", "revisits")
    store, root = _opened(folder)
    store.create_dir(root)
    return stored(pages.mapInArrow(write, "path string, records long"), "packages")


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of ``packages`` (column ``path``): ``page_id``,
    ``record_type``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``refers_to``, ``url`` and ``payload`` (null for revisits)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _opened(folder)
        number = lambda name: int(name[10:-1]) if name and name[10:-1] else None
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_file(path) as file:
                members = zip_members(file)
                begin, length = members[INDEX]
                file.seek(begin)
                rows = []
                for line in file.read(length).splitlines():
                    entry = json.loads(line)
                    file.seek(members[RECORDS][0] + entry["offset"])
                    warc, http, payload = parse_record(file.read(entry["length"]))
                    revisits = warc["WARC-Type"] == "revisit"
                    if not revisits and payload_digest(payload) != warc["WARC-Payload-Digest"][5:]:
                        raise ValueError(f"damaged record of page {entry['page']}")
                    rows.append((number(warc["WARC-Record-ID"]), warc["WARC-Type"], int(http["Content-Length"]),
                                 warc["WARC-Payload-Digest"][5:], number(warc.get("WARC-Refers-To")),
                                 warc["WARC-Target-URI"], None if revisits else payload))
                    if len(rows) == 500:
                        yield table(rows)
                        rows = []
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                          names=["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "url", "payload"])

    tasks = min(max(1, packages.count()), MOST_TASKS)  # a given number, since Spark would merge such short rows
    return packages.select("path").repartition(tasks, "path").mapInArrow(
        read, "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, url string, payload binary")


def with_revisits(pages: DataFrame, payload: str, least: int = 0) -> DataFrame:
    """``pages`` with ``refers_to`` and ``revisits``: of pages whose payloads
    are equal and have ``least`` bytes or more, all but that with the largest
    ``page_id`` revisit it.  Rows that share this largest number are all
    responses; a page without a number is the smallest."""
    keyed = pages.withColumn("_digest", F.sha2(payload, 256))
    shared = (keyed.where(F.octet_length(payload) >= least).groupBy("_digest")
              .agg(F.max("page_id").alias("_last"), F.min(F.coalesce("page_id", F.lit(-1 << 63))).alias("_first"))
              .where("_last > _first").select("_digest", "_last"))
    revisits = F.coalesce(~F.col("page_id").eqNullSafe(F.col("_last")) & F.col("_last").isNotNull(), F.lit(False))
    return (keyed.join(shared, "_digest", "left")
            .select(*pages.columns, F.when(revisits, F.col("_last")).alias("refers_to"), revisits.alias("revisits")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and tell what the archives hold of each."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    archive = shared_folder(spark, "archives")
    packages = write_archives(with_revisits(pages, "payload"), archive)
    return read_archives(packages, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
