"""Web archives: pages as WARC records inside ZIP packages, written and read by Spark.

A package holds a member with gzipped WARC records, one after the other, and an
index with every record's place. Both are stored, not compressed again, so a
record is read by its range without unpacking anything else. Pages with equal
content are kept once: the page with the smallest id is a ``response`` record,
and the others are ``revisit`` records that refer to it.

Nulls and odd rows: null content is empty. Content below ``MIN_SHARED`` bytes is
always kept. A page without an id is kept whole unless its content belongs to a
page that has one. Rows that repeat both id and content each give the same
record. A null url is written as an empty one. Extra columns are ignored. An
empty table gives no packages.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netstats.llm.zip_members import read_range, stored_members
from netstats.operators.iterate import materialize

MIN_SHARED = 100  # bytes; shorter content is not worth a reference
PACKAGE_BYTES = 1 << 30  # a package is closed beyond this size
PACKAGE_RECORDS = 100_000  # or this many records, whose index waits in memory
RUN_BYTES = 8 << 20  # records read at once
TASK_BYTES = 128 << 20  # records read by one task
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

_UNSAFE = re.compile(rb"[^\x21-\x7e]")


def safe_url(url: str | None) -> str:
    """A url that fits in a header line: bytes other than printable ASCII are percent-encoded."""
    return _UNSAFE.sub(lambda m: b"%%%02X" % m[0][0], (url or "").encode()).decode()


def _record(page_id: int | None, url: str, content: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    """One gzipped record; a revisit leaves out the content but keeps its length and digest."""
    revisit = refers_to is not None
    answer = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
              f"Content-Length: {len(content)}\r\n\r\n").encode()
    block = answer if revisit else answer + content
    headers = [("WARC-Type", "revisit" if revisit else "response"),
               ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"),
               ("WARC-Target-URI", url), ("WARC-Date", date),
               ("WARC-Payload-Digest", f"sha256:{digest}")]
    if revisit:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{PAGE}{refers_to}>")]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return zlib.compress(head.encode() + block + b"\r\n\r\n", wbits=31)


def _page_id(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def _headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """The header lines from ``start`` on, and where what follows them begins."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def parse_record(data: bytes) -> tuple:
    """``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)`` of a record."""
    headers, start = _headers(data, 0)
    answer, body = _headers(data, start)
    stated = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    size, payload = int(answer["Content-Length"]), None
    if headers["WARC-Type"] == "response":
        payload = data[body:start + int(headers["Content-Length"])]
        if len(payload) != size or hashlib.sha256(payload).hexdigest() != stated:
            raise ValueError(f"the content of record {headers['WARC-Record-ID']} is damaged")
    return (_page_id(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
            _page_id(headers.get("WARC-Refers-To")), size, stated, payload)


def _write_package(records: Iterator[tuple], folder: str, date: str) -> tuple[str, int, int] | None:
    """Write records into a new package until it is full: its path, size and number of records."""
    first = next(records, None)
    if first is None:
        return None
    path = posixpath.join(folder, f"{uuid.uuid4().hex}.wacz")
    system, place = FileSystem.from_uri(path)
    index, offset = [], 0
    with system.open_output_stream(place) as out:
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as member:
                while first is not None:
                    page_id, url, content, digest, refers_to = first
                    url, data = safe_url(url), _record(page_id, safe_url(url), content or b"", digest,
                                                       refers_to, date)
                    member.write(data)
                    index.append(f"{url or '-'} {re.sub('[^0-9]', '', date)} " + json.dumps(
                        {"offset": offset, "length": len(data), "digest": f"sha256:{digest}"}))
                    offset += len(data)
                    full = offset >= PACKAGE_BYTES or len(index) >= PACKAGE_RECORDS
                    first = None if full else next(records, None)
            package.writestr(INDEX, "\n".join(index) + "\n")
        return path, out.tell(), len(index)


def _duplicates(pages: DataFrame) -> DataFrame:
    """``(_id, _digest, refers_to)`` of the pages whose content an earlier page has too."""
    long = pages.where(F.octet_length("content") >= MIN_SHARED).select("page_id", "digest")
    firsts = (long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 AND refers_to IS NOT NULL").drop("n"))
    return (long.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
            .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as packages below ``folder``: ``(path, bytes, records)``.

    Only packages named in the result are complete. Tasks that fail or run twice
    leave others behind, which nothing refers to.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string"),
                         content.alias("content"), F.sha2(content, 256).alias("digest"))
    known = materialize(_duplicates(pages))
    same = pages["page_id"].eqNullSafe(known["_id"]) & (pages["digest"] == known["_digest"])
    records = pages.join(known, same, "left").select("page_id", "url", "content", "digest", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(value.as_py() for value in row) for batch in batches
                for row in zip(*batch.columns, strict=True))
        while package := _write_package(rows, folder, stamp):
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in package], ["path", "bytes", "records"])

    return materialize(records.mapInArrow(run, "path string, bytes long, records long"))


def _record_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring records of each package in runs of bounded size, from its index."""
    for batch in batches:
        for path, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            system, place = FileSystem.from_uri(path)
            with system.open_input_file(place) as file:
                members = stored_members(file, size)
                lines = read_range(file, *members[INDEX]).decode().splitlines()
            starts, lengths, run_bytes = [], [], RUN_BYTES
            for line in lines:
                entry = json.loads(line.split(" ", 2)[2])
                if run_bytes + entry["length"] > RUN_BYTES:
                    starts.append(members[DATA].offset + entry["offset"])
                    lengths.append([])
                    run_bytes = 0
                lengths[-1].append(entry["length"])
                run_bytes += entry["length"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(starts)), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.list_(pa.int64()))], ["path", "start", "lengths"])


RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of ``archives (path, bytes)``, as ``RECORD`` says, its content checked.

    Runs of records are dealt over all tasks, so a large package is read by many. A
    revisit's payload is null; without ``payloads`` all are.
    """
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, place = FileSystem.from_uri(path)
                with system.open_input_file(place) as file:
                    data = memoryview(read_range(file, start, sum(lengths)))
                rows, at = [], 0
                for length in lengths:
                    row = parse_record(zlib.decompress(data[at:at + length], wbits=31))
                    rows.append(row if payloads else (*row[:-1], None))
                    at += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    runs = archives.select("path", "bytes").mapInArrow(
        _record_runs, "path string, start long, lengths array<long>")
    # The rows that name the runs are tiny, so the number of tasks follows from what they will read.
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(total // TASK_BYTES, archives.sparkSession.sparkContext.defaultParallelism)
    return runs.repartition(tasks, "path", "start").mapInArrow(run, RECORD)
