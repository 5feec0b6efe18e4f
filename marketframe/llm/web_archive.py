"""Web archives (WARC) with a two-level capture index.

Tasks write records as gzip members of archive files.  The index sorts captures by URL
with the host reversed, in compressed blocks; each index file ends with a sparse
directory of its blocks' first keys.  A lookup binary-searches the files' key ranges and
one directory, reads one block, and then only the bytes of the records it found.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.session import fresh_dir

_BLOCK_LINES = 300
_CAPTURE = "key string, path string, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
           "payload_digest string")


def url_key(url: str | None) -> str:
    """A URL's sort key: host labels in reverse, then port, path and query; other texts as they are."""
    match = re.match(r"(?is)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]+)?([^#]*)", url or "")
    if not match:
        return url or ""
    return ",".join(reversed(match[1].lower().split("."))) + (match[2] or "") + ")" + (match[3] or "/")


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and local path of a URI; Hadoop's names for S3 mean the same store."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {re.sub(r'[\r\n]', lambda m: '%%%02X' % ord(m[0]), url or '')}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 4, mtime=0)


def _parsed(member: bytes) -> tuple:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    kind = fields["WARC-Type"]
    if kind == "response":
        n, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        n, digest = int(re.search(rb"Content-Length: ([0-9]+)", http)[1]), fields["WARC-Payload-Digest"][5:]
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, page("WARC-Refers-To"),
            payload if kind == "response" else None, n, digest)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


_CAPTURES = pa.schema([("key", pa.string()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


@dataclass
class ArchiveIndex:
    """The index files and the key range of each: one row for each file."""

    spark: SparkSession
    files: list[tuple[str, str, str, int, int]]            # first key, last key, path, directory's offset and length


def write_archive(pages: DataFrame, least_revisit: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page (``page_id``, ``url``, ``html``; null html: empty) and return the captures.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest page_id has the payload, and the others revisit it.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"), F.sha1(html).alias("digest"))
    large = F.octet_length("payload") >= least_revisit
    repeated = (read.where(large & F.col("page_id").isNotNull()).groupBy("digest")
                .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = read.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.coalesce("page_id", F.lit(-1)) != F.col("first"), F.col("first"))).drop("first")
    folder = fresh_dir(pages.sparkSession, "archive")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        # A repeated attempt writes a file of its own; captures name only the files of attempts that succeeded.
        path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        files, local = _opened(path)
        at = 0
        with files.open_output_stream(local, compression=None) as out:
            for batch in batches:
                rows = []
                for r in batch.to_pylist():
                    member = _record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date)
                    out.write(member)
                    rows.append((url_key(r["url"]), path, at, len(member)))
                    at += len(member)
                yield _table(rows, _CAPTURES)

    return stored(marked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, _CAPTURE), "captures")


def write_index(captures: DataFrame) -> ArchiveIndex:
    """Sort captures into compressed blocks and a directory for each index file."""
    spark = captures.sparkSession
    folder = fresh_dir(spark, "archive-index")
    order = ["key", "path", "offset"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.idx"
        directory: list[tuple[str, int, int]] = []
        held: list[list] = []
        last, out, at = "", None, 0

        def block() -> None:
            nonlocal at
            data = zlib.compress("\n".join(map(json.dumps, held)).encode())
            directory.append((held[0][0], at, len(data)))
            out.write(data)
            at += len(data)
            held.clear()

        for batch in batches:
            if out is None:
                files, local = _opened(path)
                out = files.open_output_stream(local, compression=None)
            for row in zip(*[batch[c].to_pylist() for c in _CAPTURES.names]):
                held.append(list(row))
                last = row[0]
                if len(held) == _BLOCK_LINES:
                    block()
        if held:
            block()
        if out is not None:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            if directory:
                yield pa.RecordBatch.from_pydict({"first": [directory[0][0]], "last": [last], "path": [path],
                                                  "at": [at], "size": [len(data)]})

    files = stored(captures.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(write, "first string, last string, path string, at long, size long"), "index-files")
    return ArchiveIndex(spark, sorted(tuple(r) for r in files.collect()))


def find_captures(index: ArchiveIndex, urls: DataFrame) -> DataFrame:
    """The captures of all distinct ``url`` values, whichever index files and blocks hold them."""
    firsts, lasts = [f[0] for f in index.files], [f[1] for f in index.files]
    files_of = index.files

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {url_key(u) for u in batch["url"].to_pylist()}
            rows = [(k, f) for k in keys for f in range(bisect_left(lasts, k), bisect_right(firsts, k))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int32())], names=["key", "file"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, source, directory, starts, block_at, lines = -1, None, [], [], -1, []
        for batch in batches:
            rows = []
            for key, file in zip(batch["key"].to_pylist(), batch["file"].to_pylist()):
                if file != number:
                    _, _, path, at, size = files_of[file]
                    files, local = _opened(path)
                    number, source, block_at = file, files.open_input_file(local), -1
                    directory = json.loads(zlib.decompress(source.read_at(size, at)))
                    starts = [d[0] for d in directory]
                # Captures of a key may begin in the block before the first one that starts with it.
                for b in range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key)):
                    if b != block_at:
                        _, at, size = directory[b]
                        block_at, lines = b, [json.loads(x) for x in zlib.decompress(source.read_at(size, at)).split(b"\n")]
                    lo = bisect_left(lines, key, key=lambda x: x[0])
                    hi = bisect_right(lines, key, key=lambda x: x[0])
                    rows += map(tuple, lines[lo:hi])
            yield _table(rows, _CAPTURES)

    wanted = urls.select("url").mapInArrow(place, "key string, file int").distinct()
    return wanted.repartition("file").sortWithinPartitions("file", "key").mapInArrow(look, _CAPTURE)


def read_records(captures: DataFrame, stretch: int = 1 << 22) -> DataFrame:
    """The records of captures, read by byte range; a task takes stretches of archive files.

    There is a task for each ``stretch`` bytes of records: what captures point to decides, not their own size.
    """
    captures = stored(captures, "found-captures")
    tasks = -(-(captures.agg(F.sum("length")).first()[0] or 1) // stretch)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(*[batch[c].to_pylist() for c in ("path", "offset", "length")])
            for path, group in groupby(places, key=lambda x: x[0]):
                files, local = _opened(path)
                with files.open_input_file(local) as source:
                    rows = []
                    for _, offset, length in group:
                        rows.append(_parsed(source.read_at(length, offset)))
                        if len(rows) == 500:
                            yield _table(rows, _RECORDS)
                            rows = []
                    yield _table(rows, _RECORDS)

    placed = captures.withColumn("_part", F.floor(F.col("offset") / stretch))
    return (placed.repartition(tasks, "path", "_part").sortWithinPartitions("path", "offset")
            .select("path", "offset", "length").mapInArrow(read, _RECORD))
